"""Helpers that build small test corpora. All words, insults and credentials are synthetic."""

import random
import re
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
            "n_chars": pa.int64(),
        }
    ),
    "labels": pa.schema(
        {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
    ),
    "pages": pa.schema(
        {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    ),
}

SYLLABLES = {
    "aa": "ta ri mo ne ka lu si pe do an ko mi ra te nu".split(),
    "bb": "sch ung ei ber lich ver keit au en ö st ge ach tz ie".split(),
    "cc": "eau é oi que ment aux è ier on ai tre ou ç elle ré".split(),
    "dd": "да ко ни ст ра ле во ми пр ск ть ый на го же".split(),
}

ODD_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "Two  words",
    "\n\nline\n\nline\nline \n \n \n",
    "no break wide　spaces\x85 \x1c\x00 stay inside words",
    "😀 astral 𝒳 é ΟΔΟΣ İ ß 中文 ﻿",
    "a a a a a a",
    "#1 *2 $3 %4 &5 |6 <7> 1234567890",
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t\n\v\f\r]+", text or "")


def generate_words(rng: random.Random, count: int, lang: str = "aa") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.choice((1, 2, 2, 3, 3, 4))))
        for _ in range(count)
    ]


def prose(rng: random.Random, count: int, lang: str = "aa") -> str:
    words = generate_words(rng, count, lang)
    sentences = (
        " ".join(words[start : start + 11]).capitalize()
        for start in range(0, count, 11)
    )
    return "".join(
        sentence + rng.choice((". ", ". ", ".\n")) for sentence in sentences
    ).strip()


def junk(rng: random.Random, count: int) -> str:
    words = generate_words(rng, count)
    variants = (
        "!! ".join(words).upper(),
        " | ".join(words),
        "### ".join(words),
        " ".join(sorted(words[:5] * (count // 5))),
    )
    return rng.choice(variants)


def inject_insults(rng: random.Random, text: str) -> str:
    """Insert insults at random positions, using either three fixed words or a stem with random suffixes."""
    words = text.split(" ")
    use_inflected = rng.random() < 0.5
    for _ in range(2 + len(words) // 50):
        insult = (
            "zwub" + generate_words(rng, 1)[0]
            if use_inflected
            else rng.choice(["grumbox", "Fnarf", "blargh!"])
        )
        words.insert(rng.randrange(len(words)), insult)
    return " ".join(words)


def perturb_text(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.getrandbits(40)}"
    return " ".join(words)


def make_document(
    doc_id: int | None,
    text: str | None,
    lang: str | None = None,
    source: str | None = None,
) -> tuple:
    return doc_id, text, lang, source, None if text is None else len(text)


def make_arrow_table(table_name: str, rows) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(SCHEMAS[table_name].names, row, strict=True)) for row in rows],
        SCHEMAS[table_name],
    )


def make_df(spark: SparkSession, rows, table_name: str = "documents") -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table_name, rows)).coalesce(2)


def make_documents_df(spark: SparkSession, texts) -> DataFrame:
    """Build a documents DataFrame with sequential IDs starting at 0."""
    return make_df(
        spark, [make_document(*id_and_text) for id_and_text in enumerate(texts)]
    )


def write_corpus(folder: Path, **tables) -> str:
    for table_name in SCHEMAS:
        pq.write_table(
            make_arrow_table(table_name, tables.get(table_name, ())),
            folder / f"{table_name}.parquet",
        )
    return str(folder)


def stored(data_dir: str, table_name: str = "documents") -> list[dict]:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return table.sort_by(table.column_names[0]).to_pylist()


def collect_records(df: DataFrame, *sort_cols: str) -> list[dict]:
    """Collect all rows as dicts, sorted by ``sort_cols`` (the first column by default)."""
    table = df.toArrow()
    return table.sort_by(
        [(col_name, "ascending") for col_name in sort_cols or table.column_names[:1]]
    ).to_pylist()


def collect_column(df: DataFrame, col_name: str) -> list:
    """Collect the values of one column, sorted by the DataFrame's first column."""
    return [row[col_name] for row in collect_records(df)]
