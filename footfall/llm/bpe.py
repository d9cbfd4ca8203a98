"""Corpus-scale byte-pair encoding (BPE) and decoding, matching the output of the ``tokenizers`` library.

Each task splits a few megabytes of text into chunks at word boundaries and encodes each distinct chunk once, using
the batched merge rounds in :mod:`footfall.llm.merges`. Token ids are stored as binary values of little-endian unsigned
32-bit integers, the format that training data loaders memory-map.
"""

import json
import os
import re
import string
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length

from footfall.llm.arrays import Ragged, iter_slices
from footfall.llm.columns import sanitize_text, with_struct_fields
from footfall.llm.merges import MergeTable
from footfall.llm.tasks import apply_batched_udf

TOKEN_ID = np.dtype("<u4")

# Larger batches have a higher fraction of duplicate words, so deduplication saves more work.
ENCODE_BATCH_BYTES = 4 * 1024 * 1024

# Merge rounds are fastest when their arrays fit in the CPU cache.
_WORDS_PER_MERGE = 16_384

# Normalizers and pre-tokenizers that allow each chunk of a text to be encoded independently.
_SUPPORTED_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {"type": "ByteLevel", "add_prefix_space": False},
)
_UNSUPPORTED_MODEL_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")

# A chunk of Latin-1 or Russian letters is one word, with the same NFC and lowercase forms in every Unicode version.
_PLAIN_WORD = "^ ?[A-Za-zÀ-ÖØ-öø-ÿА-я]+$"

# The last two UTF-8 bytes of each non-ASCII whitespace character.
_MULTIBYTE_SPACE_SUFFIXES = [
    int.from_bytes(char.encode()[-2:])
    for char in map(chr, range(128, 0x3001))
    if char.isspace()
]

_OTHER, _SPACE, _LETTER, _MARK = range(4)


def _build_byte_alphabet() -> str:
    """Build the byte-level alphabet: visible Latin-1 characters map to themselves, other bytes to U+0100 and up."""
    invisible = [
        byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
    ]
    return "".join(
        chr(256 + invisible.index(byte) if byte in invisible else byte)
        for byte in range(256)
    )


_ALPHABET = _build_byte_alphabet()
_CHAR_TO_BYTE = {ord(char): byte for byte, char in enumerate(_ALPHABET)}


def _token_to_bytes(spelling: str) -> bytes:
    return spelling.translate(_CHAR_TO_BYTE).encode("latin-1")


class BpeTokenizer:
    """A byte-level BPE tokenizer loaded from ``tokenizers`` JSON and serialized to executors in the task closure.

    ``tokenizers`` is only used to normalize and pre-tokenize chunks that aren't plain words, since the result depends
    on its Unicode tables. Configs with unsupported steps are rejected.
    """

    def __init__(self, config_json: str):
        spec = json.loads(config_json)
        _check_supported(spec)
        model = spec["model"]
        vocabulary = spec["model"]["vocab"]
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        merges = [
            (vocabulary[left], vocabulary[right], vocabulary[left + right])
            for left, right in pairs
        ]
        self._merges = MergeTable(np.array(merges, np.int32), max(map(len, vocabulary)))
        self._inner_ids = np.array([vocabulary[char] for char in _ALPHABET], np.int32)
        self._final_ids = np.array(
            [
                vocabulary[char + (model["end_of_word_suffix"] or "")]
                for char in _ALPHABET
            ]
        )

        self._specials = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        longest_first = sorted(self._specials, key=len, reverse=True)
        self._special_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        pipeline = tokenizers.Tokenizer.from_str(
            json.dumps({**spec, "model": {**model, "vocab": {}, "merges": []}})
        )
        self._normalizer = pipeline.normalizer
        self._splitter = pipeline.pre_tokenizer
        (sample,) = self._words_of(" A")
        self._drops_space = not sample.startswith(b" ")
        self._lowers_case = sample.islower()

        self._kinds = np.full(256, _OTHER, np.uint8)
        punctuation = "".join(set(string.punctuation).difference(*self._specials))
        for category, chars in (
            (_SPACE, string.whitespace),
            (_LETTER, string.ascii_letters),
            (_MARK, punctuation),
        ):
            self._kinds[list(chars.encode())] = category

        self._decodes_bytes = spec["decoder"] is not None
        to_bytes = _token_to_bytes if self._decodes_bytes else str.encode
        tokens = {
            token_id: to_bytes(token)
            for token, token_id in vocabulary.items()
            if token not in self._specials
        }
        tokens |= {
            token_id: token.encode() for token, token_id in self._specials.items()
        }
        self._tokens = pa.array(map(tokens.get, range(max(tokens) + 2)), pa.binary())

    @classmethod
    def from_file(cls, name: str, directory: str | None = None) -> "BpeTokenizer":
        """Load a tokenizer by path, or by file name in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
        return cls(
            Path(directory or os.environ.get("TOKENIZER_DIR", ""), name).read_text(
                encoding="utf-8"
            )
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as token ids. No special tokens are added, but any in the text map to their own ids."""
        data = Ragged.of_arrow(texts)
        chunks = Ragged(data.values, self._stretch_bounds(data))
        dict_encoded = chunks.to_binary().dictionary_encode()
        ids = self._encode_stretches(dict_encoded.dictionary.cast(pa.string())).take(
            dict_encoded.indices
        )
        return _concat_segments(ids, np.searchsorted(chunks.offsets, data.offsets))

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each row of token ids to text, keeping special tokens and skipping out-of-vocabulary ids."""
        rows = Ragged.of_arrow(ids, TOKEN_ID)
        tokens = self._tokens.take(np.minimum(rows.values, len(self._tokens) - 1))
        unknown = pc.indices_nonzero(tokens.is_null()).to_numpy().astype(np.int64)
        lists = pa.LargeListArray.from_arrays(
            rows.offsets - np.searchsorted(unknown, rows.offsets), tokens.drop_null()
        )
        if not self._decodes_bytes:
            return pc.binary_join(lists, b" ").cast(pa.string())
        return pa.array(
            [
                row.decode(errors="replace")
                for row in pc.binary_join(lists, b"").to_pylist()
            ],
            pa.string(),
        )

    def _stretch_bounds(self, data: Ragged) -> np.ndarray:
        """Return chunk offsets, splitting before each text, whitespace run and punctuation that follows a letter."""
        categories = self._kinds[data.values]
        before, after = categories[:-1], categories[1:]
        is_start = np.zeros(len(categories) + 1, bool)
        is_start[1:-1] = ((after == _SPACE) & (before != _SPACE)) | (
            (after == _MARK) & (before == _LETTER)
        )
        multibyte_ends = np.flatnonzero(is_start[1:] & (data.values >= 128))
        suffixes = (
            data.values[multibyte_ends - 1].astype(np.int32) << 8
            | data.values[multibyte_ends]
        )
        is_start[multibyte_ends[np.isin(suffixes, _MULTIBYTE_SPACE_SUFFIXES)] + 1] = (
            False
        )
        is_start[data.offsets] = True
        return np.flatnonzero(is_start)

    def _encode_stretches(self, chunks: pa.Array) -> pa.Array:
        is_plain = pc.match_substring_regex(chunks, _PLAIN_WORD).to_numpy(
            zero_copy_only=False
        )
        plain = chunks.filter(is_plain)
        plain = pc.ascii_ltrim_whitespace(plain) if self._drops_space else plain
        plain = pc.utf8_lower(plain) if self._lowers_case else plain

        pretokenized = [
            self._words_of(chunk) for chunk in chunks.filter(~is_plain).to_pylist()
        ]
        parts = [part for chunk in pretokenized for part in chunk]
        word_ids = iter(
            self._encode_words(
                pa.array(filter(_is_word, parts), pa.binary())
            ).to_pylist()
        )
        part_ids = [
            next(word_ids) if _is_word(part) else token_id_to_bytes(part)
            for part in parts
        ]
        non_plain_ids = _concat_segments(
            pa.array(part_ids, pa.binary()), np.cumsum([0, *map(len, pretokenized)])
        )

        indices = (
            np.where(is_plain, np.cumsum(is_plain), len(plain) + np.cumsum(~is_plain))
            - 1
        )
        return pa.concat_arrays([self._encode_words(plain), non_plain_ids]).take(
            indices
        )

    def _words_of(self, chunk: str) -> list[bytes | int]:
        """Pre-tokenize a chunk into normalized words (as bytes) and special token ids."""
        parts: list[bytes | int] = []
        for piece in self._special_pattern.split(chunk):
            if piece in self._specials:
                parts.append(self._specials[piece])
            else:
                normalized = (
                    self._normalizer.normalize_str(piece) if self._normalizer else piece
                )
                parts += [
                    _token_to_bytes(word)
                    for word, _ in self._splitter.pre_tokenize_str(normalized)
                ]
        return parts

    def _encode_words(self, words: pa.Array) -> pa.Array:
        encoded_batches = (
            self._merge(words[part])
            for part in iter_slices(words, max_rows=_WORDS_PER_MERGE)
        )
        return pa.chunked_array(encoded_batches, pa.binary()).combine_chunks()

    def _merge(self, words: pa.Array) -> pa.Array:
        data = Ragged.of_arrow(words)
        symbols = self._inner_ids[data.values]
        word_ends = data.offsets[1:] - 1
        symbols[word_ends] = self._final_ids[data.values[word_ends]]
        return self._merges.apply(Ragged(symbols, data.offsets)).to_binary()


def encode_texts(docs: DataFrame, tokenizer: BpeTokenizer) -> DataFrame:
    """Tokenize each ``text`` without truncation, adding or replacing the ``token_ids`` and ``n_tokens`` columns.

    Null and empty texts produce no tokens. Preserves all rows, including duplicates, and does not shuffle.
    """
    schema = pa.schema({"token_ids": pa.binary()})
    ids = apply_batched_udf(
        lambda texts: [tokenizer.encode(texts)],
        schema,
        sanitize_text(),
        max_bytes=ENCODE_BATCH_BYTES,
    )
    return with_struct_fields(docs, ids).withColumn(
        "n_tokens", (length("token_ids") / TOKEN_ID.itemsize).cast("long")
    )


def decode_ids(df: DataFrame, tokenizer: BpeTokenizer) -> DataFrame:
    """Decode ``token_ids`` to text, adding or replacing the ``decoded`` column. Null ids decode to ''."""
    schema = pa.schema({"decoded": pa.string()})
    return with_struct_fields(
        df,
        apply_batched_udf(
            lambda ids: [tokenizer.decode(ids)], schema, col("token_ids")
        ),
    )


def token_id_to_bytes(token_id: int) -> bytes:
    return token_id.to_bytes(TOKEN_ID.itemsize, "little")


def _is_word(part: bytes | int) -> bool:
    return isinstance(part, bytes)


def _concat_segments(values: pa.Array, bounds: np.ndarray) -> pa.Array:
    """Concatenate the binary values between each pair of consecutive bounds."""
    data = Ragged.of_arrow(values)
    return Ragged(data.values, data.offsets[bounds]).to_binary()


def _check_supported(spec: dict) -> None:
    def get_steps(stage: dict | None) -> list[dict]:
        return (
            (stage.get("normalizers") or stage.get("pretokenizers") or [stage])
            if stage
            else []
        )

    pre_tokenizers = get_steps(spec["pre_tokenizer"])
    model = spec["model"]
    checks = {
        "a plain BPE model": model["type"] == "BPE"
        and not any(map(model.get, _UNSUPPORTED_MODEL_OPTIONS)),
        "known normalisers and splitters": all(
            any(
                all(step.get(key) == value for key, value in known.items())
                for known in _SUPPORTED_NORMALIZERS
            )
            for step in get_steps(spec["normalizer"]) + pre_tokenizers
        ),
        "one split into words of bytes": [
            (step["type"], step.get("use_regex", True)) for step in pre_tokenizers
        ]
        in ([("ByteLevel", True)], [("Split", True), ("ByteLevel", False)]),
        "a byte-level decoder or none": spec["decoder"] is None
        or spec["decoder"]["type"] == "ByteLevel",
        "added tokens that match literally and hold no white space": not any(
            re.search(r"\s", token["content"])
            or any(map(token.get, _UNSUPPORTED_TOKEN_OPTIONS))
            for token in spec["added_tokens"]
        ),
    }
    if not all(checks.values()):
        raise ValueError(
            "the tokenizer must have "
            + " and ".join(check for check, ok in checks.items() if not ok)
        )
