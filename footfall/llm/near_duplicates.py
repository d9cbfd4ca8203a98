"""Near-duplicate detection using MinHash LSH with tensored banding, verified against the full shingle sets.

1. Documents with identical shingle sets are deduplicated, keeping the smallest id as the representative.
2. Each set has a few half keys, and each pair of them forms the bucket key of one hash table. A half key unique to one
   set can't cause a collision, so most documents never generate a bucket key.
3. Buckets from all tables are merged into candidate groups by their most representative member, the *leader*. Any two
   sets that share a bucket share a candidate group, while each text is replicated to only a few groups.
4. Each candidate group is compared in bounded-size blocks that all include the leader. This fully resolves single-block
   groups, and links a duplicate cluster of any size in linear time.
5. In multi-block groups, members that share too few shingles with texts outside their own cluster are pruned. This
   removes pages that only quote the same passage, as well as related clusters. The rest are compared across blocks.

No step enumerates all pairs in a bucket, and no candidate is skipped. Only step 5 can take superlinear time, which
happens when very many documents are all just below the similarity threshold.
"""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from footfall.functions.numbers import ceil_div
from footfall.llm.arrays import iter_slices
from footfall.llm.columns import with_struct_fields
from footfall.llm.groups import GroupAggregates
from footfall.llm.shingle_sets import SIGNATURE, Similarity
from footfall.llm.tasks import apply_batched_udf
from footfall.operators.graph import connected_components
from footfall.operators.ordered import top_n_per_group
from footfall.workspace import materialize

BLOCK_DOCS = 256

# When sizing blocks, a document takes one slot per this many shingles, rounded up.
_SHINGLES_PER_SLOT = 4096

# Pruning a member can remove the only shingle overlap that others had, so repeated passes can prune more.
_PRUNING_PASSES = 3


def find_near_duplicate_groups(
    docs: DataFrame, similarity: Similarity = Similarity(), block_docs: int = BLOCK_DOCS
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` (whether the two ids are equal) for each row.

    The component id is the smallest id reachable through a chain of similar texts. A text that is null or has no words
    has no shingles and matches nothing. Rows with the same id are versions of one document, which is linked to the
    matches of all its versions. A row with a null id is not compared: it gets a null component and is kept. Other
    columns are ignored, and empty input returns no rows. ``block_docs`` controls the work per task and doesn't affect
    which pairs are found.
    """
    texts = docs.select(col("doc_id").cast("long"), "text")
    signatures = materialize(
        with_struct_fields(
            texts, apply_batched_udf(similarity.signatures, SIGNATURE, col("text"))
        ).drop("text")
    )
    valid_signatures = signatures.filter(
        col("doc_id").isNotNull() & (col("n_shingles") > 0)
    )

    has_duplicates = col("n_rows") > 1
    exact_duplicates = GroupAggregates(
        valid_signatures.select("doc_id", "digest"),
        "digest",
        F.min("doc_id").alias("root"),
        having=has_duplicates,
    )
    unique_signatures = materialize(
        top_n_per_group(valid_signatures, ["digest"], ["doc_id"], 1).drop(
            "digest", "place"
        )
    )
    leader_results = materialize(
        _compare_with_leaders(
            _build_candidate_groups(unique_signatures), texts, similarity, block_docs
        )
    )
    edges = (
        exact_duplicates.beside_rows("doc_id")
        .select("doc_id", "root")
        .union(leader_results.select("doc_id", "root"))
    )
    if max_unmatched := _max_unmatched_members(
        leader_results.filter(col("text").isNotNull())
    ):
        candidates = _prune_candidates(
            _select_multi_block_members(leader_results),
            max_unmatched,
            similarity,
            block_docs,
        )
        edges = edges.union(_compare_across_blocks(candidates, similarity, block_docs))

    components = materialize(
        connected_components(edges.toDF("source", "target")).toDF("doc_id", "root")
    )
    component_ids = GroupAggregates(
        components, "root", F.min("doc_id").alias("first")
    ).beside_rows("doc_id")
    return (
        signatures.join(component_ids, "doc_id", "left")
        .select(
            "doc_id", "n_shingles", coalesce("first", "doc_id").alias("component_id")
        )
        .withColumn("kept", col("component_id").eqNullSafe(col("doc_id")))
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep the row with the smallest id in each group from :func:`find_near_duplicate_groups`, with all its columns.

    If several rows have that id, the one whose text sorts last is kept. All rows with a null id are kept.
    """
    duplicate_ids = (
        find_near_duplicate_groups(docs, similarity)
        .filter(~col("kept"))
        .select("doc_id")
    )
    rows = docs.filter(col("doc_id").isNotNull()).select(
        "doc_id", struct("*").alias("row")
    )
    deduplicated = top_n_per_group(rows, ["doc_id"], [desc("row.text")], 1).join(
        duplicate_ids, "doc_id", "anti"
    )
    return deduplicated.select("row.*").union(docs.filter(col("doc_id").isNull()))


def _build_candidate_groups(signatures: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``n_shingles`` for the members of each ``leader``'s buckets, including the leader.

    A bucket's leader is the member whose half keys are most frequent. Among edited copies, that is the original.
    """
    has_collision = col("n_rows") > 1
    half_keys = signatures.select(
        "doc_id", "n_shingles", explode("half_keys").alias("half")
    )
    candidates = materialize(
        GroupAggregates(half_keys, "half", having=has_collision)
        .beside_rows("doc_id")
        .groupBy("doc_id", "n_shingles")
        .agg(collect_list("half").alias("halves"), F.sum("n_rows").alias("commonness"))
    )
    bucket_entries = (
        candidates.withColumn("first", explode("halves"))
        .withColumn("second", explode("halves"))
        .filter(col("first") < col("second"))
        .select(
            "doc_id",
            "n_shingles",
            "commonness",
            xxhash64("first", "second").alias("bucket"),
        )
    )
    leader = F.max(struct("commonness", "doc_id"))["doc_id"].alias("leader")
    members = GroupAggregates(
        bucket_entries, "bucket", leader, having=has_collision
    ).beside_rows("doc_id")
    return materialize(members.select("leader", "doc_id", "n_shingles").distinct())


def _count_blocks(members: Column, block_docs: int) -> Column:
    slots = ceil_div(col("n_shingles"), _SHINGLES_PER_SLOT)
    return ceil_div(F.sum(when(members, slots).otherwise(0)), block_docs)


def _assign_block(blocks: str) -> Column:
    return pmod(xxhash64("doc_id"), col(blocks))


def _compare_with_leaders(
    members: DataFrame, texts: DataFrame, similarity: Similarity, block_docs: int
) -> DataFrame:
    """Compare the members within each block, replicating the leader to every block of its candidate group.

    ``root`` is the smallest id a member is linked to in its block, and ``with_leader`` is whether it is linked to the
    leader. ``text`` is retained only for multi-block groups.
    """
    size_aggs = _count_blocks(lit(True), block_docs).alias("blocks"), F.min(
        "n_shingles"
    ).alias("smallest")
    members_with_sizes = GroupAggregates(members, "leader", *size_aggs).beside_rows(
        "doc_id"
    )
    all_block_ids = sequence(lit(0), col("blocks") - 1)
    block_ids = when(col("doc_id") == col("leader"), all_block_ids).otherwise(
        array(_assign_block("blocks"))
    )
    member_texts = texts.join(
        members_with_sizes.select("leader", "doc_id", "blocks", "smallest"), "doc_id"
    ).distinct()
    numeric_cols = ["leader", "blocks", "smallest", "doc_id", "n_shingles", "root"]

    def compare_block(block: pa.Table) -> pa.Table:
        clustered = _with_roots(block, similarity)
        leader_roots = clustered.filter(pc.field("doc_id") == pc.field("leader"))[
            "root"
        ]
        retained_text = pc.if_else(
            pc.greater(clustered["blocks"], 1), clustered["text"], None
        )
        return (
            clustered.select(numeric_cols)
            .append_column("with_leader", pc.is_in(clustered["root"], leader_roots))
            .append_column("text", retained_text)
        )

    return (
        member_texts.withColumn("block", explode(block_ids))
        .groupBy("leader", "block")
        .applyInArrow(
            compare_block,
            "".join(f"{name} long, " for name in numeric_cols)
            + "with_leader boolean, text string",
        )
    )


def _max_unmatched_members(members: DataFrame) -> int:
    """Return the maximum number of members not linked to their leader in any candidate group."""
    return (
        members.filter(~col("with_leader"))
        .groupBy("leader")
        .count()
        .agg(F.max("count"))
        .first()[0]
        or 0
    )


def _select_multi_block_members(leader_results: DataFrame) -> DataFrame:
    """Return the members of multi-block groups, setting ``root`` to the linked leader with the most blocks, if any."""
    root = when(col("with_leader"), col("leader")).otherwise(col("root")).alias("root")
    roots = leader_results.groupBy("doc_id").agg(
        F.max(struct("with_leader", "blocks", root))["root"].alias("root")
    )
    members = leader_results.filter(col("text").isNotNull()).drop("root")
    return members.join(roots, "doc_id").withColumn(
        "version", xxhash64("doc_id", "text")
    )


def _prune_candidates(
    members: DataFrame, max_unmatched: int, similarity: Similarity, block_docs: int
) -> DataFrame:
    """Drop members that can't have further matches. This is only an optimisation: the rest are all still compared."""
    members = materialize(members)
    for _ in range(_PRUNING_PASSES):
        if max_unmatched > block_docs:
            members = _filter_by_shingle_overlap(members, similarity)
            max_unmatched = _max_unmatched_members(members)
    return members


def _filter_by_shingle_overlap(members: DataFrame, similarity: Similarity) -> DataFrame:
    """Keep members that share enough shingles with texts of other roots to possibly match one in their group."""

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_slices(batch["text"])
        ):
            shingle_sets = similarity.sets(rows["text"])
            row_keys = rows.select(["version", "root"]).take(shingle_sets.row_numbers())
            yield row_keys.append_column(
                "shingle", pa.array(shingle_sets.values.view("int64"))
            )

    versions = members.select("version", "root", "text").distinct()
    shingles = versions.mapInArrow(
        explode_shingles, "version long, root long, shingle long"
    )
    roots_differ = (F.min("root") != F.max("root")).alias("roots_differ")
    overlap_counts = (
        GroupAggregates(shingles, "shingle", roots_differ, having=col("roots_differ"))
        .beside_rows("version")
        .groupBy("version")
        .agg(count("*").alias("n_shared"))
    )
    min_union_size = col("n_shingles") + greatest(
        col("smallest") - col("n_shared"), lit(0)
    )
    return materialize(
        members.join(overlap_counts, "version")
        .filter(100 * col("n_shared") >= similarity.percent * min_union_size)
        .select(*members.columns)
    )


def _compare_across_blocks(
    members: DataFrame, similarity: Similarity, block_docs: int
) -> DataFrame:
    """Compare blocks of members not linked to their leader against each other and against blocks of linked members."""
    is_unmatched = ~col("with_leader")
    block_counts = _count_blocks(is_unmatched, block_docs).alias(
        "apart"
    ), _count_blocks(~is_unmatched, block_docs).alias("joined")
    block_id = when(is_unmatched, _assign_block("apart")).otherwise(
        col("apart") + _assign_block("joined")
    )
    partner_block_ids = sequence(
        lit(0), col("apart") + when(is_unmatched, col("joined")).otherwise(0) - 1
    )

    def compare_block_pair(blocks: pa.Table) -> pa.Table:
        return (
            _with_roots(blocks, similarity)
            .select(["doc_id", "root"])
            .filter(pc.field("doc_id") != pc.field("root"))
        )

    return (
        GroupAggregates(members, "leader", *block_counts, having=col("apart") > 0)
        .beside_rows("doc_id")
        .select(
            "leader",
            "doc_id",
            "text",
            block_id.alias("own"),
            explode(partner_block_ids).alias("partner"),
        )
        .withColumns(
            {"own": least("own", "partner"), "partner": greatest("own", "partner")}
        )
        .groupBy("leader", "own", "partner")
        .applyInArrow(compare_block_pair, "doc_id long, root long")
    )


def _with_roots(block: pa.Table, similarity: Similarity) -> pa.Table:
    block = block.sort_by("doc_id")
    shingle_sets = similarity.sets(block["text"].combine_chunks())
    roots = block["doc_id"].take(similarity.groups(shingle_sets))
    return block.append_column(
        "n_shingles", pa.array(shingle_sets.lengths())
    ).append_column("root", roots)
