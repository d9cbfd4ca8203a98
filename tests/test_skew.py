"""Skew handling distributes hot keys across partitions without changing results."""

import pytest
from pyspark.sql.functions import col, spark_partition_id, when

from footfall.operators import skew
from footfall.plans import bots, navigation, page_graph
from footfall.session import session_settings
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    executed_plan,
    collect_rows,
)


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Lower the broadcast and hot-key thresholds so small tables exercise the large-table code paths."""
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 100)
    monkeypatch.setattr(skew, "HEAVY_ROWS", 10)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame: a third of the rows have key 0, a third a null key, and the rest unique keys."""
    key = when(col("id") % 3 == 0, 0).when(col("id") % 3 == 1, col("id"))
    return spark.range(0, 3000, 1, 8).select(key.alias("key"), "id")


@pytest.fixture
def table(spark):
    return spark.range(2000).select(
        col("id").cast("int").alias("key"), (col("id") * 2).alias("double")
    )


def max_partition_rows(df) -> int:
    return max(
        size for _, size in collect_rows(df.groupBy(spark_partition_id()).count())
    )


def test_only_small_tables_are_broadcast(as_if_large, rows, table):
    assert "Broadcast" in executed_plan(
        rows.join(skew.broadcast_if_small(table.filter("key < 2")), "key")
    )
    assert "Broadcast" not in executed_plan(
        rows.join(skew.broadcast_if_small(table), "key")
    )


def test_split_preserves_rows_when_hot_key_limit_is_exceeded(spark, monkeypatch):
    monkeypatch.setattr(skew, "HEAVY_KEYS", 1)
    df = spark.createDataFrame([(key,) for key in "aaaabbbc"], "key string")
    regular_df, hot_df = skew.split_hot_keys(df, "key", min_rows=2)
    assert collect_rows(hot_df) == [("a",)] * 4
    assert_same_rows(regular_df.union(hot_df), df)


def test_salted_join_distributes_hot_key_across_partitions(as_if_large, rows, table):
    joined = skew.prepare_salted_join(rows, "key", spread_by="id")(table)
    assert_same_rows(joined, rows.join(table, "key"))
    assert max_partition_rows(joined) < 400


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_large_lookup_join_avoids_shuffling_hot_keys(as_if_large, rows, table, how):
    joined = skew.LookupTable(table, "key").join(rows, "key", how)
    assert_same_rows(joined, rows.join(table, "key", how))
    assert max_partition_rows(joined) < 400


@pytest.mark.parametrize(
    ("plan", "sql"),
    [
        (bots.page_clicks_without_bots, bots.HUMAN_AND_BOT_CLICKS_SQL),
        (bots.user_address_clusters, bots.ADDRESS_CLUSTERS_SQL),
        (navigation.page_transitions, navigation.TRANSITIONS_SQL),
        (page_graph.page_importance, page_graph.PAGE_IMPORTANCE_SQL),
    ],
    ids=["bots", "clusters", "transitions", "importance"],
)
def test_plans_match_sql_with_low_broadcast_threshold(
    spark, as_if_large, awkward_dir, plan, sql
):
    assert_matches_sql(plan(spark, awkward_dir), sql, awkward_dir)
