"""Graph analysis of the page transitions that visitors made."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    least,
    lit,
    monotonically_increasing_id,
    when,
)

from footfall.functions.numbers import sum_if
from footfall.operators.catalogue import filter_by_pages
from footfall.operators.graph import compute_depths, propagate
from footfall.operators.skew import LookupTable, broadcast_if_small
from footfall.workspace import materialize

ITERATIONS = 20

# ID of the virtual node used for PageRank teleportation. Real pages have non-negative IDs.
_TELEPORT_NODE_ID = -1


class PageGraph:
    """A graph of page transition counts, aggregated once from the visits and reused across analyses.

    Pages get numeric IDs, so iterations shuffle eight-byte keys instead of URLs that can be thousands of bytes.
    """

    def __init__(self, visits: DataFrame):
        transition_counts = materialize(visits.groupBy("page_url", "next_page").count())
        pages = LookupTable(
            transition_counts.groupBy("page_url")
            .agg(
                F.sum("count").alias("clicks"),
                sum_if(col("page_url") != col("next_page"), "count").alias(
                    "departures"
                ),
            )
            .withColumn("node", monotonically_increasing_id()),
            "page_url",
        )
        edges_with_target = pages.join(transition_counts, "next_page").select(
            "page_url",
            "count",
            col("node").alias("target"),
            (col("departures") == 0).alias("dead_end"),
        )
        self._pages = pages.table
        # Each edge carries its source's clicks and departures, and flags whether its target is a dangling node.
        self._links = (
            pages.join(materialize(edges_with_target), "page_url")
            .withColumnRenamed("node", "source")
            .drop("page_url")
        )

    def importance(
        self, damping: float = 0.85, iterations: int = ITERATIONS
    ) -> DataFrame:
        """Compute each page's PageRank ``score``, with edges weighted by transition count.

        Uniformly redistributed rank (the teleport share plus all rank held by dangling nodes) is routed through one
        virtual node. This avoids a global aggregation per iteration, so several iterations can run as one query plan.
        """
        teleport_node = lit(_TELEPORT_NODE_ID).cast("long")
        transition_edges = self._links.filter(col("source") != col("target")).select(
            "source",
            "target",
            (damping * col("count") / col("departures")).alias("weight"),
            "dead_end",
        )
        teleport_out_edges = self._pages.select(
            teleport_node,
            "node",
            lit(1 / max(self._pages.count(), 1)),
            col("departures") == 0,
        )
        edges = materialize(transition_edges.union(teleport_out_edges))
        teleport_weight = col("weight") * when(col("dead_end"), 1.0).otherwise(
            1 - damping
        )
        teleport_in_edges = edges.groupBy("source").agg(
            teleport_node, F.sum(teleport_weight)
        )
        # All rank starts on the teleport node; the extra first iteration only distributes it uniformly.
        initial_scores = self._pages.sparkSession.range(1).select(
            teleport_node.alias("node"), lit(1.0).alias("value")
        )
        scores = propagate(
            edges.drop("dead_end").union(teleport_in_edges),
            initial_scores,
            iterations + 1,
        )
        return self._pages.join(scores, "node").select(
            "page_url", col("value").alias("score")
        )

    def reach_probability(
        self, goals: DataFrame, iterations: int = ITERATIONS
    ) -> DataFrame:
        """Compute the probability of reaching any of ``goals`` from each page, given the observed transition rates.

        Only paths of at most ``iterations`` clicks are considered.
        """
        goals = filter_by_pages(self._pages, goals).select(
            "node", lit(1.0).alias("value")
        )
        reversed_edges = self._links.join(
            broadcast_if_small(goals), col("source") == col("node"), "anti"
        ).select("target", "source", col("count") / col("clicks"))
        edges = reversed_edges.union(goals.select("node", "node", "value")).toDF(
            "source", "target", "weight"
        )
        probability = least(coalesce("value", lit(0.0)), lit(1.0))
        return self._pages.join(
            propagate(edges, goals, iterations), "node", "left"
        ).select("page_url", "clicks", probability.alias("reach_probability"))

    def depth_from(self, start_pages: DataFrame) -> DataFrame:
        """Return each page's minimum click depth from any of ``start_pages``, or null if it is unreachable."""
        depths = compute_depths(self._links, filter_by_pages(self._pages, start_pages))
        return self._pages.join(depths, "node", "left").select("page_url", "depth")
