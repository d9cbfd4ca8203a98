"""Operators for the page catalogue, which stores each page's type, critical flag and traffic weight."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    substring,
)

from footfall.functions.numbers import floor_div
from footfall.functions.text import absolute_url
from footfall.operators.ordered import with_running_aggregate
from footfall.operators.skew import broadcast_if_small

PAGE_TYPES = (
    "home",
    "category",
    "product",
    "cart",
    "checkout",
    "login",
    "signup",
    "search",
    "blog",
    "info",
)
UNTYPED = "untyped"
UNLISTED = "unlisted"


def build_catalogue(site_pages: DataFrame, site: str) -> DataFrame:
    """Add the absolute ``page_url`` for each page path. Lookups require an exact URL match."""
    return site_pages.withColumn("page_url", absolute_url(site, "page_path"))


def critical_pages(catalogue: DataFrame) -> DataFrame:
    return catalogue.filter("is_critical").select("page_url")


def pages_of_type(catalogue: DataFrame, page_type: str) -> DataFrame:
    return catalogue.filter(col("page_type") == page_type).select("page_url")


def filter_by_pages(df: DataFrame, pages: DataFrame) -> DataFrame:
    """Keep rows whose ``page_url`` is in ``pages``."""
    return df.join(broadcast_if_small(pages), "page_url", "semi")


def with_page_type(
    df: DataFrame,
    catalogue: DataFrame,
    url_col: str = "page_url",
    name: str = "page_type",
) -> DataFrame:
    """Add each row's page type: :data:`UNTYPED` if it is null, :data:`UNLISTED` if the page isn't in the catalogue."""
    lookup = catalogue.select(
        col("page_url").alias(url_col), coalesce("page_type", lit(UNTYPED)).alias(name)
    )
    return df.join(broadcast_if_small(lookup), url_col, "left").fillna({name: UNLISTED})


def with_first_slot(pages: DataFrame) -> DataFrame:
    """Add ``first_slot``, the cumulative ``weight`` of all preceding pages in path order, starting at 0."""
    blocks = [lambda path: substring(path, 1, 16)]
    return with_running_aggregate(
        pages, F.sum, "weight", "first_slot", "page_path", blocks
    ).fillna({"first_slot": 0})


def assign_weighted(df: DataFrame, key_col: str, catalogue: DataFrame) -> DataFrame:
    """Assign each row a ``slot`` and the matching ``page_url``, in proportion to the catalogue weights.

    The slot is the integer ``key_col`` modulo the total weight, so it is deterministic across task retries and reruns.
    The range join uses buckets as wide as the mean weight, which keeps the lookup table within twice the size of the
    catalogue regardless of how large the weights are. The result is empty if no page has a positive weight.
    """
    pages = catalogue.filter(col("weight") > 0).select(
        "page_path", "page_url", "weight"
    )
    total_weight, num_pages = pages.agg(
        coalesce(F.sum("weight"), lit(1)), count("*")
    ).first()
    width = -(-total_weight // max(num_pages, 1))
    slot_ranges = (
        with_first_slot(pages)
        .select(
            "page_url",
            "first_slot",
            (col("first_slot") + col("weight") - 1).alias("last_slot"),
        )
        .withColumn(
            "slot_range",
            explode(
                sequence(
                    floor_div(col("first_slot"), width),
                    floor_div(col("last_slot"), width),
                )
            ),
        )
    )
    return (
        df.withColumn("slot", pmod(col(key_col).cast("long"), lit(total_weight)))
        .withColumn("slot_range", floor_div(col("slot"), width))
        .join(broadcast_if_small(slot_ranges), "slot_range")
        .filter(col("slot").between(col("first_slot"), col("last_slot")))
        .select(*df.columns, "slot", "page_url")
    )
