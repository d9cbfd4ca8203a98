"""Join per-group aggregates back to their rows, using salting to handle skewed keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from footfall.functions.numbers import ceil_div
from footfall.operators import skew
from footfall.workspace import materialize


class GroupAggregates:
    """Aggregates and ``n_rows`` per ``key``, filtered by ``having`` and materialized once."""

    def __init__(
        self,
        rows: DataFrame,
        key: str,
        *aggregates: Column,
        having: Column | None = None
    ):
        aggregated = rows.groupBy(key).agg(count("*").alias("n_rows"), *aggregates)
        self.table = materialize(
            aggregated if having is None else aggregated.filter(having)
        )
        self._rows = rows
        self._key = key

    def beside_rows(self, *salt_cols: str) -> DataFrame:
        """Join each row to its group's aggregates, dropping groups that fail ``having``.

        A window function would send a whole group to one task. Instead, hot keys are salted by hashing ``salt_cols``,
        with a salt count proportional to group size. Only the list of hot keys is broadcast, and its size is capped.
        """
        hot_keys = self.table.filter(col("n_rows") > skew.HEAVY_ROWS).orderBy(
            desc("n_rows"), self._key
        )
        required_salts = ceil_div(col("n_rows"), skew.HEAVY_ROWS).alias("_salts")
        salt_counts = broadcast(
            hot_keys.limit(skew.HEAVY_KEYS).select(self._key, required_salts)
        )
        n_salts = coalesce("_salts", lit(1))

        def add_salt(df: DataFrame, salt: Column) -> DataFrame:
            return (
                df.join(salt_counts, self._key, "left")
                .withColumn("_salt", salt)
                .drop("_salts")
            )

        salted_rows = add_salt(self._rows, pmod(xxhash64(*salt_cols), n_salts))
        replicated_aggregates = add_salt(
            self.table, explode(sequence(lit(0), n_salts - 1))
        )
        return salted_rows.join(replicated_aggregates, [self._key, "_salt"]).drop(
            "_salt"
        )
