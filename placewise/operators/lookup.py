"""Many-to-one lookup joins for large DataFrames, with broadcasting and skew handling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from placewise.functions.text import quoted
from placewise.session import broadcast_limit, get_shuffle_partitions
from placewise.workspace import materialize

# Conservative estimate covering a field's slot, a small struct and hash table overhead.
BYTES_PER_FIELD = 32


def join_on(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    null_safe: bool = True,
) -> DataFrame:
    """Equi-join on ``keys``, keeping only the left key columns. Nulls match if ``null_safe``."""
    aliases = {key: f"_right_{key}" for key in keys}
    operator = "<=>" if null_safe else "="
    conditions = [
        F.expr(f"{quoted(key)} {operator} {quoted(alias)}")
        for key, alias in aliases.items()
    ]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def _estimate_row_bytes(table: DataFrame) -> Column:
    size = F.lit(BYTES_PER_FIELD * len(table.columns)).cast("long")
    for name, dtype in table.dtypes:
        if dtype in ("string", "binary"):
            size += F.zeroifnull(F.octet_length(name))
        elif dtype.startswith("array"):
            size += F.zeroifnull(F.array_size(name)).cast("long") * BYTES_PER_FIELD
    return size


class LookupTable:
    """A table with one row per key, materialized and sized once for reuse across joins.

    If it fits the session's broadcast threshold, it is broadcast and the input is not shuffled.
    Otherwise both sides are shuffled, and each hot key is salted in proportion to its share of the
    input rows. If the table already has a column with the input row count per key, pass its name
    as ``row_counts`` to avoid an extra scan of the input.
    """

    def __init__(
        self,
        table: DataFrame,
        keys: Sequence[str],
        null_safe: bool = False,
        row_counts: str | None = None,
    ):
        observation = Observation()
        count = F.col(row_counts) if row_counts else F.lit(0)
        metrics = {
            "bytes": F.sum(_estimate_row_bytes(table)),
            "rows": F.sum(count),
            "most": F.max(count),
        }
        metrics = (F.zeroifnull(metric).alias(name) for name, metric in metrics.items())
        self.table = materialize(table.observe(observation, *metrics))
        self.size_bytes = observation.get["bytes"]
        self._all_rows = observation.get["rows"]
        self._most_rows = observation.get["most"]
        self.keys = list(keys)
        self.null_safe = null_safe
        self.row_counts = row_counts

    def attach(self, df: DataFrame, how: str = "left") -> DataFrame:
        """Join ``df`` to the lookup table using a left, inner, semi or anti join."""
        if self.size_bytes <= broadcast_limit(df.sparkSession):
            return join_on(df, F.broadcast(self.table), self.keys, how, self.null_safe)
        num_partitions = get_shuffle_partitions(df.sparkSession)
        if self.row_counts and self._most_rows * num_partitions <= self._all_rows:
            return join_on(df, self.table, self.keys, how, self.null_safe)

        hot_keys = F.broadcast(self._hot_keys(df))
        num_shards = F.coalesce("_shards", F.lit(1))
        # Salt by input partition ID: it spreads even exact duplicate rows and, unlike a random
        # salt, is deterministic across task retries.
        salted = df.withColumn("_salt", F.spark_partition_id())
        salted = join_on(salted, hot_keys, self.keys, "left")
        salted = salted.withColumn("_salt", F.col("_salt") % num_shards).drop("_shards")
        replicated = join_on(self.table, hot_keys, self.keys, "left")
        replicated = replicated.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), num_shards - 1))
        )
        joined = join_on(salted, replicated, [*self.keys, "_salt"], how, self.null_safe)
        return joined.drop("_salt", "_shards")

    def _hot_keys(self, df: DataFrame) -> DataFrame:
        """Return the keys with more rows than an average shuffle partition, with shard counts.

        There are always fewer hot keys than shuffle partitions.
        """
        if self.row_counts:
            counts = self.table.select(
                *self.keys, F.col(self.row_counts).alias("_rows")
            )
            total = F.lit(self._all_rows)
        else:
            counts = df.groupBy(*self.keys).agg(F.count("*").alias("_rows"))
            total = counts.agg(F.sum("_rows")).scalar()
        row_fraction = F.try_divide("_rows", total)
        num_shards = F.ceil(
            row_fraction * get_shuffle_partitions(df.sparkSession)
        ).cast("int")
        return materialize(
            counts.select(*self.keys, num_shards.alias("_shards")).filter("_shards > 1")
        )


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], *aggregates: Column, min_rows: int = 1
) -> DataFrame:
    """Add ``group_rows`` and ``aggregates`` to each row, dropping groups below ``min_rows``.

    Unlike a window, this does not require each group to fit in one task. ``df`` is read twice.
    """
    groups = df.groupBy(*keys).agg(F.count("*").alias("group_rows"), *aggregates)
    eligible_groups = groups.filter(F.col("group_rows") >= min_rows)
    return LookupTable(eligible_groups, keys, row_counts="group_rows").attach(
        df, "inner"
    )
