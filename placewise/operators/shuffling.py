"""Deterministic pseudo-random row ordering without a single-partition sort."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placewise.session import get_shuffle_partitions, create_small_dataframe
from placewise.workspace import materialize


def seeded_hash(keys: Sequence[str], seed: int) -> Column:
    """Return a 64-bit hash that depends only on the ``seed`` and the row's ``keys``."""
    return F.xxhash64(F.lit(seed), *keys)


def with_random_position(df: DataFrame, keys: Sequence[str], seed: int) -> DataFrame:
    """Add a consecutive, zero-based ``position``, ordered by a seeded hash of the unique ``keys``.

    The leading hash bits split the rows into evenly sized ranges, a few per shuffle partition.
    Each range is numbered independently and offset by the size of the preceding ranges, so the
    result depends on neither the input partitioning nor the number of ranges.
    """
    spark = df.sparkSession
    prefix_bits = (4 * get_shuffle_partitions(spark)).bit_length()
    hashed = df.withColumn("_draw", seeded_hash(keys, seed))
    hashed = materialize(
        hashed.withColumn("_range", F.shiftright("_draw", 64 - prefix_bits))
    )

    range_sizes = dict(sorted(hashed.groupBy("_range").count().collect()))
    range_starts = zip(range_sizes, accumulate(range_sizes.values(), initial=0))
    offsets = create_small_dataframe(
        spark, range_starts, "_range bigint, _start bigint"
    )
    local_row_number = F.row_number().over(
        Window.partitionBy("_range").orderBy("_draw", *keys)
    )
    return (
        hashed.join(F.broadcast(offsets), "_range")
        .withColumn("position", F.col("_start") + local_row_number - 1)
        .drop("_draw", "_range", "_start")
    )
