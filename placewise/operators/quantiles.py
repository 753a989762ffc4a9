"""Exact weighted ranks within a few large groups, without sorting a group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from placewise.workspace import materialize


def with_cumulative_share(
    df: DataFrame, group_col: str, value_col: str, weight_col: str
) -> DataFrame:
    """Add ``next_value`` and the cumulative share of group weight to each value.

    Expects distinct values per group and integer weights. ``share_before`` excludes the current
    row's weight and ``share_through`` includes it. Values are range-partitioned and summed in
    parallel, then offset using one summary row per range and group. The result does not depend on
    the partition boundaries.
    """
    partitioned = df.repartitionByRange(group_col, value_col).withColumn(
        "_range", F.spark_partition_id()
    )
    partitioned = materialize(partitioned)

    group_window = Window.partitionBy(group_col).orderBy("_range")
    range_totals = partitioned.groupBy(group_col, "_range").agg(
        F.sum(weight_col).alias("sum"), F.min(value_col).alias("min")
    )
    offsets = range_totals.select(
        group_col,
        "_range",
        (F.sum("sum").over(group_window) - F.col("sum")).alias("_before"),
        F.sum("sum").over(Window.partitionBy(group_col)).alias("_total"),
        F.lead("min").over(group_window).alias("_next"),
    )
    range_window = Window.partitionBy(group_col, "_range").orderBy(value_col)
    cumulative_weight = F.col("_before") + F.sum(weight_col).over(range_window)
    return partitioned.join(F.broadcast(offsets), [group_col, "_range"]).select(
        *df.columns,
        F.coalesce(F.lead(value_col).over(range_window), "_next").alias("next_value"),
        ((cumulative_weight - F.col(weight_col)) / F.col("_total")).alias(
            "share_before"
        ),
        (cumulative_weight / F.col("_total")).alias("share_through"),
    )
