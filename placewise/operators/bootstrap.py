"""95% bootstrap confidence intervals.

Sampling with replacement would require collecting all rows in one place. The Poisson bootstrap
(Hanley and MacGibbon, 2006) draws an independent count for each row and resample, so a resample is
a weighted sum. The counts are derived from key hashes, which makes the intervals deterministic.
Each task aggregates its resamples map-side, so only partial sums are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placewise.functions.statistics import has_variation, weighted_mean
from placewise.operators.shuffling import seeded_hash
from placewise.session import get_shuffle_partitions, create_small_dataframe
from placewise.workspace import materialize

NUM_RESAMPLES = 1000
SEED = 42
CI_QUANTILES = [0.025, 0.975]
GRID_POINTS = 100

_TREND_BAND_SCHEMA = "grid_no int, x double, fitted double, lower double, upper double"


def _poisson_count(hash_col: str) -> Column:
    """Map a uniform 64-bit integer to a Poisson(1) count using inverse transform sampling."""
    cdf = list(accumulate(math.exp(-1) / math.factorial(count) for count in range(15)))
    cases = (
        f"WHEN {hash_col} < {int(probability * 2**64) - 2**63}L THEN {count}"
        for count, probability in enumerate(cdf)
    )
    return F.expr(f"CASE {' '.join(cases)} ELSE {len(cdf)} END")


def add_bootstrap_weights(
    df: DataFrame, keys: Sequence[str], num_resamples: int, seed: int
) -> DataFrame:
    """Replicate each row per ``resample`` with a Poisson ``weight``. Resample 0 is the original data."""
    # Set the partition count explicitly, as Spark would size tasks on the data before the explode.
    partitioned_df = df.withColumn("_draw", seeded_hash(keys, seed)).repartition(
        get_shuffle_partitions(df.sparkSession), "_draw"
    )
    weight = F.when(F.col("resample") == 0, 1).otherwise(_poisson_count("_draw"))
    return (
        partitioned_df.withColumn(
            "resample", F.explode(F.sequence(F.lit(0), F.lit(num_resamples)))
        )
        .withColumn("_draw", F.xxhash64("_draw", "resample"))
        .withColumn("weight", weight)
        .drop("_draw")
    )


def _point_estimate(value: Column) -> Column:
    """Return an aggregate expression that selects ``value`` for the original data (resample 0)."""
    return F.max(F.when(F.col("resample") == 0, value))


def _confidence_interval(value: Column) -> Column:
    """Return an aggregate expression for the confidence bounds of ``value`` across resamples."""
    return F.percentile(F.when(F.col("resample") > 0, value), CI_QUANTILES)


def bootstrap_mean_intervals(
    df: DataFrame,
    value_col: str,
    by: Sequence[str],
    keys: Sequence[str],
    num_resamples: int = NUM_RESAMPLES,
    seed: int = SEED,
) -> DataFrame:
    """Return ``value_count``, ``mean_value`` and the ``lower`` and ``upper`` confidence bounds per group.

    ``keys`` identify rows within a group. Nulls are ignored, and single-value groups get null bounds.
    """
    values_df = df.dropna(subset=[value_col]).withColumns(
        {"low": F.col(value_col), "high": F.col(value_col)}
    )
    range_aggs = [F.min("low").alias("low"), F.max("high").alias("high")]
    mean = weighted_mean(value_col, "weight").alias("mean")
    means_df = (
        add_bootstrap_weights(values_df, [*by, *keys], num_resamples, seed)
        .groupBy(*by, "resample")
        .agg(F.sum("weight").alias("size"), mean, *range_aggs)
    )
    intervals_df = means_df.groupBy(*by).agg(
        _point_estimate(F.col("size")).alias("value_count"),
        _point_estimate(F.col("mean")).alias("mean_value"),
        _confidence_interval(F.col("mean")).alias("band"),
        *range_aggs,
    )

    def clip_to_range(bound: Column) -> Column:
        return F.when(
            F.col("value_count") > 1, F.least(F.greatest(bound, "low"), "high")
        )

    return intervals_df.select(
        *by,
        "value_count",
        "mean_value",
        clip_to_range(F.array_min("band")).alias("lower"),
        clip_to_range(F.array_max("band")).alias("upper"),
    )


def _fit_resample_lines(resampled_df: DataFrame) -> DataFrame:
    """Fit the ``slope`` and ``offset`` of ``dy`` on ``dx`` per resample, skipping those with constant x."""
    sampled_x = F.when(F.col("weight") > 0, F.col("point_x"))
    means_df = resampled_df.groupBy("resample").agg(
        weighted_mean("dx", "weight").alias("x"),
        weighted_mean("dy", "weight").alias("y"),
        weighted_mean(F.expr("dx * dx"), "weight").alias("xx"),
        weighted_mean(F.expr("dx * dy"), "weight").alias("xy"),
        F.min(sampled_x).alias("low"),
        F.max(sampled_x).alias("high"),
    )
    return means_df.filter(has_variation("low", "high")).selectExpr(
        "resample",
        "try_divide(xy - x * y, xx - x * x) AS slope",
        "y - slope * x AS offset",
    )


def bootstrap_trend_band(
    df: DataFrame,
    x: str,
    y: str,
    keys: Sequence[str],
    num_resamples: int = NUM_RESAMPLES,
    seed: int = SEED,
) -> DataFrame:
    """Return the least-squares line and its confidence band at 100 evenly spaced points spanning ``x``.

    ``keys`` identify the rows. Resamples with an undefined fit are skipped, and the result is empty
    if the fit is undefined for the original data.
    """
    points_df = materialize(df.dropna(subset=[x, y]))
    mean_x, mean_y, min_x, max_x = points_df.agg(
        F.avg(x), F.avg(y), F.min(x), F.max(x)
    ).first()
    if min_x is None:
        return create_small_dataframe(
            df.sparkSession, [], _TREND_BAND_SCHEMA
        ).withColumnRenamed("x", x)

    # Center the data to avoid catastrophic cancellation when subtracting sums of squares.
    centered_df = points_df.withColumns(
        {"point_x": F.col(x), "dx": F.col(x) - mean_x, "dy": F.col(y) - mean_y}
    )
    grid_fraction = F.col("grid_no") / (GRID_POINTS - 1)
    grid_x = (1 - grid_fraction) * min_x + grid_fraction * max_x
    fitted_y = mean_y + F.col("offset") + F.col("slope") * (grid_x - mean_x)
    return (
        _fit_resample_lines(
            add_bootstrap_weights(centered_df, keys, num_resamples, seed)
        )
        .withColumn("grid_no", F.explode(F.sequence(F.lit(0), F.lit(GRID_POINTS - 1))))
        .groupBy("grid_no")
        .agg(
            _point_estimate(fitted_y).alias("fitted"),
            _confidence_interval(fitted_y).alias("band"),
        )
        .select(
            "grid_no",
            grid_x.alias(x),
            "fitted",
            F.array_min("band").alias("lower"),
            F.array_max("band").alias("upper"),
        )
    )
