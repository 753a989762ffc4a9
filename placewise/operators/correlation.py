"""Correlations and linear regression over pairwise complete rows, by group or as a matrix."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placewise.functions.statistics import (
    correlation,
    intercept,
    pair_moments,
    slope,
    weighted_mean,
)
from placewise.functions.text import quoted
from placewise.operators.lookup import join_on
from placewise.session import create_small_dataframe
from placewise.workspace import materialize

Batches = Iterator[pa.RecordBatch]

_PAIR_COUNT_SCHEMA = "x bigint, y bigint, pairs bigint"
_MOMENT_COLUMNS = [
    "mean_x",
    "mean_y",
    "sxx",
    "syy",
    "sxy",
    "min_x",
    "max_x",
    "min_y",
    "max_y",
]


def fit_linear_trend(
    df: DataFrame, x: str, y: str, by: Sequence[str] = ()
) -> DataFrame:
    """Regress ``y`` on ``x`` per group, returning pair count, OLS coefficients and correlation."""
    moments = df.groupBy(*by).agg(pair_moments(x, y).alias("moments"))
    return moments.select(
        *by,
        "moments.pairs",
        slope().alias("slope"),
        intercept().alias("intercept"),
        correlation().alias("correlation"),
    )


def correlate(df: DataFrame, x: str, y: str, by: Sequence[str] = ()) -> DataFrame:
    """Return the number of complete ``pairs`` and their ``correlation`` for each group."""
    return fit_linear_trend(df, x, y, by).drop("slope", "intercept")


def _correlate_weighted(
    df: DataFrame, x: str, y: str, by: Sequence[str], copies: str
) -> DataFrame:
    """Compute :func:`correlate` with the ``copies`` column as a frequency weight."""
    partials = df.groupBy(*by, copies).agg(pair_moments(x, y).alias("moments"))
    weighted = F.col("moments")
    for field in ("pairs", "sxx", "syy", "sxy"):
        weighted = weighted.withField(field, F.col(f"moments.{field}") * F.col(copies))
    merged = merge_moments(materialize(partials.withColumn("moments", weighted)), by)
    return merged.select(*by, "moments.pairs", correlation().alias("correlation"))


def correlation_matrix(
    df: DataFrame,
    measures: Sequence[str],
    square: bool = False,
    copies: str | None = None,
) -> DataFrame:
    """Compute the correlation matrix of a small number of columns in a single pass.

    Returns the lower triangle, or the full matrix if ``square`` is set. ``copies`` optionally names
    a frequency weight column. Each matrix cell is a group in one small aggregation, because a
    single aggregation with columns for every cell is too large to compile.
    """
    cells = [
        F.struct(
            F.lit(x).alias("measure_x"),
            F.lit(y).alias("measure_y"),
            F.col(x).alias("x"),
            F.col(y).alias("y"),
        )
        for index, x in enumerate(measures)
        for y in (measures if square else measures[:index])
    ]
    weight_cols = [copies] if copies else []
    # A row of null measures ensures every cell has a group, even if the input is empty.
    null_row = df.sparkSession.range(1, numPartitions=1).select(
        *(F.lit(None) for _ in measures), *(F.lit(1) for _ in weight_cols)
    )
    pairs = (
        df.select(*measures, *weight_cols)
        .union(null_row)
        .select(*weight_cols, F.inline(F.array(*cells)))
    )
    by = ["measure_x", "measure_y"]
    if copies:
        return _correlate_weighted(pairs, "x", "y", by, copies)
    return correlate(pairs, "x", "y", by)


def merge_moments(partials: DataFrame, by: Sequence[str]) -> DataFrame:
    """Merge the partial ``moments`` of disjoint sets of pairs into one row per group.

    Computes the group means first, then re-centres each partial sum on them (Chan, Golub and
    LeVeque, 1979) to avoid precision loss. ``partials`` is read twice and should be materialized.
    """
    partials = partials.select(*by, "moments.*")
    means = partials.groupBy(*by).agg(
        weighted_mean("mean_x", "pairs").alias("all_x"),
        weighted_mean("mean_y", "pairs").alias("all_y"),
    )
    merged = F.expr(
        """struct(
        sum(pairs) AS pairs, max(all_x) AS mean_x, max(all_y) AS mean_y,
        sum(sxx + pairs * (mean_x - all_x) * (mean_x - all_x)) AS sxx,
        sum(syy + pairs * (mean_y - all_y) * (mean_y - all_y)) AS syy,
        sum(sxy + pairs * (mean_x - all_x) * (mean_y - all_y)) AS sxy,
        min(min_x) AS min_x, max(max_x) AS max_x, min(min_y) AS min_y, max(max_y) AS max_y)"""
    )
    return (
        join_on(partials, means, by, "inner").groupBy(*by).agg(merged.alias("moments"))
    )


def _make_batch_reducer() -> Callable[[Batches], Batches]:
    """Build a function that reduces each Arrow batch to the moments of its column pairs.

    The closure is serialized by value, so executors need NumPy and Arrow but not this package.
    """

    def reduce_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        data = np.column_stack(
            [column.to_numpy(zero_copy_only=False) for column in batch.columns]
        )
        is_valid = ~np.isnan(data)

        # Entry [x, y] of each matrix describes column x over the rows where column y is present.
        pair_counts = is_valid.T.astype(float) @ is_valid
        mean = np.where(is_valid, data, 0.0).T @ is_valid / np.maximum(pair_counts, 1)
        sum_squares, sum_products, min_values, max_values = np.empty(
            (4, *pair_counts.shape)
        )
        for y, has_y in enumerate(is_valid.T):
            rows_with_y = data[has_y]
            dx = np.where(is_valid[has_y], rows_with_y - mean[:, y], 0.0)
            sum_squares[:, y] = np.einsum("ij,ij->j", dx, dx)
            sum_products[:, y] = np.einsum(
                "ij,ij->j", dx, rows_with_y[:, [y]] - mean[y]
            )
            min_values[:, y] = np.fmin.reduce(rows_with_y, initial=np.inf)
            max_values[:, y] = np.fmax.reduce(rows_with_y, initial=-np.inf)

        x, y = np.nonzero(np.tril(pair_counts, k=-1))
        return pa.record_batch(
            {
                "x": x,
                "y": y,
                "pairs": pair_counts[x, y].astype(np.int64),
                "mean_x": mean[x, y],
                "mean_y": mean[y, x],
                "sxx": sum_squares[x, y],
                "syy": sum_squares[y, x],
                "sxy": sum_products[x, y],
                "min_x": min_values[x, y],
                "max_x": max_values[x, y],
                "min_y": min_values[y, x],
                "max_y": max_values[y, x],
            }
        )

    return lambda batches: map(reduce_batch, batches)


def wide_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the lower triangle of the correlation matrix for many double columns.

    ``column_x`` is the later column of each pair. Exploding to one row per pair of values would
    grow the data quadratically with the column count, so each Arrow batch is reduced to pairwise
    moments, which Spark then merges.
    """
    schema = ", ".join(
        [_PAIR_COUNT_SCHEMA, *(f"{name} double" for name in _MOMENT_COLUMNS)]
    )
    batch_moments = materialize(
        df.select(*map(quoted, columns)).mapInArrow(_make_batch_reducer(), schema)
    )
    zero_counts = [(x, y, 0) for x in range(len(columns)) for y in range(x)]
    all_pairs = create_small_dataframe(df.sparkSession, zero_counts, _PAIR_COUNT_SCHEMA)
    partials = batch_moments.unionByName(all_pairs, allowMissingColumns=True).select(
        "x", "y", F.struct("pairs", *_MOMENT_COLUMNS).alias("moments")
    )
    column_names = F.lit(list(columns)).cast("array<string>")
    return merge_moments(partials, ["x", "y"]).select(
        column_names[F.col("x")].alias("column_x"),
        column_names[F.col("y")].alias("column_y"),
        "moments.pairs",
        correlation().alias("correlation"),
    )
