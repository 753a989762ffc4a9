"""Column moments: sufficient statistics for scaling, least-squares fitting and error metrics."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placewise.functions.statistics import CONSTANT_TOLERANCE
from placewise.functions.text import quoted


@dataclass(frozen=True)
class Moments:
    """Count, means, population covariances and ranges of the features and the target (stored last)."""

    count: int
    mean: np.ndarray
    covariance: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @property
    def deviation(self) -> np.ndarray:
        """The population standard deviations; exactly 0 for constant columns."""
        magnitude = np.maximum(np.abs(self.low), np.abs(self.high))
        has_variation = self.high - self.low > CONSTANT_TOLERANCE * magnitude
        return np.where(has_variation, np.sqrt(np.diag(self.covariance)), 0.0)

    @property
    def target_variance(self) -> float:
        return float(self.covariance[-1, -1])

    @property
    def target_range(self) -> tuple[float, float]:
        return float(self.low[-1]), float(self.high[-1])

    def r2(self, mse: float) -> float | None:
        """Return R-squared for the given MSE, or ``None`` if the target is constant."""
        return 1 - mse / self.target_variance if self.deviation[-1] else None


def pool_moments(partials: Iterable[Moments]) -> Moments | None:
    """Merge the moments of disjoint datasets. Return ``None`` if the input is empty."""
    partials = list(partials)
    if not partials:
        return None
    counts = [part.count for part in partials]
    mean = np.average([part.mean for part in partials], axis=0, weights=counts)
    recentered = [
        part.covariance + np.outer(part.mean - mean, part.mean - mean)
        for part in partials
    ]
    return Moments(
        sum(counts),
        mean,
        np.average(recentered, axis=0, weights=counts),
        np.min([part.low for part in partials], axis=0),
        np.max([part.high for part in partials], axis=0),
    )


def compute_moments_by_group(
    df: DataFrame,
    columns: Sequence[str],
    group_col: Column | str,
    frequency_col: str | None = None,
) -> dict[int, Moments]:
    """Compute the moments of ``columns`` per group in one pass. The columns must not contain nulls.

    ``frequency_col`` optionally holds frequency weights. It and ``group_col`` must have low cardinality.
    """
    names = [quoted(name) for name in columns]

    def aggregate_columns(agg_func: str) -> Column:
        return F.expr(f"array({', '.join(f'{agg_func}({name})' for name in names)})")

    covariance_sql = ", ".join(
        f"covar_pop({min(a, b)}, {max(a, b)})" for a in names for b in names
    )
    summary_df = df.groupBy(group_col, frequency_col or F.lit(1).alias("once")).agg(
        F.count("*"),
        aggregate_columns("avg"),
        F.expr(f"array({covariance_sql})"),
        aggregate_columns("min"),
        aggregate_columns("max"),
    )
    partials = defaultdict(list)
    for key, frequency, count, *arrays in sorted(summary_df.collect()):
        mean, covariances, min_values, max_values = map(np.array, arrays)
        covariance = covariances.reshape(len(names), len(names))
        partials[key].append(
            Moments(count * frequency, mean, covariance, min_values, max_values)
        )
    return {key: pool_moments(moments) for key, moments in partials.items()}
