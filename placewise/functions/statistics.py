"""Correlations, trend lines and z-scores that guard against numerical noise on degenerate input.

:func:`pair_moments` is an aggregate; the bivariate statistics are derived from the struct column
that it produces.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from placewise.functions.text import quoted

# Values are treated as constant if their range is at most this fraction of their largest magnitude.
# Means of equal numbers can differ by floating-point error, which must not count as variation.
CONSTANT_TOLERANCE = 1e-9

# A correlation is flagged as notable if its absolute value exceeds this threshold.
NOTABLE_CORRELATION = 0.1


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def has_variation(low: Column | str, high: Column | str) -> Column:
    """Check whether the range from ``low`` to ``high`` exceeds the floating-point tolerance."""
    return _to_column(high) - _to_column(low) > CONSTANT_TOLERANCE * F.greatest(
        F.abs(low), F.abs(high)
    )


def weighted_mean(value: Column | str, weight: Column | str) -> Column:
    """Aggregate to a weighted mean. ``value`` must be non-null wherever ``weight`` is positive."""
    return F.try_divide(F.sum(_to_column(weight) * _to_column(value)), F.sum(weight))


def pair_moments(x: str, y: str) -> Column:
    """Aggregate the count, means, centred sums of products and ranges over complete pairs."""
    x = f"nanvl({quoted(x)}, NULL)"
    y = f"nanvl({quoted(y)}, NULL)"
    paired_x = f"if({y} IS NULL, NULL, {x})"
    paired_y = f"if({x} IS NULL, NULL, {y})"
    return F.expr(f"""struct(
        regr_count({y}, {x}) AS pairs,
        avg({paired_x}) AS mean_x, avg({paired_y}) AS mean_y,
        regr_sxx({y}, {x}) AS sxx, regr_syy({y}, {x}) AS syy, regr_sxy({y}, {x}) AS sxy,
        min({paired_x}) AS min_x, max({paired_x}) AS max_x,
        min({paired_y}) AS min_y, max({paired_y}) AS max_y)""")


def _side_has_variation(moments: str, axis: str) -> Column:
    return has_variation(f"{moments}.min_{axis}", f"{moments}.max_{axis}")


def correlation(moments: str = "moments") -> Column:
    """Return the Pearson correlation; null for fewer than two pairs or if x or y is constant."""
    ratio = F.try_divide(
        f"{moments}.sxy", F.sqrt(f"{moments}.sxx") * F.sqrt(f"{moments}.syy")
    )
    clamped = F.when(F.abs(ratio) > 1, F.sign(ratio)).otherwise(ratio)
    return F.when(
        _side_has_variation(moments, "x") & _side_has_variation(moments, "y"), clamped
    )


def slope(moments: str = "moments") -> Column:
    """Return the least-squares slope of y against x, or null if x is constant."""
    return F.when(
        _side_has_variation(moments, "x"),
        F.try_divide(f"{moments}.sxy", f"{moments}.sxx"),
    )


def intercept(moments: str = "moments") -> Column:
    """Return the least-squares intercept, computed from :func:`slope` and the two means."""
    return F.col(f"{moments}.mean_y") - slope(moments) * F.col(f"{moments}.mean_x")


def is_notable(coefficient: Column | str) -> Column:
    """Check whether a correlation's magnitude exceeds ``NOTABLE_CORRELATION``; false for null."""
    return F.coalesce(F.abs(coefficient) > NOTABLE_CORRELATION, F.lit(False))


def z_score(
    value: Column, mean: Column, stddev: Column, has_variance: Column
) -> Column:
    """Return the z-score of ``value``: 0 if there is no variance, null for a null value."""
    score = F.when(has_variance, F.try_divide(value - mean, stddev))
    return F.when(value.isNotNull(), F.coalesce(score, F.lit(0.0)))
