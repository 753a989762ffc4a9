"""Top-k reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from placewise.workspace import materialize

# Means equal to this many decimals are ties, so floating-point summation order cannot affect ranks.
TIE_DECIMALS = 9


def get_top_n(
    df: DataFrame,
    measure: str,
    tie_breakers: Sequence[str],
    n: int,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the top ``n`` rows by ``measure``, overall or per group, with their ``place_rank``.

    Nulls sort last. In both cases, each task applies the limit locally before the shuffle.
    """
    sort_order = [F.round(measure, TIE_DECIMALS).desc_nulls_last(), *tie_breakers]
    if not by:
        df = df.orderBy(*sort_order).limit(n)
    rank = F.row_number().over(Window.partitionBy(*by).orderBy(*sort_order))
    return df.withColumn("place_rank", rank).filter(F.col("place_rank") <= n)


def filter_near_maximum(df: DataFrame, measure: str, percent: int) -> DataFrame:
    """Return the rows whose two-decimal ``measure`` exceeds ``percent`` percent of the maximum.

    Values are compared as whole hundredths, so a value exactly at the threshold is always excluded.
    """
    df = materialize(df)
    hundredths = F.rint(F.col(measure) * 100)
    return df.filter(hundredths * 100 > df.agg(F.max(hundredths)).scalar() * percent)
