"""Select the most frequent vocabulary entries without a global sort."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_LEVELS_PER_DOUBLING = 8


def select_most_frequent(counts: DataFrame, column: str, limit: int) -> DataFrame:
    """Return at most ``limit`` rows: all those above a count cutoff found from a small histogram.

    Sorting instead would shuffle ``limit`` rows from every partition into a single task.
    """
    bucket = F.floor(_LEVELS_PER_DOUBLING * F.log2(column))
    for bucket_id, row_count in sorted(
        counts.groupBy(bucket).count().collect(), reverse=True
    ):
        limit -= row_count
        if limit < 0:
            return counts.filter(bucket > bucket_id)
    return counts
