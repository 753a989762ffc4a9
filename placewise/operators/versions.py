"""Deduplication and upserts that keep one version of each key.

These use aggregations rather than windows. Partial aggregation deduplicates before the shuffle,
so even a skewed key with a third of all rows shuffles only one row per task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placewise.operators.lookup import BYTES_PER_FIELD
from placewise.session import broadcast_limit


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by the ``order_by`` columns, treating nulls as lowest."""
    return _deduplicate_by_key(df, keys, order_by, F.max)


def earliest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the earliest row per key by the ``order_by`` columns."""
    return _deduplicate_by_key(df, keys, order_by, F.min)


def merge_latest(
    target: DataFrame,
    changes: DataFrame,
    change_count: int,
    keys: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Upsert ``changes`` into ``target``, resolving conflicts with :func:`latest_per_key`.

    ``target`` must have one row per key. If ``change_count`` key hashes fit the broadcast
    threshold, unchanged target rows are not shuffled. A hash collision only sends an extra row
    through deduplication and does not affect the result.
    """
    if change_count * BYTES_PER_FIELD > broadcast_limit(target.sparkSession):
        return latest_per_key(target.unionByName(changes), keys, order_by)
    changed_hashes = F.broadcast(changes.select(F.xxhash64(*keys).alias("_changed")))
    is_changed = F.xxhash64(*keys) == F.col("_changed")
    candidates = target.join(changed_hashes, is_changed, "left_semi").unionByName(
        changes
    )
    unchanged = target.join(changed_hashes, is_changed, "left_anti")
    return unchanged.unionByName(latest_per_key(candidates, keys, order_by))


def _deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_fn: Callable[[Column], Column],
) -> DataFrame:
    other_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    # Spark uses sort-based aggregation for structs. A leading hash avoids most string comparisons.
    grouped = df.groupBy(F.xxhash64(*keys).alias("_key_hash"), *keys)
    deduplicated = grouped.agg(
        agg_fn(F.struct(*order_by, *other_cols)).alias("_winner")
    )
    return deduplicated.select(*keys, "_winner.*").select(*df.columns)
