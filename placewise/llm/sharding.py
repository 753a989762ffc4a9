"""Byte-balanced sharding by histogram sort, using only DataFrame functions.

Documents are ordered by a composite key of text hash and id hash. Each iteration computes an exact
byte histogram over the key ranges with an unresolved splitter, then narrows those ranges. Only keys
and sizes are read until all splitters are found, after which the documents are shuffled once.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from placewise.llm.columns import text_or_empty
from placewise.session import get_shuffle_partitions
from placewise.workspace import materialize

# Each iteration fixes 8 more bits of the 128-bit key, giving 256 buckets (255 probes) per range.
_PROBE_BITS = 8
_HALF_BITS = 64

# Maximum number of slot ranges across all shards. Bounds the size of the first-slot lookup table.
_MAX_RANGES = 1 << 20

ShardKey = tuple[int, int]
_LOWEST, _HIGHEST = -(1 << 63), (1 << 63) - 1


@dataclass(frozen=True)
class _SplitterSearch:
    """Search state for the key at which the cumulative size reaches ``target`` bytes.

    ``prefix`` identifies the current key range, and ``below`` is the total bytes before that range.
    """

    target: float
    prefix: ShardKey = (0, 0)
    below: int = 0


def _key_prefix(bits: int) -> list[Column]:
    """Return the leading ``bits`` bits of the key as two columns that preserve its sort order."""
    widths = {"text_key": min(bits, _HALF_BITS), "id_key": bits - _HALF_BITS}
    return [
        (
            F.shiftright(key_col, _HALF_BITS - width)
            if width > 0
            else F.lit(0).cast("long")
        )
        for key_col, width in widths.items()
    ]


def _collect_histograms(
    keys: DataFrame, prefixes: set[ShardKey], bits: int
) -> dict[ShardKey, list[Row]]:
    """Collect each prefix's non-empty buckets in order, with their byte sizes and key bounds."""
    values_sql = ", ".join(f"({high}L, {low}L)" for high, low in prefixes)
    prefixes_df = keys.sparkSession.sql(f"VALUES {values_sql} AS prefixes(high, low)")
    high, low = _key_prefix(bits)
    buckets = (
        keys.withColumns({"high": high, "low": low})
        .join(F.broadcast(prefixes_df), ["high", "low"])
        .groupBy("high", "low", F.array(*_key_prefix(bits + _PROBE_BITS)).alias("cell"))
        .agg(
            F.sum("size").alias("size"),
            F.array(F.min("text_key"), F.min("id_key")).alias("least"),
            F.array(F.max("text_key"), F.max("id_key")).alias("most"),
        )
    )
    histograms = defaultdict(list)
    for bucket in sorted(buckets.collect()):
        histograms[bucket.high, bucket.low].append(bucket)
    return histograms


def _previous_key(key: list[int]) -> ShardKey:
    text_key, id_key = key
    return (
        (text_key, id_key - 1)
        if id_key > _LOWEST
        else (max(text_key - 1, _LOWEST), _HIGHEST)
    )


def find_splitters(
    keys: DataFrame, shards: int, tolerance: float, group_slack: float
) -> list[ShardKey]:
    """Return the inclusive upper-bound key of every shard except the last.

    ``keys`` must have ``text_key``, ``id_key`` and ``size`` columns.
    """
    bytes_per_shard = (keys.agg(F.sum("size")).first()[0] or 0) / shards
    searches = [
        _SplitterSearch(bytes_per_shard * shard)
        for shard in range(1, shards)
        if bytes_per_shard
    ]
    splitters, bits = [], 0
    while searches:
        histograms = _collect_histograms(
            keys, {search.prefix for search in searches}, bits
        )
        unresolved = []
        for search in searches:
            bytes_before = search.below
            for bucket in histograms[search.prefix]:
                if bytes_before + bucket.size >= search.target:
                    break
                bytes_before += bucket.size
            undershoot = search.target - bytes_before
            overshoot = bytes_before + bucket.size - search.target
            is_single_text = bucket.least[0] == bucket.most[0]
            max_error = bytes_per_shard * (
                max(tolerance, group_slack) if is_single_text else tolerance
            )
            if min(undershoot, overshoot) <= max_error or bucket.least == bucket.most:
                splitters.append(
                    _previous_key(bucket.least)
                    if undershoot < overshoot
                    else tuple(bucket.most)
                )
            else:
                unresolved.append(
                    replace(search, prefix=tuple(bucket.cell), below=bytes_before)
                )
        searches, bits = unresolved, bits + _PROBE_BITS
    return sorted(splitters)


def _shard_id_column(splitters: list[ShardKey], first_shard: int = 0) -> Column:
    """Build an expression that maps a key to its shard id by binary search over the splitters."""
    if not splitters:
        return F.lit(first_shard)
    middle = len(splitters) // 2
    text_key, id_key = splitters[middle]
    is_above_splitter = (F.col("text_key") > text_key) | (
        (F.col("text_key") == text_key) & (F.col("id_key") > id_key)
    )
    upper_shard = _shard_id_column(splitters[middle + 1 :], first_shard + middle + 1)
    return F.when(is_above_splitter, upper_shard).otherwise(
        _shard_id_column(splitters[:middle], first_shard)
    )


def shard_by_bytes(
    documents: DataFrame,
    shards: int,
    tolerance: float = 0.001,
    group_slack: float = 0.05,
) -> DataFrame:
    """Return each row as a ``document`` struct with its ``size``, ``shard`` and ``slot``.

    ``size`` is the text's UTF-8 byte length plus one; null text counts as empty. Each boundary is
    within ``tolerance`` (a fraction of the shard size) of its ideal position, or at the nearer end
    of a text that spans that position. Duplicate texts share a shard unless that would shift a
    boundary by more than ``group_slack``, in which case the group is split by id. Rows with the
    same id and text always get adjacent slots in one shard. Null ids are treated like any other id.

    Slots are contiguous from 0 and ordered by id hash, which spreads duplicates within a shard and
    lets multiple tasks number one shard in parallel. Other columns are preserved in ``document``,
    and empty input returns an empty result.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    keyed_documents = documents.select(
        F.struct("*").alias("document"),
        (F.octet_length(text_or_empty()).cast("long") + 1).alias("size"),
        F.xxhash64(text_or_empty()).alias("text_key"),
        F.xxhash64("doc_id").alias("id_key"),
    )
    keys = materialize(keyed_documents.drop("document"))

    target_ranges = min(
        8 * get_shuffle_partitions(documents.sparkSession), _MAX_RANGES // 2
    )
    range_bits = max(1, (target_ranges // shards).bit_length())
    partition_cols = {
        "shard": _shard_id_column(find_splitters(keys, shards, tolerance, group_slack)),
        "range": F.shiftright("id_key", _HALF_BITS - range_bits),
    }
    running_count = F.sum("count").over(Window.partitionBy("shard").orderBy("range"))
    first_slots = keys.withColumns(partition_cols).groupBy(*partition_cols).count()
    first_slots = first_slots.select(
        *partition_cols, (running_count - F.col("count")).alias("first_slot")
    )
    row_number = F.row_number().over(
        Window.partitionBy(*partition_cols).orderBy("id_key", "text_key")
    )
    return (
        keyed_documents.withColumns(partition_cols)
        .join(F.broadcast(first_slots), list(partition_cols))
        .select(
            "document",
            "size",
            "shard",
            (F.col("first_slot") + row_number - 1).alias("slot"),
        )
    )


def write_shards(sharded: DataFrame, output_dir: str) -> None:
    """Write :func:`shard_by_bytes` output as Parquet, one new ``shard=N`` directory per shard."""
    sharded.write.partitionBy("shard").parquet(output_dir)
