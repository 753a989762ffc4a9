"""Bounded-size filters that prune rows before a join to reduce scan and shuffle volume."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MAX_RANGES = 128
_MAX_IN_LIST_IDS = 20_000
_BITMAP_WORDS = 1 << 20


def build_id_range_predicate(ids_df: DataFrame, column: str) -> Column:
    """Build a predicate covering all integer IDs in ``ids_df``, with one tight range per bucket.

    Suited to data skipping on increasing IDs in Parquet. An outlying old ID gets its own range
    instead of widening another.
    """
    min_id, max_id = ids_df.agg(F.min(column), F.max(column)).first()
    if min_id is None:
        return F.lit(False)
    width_bits = ((max_id - min_id) // _MAX_RANGES).bit_length()
    buckets = ids_df.dropna(subset=[column]).groupBy(F.shiftright(column, width_bits))
    ranges = buckets.agg(F.min(column), F.max(column)).collect()
    return F.expr(
        " OR ".join(
            f"{column} >= {low}L AND {column} <= {high}L" for _, low, high in ranges
        )
    )


def filter_by_ids(df: DataFrame, ids_df: DataFrame, column: str) -> DataFrame:
    """Return the rows of ``df`` whose integer ID is in ``ids_df``.

    Small ID sets use an IN predicate that is pushed down to the scan; larger ones use a semi join.
    """
    id_literals = [
        f"{row[0]}L" for row in ids_df.select(column).take(_MAX_IN_LIST_IDS + 1)
    ]
    if len(id_literals) > _MAX_IN_LIST_IDS:
        return df.join(ids_df.select(column), column, "left_semi")
    return df.filter(
        f"{column} IN ({', '.join(id_literals)})" if id_literals else "false"
    )


def filter_possible_matches(
    df: DataFrame, keys_df: DataFrame, column: str
) -> DataFrame:
    """Return the rows whose key may be in ``keys_df``, without shuffling ``df``.

    Keys are hashed into a broadcast bitmap of at most 2 ** 26 bits. As with a Bloom filter, false
    positives are possible but false negatives are not. With far more keys than bits, the bitmap
    saturates and every row passes.
    """
    return _join_on_bitmap(df, keys_df, column, "left_semi")


def filter_definite_non_matches(
    df: DataFrame, keys_df: DataFrame, column: str
) -> DataFrame:
    """Return the exact complement of :func:`filter_possible_matches`, without shuffling ``df``."""
    return _join_on_bitmap(df, keys_df, column, "left_anti")


def _join_on_bitmap(
    df: DataFrame, keys_df: DataFrame, column: str, how: str
) -> DataFrame:
    key_hash = F.xxhash64(column)
    word_index = F.pmod(F.shiftright(key_hash, 6), F.lit(_BITMAP_WORDS))
    mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    bitmap = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    is_set = (word_index == F.col("_word")) & (mask.bitwiseAND(F.col("_bits")) != 0)
    return df.join(F.broadcast(bitmap), is_set, how)
