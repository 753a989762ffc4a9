"""Skew-resistant block join of two DataFrames on ``cell``, using tiles of bounded size.

A small cell is a single tile. A large cell is split into blocks on both sides, and each pair of
blocks becomes its own tile, so no task has to hold or process all rows of a hot key.

In column names, "resident" refers to the left side and "visitor" to the right side.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placewise.llm.arrays import run_start_mask
from placewise.operators.lookup import LookupTable
from placewise.session import get_shuffle_partitions

Tiles = Iterator[tuple[pa.RecordBatch, pa.RecordBatch]]

_TILE_KEY = ["cell", "resident_block", "visitor_block"]


def _iter_tile_sides(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Group sorted rows by tile and join side, merging groups that span batch boundaries."""
    current_key, slices = None, []
    for batch in batches:
        key_columns = [batch[name].to_numpy() for name in (*_TILE_KEY, "visiting")]
        group_starts = np.flatnonzero(
            np.any([run_start_mask(key) for key in key_columns], axis=0)
        )
        for start, end in pairwise([*group_starts, len(batch)]):
            key = tuple(values[start] for values in key_columns)
            if slices and key != current_key:
                yield current_key, pa.concat_batches(slices)
                slices = []
            current_key = key
            slices.append(batch[start:end])
    if slices:
        yield current_key, pa.concat_batches(slices)


def _iter_tiles(batches: Iterator[pa.RecordBatch]) -> Tiles:
    for (left_key, left_batch), (right_key, right_batch) in pairwise(
        _iter_tile_sides(batches)
    ):
        if left_key[:-1] == right_key[:-1]:
            yield left_batch, right_batch


def map_tiles(
    left_df: DataFrame,
    right_df: DataFrame,
    func: Callable[[Tiles], Iterator[pa.RecordBatch]],
    schema: str,
    block_size: int,
    row_size: Column | None = None,
) -> DataFrame:
    """Apply ``func`` to each task's tiles, passed as ``(left, right)`` pairs of record batches.

    Both inputs need ``cell`` and ``id`` columns and are read twice. Each pair of left and right
    rows with the same ``cell`` appears in exactly one tile. ``block_size`` is an approximate limit
    on the total ``row_size`` of a block, which defaults to its row count.
    """
    combined_df = left_df.withColumn("visiting", F.lit(0)).unionByName(
        right_df.withColumn("visiting", F.lit(1)), allowMissingColumns=True
    )
    is_right = F.col("visiting") == 1
    size = F.lit(1) if row_size is None else row_size
    block_counts_df = combined_df.groupBy("cell").agg(
        F.count("*").alias("cell_rows"),
        F.ceil(F.sum(F.when(~is_right, size)) / block_size).alias("resident_blocks"),
        F.ceil(F.sum(F.when(is_right, size)) / block_size).alias("visitor_blocks"),
    )
    combined_df = LookupTable(
        block_counts_df.dropna(), ["cell"], row_counts="cell_rows"
    ).attach(combined_df, "inner")
    for side, is_current_side in (("resident", ~is_right), ("visitor", is_right)):
        num_blocks = F.col(f"{side}_blocks")
        hashed_block = F.array(F.pmod(F.xxhash64("id"), num_blocks))
        all_blocks = F.sequence(F.lit(0), num_blocks - 1)
        combined_df = combined_df.withColumn(
            f"{side}_block",
            F.explode(F.when(is_current_side, hashed_block).otherwise(all_blocks)),
        )
    return (
        combined_df.drop("cell_rows", "resident_blocks", "visitor_blocks")
        .repartition(get_shuffle_partitions(combined_df.sparkSession), *_TILE_KEY)
        .sortWithinPartitions(*_TILE_KEY, "visiting")
        .mapInArrow(lambda batches: func(_iter_tiles(batches)), schema)
    )
