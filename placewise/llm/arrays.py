"""Flat NumPy views of Arrow batches for vectorized processing within a task."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Target size of a text chunk, and the per-row overhead counted toward it.
CHUNK_BYTES = 1 << 20
_ROW_BYTES = 256

# Number of keys a task buffers before aggregating and, if needed, flushing them to the shuffle.
_KEYS_HELD = 2_000_000

# The increment and the multipliers of the SplitMix64 generator.
_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_FACTOR = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_FACTOR = np.uint64(0x94D049BB133111EB)


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers to uint64 with the bijective SplitMix64 mixing function."""
    mixed = values.astype(np.uint64) + _GAMMA
    mixed = (mixed ^ (mixed >> 30)) * _FIRST_FACTOR
    mixed = (mixed ^ (mixed >> 27)) * _SECOND_FACTOR
    return mixed ^ (mixed >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, end)`` into one array."""
    offsets = lengths_to_offsets(ends - starts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], ends - starts)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def positions_in_runs(values: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run of equal values."""
    positions = np.arange(len(values))
    return positions - np.maximum.accumulate(positions * run_start_mask(values))


def flatten_strings(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of the strings, treating nulls as empty."""
    strings = strings.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64)[strings.offset :][: len(strings) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and offsets of a numeric list array."""
    return pc.list_flatten(lists).to_numpy(), lengths_to_offsets(
        pc.list_value_length(lists).to_numpy()
    )


def as_matrix(
    lists: pa.Array | pa.ChunkedArray, dtype: type = np.float64
) -> np.ndarray:
    """Convert a non-empty array of equal-length numeric lists to a matrix with one row per list."""
    return (
        pc.list_flatten(lists)
        .to_numpy()
        .astype(dtype, copy=False)
        .reshape(len(lists), -1)
    )


def to_list_array(
    values: np.ndarray | pa.Array, offsets: np.ndarray | None = None
) -> pa.ListArray:
    """Build a list array from flat values and offsets, or from matrix rows if offsets is None."""
    if offsets is None:
        values, offsets = values.ravel(), np.arange(len(values) + 1) * values.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine equal-length columns into a struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def release_memory() -> None:
    """Return unused pool memory to the OS, since Spark's idle workers would otherwise retain it."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def chunk_slices(texts: pa.Array, size: int = CHUNK_BYTES) -> list[slice]:
    """Return row slices that split ``texts`` into chunks of about ``size`` bytes."""
    row_sizes = pc.binary_length(texts).fill_null(0).to_numpy() + _ROW_BYTES
    chunk_starts = np.flatnonzero(
        run_start_mask(lengths_to_offsets(row_sizes)[:-1] // size)
    )
    return [slice(start, end) for start, end in pairwise([*chunk_starts, len(texts)])]


def rechunk_batches(
    batches: Iterable[pa.RecordBatch], size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of about ``size`` bytes of ``text`` to bound memory usage."""
    for batch in batches:
        for chunk in chunk_slices(batch["text"], size):
            yield batch[chunk]
        release_memory()


def make_text_udf(
    func: Callable[[pa.Array], pa.Array], result_type: str, size: int = CHUNK_BYTES
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies ``func`` to text chunks, passing nulls as empty strings."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        texts = texts.fill_null("")
        results = pa.concat_arrays(
            [func(texts[chunk]) for chunk in chunk_slices(texts, size)]
        )
        release_memory()
        return results

    return F.arrow_udf(apply_in_chunks, result_type)


def _sum_by_numeric_key(rows: pa.Table) -> pa.Table:
    keys, *counts = (column.to_numpy() for column in rows.columns)
    sort_indices = np.argsort(keys, kind="stable")
    keys = keys.take(sort_indices)
    group_starts = np.flatnonzero(run_start_mask(keys))
    sums = (np.add.reduceat(count.take(sort_indices), group_starts) for count in counts)
    return pa.table([keys.take(group_starts), *sums], rows.column_names)


def partial_sum_by_key(
    batches: Iterable[pa.Table], sorted_numbers: bool = False
) -> Iterator[pa.Table]:
    """Partially aggregate count tables by their first column, using bounded memory.

    Keys may repeat in the output, so a final ``groupBy`` is required. Set ``sorted_numbers`` if
    each batch has sorted, non-null numeric keys to merge them, which is faster than hashing.
    """

    def sum_by_key(tables: list[pa.Table]) -> pa.Table:
        if sorted_numbers:
            return _sum_by_numeric_key(pa.concat_tables(tables))
        key_column, *count_columns = names = tables[0].column_names
        groups = pa.concat_tables(tables).group_by(key_column, use_threads=False)
        return groups.aggregate(
            [(name, "sum") for name in count_columns]
        ).rename_columns(names)

    buffer: list[pa.Table] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) > _KEYS_HELD:
            buffer = [sum_by_key(buffer)]
            if len(buffer[0]) > _KEYS_HELD // 2:
                yield buffer.pop()
    if buffer:
        yield sum_by_key(buffer)
    buffer.clear()
    release_memory()
