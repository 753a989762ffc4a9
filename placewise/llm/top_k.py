"""Exact top-k search by integer inner product, using distributed histogram selection.

The full score matrix is never stored or sorted. Each iteration recomputes the scores tile by tile
and builds a histogram over the range known to contain each query's kth score. The merged histogram
determines which bin to refine next. Once the bin width is 1, a final pass selects the candidates
at or above that score.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placewise.llm.arrays import as_matrix, positions_in_runs
from placewise.llm.tiles import Tiles, map_tiles
from placewise.llm.vectors import (
    is_finite,
    rank_top_k,
    select_valid_vectors,
    infer_dimension,
)
from placewise.workspace import materialize_as_parquet

_QUERY_BATCH_SIZE = 32
_EXACT_DOUBLE_BITS = 53
_MAX_SCORE_BITS = 62
_SELF_MATCH_SCORE = -(1 << _MAX_SCORE_BITS)


def quantize_vector(vector: Column | str, scale: int) -> Column:
    """Quantize each component to ``floor(scale * x)``, or return null for a non-finite vector."""
    return F.when(
        is_finite(vector),
        F.transform(vector, lambda x: F.floor(x.cast("double") * scale)),
    )


def _required_score_bits(vectors_df: DataFrame, queries_df: DataFrame) -> int:
    """Return a signed bit width that fits any score, using the Cauchy-Schwarz bound."""
    squared_norm = F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    max_norms = [
        math.sqrt(df.agg(F.max(squared_norm)).first()[0] or 0)
        for df in (vectors_df, queries_df)
    ]
    bits = math.ceil(1.000001 * math.prod(max_norms) + 1).bit_length() + 1
    if bits > _MAX_SCORE_BITS:
        raise ValueError("the inner products of these vectors may not fit into 64 bits")
    return bits


def _score_query_batches(
    tiles: Tiles, dtype: type
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield each query batch with its tile's sorted candidate ids and the score matrix."""
    for candidates, queries in tiles:
        candidates = candidates.sort_by("id")
        candidate_ids = candidates["id"].to_numpy()
        candidate_matrix = as_matrix(candidates["vector"], dtype)
        for start in range(0, len(queries), _QUERY_BATCH_SIZE):
            query_batch = queries[start : start + _QUERY_BATCH_SIZE]
            scores = (
                as_matrix(query_batch["vector"], dtype) @ candidate_matrix.T
            ).astype(np.int64)
            scores[query_batch["id"].to_numpy()[:, None] == candidate_ids] = (
                _SELF_MATCH_SCORE
            )
            yield query_batch, candidate_ids, scores


def _compute_score_histograms(
    dtype: type, range_bits: int, shift: int, tiles: Tiles
) -> Iterator[pa.RecordBatch]:
    """Count scores per bin down to the tile's kth score, a lower bound on the global kth score."""
    num_bins = 1 << range_bits - shift
    for query_batch, _, scores in _score_query_batches(tiles, dtype):
        scores -= query_batch["low"].to_numpy()[:, None]
        flat_bins = (scores >> shift) + np.arange(len(query_batch))[:, None] * num_bins
        counts = np.bincount(
            flat_bins[scores >> range_bits == 0], minlength=len(query_batch) * num_bins
        )
        counts = counts.reshape(-1, num_bins)
        count_above = counts.sum(axis=1, keepdims=True) - counts.cumsum(axis=1)
        rows, bins = np.nonzero(
            (counts > 0) & (count_above < query_batch["wanted"].to_numpy()[:, None])
        )
        yield pa.record_batch(
            {"id": query_batch["id"].take(rows), "bin": bins, "n": counts[rows, bins]}
        )


def _narrow_score_ranges(
    queries_df: DataFrame, histograms_df: DataFrame, shift: int
) -> DataFrame:
    """Narrow each query's search range to the bin containing its kth score.

    Sets ``low`` to the bin's lower bound and ``wanted`` to the number of results needed from it.
    """
    count_above = F.sum("n").over(
        Window.partitionBy("id").orderBy(F.desc("bin"))
    ) - F.col("n")
    bins_df = (
        histograms_df.groupBy("id", "bin")
        .agg(F.sum("n").alias("n"))
        .select("id", F.struct("bin", count_above.alias("above")).alias("bin"))
        .groupBy("id")
        .agg(F.collect_list("bin").alias("bins"))
    )
    kth_bin = F.array_min(
        F.filter("bins", lambda entry: entry["above"] < F.col("wanted"))
    )
    return queries_df.join(bins_df, "id").select(
        "id",
        "vector",
        (F.col("low") + F.shiftleft(kth_bin["bin"], shift)).alias("low"),
        (F.col("wanted") - kth_bin["above"]).alias("wanted"),
    )


def _select_top_candidates(dtype: type, tiles: Tiles) -> Iterator[pa.RecordBatch]:
    """Yield candidates above the kth score, plus up to ``wanted`` ties per tile by smallest id."""
    for query_batch, candidate_ids, scores in _score_query_batches(tiles, dtype):
        kth_scores = query_batch["low"].to_numpy()[:, None]
        is_selected = scores > kth_scores
        rows, tied_cols = np.nonzero(scores == kth_scores)
        is_selected[rows, tied_cols] = (
            positions_in_runs(rows) < query_batch["wanted"].to_numpy()[rows]
        )
        rows, selected_cols = np.nonzero(is_selected)
        arrays = [
            query_batch["id"].take(rows),
            candidate_ids[selected_cols],
            scores[rows, selected_cols],
        ]
        yield pa.record_batch(arrays, ["query_id", "vec_id", "score"])


def top_inner_products(
    vectors_df: DataFrame,
    queries_df: DataFrame,
    k: int,
    bin_bits: int = 10,
    block_rows: int = 4096,
) -> DataFrame:
    """Return each query's top ``k`` matches as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and an integer ``embedding``; see :func:`quantize_vector`. Each
    histogram has ``2 ** bin_bits`` bins. Nothing is broadcast, so both inputs can be any size.

    Self-matches are excluded and ties are broken by smallest id. A query with fewer than ``k``
    candidates returns all of them. Rows are dropped if the id, the vector or any component is null,
    or if the vector does not have the most common dimension. Rows are deduplicated by id. Other
    columns are ignored, and empty input gives an empty result. Raises ``ValueError`` if the vector
    norms are large enough that a score could overflow.
    """
    dimension = infer_dimension(vectors_df)
    vectors_df, queries_df = (
        materialize_as_parquet(select_valid_vectors(df, dimension))
        for df in (vectors_df, queries_df)
    )
    range_bits = _required_score_bits(vectors_df, queries_df)
    dtype = np.float64 if range_bits <= _EXACT_DOUBLE_BITS else np.int64

    def scan_tiles(state_df: DataFrame, func: partial, schema: str) -> DataFrame:
        join_inputs = (df.withColumn("cell", F.lit(0)) for df in (vectors_df, state_df))
        return map_tiles(*join_inputs, func, schema, block_rows)

    initial_state = {"low": -(1 << range_bits - 1), "wanted": k}
    state_df = queries_df.withColumns(
        {name: F.lit(value).cast("long") for name, value in initial_state.items()}
    )
    while range_bits:
        shift = max(range_bits - bin_bits, 0)
        histograms_df = scan_tiles(
            state_df,
            partial(_compute_score_histograms, dtype, range_bits, shift),
            "id long, bin long, n long",
        )
        state_df, range_bits = (
            materialize_as_parquet(
                _narrow_score_ranges(state_df, histograms_df, shift)
            ),
            shift,
        )
    candidates_df = scan_tiles(
        state_df,
        partial(_select_top_candidates, dtype),
        "query_id long, vec_id long, score long",
    )
    return rank_top_k(candidates_df, k)
