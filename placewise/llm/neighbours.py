"""Approximate nearest neighbour search by cosine similarity, using a random-projection forest.

Every row is indexed by its leaf in each tree. A query probes leaves in priority queue order, and
the rows found are reranked by exact cosine similarity. The number of probes is calibrated so that
sample queries reach the target recall against a brute-force search.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placewise.llm.arrays import (
    to_list_array,
    as_matrix,
    positions_in_runs,
    run_start_mask,
)
from placewise.llm.projection_forest import ProjectionForest
from placewise.llm.shared_model import SharedModel
from placewise.llm.tiles import Tiles, map_tiles
from placewise.llm.vectors import rank_top_k, select_valid_vectors, infer_dimension
from placewise.session import get_shuffle_partitions
from placewise.workspace import materialize

log = logging.getLogger(__name__)

_BLOCK_ROWS = 2048
_MAX_BUFFERED_PAIRS = 500_000
_SAMPLE_ROWS_PER_LEAF = 8
_MIN_PROBES_PER_TREE = 4

# Rounding in a matrix product can shift a cosine by up to this much, depending on its position.
_ROUNDING_TOLERANCE = 1e-12

_NEIGHBOUR_DTYPE = np.dtype(
    [("query_id", np.int64), ("vec_id", np.int64), ("score", np.float64)]
)


def _rescale_vectors(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the vectors and their norms, scaled by powers of two so squaring cannot overflow."""
    matrix = as_matrix(vectors)
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix, np.sqrt((matrix * matrix).sum(axis=1))


def _normalise_vectors(vectors: pa.Array) -> np.ndarray:
    matrix, norms = _rescale_vectors(vectors)
    return (matrix / norms[:, None]).astype(np.float32)


def _find_nearest_in_tile(
    rows: pa.RecordBatch, queries: pa.RecordBatch, k: int
) -> np.ndarray:
    ids = rows["id"].to_numpy()
    query_ids = queries["id"].to_numpy()
    (matrix, norms), (query_matrix, query_norms) = _rescale_vectors(
        rows["vector"]
    ), _rescale_vectors(queries["vector"])
    cosines = (query_matrix / query_norms[:, None]) @ (matrix / norms[:, None]).T
    cosines[query_ids[:, None] == ids] = -np.inf
    kth = -min(k, len(ids))
    query_idx, row_idx = np.nonzero(
        cosines > np.partition(cosines, kth, axis=1)[:, [kth]] - _ROUNDING_TOLERANCE
    )

    neighbours = np.empty(len(query_idx), _NEIGHBOUR_DTYPE)
    neighbours["query_id"], neighbours["vec_id"] = query_ids[query_idx], ids[row_idx]
    # Recompute each cosine pairwise so it is the same in every tile and equal vectors tie exactly.
    for start in range(0, len(neighbours), _BLOCK_ROWS):
        block = slice(start, start + _BLOCK_ROWS)
        dot_products = (query_matrix[query_idx[block]] * matrix[row_idx[block]]).sum(
            axis=1
        )
        neighbours["score"][block] = dot_products / (
            query_norms[query_idx[block]] * norms[row_idx[block]]
        )
    return neighbours


def _merge_top_k(parts: list[np.ndarray], k: int) -> np.ndarray:
    pairs = np.concatenate(parts)
    pairs = pairs[np.lexsort((pairs["vec_id"], -pairs["score"], pairs["query_id"]))]
    pairs = pairs[run_start_mask(pairs["query_id"]) | run_start_mask(pairs["vec_id"])]
    return pairs[positions_in_runs(pairs["query_id"]) < k]


def _rerank_tiles(k: int, tiles: Tiles) -> Iterator[pa.RecordBatch]:
    def merge_to_batch(parts: list[np.ndarray]) -> pa.RecordBatch:
        top_k = _merge_top_k(parts, k)
        return pa.record_batch({name: top_k[name] for name in _NEIGHBOUR_DTYPE.names})

    parts, n_buffered = [], 0
    for rows, queries in tiles:
        parts.append(_find_nearest_in_tile(rows, queries, k))
        n_buffered += len(parts[-1])
        if n_buffered > _MAX_BUFFERED_PAIRS:
            yield merge_to_batch(parts)
            parts, n_buffered = [], 0
    if parts:
        yield merge_to_batch(parts)


def _rerank(rows: DataFrame, queries: DataFrame, k: int, cells: Column) -> DataFrame:
    """Return each query's ``k`` nearest neighbours among rows that share one of its ``cells``."""
    sides = (
        side.select("id", "vector", F.explode(cells).alias("cell"))
        for side in (rows, queries)
    )
    schema = "query_id long, vec_id long, score double"
    return rank_top_k(
        map_tiles(*sides, partial(_rerank_tiles, k), schema, _BLOCK_ROWS).distinct(), k
    )


def _prepare_nonzero_vectors(vectors: DataFrame, dimension: int) -> DataFrame:
    is_nonzero = F.exists("embedding", lambda value: value != 0)
    rows = select_valid_vectors(vectors.filter(is_nonzero), dimension)
    return rows.repartition(get_shuffle_partitions(vectors.sparkSession), "id")


def _sample_vectors(rows: DataFrame, size: int) -> DataFrame:
    return rows.select("id", "vector").orderBy(F.xxhash64("id")).limit(size)


@dataclass(frozen=True)
class ForestIndex:
    """A vector index: the broadcast forest plus each row's ``id``, ``vector`` and ``leaves``.

    Rows are excluded if their id or vector is null, or if the vector is zero, contains a null or
    non-finite component, or does not have the inferred dimension. Rows are deduplicated by id.
    Other columns are ignored, and empty input gives empty results.
    """

    forest: SharedModel[ProjectionForest]
    rows: DataFrame
    dimension: int

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        trees: int = 12,
        leaf_rows: int = 128,
        sample_rows: int = 32_768,
        seed: int = 0,
    ) -> ForestIndex:
        """Fit the forest on at most ``sample_rows`` vectors, then index all the vectors.

        Each tree has about one leaf per ``leaf_rows`` vectors, capped at one per eight sampled
        rows to bound the broadcast size. Larger leaves are searched in blocks.
        """
        dimension = infer_dimension(vectors)
        rows = materialize(_prepare_nonzero_vectors(vectors, dimension))
        sample = _sample_vectors(rows, sample_rows).toArrow()["vector"]
        unit_vectors = (
            _normalise_vectors(sample)
            if len(sample)
            else np.zeros((0, dimension), np.float32)
        )
        max_leaves = min(
            2 * rows.count() // leaf_rows, len(sample) // _SAMPLE_ROWS_PER_LEAF
        )
        local_forest = ProjectionForest.grow(
            unit_vectors, trees, max(max_leaves.bit_length() - 1, 0), seed
        )
        forest = SharedModel(vectors.sparkSession, local_forest)
        indexed = rows.withColumn(
            "leaves", _leaf_ids_column(lambda batch: forest.value.leaves(batch))
        )
        return cls(forest, materialize(indexed), dimension)

    def search(
        self, queries: DataFrame, k: int, n_probes: int | None = None
    ) -> DataFrame:
        """Return ``query_id``, ``rank``, ``vec_id`` and cosine ``score`` of the top ``k`` matches.

        Each query probes ``n_probes`` leaves, which defaults to :meth:`visits_for_recall`. A query
        never matches its own id. Ties are broken by the smaller id.
        """
        forest, n_probes = self.forest, n_probes or self.visits_for_recall(k)

        def select_probe_leaves(unit_vectors: np.ndarray) -> np.ndarray:
            return np.array(
                [
                    list(islice(forest.value.nearest_leaves(u), n_probes))
                    for u in unit_vectors
                ]
            )

        routed = _prepare_nonzero_vectors(queries, self.dimension).withColumn(
            "leaves", _leaf_ids_column(select_probe_leaves)
        )
        return _rerank(self._contenders(k), materialize(routed), k, F.col("leaves"))

    def brute_force(self, queries: DataFrame, k: int) -> DataFrame:
        """Return the exact result that :meth:`search` approximates, scanning all rows in blocks."""
        return _rerank(
            self.rows,
            _prepare_nonzero_vectors(queries, self.dimension),
            k,
            F.array(F.lit(0)),
        )

    def visits_for_recall(
        self, k: int, recall: float = 0.95, sample_rows: int = 256
    ) -> int:
        """Estimate the leaf probes needed to reach ``recall``, using ``sample_rows`` queries."""
        forest = self.forest

        def count_probes(vectors: pa.Array, neighbours: pa.Array) -> pa.Array:
            pairs = zip(
                _normalise_vectors(vectors), neighbours.to_pylist(), strict=True
            )
            return pa.array(
                [_count_probes_to_neighbours(forest.value, *pair) for pair in pairs]
            )

        queries = materialize(_sample_vectors(self.rows, sample_rows))
        ground_truth = _rerank(self.rows, queries, k, F.array(F.lit(0)))
        neighbour_leaves = (
            self.rows.join(F.broadcast(ground_truth), F.col("id") == F.col("vec_id"))
            .groupBy(F.col("query_id").alias("id"))
            .agg(F.collect_list("leaves").alias("homes"))
        )
        probe_counts = F.explode(
            F.arrow_udf(count_probes, "array<long>")("vector", "homes")
        )
        probe_counts = (
            neighbour_leaves.join(F.broadcast(queries), "id")
            .select(probe_counts)
            .toArrow()[0]
            .to_numpy()
        )
        n_probes = _MIN_PROBES_PER_TREE * len(forest.value.thresholds)
        if len(probe_counts):
            n_probes = max(n_probes, math.ceil(np.quantile(probe_counts, recall)))
            log.info(
                "%d leaves per query give a recall of %.3f",
                n_probes,
                np.mean(probe_counts <= n_probes),
            )
        return n_probes

    def _contenders(self, k: int) -> DataFrame:
        """Keep the ``k + 1`` smallest ids per distinct vector, as no others can be in a result."""
        duplicate_rank = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
        return materialize(
            self.rows.withColumn("copy", duplicate_rank).filter(F.col("copy") <= k + 1)
        )


def _leaf_ids_column(find_leaves: Callable[[np.ndarray], np.ndarray]) -> Column:
    def get_leaf_ids(vectors: pa.Array) -> pa.Array:
        return to_list_array(find_leaves(_normalise_vectors(vectors)))

    return F.arrow_udf(get_leaf_ids, "array<long>")("vector")


def _count_probes_to_neighbours(
    forest: ProjectionForest, unit_vector: np.ndarray, neighbour_leaves: list[list[int]]
) -> list[int]:
    """Return the number of probes needed to first reach each neighbour, given its leaves."""
    probe_counts = []
    for n_probes, leaf in enumerate(forest.nearest_leaves(unit_vector), 1):
        probe_counts += [n_probes for leaves in neighbour_leaves if leaf in leaves]
        neighbour_leaves = [leaves for leaves in neighbour_leaves if leaf not in leaves]
        if not neighbour_leaves:
            break
    return probe_counts


def compute_recall(results: DataFrame, ground_truth: DataFrame) -> float:
    """Return the fraction of true neighbours retrieved, or 1 if the ground truth is empty."""
    join_keys = ["query_id", "vec_id"]
    joined = ground_truth.select(*join_keys).join(
        results.select(*join_keys, F.lit(1.0).alias("met")), join_keys, "left"
    )
    return joined.agg(F.coalesce(F.avg(F.zeroifnull("met")), F.lit(1.0))).first()[0]
