"""Hashed-context bit predictors trained on corpus-wide counts.

A predictor estimates the odds of the next bit from a context: the last few nibbles, or the current
word prefix. As in the PAQ compressors, the 15 binary decisions within a nibble share one hash table
bucket, verified by a check value. Spark counts all contexts exactly. On a collision, the most
frequent context takes the bucket and the rest go to a distributed overflow table, read on demand.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placewise.llm.arrays import (
    rechunk_batches,
    flatten_lists,
    run_start_mask,
    partial_sum_by_key,
)
from placewise.llm.nibbles import HISTORY_NIBBLES, NibbleStreams, build_nibble_code
from placewise.workspace import materialize

# Context length of each n-gram predictor, in nibbles. An extra predictor uses the word prefix.
ORDERS = (2, 3, 5)

# Log odds are quantized to one byte with this step size.
LOG_ODDS_STEP = 0.1
PSEUDO_COUNT = 0.2

_COUNTED_BYTES = 4 << 20
_PAST_BITS = 4 * HISTORY_NIBBLES
_CHECK_MASK = 0x7FFF

# Lookup tables indexed by nibble value and bit position: the tree node, and the bit as +1 or -1.
_NIBBLES, _DEPTHS = np.ogrid[:16, :4]
_PATH_NODES = ((16 + _NIBBLES) >> (4 - _DEPTHS)) - 1
_PATH_SIGNS = (2 * ((_NIBBLES >> (3 - _DEPTHS)) & 1) - 1).astype(np.int8)

# Multiplier for Fibonacci hashing, which is a bijection on 32-bit values.
_GOLDEN_RATIO = np.uint32(0x9E3779B1)
_GOLDEN_INVERSE = np.uint32(pow(int(_GOLDEN_RATIO), -1, 1 << 32))


def _ngram_context(windows: np.ndarray, order: int) -> np.ndarray:
    return windows & ((16**order - 1) << 4 * (HISTORY_NIBBLES - order))


def _word_prefix_context(windows: np.ndarray) -> np.ndarray:
    history = _ngram_context(windows, HISTORY_NIBBLES)
    any_bit = history | history >> 2
    before_word_mask = ~(any_bit | any_bit >> 1) & 0x1111111
    for shift in (4, 8, 16):
        before_word_mask |= before_word_mask >> shift
    return history & ~(15 * before_word_mask)


def _iter_contexts(windows: np.ndarray) -> Iterator[np.ndarray]:
    """Yield each predictor's contexts: the nibble history with unused nibbles masked to zero."""
    for order in ORDERS:
        yield _ngram_context(windows, order)
    yield _word_prefix_context(windows)


def _hashes(contexts: np.ndarray, predictor: int | np.ndarray) -> np.ndarray:
    return (contexts << 4 | predictor) * _GOLDEN_RATIO


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values, None)
    return values[run_start_mask(values)]


def _count_context_nibbles(
    code: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count how often each nibble follows each context within a partition."""

    def iter_partial_counts() -> Iterator[pa.Table]:
        for chunk in rechunk_batches(batches, _COUNTED_BYTES):
            windows = NibbleStreams(code, chunk["text"]).windows
            windows, window_counts = np.unique(windows, return_counts=True)
            current_nibbles = windows & (15 << _PAST_BITS)
            for predictor, contexts in enumerate(_iter_contexts(windows)):
                # An event is the high bits of its window, so sorted windows give sorted events.
                events = current_nibbles | contexts
                run_starts = np.flatnonzero(run_start_mask(events))
                events = events[run_starts]
                counts = np.add.reduceat(window_counts, run_starts)
                yield pa.table(
                    {"event": events | np.int64(predictor << 32), "n": counts}
                )

    for table in partial_sum_by_key(iter_partial_counts(), sorted_numbers=True):
        events, predictors = table["event"].to_numpy().view("<u4").reshape(-1, 2).T
        contexts = _hashes(events, predictors).astype(np.int64)
        nibbles = (events >> _PAST_BITS).astype(np.int8)
        yield pa.record_batch(
            {"context": contexts, "nibble": nibbles, "n": table["n"].to_numpy()}
        )


def _quantized_log_odds(node: int) -> Column:
    """Return the quantized log odds of a 1 bit at ``node`` (1 to 15) of a nibble's binary tree."""
    width = 16 >> node.bit_length()
    zeros, ones = (
        sum(
            F.col(f"n{nibble % 16}")
            for nibble in range(child * width, (child + 1) * width)
        )
        for child in (2 * node, 2 * node + 1)
    )
    scaled = F.log((ones + PSEUDO_COUNT) / (zeros + PSEUDO_COUNT)) / LOG_ODDS_STEP
    return F.greatest(F.lit(-127), F.least(F.lit(127), F.rint(scaled))).cast("tinyint")


def dequantize_log_odds(quantized: np.ndarray) -> np.ndarray:
    """Convert quantized one-byte log odds to float32."""
    log_odds = quantized.astype(np.float32)
    log_odds *= np.float32(LOG_ODDS_STEP)
    return log_odds


def _to_node_matrix(rows: pa.Table) -> np.ndarray:
    return flatten_lists(rows["nodes"])[0].reshape(-1, 15)


def _nodes_to_paths(nodes: np.ndarray) -> np.ndarray:
    paths = nodes.take(_PATH_NODES, axis=1)
    paths *= _PATH_SIGNS
    return paths


def _find(checks: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the bucket index of each hash, and whether the bucket holds that context."""
    buckets = (hashes >> (33 - len(checks).bit_length())).astype(np.intp)
    return (
        buckets,
        checks.take(buckets, mode="wrap") == hashes.astype(np.int16) & _CHECK_MASK,
    )


@dataclass(frozen=True)
class ContextBuckets:
    """The corpus nibble code and the hash table, in a compact form for broadcasting.

    A bucket's index and check value together give the full hash of its context; empty buckets have
    a check value of -1. ``nodes`` holds the 15 log odds of each non-empty bucket, in bucket order.
    """

    code: np.ndarray
    checks: np.ndarray
    nodes: np.ndarray

    def missing(self, windows: np.ndarray) -> np.ndarray:
        """Return the distinct hashes of the contexts in ``windows`` that are not in any bucket."""
        histories = _distinct(windows & ((1 << _PAST_BITS) - 1))
        hashes = np.concatenate(
            [
                _hashes(_distinct(contexts), i)
                for i, contexts in enumerate(_iter_contexts(histories))
            ]
        )
        return hashes[~_find(self.checks, hashes)[1]].astype(np.int64)

    def including(self, overflow: pa.Table) -> ContextTable:
        """Build a prediction lookup table from the buckets and the given overflow rows."""
        return ContextTable(self, overflow.sort_by("context"))


class ContextTable:
    """The hash table plus the overflow rows needed by a set of texts, sorted by ``context``.

    Each context has a row of 16 cells, and each cell packs the log odds of a nibble's four bits,
    one byte per bit. Row 0 is all zeros and is used for unknown contexts. Fixed-order contexts are
    few enough to precompute their row indices, so only word contexts are hashed during scoring.
    """

    def __init__(self, buckets: ContextBuckets, overflow: pa.Table):
        nodes = np.concatenate(
            [np.zeros((1, 15), np.int8), buckets.nodes, _to_node_matrix(overflow)]
        )
        self._cells = _nodes_to_paths(nodes).view(np.int32).ravel()
        self._checks = buckets.checks
        self._bucket_rows = np.cumsum(buckets.checks >= 0, dtype=np.uint32)
        self._fetched = overflow["context"].to_numpy().astype(np.uint32)

        occupied = np.flatnonzero(buckets.checks >= 0)
        hashes = (
            occupied << (33 - len(buckets.checks).bit_length())
            | buckets.checks[occupied]
        )
        context_keys = (
            np.concatenate([hashes.astype(np.uint32), self._fetched]) * _GOLDEN_INVERSE
        )
        self._listed_rows = [np.zeros(16**order, np.uint32) for order in ORDERS]
        for predictor, (order, row_lookup) in enumerate(zip(ORDERS, self._listed_rows)):
            key_indices = np.flatnonzero(context_keys & 15 == predictor)
            row_lookup[context_keys[key_indices] >> 32 - 4 * order] = key_indices + 1

    def _hashed_rows(self, hashes: np.ndarray) -> np.ndarray:
        buckets, is_hit = _find(self._checks, hashes)
        rows = self._bucket_rows.take(buckets, mode="wrap")
        rows *= is_hit
        if len(self._fetched):
            miss_indices = np.flatnonzero(~is_hit)
            miss_hashes = hashes.take(miss_indices)
            overflow_indices = self._fetched.searchsorted(miss_hashes)
            found = self._fetched.take(overflow_indices, mode="clip") == miss_hashes
            rows.put(
                miss_indices[found], overflow_indices[found] + self._bucket_rows[-1] + 1
            )
        return rows

    def _rows(self, windows: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the row index of each window's context, one array per predictor."""
        history = _ngram_context(windows, HISTORY_NIBBLES)
        for order, row_lookup in zip(ORDERS, self._listed_rows):
            yield row_lookup.take(history >> 4 * (HISTORY_NIBBLES - order), mode="wrap")
        yield self._hashed_rows(_hashes(_word_prefix_context(windows), len(ORDERS)))

    def stored(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Like :meth:`predict`, but return quantized log odds; see :func:`dequantize_log_odds`."""
        shape = (len(windows), len(ORDERS) + 1, windows.shape[1])
        packed_log_odds = np.empty(shape, np.int32)
        known = np.empty(shape, bool)
        nibbles = windows >> _PAST_BITS
        for predictor, rows in enumerate(self._rows(windows)):
            known[:, predictor] = rows > 0
            rows <<= 4
            rows |= nibbles
            packed_log_odds[:, predictor] = self._cells.take(rows, mode="wrap")
        return packed_log_odds.view(np.int8), known

    def predict(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Evaluate every predictor on the nibbles in ``windows[text, position]``.

        Returns the log odds of each observed bit, indexed ``[text, predictor, bit]``, and a mask of
        known contexts, indexed ``[text, predictor, position]``. Unknown contexts have log odds 0.
        """
        quantized, known = self.stored(windows)
        return dequantize_log_odds(quantized), known


@dataclass(frozen=True)
class BitPredictors:
    """All contexts of a corpus, split between ``buckets`` and the distributed ``overflow`` table.

    Each overflow row holds a ``context`` hash and the log odds at its 15 ``nodes``.
    """

    buckets: ContextBuckets
    overflow: DataFrame

    @classmethod
    def count(cls, documents: DataFrame, bucket_bits: int = 20) -> BitPredictors:
        """Train the predictors on the full text of every document.

        ``bucket_bits`` does not affect predictions. It bounds the broadcast size, at 17 bytes per
        bucket; each scoring task uses up to 68 more bytes per bucket.
        """
        if bucket_bits + _CHECK_MASK.bit_length() < 32:
            raise ValueError("the table needs at least 2 ** 17 buckets")
        code = build_nibble_code(documents)
        bucket = F.shiftright("context", 32 - bucket_bits).cast("int")
        nibble_counts = [
            F.sum(F.when(F.col("nibble") == nibble, F.col("n")).otherwise(0)).alias(
                f"n{nibble}"
            )
            for nibble in range(16)
        ]
        check = F.col("context").bitwiseAND(_CHECK_MASK).cast("smallint").alias("check")
        nodes = F.array(*map(_quantized_log_odds, range(1, 16))).alias("nodes")
        rank = F.row_number().over(
            Window.partitionBy("bucket").orderBy(F.desc("n"), "context")
        )
        # Counts are pre-aggregated per task, so the aggregation and ranking can share one shuffle.
        contexts = materialize(
            documents.select("text")
            .mapInArrow(
                partial(_count_context_nibbles, code),
                "context long, nibble tinyint, n long",
            )
            .withColumn("bucket", bucket)
            .repartition("bucket")
            .groupBy("bucket", "context")
            .agg(F.sum("n").alias("n"), *nibble_counts)
            .select("bucket", "context", "n", nodes)
            .select("context", "nodes", (rank == 1).alias("wins"))
        )
        top_contexts = contexts.filter("wins").select(
            bucket.alias("bucket"), check, "nodes"
        )
        top_contexts = top_contexts.toArrow().sort_by("bucket")
        checks = np.full(1 << bucket_bits, -1, np.int16)
        checks[top_contexts["bucket"].to_numpy()] = top_contexts["check"].to_numpy()
        return cls(
            ContextBuckets(code, checks, _to_node_matrix(top_contexts)),
            contexts.filter("NOT wins").drop("wins"),
        )

    @property
    def code(self) -> np.ndarray:
        """The nibble code of the corpus."""
        return self.buckets.code

    def table_for(self, windows: np.ndarray) -> ContextTable:
        """Build a lookup table with the overflow rows needed by ``windows``. Runs a Spark job."""
        missing_keys = pa.table({"context": self.buckets.missing(windows)})
        missing_keys = self.overflow.sparkSession.createDataFrame(missing_keys)
        return self.buckets.including(
            self.overflow.join(missing_keys, "context", "left_semi").toArrow()
        )

    def predict(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Run :meth:`ContextTable.predict` on in-memory windows, using all trained contexts."""
        return self.table_for(windows).predict(windows)
