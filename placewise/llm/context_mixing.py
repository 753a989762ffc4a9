"""Language-model scoring by online logistic context mixing, as in the PAQ compressors.

Several hashed-context predictors, trained on the corpus, give log odds for each bit of a text. A
gate selects a weight set based on which contexts are known, and an adaptive probability map refines
the weighted sum. Both the weights and the map are updated online as the text is scored. Every text
starts from the same state, so its score is independent of the other texts being scored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placewise.llm.arrays import to_struct_array, rechunk_batches
from placewise.llm.bit_predictors import (
    BitPredictors,
    ContextBuckets,
    ContextTable,
    dequantize_log_odds,
)
from placewise.llm.columns import DOCUMENT_KEY, with_document_key, text_or_empty
from placewise.llm.nibbles import NibbleStreams
from placewise.llm.shared_model import SharedModel
from placewise.operators.lookup import join_on
from placewise.session import get_shuffle_partitions

# The weights and map are updated after each block. Texts are scored in parallel lanes, with the
# lane count kept low enough for their blocks to fit in the CPU cache.
BLOCK_NIBBLES = 128
_NUM_LANES = 40
_CHUNK_BYTES = 8 << 20

# The predictors are fixed during scoring, so lookups are batched across several blocks.
_SEGMENT_NIBBLES = 8 * BLOCK_NIBBLES

# Target size of a pool of texts that share one overflow lookup, and the estimated per-row overhead.
_POOL_BYTES = 32 << 20
_ROW_BYTES = 64

MIXER_LEARNING_RATE = 0.002
MAP_LEARNING_RATE = 0.005
MAP_LEVELS = 12

# Initial weight sets, indexed by which of the last two predictors have a known context:
# neither, only the highest-order predictor, only the word predictor, or both.
INITIAL_WEIGHTS = np.array(
    [
        [0.3, 0.7, 0.0, 0.0],
        [0.05, 0.35, 0.6, 0.0],
        [0.1, 0.3, 0.0, 0.7],
        [0.0, 0.25, 0.5, 0.35],
    ],
    np.float32,
)


def _error_probability(log_odds: np.ndarray) -> np.ndarray:
    odds = np.exp(log_odds)
    odds += 1
    return np.divide(1, odds, out=odds)


class Mixers:
    """A gated mixer and an adaptive probability map for each text in a batch.

    All log odds refer to the observed bit. Both stages are odd functions of their input, so the
    probabilities of the two bit values sum to exactly one.
    """

    def __init__(self, num_lanes: int):
        self.weights = np.tile(INITIAL_WEIGHTS, (num_lanes, 1, 1))
        self.map = np.ones((num_lanes, MAP_LEVELS), np.float32)

    def code(self, inputs: np.ndarray, known: np.ndarray) -> np.ndarray:
        """Return a block's per-bit loss in nats and update the first ``len(inputs)`` lanes."""
        weights = self.weights[: len(inputs)]
        factors = self.map[: len(inputs)]
        gates = known[:, -2] + np.int8(2) * known[:, -1]
        # Replicate each nibble's gate across four bytes to get one gate per bit.
        gates = (gates * np.int32(0x01010101)).view(np.int8)
        gate_mask = (
            gates[:, None] == np.arange(len(INITIAL_WEIGHTS), dtype=np.int8)[:, None]
        )
        gate_mask = gate_mask.view(np.int8).astype(np.float32)
        mixed = np.einsum("tgb,tgb->tb", weights @ inputs, gate_mask)
        mixed.clip(0.5 - MAP_LEVELS, MAP_LEVELS - 0.5, out=mixed)
        levels = np.abs(mixed).astype(np.int32)
        levels += MAP_LEVELS * np.arange(len(inputs), dtype=np.int32)[:, None]
        levels = levels.astype(np.intp)
        refined = factors.take(levels, mode="wrap")
        refined *= mixed

        errors = np.multiply(
            gate_mask, _error_probability(mixed)[:, None], out=gate_mask
        )
        weights += (MIXER_LEARNING_RATE * (errors @ inputs.transpose(0, 2, 1))).clip(
            -0.05, 0.05
        )
        mixed *= _error_probability(refined)
        gradients = np.bincount(levels.ravel(), mixed.ravel(), factors.size)
        factors += (MAP_LEARNING_RATE * gradients.reshape(factors.shape)).clip(
            -0.1, 0.1
        )
        factors.clip(0.0, 1.25, out=factors)
        losses = np.exp(np.negative(refined, out=refined), out=refined)
        losses += 1
        return np.log(losses, out=losses)


def _iter_block_predictions(
    table: ContextTable, windows: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each block's offset and predictions for unfinished texts. Expects longest first."""
    for segment_start in range(0, lengths[0], _SEGMENT_NIBBLES):
        offsets = range(
            0, min(lengths[0] - segment_start, _SEGMENT_NIBBLES), BLOCK_NIBBLES
        )
        segment_indices = np.arange(
            segment_start, segment_start + len(offsets) * BLOCK_NIBBLES
        )
        positions = starts[lengths > segment_start, None] + segment_indices
        quantized, known = table.stored(windows.take(positions, mode="clip"))
        for start in offsets:
            num_active = np.count_nonzero(lengths > segment_start + start)
            end = start + BLOCK_NIBBLES
            inputs = dequantize_log_odds(quantized[:num_active, :, 4 * start : 4 * end])
            yield segment_start + start, inputs, known[:num_active, :, start:end]


def _compute_stream_code_lengths(
    table: ContextTable, streams: NibbleStreams
) -> pa.StructArray:
    lengths = streams.ends - streams.starts
    nats = np.zeros(len(lengths))
    for text_indices in np.split(
        np.argsort(-lengths), range(_NUM_LANES, len(lengths), _NUM_LANES)
    ):
        mixers = Mixers(len(text_indices))
        blocks = _iter_block_predictions(
            table, streams.windows, streams.starts[text_indices], lengths[text_indices]
        )
        for offset, inputs, known in blocks:
            text_indices = text_indices[: len(inputs)]
            losses = mixers.code(inputs, known)
            for lane in np.flatnonzero(lengths[text_indices] < offset + BLOCK_NIBBLES):
                losses[lane, 4 * (lengths[text_indices[lane]] - offset) :] = 0
            nats[text_indices] += losses.sum(axis=1)
    return to_struct_array(bits=nats / math.log(2), bytes=streams.bytes)


def compute_code_lengths(predictors: BitPredictors, texts: pa.Array) -> pa.StructArray:
    """Return each in-memory text's encoded ``bits`` and ``bytes``, including the end marker."""
    streams = NibbleStreams(predictors.code, texts)
    return _compute_stream_code_lengths(predictors.table_for(streams.windows), streams)


def _find_missing_contexts(
    shared_model: SharedModel[ContextBuckets], pool: pa.Table
) -> pa.Table:
    buckets = shared_model.value
    missing = [
        buckets.missing(NibbleStreams(buckets.code, chunk["text"]).windows)
        for chunk in rechunk_batches(pool.to_batches())
    ]
    contexts = pa.chunked_array(missing).unique()
    return pa.table(
        {"pool": pa.repeat(pool["pool"][0], len(contexts)), "context": contexts}
    )


def _compute_pool_code_lengths(
    shared_model: SharedModel[ContextBuckets], pool: pa.Table, overflow: pa.Table
) -> pa.Table:
    buckets = shared_model.value
    table = buckets.including(overflow)
    code_lengths = [
        _compute_stream_code_lengths(table, NibbleStreams(buckets.code, chunk["text"]))
        for chunk in rechunk_batches(pool.to_batches(), _CHUNK_BYTES)
    ]
    return pool.select(DOCUMENT_KEY).append_column(
        "coded", pa.chunked_array(code_lengths)
    )


def compute_document_code_lengths(
    documents: DataFrame, predictors: BitPredictors
) -> DataFrame:
    """Return one row per ``DOCUMENT_KEY``, with a ``coded`` struct of ``bits`` and ``bytes``.

    Texts are hash-partitioned into pools of bounded size. Each pool deduplicates the contexts it
    needs from outside the hash table, so the join with the overflow table has no hot key.
    """
    spark = documents.sparkSession
    shared_model = SharedModel(spark, predictors.buckets)
    texts = with_document_key(documents).select(*DOCUMENT_KEY, text_or_empty())
    total_bytes = texts.agg(F.sum(F.octet_length("text") + _ROW_BYTES)).first()[0] or 0
    num_pools = max(get_shuffle_partitions(spark), math.ceil(total_bytes / _POOL_BYTES))
    texts_by_pool = (
        texts.withColumn(
            "pool", F.pmod(F.xxhash64(*DOCUMENT_KEY), F.lit(num_pools)).cast("int")
        )
        .repartitionById(num_pools, "pool")
        .dropDuplicates(["pool", *DOCUMENT_KEY])
        .groupBy("pool")
    )
    missing_keys = texts_by_pool.applyInArrow(
        lambda pool: _find_missing_contexts(shared_model, pool),
        "pool int, context long",
    )
    overflow_rows = missing_keys.join(predictors.overflow.hint("merge"), "context")
    return texts_by_pool.cogroup(
        overflow_rows.repartitionById(num_pools, "pool").groupBy("pool")
    ).applyInArrow(
        lambda pool, overflow: _compute_pool_code_lengths(shared_model, pool, overflow),
        "doc_id long, digest long, coded struct<bits: double, bytes: long>",
    )


def score_by_context_mixing(
    documents: DataFrame, predictors: BitPredictors
) -> DataFrame:
    """Return ``doc_id``, ``bytes``, ``bits_per_byte`` and ``log10_probability`` for every row.

    Texts are scored without truncation, using all trained contexts. A null, empty or blank text is
    scored as just the end marker. Duplicate rows and rows with a null id are scored like any other.
    Other columns are ignored, and empty input gives an empty result.
    """
    code_lengths = compute_document_code_lengths(documents, predictors)
    bits = F.col("coded.bits")
    return join_on(
        with_document_key(documents).select(*DOCUMENT_KEY),
        code_lengths,
        DOCUMENT_KEY,
        "left",
    ).select(
        "doc_id",
        "coded.bytes",
        (bits / F.col("coded.bytes")).alias("bits_per_byte"),
        (-bits * math.log10(2)).alias("log10_probability"),
    )
