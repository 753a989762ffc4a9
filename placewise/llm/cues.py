"""Derive token labels from document labels, for corpora without span annotations.

A positive document contains at least one positive token. Spellings and stems that are far more
common in positive documents are candidate cues ("suspects"), and a noisy-OR model attributes each
document's label to its candidates. This explains away the benign words of a heavily duplicated
positive document. A candidate that occurs in many distinct contexts is not explained away.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placewise.llm.arrays import (
    to_list_array,
    to_struct_array,
    rechunk_batches,
    flatten_lists,
    offsets_to_segment_ids,
    positions_in_runs,
    run_start_mask,
    partial_sum_by_key,
    make_text_udf,
)
from placewise.llm.span_tagger import FeatureWeights, Tokens

logger = logging.getLogger(__name__)

# Minimum positive document count and positive-to-negative frequency ratio for a candidate cue.
_MIN_DOCUMENTS = 3
_MIN_RATIO = 4

# Smoothing: add negative pseudo-documents to each candidate, as a fixed count plus a fraction.
_NEGATIVE_DOCUMENTS = 2
_NEGATIVE_FRACTION = 0.03

# A candidate is scored independently if it reaches this number of distinct contexts (and at least
# one per two positive documents) and this precision.
_MIN_CONTEXTS = 10
_MIN_PRECISION = 0.8

_LEAK_PROBABILITY = 0.02
_TAGGING_THRESHOLD = 0.15
_EM_STEPS = 200


def _count_features_by_class(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def count_chunk(chunk: pa.RecordBatch) -> pa.Table:
        tokens = Tokens(chunk["text"])
        word_features = tokens.own_features()
        features, inverse = np.unique(word_features, return_inverse=True)
        pairs = np.sort(
            tokens.rows << 32
            | inverse.reshape(word_features.shape)[:, tokens.words.codes],
            None,
        )
        pairs = pairs[run_start_mask(pairs)]
        bins = 2 * (pairs & 0xFFFFFFFF) + chunk["label"].to_numpy()[pairs >> 32]
        negative, positive = (
            np.bincount(bins, minlength=2 * len(features)).reshape(-1, 2).T
        )
        return pa.table(
            {"feature": features, "positive": positive, "negative": negative}
        )

    for table in partial_sum_by_key(map(count_chunk, rechunk_batches(batches))):
        yield from table.to_batches()


def _select_candidate_cues(sample: DataFrame, max_suspects: int | None) -> pa.Table:
    positives, negatives = sample.agg(
        *(F.count_if(F.col("label") == y) for y in (1, 0))
    ).first()
    ratio = (F.col("positive") / (positives + 1)) / (
        (F.col("negative") + 0.5) / (negatives + 1)
    )
    candidates = (
        sample.mapInArrow(
            _count_features_by_class, "feature long, positive long, negative long"
        )
        .groupBy("feature")
        .agg(F.sum("positive").alias("positive"), F.sum("negative").alias("negative"))
        .filter((F.col("positive") >= _MIN_DOCUMENTS) & (ratio >= _MIN_RATIO))
        .withColumn("strength", F.col("positive") * F.log(ratio))
    )
    if max_suspects is not None:
        candidates = candidates.orderBy(F.desc("strength"), "feature").limit(
            max_suspects + 1
        )
    ranked = candidates.toArrow().sort_by(
        [("strength", "descending"), ("feature", "ascending")]
    )
    if max_suspects is not None and len(ranked) > max_suspects:
        logger.warning(
            "max_suspects=%d leaves out weaker suspects, taught as clean", max_suspects
        )
    return ranked[:max_suspects].drop_columns("strength")


def _find_cue_occurrences(
    features: np.ndarray, limit: int | None, texts: pa.Array
) -> pa.StructArray:
    """Return each text's candidate cue ranks, context hashes and number of dropped candidates."""
    tokens = Tokens(texts)
    word_features = tokens.own_features()
    codes = tokens.words.codes
    ranks = (
        FeatureWeights(features, np.arange(len(features)) + 1)
        .of(word_features)
        .astype(np.int64)
        - 1
    )
    feature_types, positions = np.nonzero((ranks >= 0)[:, codes])
    pairs = tokens.rows[positions] << 32 | ranks[feature_types, codes[positions]]
    pairs, first_indices = np.unique(pairs, return_index=True)
    within_limit = positions_in_runs(pairs >> 32) < (
        len(features) if limit is None else limit
    )
    dropped_counts = np.bincount(pairs[~within_limit] >> 32, minlength=len(texts))
    pairs = pairs[within_limit]
    first_indices = first_indices[within_limit]
    token_hashes = word_features[0][codes]
    contexts = 3 * np.roll(token_hashes, 1) * ~tokens.first + np.roll(
        token_hashes * ~tokens.first, -1
    )
    offsets = np.searchsorted(pairs >> 32, np.arange(len(texts) + 1))
    return to_struct_array(
        suspects=to_list_array(pairs & 0xFFFFFFFF, offsets),
        neighbours=to_list_array(
            contexts[positions[first_indices]] & 0xFFFFFFFF, offsets
        ),
        left_out=dropped_counts,
    )


def _fit_cue_weights(
    sample: DataFrame, candidates: pa.Table, max_per_document: int | None
) -> FeatureWeights:
    """Fit noisy-OR weights ``-log(1 - p)``, where a cue causes a positive with probability p."""
    features, positive, negative = (column.to_numpy() for column in candidates.columns)
    find_occurrences = make_text_udf(
        partial(_find_cue_occurrences, features, max_per_document),
        "suspects array<long>, neighbours array<long>, left_out long",
    )
    positive_docs = sample.filter("label = 1").select(
        "doc_id", find_occurrences("text").alias("found")
    )
    positive_docs = (
        positive_docs.select("doc_id", "found.*").toArrow().sort_by("doc_id")
    )
    if n_truncated := np.count_nonzero(positive_docs["left_out"].to_numpy()):
        logger.warning(
            "max_suspects_per_document=%d leaves out suspects of %d documents",
            max_per_document,
            n_truncated,
        )
    cue_ids, offsets = flatten_lists(positive_docs["suspects"])
    rows = offsets_to_segment_ids(offsets)

    smoothed_counts = (positive + negative) * (
        1 + _NEGATIVE_FRACTION
    ) + _NEGATIVE_DOCUMENTS
    probs = precision = positive / smoothed_counts
    for _ in range(_EM_STEPS):
        negative_probs = np.exp(
            np.bincount(rows, np.log1p(-probs)[cue_ids], len(positive_docs))
        )
        doc_weights = 1 / (1 - (1 - _LEAK_PROBABILITY) * negative_probs)
        probs = (
            probs
            * np.bincount(cue_ids, doc_weights[rows], len(features))
            / smoothed_counts
        )

    cue_contexts = np.unique(
        cue_ids << 32 | flatten_lists(positive_docs["neighbours"])[0]
    )
    context_counts = np.bincount(cue_contexts >> 32, minlength=len(features))
    has_diverse_contexts = context_counts >= np.maximum(_MIN_CONTEXTS, positive / 2)
    probs = np.where(
        has_diverse_contexts & (precision >= _MIN_PRECISION), precision, probs
    )
    return FeatureWeights(features, -np.log1p(-probs))


def tag_by_cues(
    sample: DataFrame,
    max_suspects: int | None = None,
    max_suspects_per_document: int | None = None,
) -> DataFrame:
    """Add per-token ``tags`` to a bounded sample of ``doc_id``, ``label`` and ``text``.

    Only tokens of positive documents are tagged 1. The sample is read several times. All candidate
    cues are used unless a limit keeps only the strongest; a warning is logged if any are dropped.
    """
    cue_weights = _fit_cue_weights(
        sample, _select_candidate_cues(sample, max_suspects), max_suspects_per_document
    )

    def tag_tokens(texts: pa.Array) -> pa.Array:
        tokens = Tokens(texts)
        probs = -np.expm1(-cue_weights.of(tokens.own_features()).sum(axis=0))
        tags = (probs >= _TAGGING_THRESHOLD).astype(np.int8)[tokens.words.codes]
        return to_list_array(tags, tokens.words.offsets)

    cue_tags = make_text_udf(tag_tokens, "array<tinyint>")("text")
    zero_tags = F.array_repeat(F.lit(0).cast("tinyint"), F.size(cue_tags))
    return sample.withColumn(
        "tags", F.when(F.col("label") == 1, cue_tags).otherwise(zero_tags)
    )
