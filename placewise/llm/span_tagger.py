"""Linear-chain conditional random field (CRF) that tags tokens as inside or outside a span."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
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
    mix_hash64,
    flatten_strings,
)
from placewise.llm.crf import ChainPosterior
from placewise.llm.words import LETTER_OR_DIGIT, ByteHasher, split_words

# Byte lengths of the prefixes (stems) used as features in addition to the full token.
_STEM_LENGTHS = (4, 5, 6, 7)

# Non-ASCII punctuation to trim from both ends of a token.
_UNICODE_PUNCTUATION = "¡«·»¿–—‘’‚“”„…"

_WINDOW_TOKENS = 16

# Prior log odds that a token is inside a span.
_PRIOR_BIAS = -8.0


class Tokens:
    """Alphanumeric tokens from a batch of texts, with their hashed features."""

    def __init__(self, texts: pa.Array):
        self.texts = texts
        self.words = split_words(texts, LETTER_OR_DIGIT)
        self.rows = offsets_to_segment_ids(self.words.offsets)
        self.first = run_start_mask(self.rows)
        normalized = pc.utf8_trim(
            pc.utf8_lower(self.words.distinct), _UNICODE_PUNCTUATION
        )
        hasher = ByteHasher(*flatten_strings(normalized))
        self._hashes = np.stack([hasher.hashes(), *map(hasher.hashes, _STEM_LENGTHS)])

    def own_features(self) -> np.ndarray:
        """Return each distinct word's full-word and stem hashes, as ``[feature_type, word]``."""
        feature_types = np.arange(len(self._hashes), dtype=np.uint64)[:, None]
        return (self._hashes + feature_types).view(np.int64)

    def features(self) -> np.ndarray:
        """Return each word's previous-token and next-token features, then :meth:`own_features`."""
        context_features = mix_hash64(self._hashes[0] + np.array([[0], [1]], np.uint64))
        return np.concatenate([context_features.view(np.int64), self.own_features()])

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Sum the feature weights per token. ``weights`` has the layout of :meth:`features`."""
        codes = self.words.codes
        same_text = ~self.first[1:]
        scores = weights[2:].sum(axis=0)[codes]
        scores[1:] += weights[0][codes[:-1]] * same_text
        scores[:-1] += weights[1][codes[1:]] * same_text
        return scores

    def feature_sums(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-token ``values`` by feature. This is the transpose of :meth:`scores`."""
        codes = self.words.codes
        same_text = ~self.first[1:]
        vocab_size = len(self.words.distinct)
        prev_sums = np.bincount(codes[:-1], values[1:] * same_text, vocab_size)
        next_sums = np.bincount(codes[1:], values[:-1] * same_text, vocab_size)
        own_sums = np.bincount(codes, values, vocab_size)
        return np.stack([prev_sums, next_sums, *[own_sums] * len(self._hashes)])

    def spans(self, in_span: np.ndarray) -> pa.ListArray:
        """Return the character offsets of each run of ``in_span`` tokens, grouped by text."""
        continues_span = np.append(in_span & np.roll(in_span, 1) & ~self.first, False)
        first_tokens = np.flatnonzero(in_span & ~continues_span[:-1])
        last_tokens = np.flatnonzero(in_span & ~continues_span[1:])
        data, text_offsets = flatten_strings(self.texts)
        continuation_bytes = np.flatnonzero(data >> 6 == 0b10)

        def to_char_offsets(byte_offsets: np.ndarray) -> np.ndarray:
            return byte_offsets - np.searchsorted(continuation_bytes, byte_offsets)

        text_starts = to_char_offsets(text_offsets[self.rows[first_tokens]])
        spans = to_struct_array(
            start=to_char_offsets(self.words.starts[first_tokens]) - text_starts,
            end=to_char_offsets(self.words.ends[last_tokens]) - text_starts,
        )
        return to_list_array(spans, np.searchsorted(first_tokens, self.words.offsets))


@dataclass(frozen=True)
class FeatureWeights:
    """Sparse mapping from feature hashes to weights."""

    features: np.ndarray
    weights: np.ndarray

    def of(self, features: np.ndarray) -> np.ndarray:
        """Look up the weight of each feature, defaulting to zero for unknown features."""
        indices = pc.index_in(
            pa.array(features.ravel()), pa.array(self.features)
        ).fill_null(-1)
        return np.append(self.weights, 0.0)[indices.to_numpy()].reshape(features.shape)


def _build_chain_posterior(
    tokens: Tokens, weights: np.ndarray, bias: float, transitions: np.ndarray
) -> ChainPosterior:
    in_span_scores = tokens.scores(weights) + bias
    return ChainPosterior(
        np.stack([np.zeros_like(in_span_scores), in_span_scores]),
        transitions,
        tokens.first,
    )


@dataclass(frozen=True)
class SpanTagger:
    """CRF model parameters. Tag 0 means outside a span and tag 1 means inside."""

    emissions: FeatureWeights
    bias: float
    transitions: np.ndarray

    def marginals(self, tokens: Tokens) -> np.ndarray:
        """Return each token's probability of being inside a span, given its full text."""
        weights = self.emissions.of(tokens.features())
        return _build_chain_posterior(
            tokens, weights, self.bias, self.transitions
        ).marginals()[1]

    def finds_spans(self, texts: pa.Array) -> pa.Array:
        """Return whether each text has a token with an in-span probability of at least 0.5."""
        tokens = Tokens(texts)
        positive_rows = tokens.rows[self.marginals(tokens) >= 0.5]
        return pa.array(np.bincount(positive_rows, minlength=len(texts)) > 0)


def _extract_training_windows(
    alarmed: SpanTagger | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split tagged texts into token windows.

    If a tagger is passed as ``alarmed``, yield only the windows in which it predicts a span.
    """
    for chunk in rechunk_batches(batches):
        words = split_words(chunk["text"], LETTER_OR_DIGIT)
        tags, offsets = flatten_lists(chunk["tags"])
        if not np.array_equal(offsets, words.offsets):
            raise ValueError("a text needs one tag for each run of letters and digits")
        window_offsets = np.flatnonzero(
            positions_in_runs(offsets_to_segment_ids(offsets)) % _WINDOW_TOKENS == 0
        )
        window_offsets = np.append(window_offsets, len(tags))
        window_words = to_list_array(
            words.distinct.cast(pa.string()).take(words.codes), window_offsets
        )
        windows = pa.record_batch(
            {
                "text": pc.binary_join(window_words, " "),
                "tags": to_list_array(tags, window_offsets),
            }
        )
        yield (
            windows.filter(alarmed.finds_spans(windows["text"])) if alarmed else windows
        )


def train_tagger(
    tagged_df: DataFrame,
    max_windows: int = 8192,
    l2_penalty: float = 0.1,
    num_steps: int = 60,
) -> SpanTagger:
    """Train the CRF on rows of ``text`` and ``tags`` (a 0 or 1 label per token).

    Texts are split into 16-token windows and deduplicated. Up to ``max_windows`` positive windows
    (with a span) and ``max_windows`` negative windows are sampled by hash, and their L2-regularised
    likelihood is maximised with resilient propagation (Rprop). One round of hard negative mining
    then adds up to ``max_windows`` false positives and refits. ``tagged_df`` is read three times.
    """
    training_df = tagged_df.select(
        "text", F.col("tags").cast("array<tinyint>")
    ).dropna()

    def sample_windows(
        df: DataFrame, tag: int, filter_tagger: SpanTagger | None = None
    ) -> pa.Table:
        windows_df = df.mapInArrow(
            partial(_extract_training_windows, filter_tagger),
            "text string, tags array<tinyint>",
        )
        matching_df = windows_df.filter(F.array_max("tags") == tag).distinct()
        return (
            matching_df.orderBy(F.xxhash64("text", "tags")).limit(max_windows).toArrow()
        )

    sample = pa.concat_tables(
        [
            sample_windows(training_df.filter(F.array_max("tags") == 1), 1),
            sample_windows(training_df, 0),
        ]
    )
    initial_tagger = _fit(sample, l2_penalty, num_steps)
    false_positives = sample_windows(training_df, 0, initial_tagger)
    return (
        _fit(pa.concat_tables([sample, false_positives]), l2_penalty, num_steps)
        if false_positives
        else initial_tagger
    )


def _fit(windows: pa.Table, l2_penalty: float, num_steps: int) -> SpanTagger:
    tokens, (tags, _) = Tokens(windows["text"].combine_chunks()), flatten_lists(
        windows["tags"]
    )
    features, feature_indices = np.unique(tokens.features(), return_inverse=True)
    feature_indices = feature_indices.reshape(tokens.features().shape)
    observed_transitions = np.bincount(
        (2 * tags[:-1] + tags[1:])[~tokens.first[1:]], minlength=4
    )

    parameters = np.zeros(len(features) + 5)
    weights = parameters[:-5]
    bias = parameters[-5:-4]
    transitions = parameters[-4:].reshape(2, 2)
    step_sizes = np.full_like(parameters, 0.1)
    prev_signs = np.zeros_like(parameters)
    for _ in range(num_steps):
        posterior = _build_chain_posterior(
            tokens, weights[feature_indices], _PRIOR_BIAS + bias[0], transitions
        )
        residuals = tags - posterior.marginals()[1]
        gradient = [
            np.bincount(
                feature_indices.ravel(),
                tokens.feature_sums(residuals).ravel(),
                len(features),
            ),
            [residuals.sum()],
            observed_transitions - posterior.expected_transitions().ravel(),
        ]
        signs = np.sign(np.concatenate(gradient) - l2_penalty * parameters)
        sign_agreement = signs * prev_signs
        step_sizes *= np.select(
            [sign_agreement > 0, sign_agreement < 0], [1.2, 0.5], 1.0
        )
        prev_signs = signs * (sign_agreement >= 0)
        parameters += prev_signs * step_sizes
    return SpanTagger(
        FeatureWeights(features, weights), _PRIOR_BIAS + bias[0], transitions
    )
