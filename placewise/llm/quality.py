"""A k-nearest-neighbours (kNN) classifier for document quality.

Documents are compared in a latent semantic space: their TF-IDF vectors are compressed into sketches
by signed feature hashing, and the sketches are projected onto their top singular vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from placewise.llm.arrays import (
    to_list_array,
    as_matrix,
    rechunk_batches,
    lengths_to_offsets,
    offsets_to_segment_ids,
    positions_in_runs,
    run_start_mask,
    mix_hash64,
    flatten_strings,
    make_text_udf,
)
from placewise.llm.labels import sample_labelled_documents
from placewise.llm.shared_model import SharedModel
from placewise.llm.words import ByteHasher, split_words, string_hashes

_TERM_BITS = 18
_SKETCH_SIZE = 1024
_BLOCK_ROWS = 64
_SIMILARITY_TOLERANCE = 1e-9

# Maps each byte to its word-shape class: uppercase, lowercase (including non-ASCII) or digit.
# All other bytes map to themselves.
_WORD_SHAPE_TABLE = np.arange(256, dtype=np.uint8)
_WORD_SHAPE_TABLE[ord("A") : ord("Z") + 1] = ord("A")
_WORD_SHAPE_TABLE[ord("a") : ord("z") + 1] = _WORD_SHAPE_TABLE[128:] = ord("a")
_WORD_SHAPE_TABLE[ord("0") : ord("9") + 1] = ord("0")


def _hash_word_shapes(words: pa.Array) -> np.ndarray:
    """Hash each word's shape. For example, 'Hello!!' and 'World!' both have the shape 'Aa!'."""
    data, offsets = flatten_strings(words)
    shapes = _WORD_SHAPE_TABLE[data]
    is_run_start = run_start_mask(shapes)
    is_run_start[offsets[:-1]] = True
    return ByteHasher(
        shapes[is_run_start], lengths_to_offsets(is_run_start)[offsets]
    ).hashes()


def _to_term_ids(hashes: np.ndarray, is_form_feature: bool) -> np.ndarray:
    """Map hashes to term ids: odd for form features, even for words, so the two never collide."""
    return (hashes >> (65 - _TERM_BITS)).view(np.int64) * 2 + is_form_feature


def _count_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sparse term frequencies as arrays of row indices, term ids and counts.

    Terms are words and their form features (word shapes and consecutive repeats).
    """
    words = split_words(texts)
    rows = offsets_to_segment_ids(words.offsets)
    repeats = np.minimum(positions_in_runs(rows << 32 | words.codes), 3)
    feature_groups = [
        (
            rows,
            _to_term_ids(string_hashes(pc.ascii_lower(words.distinct)), False)[
                words.codes
            ],
        ),
        (rows, _to_term_ids(_hash_word_shapes(words.distinct), True)[words.codes]),
        (rows[repeats > 0], _to_term_ids(mix_hash64(repeats[repeats > 0]), True)),
    ]
    row_term_keys = [row << _TERM_BITS | term for row, term in feature_groups]
    row_term_keys, counts = np.unique(np.concatenate(row_term_keys), return_counts=True)
    return row_term_keys >> _TERM_BITS, row_term_keys % (1 << _TERM_BITS), counts


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(1 << _TERM_BITS, np.int64)
    for chunk in rechunk_batches(batches):
        counts += np.bincount(_count_terms(chunk["text"])[1], minlength=len(counts))
    yield pa.record_batch(
        {"term": np.flatnonzero(counts), "documents": counts[counts > 0]}
    )


def _compute_idf(documents: DataFrame) -> np.ndarray:
    partial_counts = documents.select("text").mapInArrow(
        _count_document_frequencies, "term long, documents long"
    )
    doc_freqs = (
        partial_counts.groupBy("term")
        .agg(F.sum("documents").alias("documents"))
        .toArrow()
    )
    counts = np.zeros(1 << _TERM_BITS)
    counts[doc_freqs["term"].to_numpy()] = doc_freqs["documents"].to_numpy()
    return 1 + np.log((1 + documents.count()) / (1 + counts))


def _normalise_rows(matrix: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)


def _sketches(idf: np.ndarray, texts: pa.Array) -> np.ndarray:
    rows, terms, counts = _count_terms(texts)
    weights = np.sqrt(counts) * idf[terms] * np.where(terms & _SKETCH_SIZE, -1, 1)
    flat_indices = rows * _SKETCH_SIZE + terms % _SKETCH_SIZE
    sums = np.bincount(flat_indices, weights, len(texts) * _SKETCH_SIZE)
    return _normalise_rows(sums.reshape(-1, _SKETCH_SIZE)).astype(np.float32)


@dataclass(frozen=True)
class QualityModel:
    """A kNN model holding the latent-space projection and the labelled exemplar unit vectors."""

    idf: np.ndarray
    basis: np.ndarray
    exemplars: np.ndarray
    labels: np.ndarray
    neighbours: int

    def vectors(self, texts: pa.Array) -> np.ndarray:
        """Return each text's latent unit vector, or a zero vector if the text has no words."""
        return _normalise_rows(_sketches(self.idf, texts) @ self.basis)

    def votes(self, vectors: np.ndarray) -> np.ndarray:
        """Return the cosine-weighted mean label of each vector's nearest exemplars."""
        priors = np.full(len(vectors), (self.labels.sum() + 1) / (len(self.labels) + 2))
        if not len(self.labels):
            return priors
        similarities = vectors @ self.exemplars.T
        kth = -min(self.neighbours, len(self.labels))
        cutoff = (
            np.partition(similarities, kth, axis=1)[:, [kth]] - _SIMILARITY_TOLERANCE
        )
        rows, neighbour_ids = np.divmod(
            np.flatnonzero(similarities > np.maximum(cutoff, 0)), len(self.labels)
        )
        weights = similarities[rows, neighbour_ids]
        total_weight = np.bincount(rows, weights, len(vectors))
        positive_weight = np.bincount(
            rows, weights * self.labels[neighbour_ids], len(vectors)
        )
        return np.divide(
            positive_weight, total_weight, out=priors, where=total_weight > 0
        )


def train_quality(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_exemplars: int = 8192,
    dimensions: int = 32,
    neighbours: int = 9,
) -> QualityModel:
    """Train on up to ``max_exemplars`` documents labelled 0 or 1 in ``labels[label_col]``.

    Document frequencies are computed over all ``documents``. Model size is bounded by the
    parameters regardless of corpus size, and is 4.5 MB with the defaults.
    """
    idf = _compute_idf(documents)
    sketch_udf = make_text_udf(
        lambda texts: to_list_array(_sketches(idf, texts)), "array<float>"
    )
    sample = sample_labelled_documents(documents, labels, label_col, max_exemplars)
    sample = sample.select("label", sketch_udf("text").alias("sketch")).toArrow()
    blocks = [
        block["sketch"] for block in sample.to_batches(_SKETCH_SIZE) if len(block)
    ]

    gram = np.zeros((_SKETCH_SIZE, _SKETCH_SIZE))
    for block in map(as_matrix, blocks):
        gram += block.T @ block
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    basis = eigenvectors[:, eigenvalues > 1e-6][:, -dimensions:].copy()
    exemplars = [
        np.zeros((0, basis.shape[1])),
        *(as_matrix(block) @ basis for block in blocks),
    ]
    exemplars = _normalise_rows(np.concatenate(exemplars))
    return QualityModel(idf, basis, exemplars, sample["label"].to_numpy(), neighbours)


def _predict_in_blocks(shared: SharedModel[QualityModel], texts: pa.Array) -> pa.Array:
    model = shared.value
    blocks = np.split(model.vectors(texts), range(_BLOCK_ROWS, len(texts), _BLOCK_ROWS))
    return pa.array(np.concatenate([model.votes(block) for block in blocks]))


def _score_column(spark: SparkSession, model: QualityModel) -> Column:
    return make_text_udf(
        partial(_predict_in_blocks, SharedModel(spark, model)), "double"
    )("text")


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id`` and a quality ``score`` in [0, 1] for every row, without a shuffle.

    Texts are never truncated. All exemplars tied with the k-th neighbour are included. A text with
    no similar exemplar, such as a null or empty one, gets the smoothed fraction of positive labels
    (0.5 if there are no exemplars). Duplicate rows and rows with a null id are scored normally.
    Other columns are ignored, and empty input returns an empty result.
    """
    return documents.select(
        "doc_id", _score_column(documents.sparkSession, model).alias("score")
    )


def drop_low_quality(
    documents: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep rows that score at least ``threshold``, preserving all columns."""
    return documents.filter(_score_column(documents.sparkSession, model) >= threshold)
