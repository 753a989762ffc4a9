"""Detect toxic spans and score documents using conditional random field marginals."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placewise.llm.arrays import to_struct_array, make_text_udf
from placewise.llm.cues import tag_by_cues
from placewise.llm.labels import sample_labelled_documents
from placewise.llm.minhash import MinHashConfig
from placewise.llm.span_tagger import SpanTagger, Tokens, train_tagger
from placewise.operators.versions import earliest_per_key
from placewise.workspace import staged

_PREDICTION_SCHEMA = (
    "score double, evidence double, spans array<struct<start: long, end: long>>"
)

# The scale below which evidence is negligible, and the prior calibration (intercept, slope).
_EVIDENCE_SCALE = 0.1
_PRIOR_CALIBRATION = (-3.0, 2.0)


def _calibration_features(evidence: np.ndarray) -> np.ndarray:
    return np.stack(
        [np.ones(len(evidence)), np.log1p(evidence / _EVIDENCE_SCALE)], axis=1
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


@dataclass(frozen=True)
class ToxicityModel:
    """A span tagger with a logistic calibration (intercept, slope) that maps evidence to score."""

    tagger: SpanTagger
    calibration: tuple[float, float] = _PRIOR_CALIBRATION

    def findings(self, text: Column | str) -> Column:
        """Return a struct column of ``score``, ``evidence`` and ``spans`` for the full text.

        ``evidence`` is the sum of squared marginals. It approximates the number of high-confidence
        toxic tokens, and the small marginals of a long, non-toxic text contribute almost nothing.
        ``spans`` are the runs of tokens with a marginal of at least 0.5, given as zero-based,
        end-exclusive character offsets.
        """
        return make_text_udf(self._examine, _PREDICTION_SCHEMA)(F.make_valid_utf8(text))

    def _examine(self, texts: pa.Array) -> pa.StructArray:
        tokens = Tokens(texts)
        marginals = self.tagger.marginals(tokens)
        evidence = np.bincount(tokens.rows, marginals**2, len(texts)).astype(np.float64)
        score = _sigmoid(_calibration_features(evidence) @ self.calibration)
        return to_struct_array(
            score=score, evidence=evidence, spans=tokens.spans(marginals >= 0.5)
        )


def _calibrate(evidence: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit a logistic regression, L2-regularised towards the prior calibration.

    Updates use a fixed bound on the Hessian, so they cannot overshoot.
    """
    features = _calibration_features(evidence)
    prior = np.array(_PRIOR_CALIBRATION)
    inv_hessian_bound = np.linalg.inv(features.T @ features / 4 + np.eye(2))
    coefs = prior
    for _ in range(500):
        coefs = coefs + inv_hessian_bound @ (
            features.T @ (labels - _sigmoid(features @ coefs)) + prior - coefs
        )
    return tuple(coefs)


def _deduplicate_by_minhash(sample_df: DataFrame) -> DataFrame:
    """Keep one document per label and MinHash value, so repeated texts do not dominate training."""
    minhash = MinHashConfig(coordinates=1).sketch("text")["signature"][0]
    hashed_df = sample_df.withColumn("least_shingle", minhash)
    return earliest_per_key(hashed_df, ["label", "least_shingle"], ["doc_id"]).drop(
        "least_shingle"
    )


def train_toxicity(
    documents_df: DataFrame,
    labels_df: DataFrame,
    label_col: str = "toxic",
    max_documents: int = 30_000,
    max_suspects: int | None = None,
    max_suspects_per_document: int | None = None,
) -> ToxicityModel:
    """Train on up to ``max_documents`` documents labelled 0 or 1 in ``labels_df[label_col]``.

    Token labels are derived from the document labels. If you already have token labels, use
    ``ToxicityModel(train_tagger(tagged_df))`` instead. A model trained without toxic examples
    detects nothing.

    Any word or stem that is far more frequent in toxic documents is a candidate cue ("suspect").
    To save memory, ``max_suspects`` keeps only the strongest candidates overall, and
    ``max_suspects_per_document`` the strongest per document. Dropped words may be labelled
    non-toxic for training, so a warning is logged when either limit drops candidates.
    """
    spark = documents_df.sparkSession
    labelled_df = sample_labelled_documents(
        documents_df, labels_df, label_col, max_documents
    )
    with staged(spark, _deduplicate_by_minhash(labelled_df)) as sample_df:
        with staged(
            spark, tag_by_cues(sample_df, max_suspects, max_suspects_per_document)
        ) as tagged_df:
            tagger = train_tagger(tagged_df)
        evidence = ToxicityModel(tagger).findings("text")["evidence"].alias("evidence")
        calibration_data = (
            sample_df.select("doc_id", "label", evidence).toArrow().sort_by("doc_id")
        )
    return ToxicityModel(
        tagger,
        _calibrate(
            calibration_data["evidence"].to_numpy(),
            calibration_data["label"].to_numpy(),
        ),
    )


def score_toxicity(documents_df: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, ``score``, ``evidence`` and ``spans`` for every row, without a shuffle.

    Texts are never truncated. A null or empty text has no spans and is scored with zero evidence.
    Duplicate rows and rows with a null id are scored like any other. Other columns are ignored,
    and empty input gives an empty result.
    """
    predictions_df = documents_df.select(
        "doc_id", model.findings("text").alias("found")
    )
    return predictions_df.select("doc_id", "found.*")


def drop_toxic(
    documents_df: DataFrame, model: ToxicityModel, threshold: float = 0.3
) -> DataFrame:
    """Return the rows with a toxicity score below ``threshold``, preserving all columns."""
    return documents_df.filter(model.findings("text")["score"] < threshold)
