"""Feature standardization and least-squares regression, both computed from :class:`Moments`.

MLlib's scaler uses the sample standard deviation, and its regression would rescan the data for each
fold. Per-fold moments take one pass and are enough to fit every model and evaluate it on any fold.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from placewise.models.moments import Moments, compute_moments_by_group, pool_moments
from placewise.session import create_small_dataframe

# Minimum number of rows required to train any model.
MIN_TRAINING_ROWS = 10

# Features are treated as collinear if their correlation matrix has an eigenvalue this small.
_RANK_TOLERANCE = 1e-11
_SAVED_MODEL_SCHEMA = """features array<string>, mean array<double>, deviation array<double>,
    weights array<double>, target_mean double, is_unique boolean"""


def has_enough_rows(train_moments: Moments | None) -> bool:
    """Return whether there are enough rows to train a model."""
    return train_moments is not None and train_moments.count >= MIN_TRAINING_ROWS


@dataclass(frozen=True)
class Scaler:
    """Standardizes features to mean 0 and population variance 1. Constant features become 0."""

    features: Sequence[str]
    mean: np.ndarray
    deviation: np.ndarray

    @classmethod
    def fit(cls, feature_cols: Sequence[str], train_moments: Moments) -> Scaler:
        return cls(feature_cols, train_moments.mean[:-1], train_moments.deviation[:-1])

    @property
    def factors(self) -> np.ndarray:
        return np.divide(
            1, self.deviation, out=np.zeros(len(self.mean)), where=self.deviation > 0
        )

    def scores(self) -> dict[str, Column]:
        """Return a z-score expression for each feature."""
        return {
            name: (F.col(name) - float(mean)) / float(stddev) if stddev else F.lit(0.0)
            for name, mean, stddev in zip(
                self.features, self.mean, self.deviation, strict=True
            )
        }


@dataclass(frozen=True)
class LinearModel:
    """An ordinary least squares model with an intercept; ``weights`` apply to the z-scores."""

    scaler: Scaler
    weights: np.ndarray
    target_mean: float
    is_unique: bool

    weight_kind = "coefficient"

    @classmethod
    def fit(cls, feature_cols: Sequence[str], train_moments: Moments) -> LinearModel:
        """Solve the normal equations, using the minimum-norm solution if they are rank deficient."""
        scaler = Scaler.fit(feature_cols, train_moments)
        factors = scaler.factors
        correlations = train_moments.covariance[:-1, :-1] * np.outer(factors, factors)
        target_covariance = train_moments.covariance[:-1, -1] * factors
        weights, _, rank, _ = np.linalg.lstsq(
            correlations, target_covariance, rcond=_RANK_TOLERANCE
        )
        weights = np.where(factors > 0, weights, 0.0)
        return cls(
            scaler,
            weights,
            float(train_moments.mean[-1]),
            bool(rank == len(feature_cols)),
        )

    @property
    def coefficients(self) -> np.ndarray:
        """The coefficients in the original feature units."""
        return self.weights * self.scaler.factors

    @property
    def intercept(self) -> float:
        return self.target_mean - float(self.coefficients @ self.scaler.mean)

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a ``prediction`` column."""
        z_scores = self.scaler.scores().values()
        weights = self.weights.tolist()
        terms = (
            z_score * weight for z_score, weight in zip(z_scores, weights, strict=True)
        )
        return df.withColumn("prediction", sum(terms, F.lit(self.target_mean)))

    def bias(self, moments: Moments) -> float:
        """Compute the mean error (prediction minus target) from a dataset's moments."""
        shift = self.coefficients @ (moments.mean[:-1] - self.scaler.mean)
        return float(self.target_mean + shift - moments.mean[-1])

    def mse(self, moments: Moments) -> float:
        """Compute the mean squared error from a dataset's moments: error variance plus squared bias."""
        error_weights = np.append(self.coefficients, -1.0)
        return (
            max(float(error_weights @ moments.covariance @ error_weights), 0.0)
            + self.bias(moments) ** 2
        )

    def as_table(self, spark: SparkSession) -> DataFrame:
        """Serialize the model and its scaler to a single-row DataFrame."""
        scaler = self.scaler
        arrays = (
            scaler.mean.tolist(),
            scaler.deviation.tolist(),
            self.weights.tolist(),
        )
        row = (list(scaler.features), *arrays, self.target_mean, self.is_unique)
        return create_small_dataframe(spark, [row], _SAVED_MODEL_SCHEMA)

    @classmethod
    def from_table(cls, model_df: DataFrame) -> LinearModel:
        """Deserialize a model from the output of :meth:`as_table`."""
        row = model_df.first()
        scaler = Scaler(row.features, np.array(row.mean), np.array(row.deviation))
        return cls(scaler, np.array(row.weights), row.target_mean, row.is_unique)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model and its scaler to a new directory."""
        self.as_table(spark).write.json(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LinearModel:
        """Load a model written by :meth:`save`."""
        return cls.from_table(
            spark.read.json(path, schema=_SAVED_MODEL_SCHEMA, mode="FAILFAST")
        )


def fit_linear_model(
    df: DataFrame,
    feature_cols: Sequence[str],
    target_col: str,
    frequency_col: str | None = None,
) -> LinearModel | None:
    """Fit on rows without nulls, weighted by ``frequency_col``. Return ``None`` if there are too few."""
    columns = [*feature_cols, target_col]
    complete_df = df.dropna(subset=columns)
    moments = pool_moments(
        compute_moments_by_group(
            complete_df, columns, F.lit(True), frequency_col
        ).values()
    )
    return LinearModel.fit(feature_cols, moments) if has_enough_rows(moments) else None


def coefficient_table(spark: SparkSession, model: LinearModel | None) -> DataFrame:
    """Return each term's raw and standardized coefficient, or no rows if ``model`` is ``None``."""
    terms = []
    if model is not None:
        terms += zip(
            model.scaler.features, model.coefficients, model.weights, strict=True
        )
        terms.append(("intercept", model.intercept, model.target_mean))
    return create_small_dataframe(
        spark, terms, "term string, coefficient double, standardized double"
    )


def holdout_by_year(
    df: DataFrame,
    feature_cols: Sequence[str],
    target_col: str,
    frequency_col: str | None = None,
) -> DataFrame:
    """Run leave-one-year-out validation. Metrics are null without enough rows or a unique fit."""
    columns = [*feature_cols, target_col]
    moments_by_year = compute_moments_by_group(
        df.dropna(subset=columns), columns, "year", frequency_col
    )
    results = []
    for year, test in moments_by_year.items():
        train = pool_moments(
            moments
            for other_year, moments in moments_by_year.items()
            if other_year != year
        )
        metrics = (None, None, None)
        if (
            has_enough_rows(train)
            and (model := LinearModel.fit(feature_cols, train)).is_unique
        ):
            metrics = (model.bias(test), model.mse(test), test.r2(model.mse(test)))
        results.append((year, train.count if train else 0, test.count, *metrics))
    schema = "year int, train_rows bigint, test_rows bigint, bias double, mse double, r2 double"
    return create_small_dataframe(df.sparkSession, results, schema)
