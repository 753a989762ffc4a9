"""MLlib random forest and gradient boosting models trained on binned features."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from typing import ClassVar

import numpy as np
from pyspark.ml.regression import (
    GBTRegressionModel,
    GBTRegressor,
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placewise.functions.statistics import weighted_mean
from placewise.models.grid import BINS, GAP_EDGES, FeatureBins, TrainingGrid
from placewise.models.linear import Scaler
from placewise.models.moments import Moments
from placewise.session import create_small_dataframe

SEED = 42
NUM_TREES = 100
FOREST_DEPTH = 8
BOOSTING_DEPTH = 3
LEARNING_RATE = 0.1

# Each row updates a histogram in every tree. At deeper levels the histograms no longer fit in the
# CPU cache, so cap their memory per pass. This does not affect the splits.
_HISTOGRAM_MB = 4

_SAVED_INPUTS_SCHEMA = """features array<string>, mean array<double>, deviation array<double>,
    edges array<array<double>>, limits array<double>"""


@dataclass(frozen=True)
class TreeModel:
    """A trained ensemble with its feature bins and optional ``limits`` for clipping predictions."""

    bins: FeatureBins
    ensemble: RandomForestRegressionModel | GBTRegressionModel
    limits: tuple[float, float] | None = None

    weight_kind = "importance"
    ensemble_type: ClassVar[type]

    @property
    def weights(self) -> np.ndarray:
        """The feature importances: each feature's share of the reduction in squared error."""
        return self.ensemble.featureImportances.toArray()

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a ``prediction`` column."""
        return self._transform(self.bins.locate(df)).drop("features")

    def mse(self, cells_df: DataFrame) -> float:
        """Compute the exact row-level mean squared error from aggregated grid cells."""
        cell_mse = F.expr("variance + pow(label - prediction, 2)")
        return (
            self._transform(cells_df).agg(weighted_mean(cell_mse, "weight")).first()[0]
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the ensemble, scaler and bins to a new directory."""
        scaler = self.bins.scaler
        row = (
            scaler.features,
            scaler.mean,
            scaler.deviation,
            self.bins.edges,
            self.limits,
        )
        create_small_dataframe(spark, [row], _SAVED_INPUTS_SCHEMA).write.json(
            f"{path}/inputs"
        )
        self.ensemble.save(f"{path}/trees")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TreeModel:
        """Load a model written by :meth:`save`."""
        row = spark.read.json(
            f"{path}/inputs", schema=_SAVED_INPUTS_SCHEMA, mode="FAILFAST"
        ).first()
        scaler = Scaler(row.features, np.array(row.mean), np.array(row.deviation))
        return cls(
            FeatureBins(scaler, row.edges),
            cls.ensemble_type.load(f"{path}/trees"),
            row.limits,
        )

    def _transform(self, features_df: DataFrame) -> DataFrame:
        predictions_df = self.ensemble.transform(features_df)
        if self.limits is None:
            return predictions_df
        lower_bound, upper_bound = map(F.lit, self.limits)
        return predictions_df.withColumn(
            "prediction", F.least(F.greatest("prediction", lower_bound), upper_bound)
        )


class RandomForestModel(TreeModel):
    """Averages 100 trees, each trained on a bootstrap resample without feature subsampling."""

    ensemble_type = RandomForestRegressionModel

    @classmethod
    def fit(
        cls, grid: TrainingGrid, folds: Collection[int], train_moments: Moments
    ) -> RandomForestModel:
        """Train on the rows in ``folds``, which ``train_moments`` must describe."""
        estimator = RandomForestRegressor(
            numTrees=NUM_TREES,
            maxDepth=FOREST_DEPTH,
            maxBins=BINS + GAP_EDGES,
            featureSubsetStrategy="all",
            maxMemoryInMB=_HISTOGRAM_MB,
            seed=SEED,
        )
        ensemble = estimator.fit(grid.row_examples(folds, train_moments.count))
        # Clip to the target range; a mean of targets can only exceed it through floating-point error.
        return cls(grid.bins, ensemble, train_moments.target_range)


class GradientBoostingModel(TreeModel):
    """Boosts 100 depth-3 trees: the first fits the target, the rest fit residuals at learning rate 0.1."""

    ensemble_type = GBTRegressionModel

    @classmethod
    def fit(
        cls, grid: TrainingGrid, folds: Collection[int], train_moments: Moments
    ) -> GradientBoostingModel:
        """Train on the rows in ``folds``, which ``train_moments`` must describe."""
        estimator = GBTRegressor(
            maxIter=NUM_TREES,
            maxDepth=BOOSTING_DEPTH,
            maxBins=BINS + GAP_EDGES,
            # MLlib fits each tree to twice the residual, so the step size is half the learning rate.
            stepSize=LEARNING_RATE / 2,
            weightCol="weight",
            seed=SEED,
        )
        return cls(
            grid.bins, estimator.fit(grid.cell_examples(folds, train_moments.count))
        )

    def mse_by_trees(self, cells_df: DataFrame) -> list[float]:
        """Compute :meth:`mse` after each boosting iteration."""
        within_cell_variance = cells_df.agg(
            weighted_mean("variance", "weight")
        ).first()[0]
        return [
            mse + within_cell_variance
            for mse in self.ensemble.evaluateEachIteration(cells_df, "squared")
        ]
