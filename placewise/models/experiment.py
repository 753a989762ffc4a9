"""Split data into folds, train the three models and evaluate each on held-out data."""

from __future__ import annotations

import copy
from collections.abc import Collection, Sequence
from functools import partial
from threading import Lock
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placewise.models.grid import FeatureBins, TrainingGrid
from placewise.models.linear import LinearModel, Scaler, has_enough_rows
from placewise.models.moments import Moments, compute_moments_by_group, pool_moments
from placewise.models.trees import (
    SEED,
    GradientBoostingModel,
    RandomForestModel,
    TreeModel,
)
from placewise.operators.shuffling import with_random_position
from placewise.session import run_concurrently
from placewise.workspace import materialize

LINEAR, FOREST, BOOSTING = MODELS = (
    "Linear Regression",
    "Random Forest",
    "Gradient Boosting",
)

# One row in five goes to the test set (fold 0). Training rows are assigned to folds 1 to 5.
NUM_FOLDS = 5
TEST_FOLD = 0
FOLDS = range(1, 6)

Model = LinearModel | TreeModel
MODEL_TYPES = {
    LINEAR: LinearModel,
    FOREST: RandomForestModel,
    BOOSTING: GradientBoostingModel,
}


def assign_folds(rows: DataFrame, keys: Sequence[str], seed: int = SEED) -> DataFrame:
    """Add a ``fold`` column, assigned round-robin in random order so that fold sizes are exact."""
    training_position = f"position - position DIV {NUM_FOLDS} - 1"
    fold = F.when(F.col("position") % NUM_FOLDS == 0, TEST_FOLD).otherwise(
        F.expr(f"int(({training_position}) % {len(FOLDS)}) + {FOLDS[0]}")
    )
    return (
        with_random_position(rows, keys, seed).withColumn("fold", fold).drop("position")
    )


def add_predictions(rows: DataFrame, model: Model | None) -> DataFrame:
    """Add the model's ``prediction`` column. The result is empty if ``model`` is ``None``."""
    if model is None:
        return rows.withColumn("prediction", F.lit(None).cast("double")).limit(0)
    return model.predict(rows)


class FoldResult(NamedTuple):
    """A trained model and its metrics on the held-out fold."""

    name: str
    fold: int
    model: Model
    mse: float
    r2: float | None


class Experiment:
    """Trains and evaluates models that predict ``target``.

    ``rows`` must have a ``fold`` column, contain no nulls and be uniquely identified by ``keys``.
    ``test_fold`` is held out of all training; ``None`` selects the highest fold. Models are trained
    lazily and cached. No models are trained if there are fewer than ten training rows.
    """

    def __init__(
        self,
        rows: DataFrame,
        features: Sequence[str],
        target: str,
        keys: Sequence[str],
        test_fold: int | None = TEST_FOLD,
    ):
        self.spark = rows.sparkSession
        self.rows = materialize(rows)
        self.features = list(features)
        self.target = target
        self.keys = list(keys)

        self.moments = compute_moments_by_group(self.rows, [*features, target], "fold")
        self._hold_out(
            max(self.moments, default=TEST_FOLD) if test_fold is None else test_fold
        )

    def testing_on(self, fold: int) -> Experiment:
        """Return a copy that holds out ``fold`` and fits its own scaler and bins."""
        experiment = copy.copy(self)
        experiment._hold_out(fold)
        return experiment

    def split(self) -> DataFrame:
        """Return the rows with an ``is_test`` flag."""
        return self.rows.withColumn("is_test", F.col("fold") == self.test_fold)

    def standardized(self, output_cols: Sequence[str]) -> DataFrame:
        """Return :meth:`split` with feature z-scores based on the training set (null if empty)."""
        if self.training is None:
            return self.split().withColumns(
                dict.fromkeys(output_cols, F.lit(None).cast("double"))
            )
        z_scores = Scaler.fit(self.features, self.training).scores().values()
        return self.split().withColumns(dict(zip(output_cols, z_scores, strict=True)))

    def trials(
        self, model_names: Sequence[str], folds: Sequence[int]
    ) -> list[FoldResult]:
        """Evaluate each named model on each of ``folds``, training uncached models concurrently."""
        if not has_enough_rows(self.training):
            return []
        trial_keys = [
            (model_name, fold) for model_name in model_names for fold in folds
        ]
        jobs = [
            partial(self._run_trial, *key)
            for key in trial_keys
            if key not in self._trials
        ]
        for trial in run_concurrently(self.spark, jobs):
            self._trials[trial.name, trial.fold] = trial
        return [self._trials[key] for key in trial_keys]

    def tested(self, model_name: str) -> FoldResult | None:
        """Return the test set result of the named model, fitted on the full training set."""
        return next(iter(self.trials([model_name], [self.test_fold])), None)

    def best(self) -> FoldResult | None:
        """Return the result with the highest test set R², breaking ties by ``MODELS`` order."""
        test_results = self.trials(MODELS, [self.test_fold])
        return max(
            test_results,
            key=lambda trial: (trial.r2 is not None, trial.r2 or 0),
            default=None,
        )

    def predictions(self, model_name: str) -> DataFrame:
        """Return :meth:`split` with the ``prediction`` of the model fitted on the training set."""
        trial = self.tested(model_name)
        return add_predictions(self.split(), trial.model if trial else None)

    def mse(self, model: Model, folds: Collection[int]) -> float:
        """Return the model's mean squared error on the given folds."""
        is_linear = isinstance(model, LinearModel)
        return model.mse(self._pooled(folds) if is_linear else self.grid().cells(folds))

    def grid(self) -> TrainingGrid:
        """Return the grid shared by all tree models, with bins fitted on the training set only."""
        with self._grid_lock:
            if self._grid is None:
                training_df = self.rows.filter(F.col("fold") != self.test_fold)
                bins = FeatureBins.fit(
                    training_df, Scaler.fit(self.features, self.training)
                )
                self._grid = TrainingGrid(self.rows, bins, self.target, self.keys)
            return self._grid

    def _hold_out(self, test_fold: int) -> None:
        self.test_fold = test_fold
        self.training_folds = [fold for fold in self.moments if fold != test_fold]
        self.training = self._pooled(self.training_folds)
        self.test = self.moments.get(test_fold)

        self._trials: dict[tuple[str, int], FoldResult] = {}
        self._grid: TrainingGrid | None = None
        self._grid_lock = Lock()

    def _pooled(self, folds: Collection[int]) -> Moments | None:
        return pool_moments(self.moments[fold] for fold in folds)

    def _fit(self, model_name: str, folds: Collection[int]) -> Model:
        if model_name not in MODELS:
            raise ValueError(f"the models are {MODELS}, not {model_name!r}")
        if model_name == LINEAR:
            return LinearModel.fit(self.features, self._pooled(folds))
        return MODEL_TYPES[model_name].fit(self.grid(), folds, self._pooled(folds))

    def _run_trial(self, model_name: str, fold: int) -> FoldResult:
        model = self._fit(
            model_name,
            [train_fold for train_fold in self.training_folds if train_fold != fold],
        )
        mse = self.mse(model, [fold])
        return FoldResult(model_name, fold, model, mse, self.moments[fold].r2(mse))
