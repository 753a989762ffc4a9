"""Evaluation reports that reuse an experiment's trained models and are empty if it has none."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce
from statistics import fmean, pstdev

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placewise.models.experiment import BOOSTING, LINEAR, MODELS, Experiment
from placewise.models.moments import pool_moments
from placewise.session import run_concurrently, create_small_dataframe


def _get_split_sizes(experiment: Experiment) -> tuple[int, int]:
    return experiment.training.count, experiment.test.count


def cross_validation(experiment: Experiment) -> DataFrame:
    """Return out-of-fold metrics for each model and training fold."""
    rows = []
    for trial in experiment.trials(MODELS, experiment.training_folds):
        moments = experiment.moments[trial.fold]
        rows.append(
            (
                trial.name,
                trial.fold,
                moments.count,
                moments.target_variance,
                trial.mse,
                trial.r2,
            )
        )
    schema = """model string, fold int, fold_rows bigint, target_variance double,
        mse double, r2 double"""
    return create_small_dataframe(experiment.spark, rows, schema)


def comparison(experiment: Experiment) -> DataFrame:
    """Return each model's test metrics and cross-validated R-squared, flagging the best model."""
    # Request all trials up front so they train concurrently.
    experiment.trials(MODELS, [experiment.test_fold, *experiment.training_folds])
    best_trial, rows = experiment.best(), []
    for trial in experiment.trials(MODELS, [experiment.test_fold]):
        cv_trials = experiment.trials([trial.name], experiment.training_folds)
        cv_scores = [cv_trial.r2 for cv_trial in cv_trials if cv_trial.r2 is not None]
        cv_stats = (fmean(cv_scores), pstdev(cv_scores)) if cv_scores else (None, None)
        rows.append(
            (
                trial.name,
                *_get_split_sizes(experiment),
                trial.mse,
                trial.r2,
                *cv_stats,
                trial is best_trial,
            )
        )
    schema = """model string, train_rows bigint, test_rows bigint, mse double, r2 double,
        cv_r2_mean double, cv_r2_std double, is_best boolean"""
    return create_small_dataframe(experiment.spark, rows, schema)


def train_and_test_errors(experiment: Experiment) -> DataFrame:
    """Return each model's train and test metrics, to show how much it overfits."""
    rows = []
    for trial in experiment.trials(MODELS, [experiment.test_fold]):
        metrics = (
            experiment.mse(trial.model, experiment.training_folds),
            trial.mse,
            trial.r2,
        )
        rows.append(
            (
                trial.name,
                *_get_split_sizes(experiment),
                experiment.test.target_variance,
                *metrics,
            )
        )
    schema = """model string, train_rows bigint, test_rows bigint, test_variance double,
        train_mse double, test_mse double, r2 double"""
    return create_small_dataframe(experiment.spark, rows, schema)


def explain_best_model(experiment: Experiment) -> DataFrame:
    """Rank the best model's coefficients or feature importances in descending order."""
    rows = []
    if best_trial := experiment.best():
        weights = dict(
            zip(experiment.features, best_trial.model.weights.tolist(), strict=True)
        )
        for rank, feature in enumerate(
            sorted(weights, key=weights.get, reverse=True), start=1
        ):
            rows.append(
                (
                    feature,
                    best_trial.name,
                    best_trial.model.weight_kind,
                    weights[feature],
                    rank,
                )
            )
    schema = "feature string, model string, kind string, weight double, weight_rank int"
    return create_small_dataframe(experiment.spark, rows, schema)


def actual_vs_predicted(experiment: Experiment, id_cols: Sequence[str]) -> DataFrame:
    """Return the test rows with the best model's predictions and the identity line's endpoints."""
    best_trial = experiment.best()
    model_name = best_trial.name if best_trial else LINEAR
    line_min, line_max = experiment.test.target_range if best_trial else (None, None)
    return (
        experiment.predictions(model_name)
        .filter("is_test")
        .select(
            F.lit(model_name).alias("model"),
            *id_cols,
            F.col(experiment.target).alias("actual"),
            F.col("prediction").alias("predicted"),
            F.lit(line_min).cast("double").alias("line_min"),
            F.lit(line_max).cast("double").alias("line_max"),
        )
    )


def loss_curve(experiment: Experiment) -> DataFrame:
    """Return train and test MSE per boosting iteration, flagging the lowest test MSE."""
    rows = []
    if trial := experiment.tested(BOOSTING):
        splits = (experiment.training_folds, [experiment.test_fold])
        jobs = [
            partial(trial.model.mse_by_trees, experiment.grid().cells(folds))
            for folds in splits
        ]
        train_losses, test_losses = run_concurrently(experiment.spark, jobs)
        best_index = test_losses.index(min(test_losses))
        for index, losses in enumerate(zip(train_losses, test_losses, strict=True)):
            rows.append(
                (index + 1, *_get_split_sizes(experiment), *losses, index == best_index)
            )
    schema = """round_no int, train_rows bigint, test_rows bigint, train_mse double,
        test_mse double, is_best boolean"""
    return create_small_dataframe(experiment.spark, rows, schema)


def errors_by_group(experiment: Experiment, group_col: str) -> DataFrame:
    """Return out-of-fold metrics for each model and ``group_col`` value.

    Groups must not span folds, and holding out any fold must leave enough training rows.
    """
    spark = experiment.spark
    if not experiment.moments:
        metrics_schema = (
            "bias double, mse double, overall_mse double, overall_r2 double"
        )
        return create_small_dataframe(
            spark,
            [],
            f"model string, {group_col} string, fold int, test_rows long, {metrics_schema}",
        )
    jobs = [
        partial(experiment.testing_on(fold).trials, MODELS, [fold])
        for fold in experiment.moments
    ]
    pooled_moments = pool_moments(experiment.moments.values())
    fold_sizes = [fold.count for fold in experiment.moments.values()]

    prediction_dfs = []
    for trials in zip(*run_concurrently(spark, jobs), strict=True):
        overall_mse = (
            sum(trial.mse * size for trial, size in zip(trials, fold_sizes))
            / pooled_moments.count
        )
        for trial in trials:
            predictions_df = trial.model.predict(
                experiment.rows.filter(F.col("fold") == trial.fold)
            )
            summary_cols = {
                "model": F.lit(trial.name),
                "overall_mse": F.lit(overall_mse),
                "overall_r2": F.lit(pooled_moments.r2(overall_mse)).cast("double"),
            }
            prediction_dfs.append(predictions_df.withColumns(summary_cols))
    error = F.col("prediction") - F.col(experiment.target)
    return (
        reduce(DataFrame.unionByName, prediction_dfs)
        .groupBy("model", group_col, "fold")
        .agg(
            F.count("*").alias("test_rows"),
            F.avg(error).alias("bias"),
            F.avg(error * error).alias("mse"),
            *(F.max(name).alias(name) for name in ("overall_mse", "overall_r2")),
        )
    )
