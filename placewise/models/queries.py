"""Model queries over a directory of raw feeds. Each query trains only the models it needs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placewise.models import linear, prevalence, reports
from placewise.models.experiment import BOOSTING, FOREST, LINEAR, TEST_FOLD, Experiment
from placewise.plans.mart import (
    DRIVER_Z_SCORE_COLUMNS,
    MEASURES,
    MartSources,
    build_compact_mart,
)
from placewise.plans.prevalence import NAME_YEAR
from placewise.sources.study import FeedStudy
from placewise.workspace import materialize, create_scratch_dir

_SPLIT_COLUMNS = [*NAME_YEAR, *MEASURES, "is_test"]


def _build_compact_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_compact_mart(MartSources.of(FeedStudy(spark, data_dir)))


def _build_experiment(spark: SparkSession, data_dir: str) -> Experiment:
    return prevalence.mart_experiment(_build_compact_mart(spark, data_dir))


def split_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the complete mart rows deterministically, flagging exactly 20% as the test set."""
    folds_df = prevalence.assign_mart_folds(_build_compact_mart(spark, data_dir))
    return folds_df.withColumn("is_test", F.col("fold") == TEST_FOLD).select(
        *_SPLIT_COLUMNS
    )


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the train/test split with driver z-scores, fitting the scaler on training rows only."""
    z_score_cols = list(DRIVER_Z_SCORE_COLUMNS.values())
    return (
        _build_experiment(spark, data_dir)
        .standardized(z_score_cols)
        .select(*_SPLIT_COLUMNS, *z_score_cols)
    )


def linear_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the train/test split with linear regression predictions."""
    return (
        _build_experiment(spark, data_dir)
        .predictions(LINEAR)
        .select(*_SPLIT_COLUMNS, "prediction")
    )


def forest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the train/test split with random forest predictions."""
    return (
        _build_experiment(spark, data_dir)
        .predictions(FOREST)
        .select(*_SPLIT_COLUMNS, "prediction")
    )


def boosting_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the train/test split with gradient-boosted tree predictions."""
    return (
        _build_experiment(spark, data_dir)
        .predictions(BOOSTING)
        .select(*_SPLIT_COLUMNS, "prediction")
    )


def boosting_loss_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return train and test MSE per boosting iteration, for choosing the number of trees."""
    return reports.loss_curve(_build_experiment(spark, data_dir))


def cross_validation_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three models' per-fold metrics from five-fold cross-validation on the training set."""
    return reports.cross_validation(_build_experiment(spark, data_dir))


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare test and cross-validation metrics of the three prevalence models and flag the best."""
    return reports.comparison(_build_experiment(spark, data_dir))


def best_model_explanation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the drivers by their coefficient or feature importance in the best model."""
    return reports.explain_best_model(_build_experiment(spark, data_dir))


def actual_vs_predicted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actual prevalence and the best model's prediction for each test row."""
    return reports.actual_vs_predicted(_build_experiment(spark, data_dir), NAME_YEAR)


def model_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all model reports and return the mart scored by the saved best model."""
    output_dir = output_dir or create_scratch_dir(spark)
    saved_reports = prevalence.write_model_report(
        FeedStudy(spark, data_dir), output_dir
    )
    return saved_reports[prevalence.SCORED_MART]


def place_holdout_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the three models on each place, with all of its rows held out from training."""
    experiment = prevalence.build_place_experiment(_build_compact_mart(spark, data_dir))
    return reports.errors_by_group(experiment, "state_name")


def fact_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the three models on individual facts, using the latest year as the test set."""
    return reports.train_and_test_errors(
        prevalence.build_fact_experiment(FeedStudy(spark, data_dir))
    )


def linear_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change in prevalence per unit and per standard deviation of each driver."""
    model = prevalence.fit_mart_model(_build_compact_mart(spark, data_dir))
    return linear.coefficient_table(spark, model)


def year_holdout_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run leave-one-year-out validation of the linear model."""
    return prevalence.evaluate_mart_holdout(_build_compact_mart(spark, data_dir))


def score_missing_prevalence(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Fit and save the linear model, then score places and years with no published prevalence."""
    compact_df = materialize(_build_compact_mart(spark, data_dir))
    model_dir = model_dir or f"{create_scratch_dir(spark)}/{prevalence.SAVED_MODEL}"
    return prevalence.estimate_missing(
        compact_df, prevalence.save_mart_model(compact_df, model_dir)
    )
