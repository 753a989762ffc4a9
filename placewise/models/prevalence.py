"""Training datasets for the prevalence models, and the model reporting job."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placewise.models import reports
from placewise.models.experiment import (
    FOLDS,
    MODEL_TYPES,
    Experiment,
    Model,
    assign_folds,
    add_predictions,
)
from placewise.models.linear import (
    LinearModel,
    coefficient_table,
    fit_linear_model,
    holdout_by_year,
)
from placewise.models.trees import SEED
from placewise.operators.lookup import LookupTable
from placewise.operators.shuffling import with_random_position
from placewise.plans.facts import DriverLookup
from placewise.plans.mart import (
    COPIES,
    DRIVERS,
    MEASURES,
    ROW_KEY,
    MartSources,
    build_compact_mart,
    expand_mart_with_keys,
)
from placewise.plans.prevalence import NAME_YEAR, PREVALENCE
from placewise.plans.report import write_results
from placewise.sources.study import Study
from placewise.workspace import materialize

SAVED_MODEL = "linear_model"
SAVED_WINNER = "best_model"
SCORED_MART = "scored_mart"

# Minimum number of training places required to evaluate a model on held-out places.
MIN_TRAINING_PLACES = 10


def assign_mart_folds(compact_df: DataFrame) -> DataFrame:
    """Split the mart rows that have all four measures into a test set and five training folds."""
    return assign_folds(
        expand_mart_with_keys(compact_df.dropna(subset=MEASURES)), ROW_KEY
    )


def mart_experiment(compact_df: DataFrame) -> Experiment:
    """Build an experiment predicting yearly prevalence per place, with a random 20% test split."""
    return Experiment(assign_mart_folds(compact_df), DRIVERS, PREVALENCE, ROW_KEY)


def build_place_experiment(compact_df: DataFrame) -> Experiment:
    """Build a five-fold experiment on complete mart rows, grouped by place; empty if too few places."""
    complete_df = materialize(compact_df.dropna(subset=MEASURES))
    places_df = with_random_position(
        complete_df.select("state_name").distinct(), ["state_name"], SEED
    )
    fold = (F.col("position") % len(FOLDS) + FOLDS[0]).cast("int").alias("fold")
    fold_lookup = LookupTable(places_df.select("state_name", fold), ["state_name"])
    place_count = fold_lookup.table.count()
    has_enough_places = (
        place_count - math.ceil(place_count / len(FOLDS)) >= MIN_TRAINING_PLACES
    )
    folds_df = expand_mart_with_keys(
        fold_lookup.attach(complete_df, "inner").filter(F.lit(has_enough_places))
    )
    return Experiment(folds_df, DRIVERS, PREVALENCE, ROW_KEY, test_fold=None)


def build_fact_experiment(study: Study) -> Experiment:
    """Build an experiment predicting individual prevalence facts, holding out the latest year."""
    facts_df = DriverLookup(study).complete_facts(study.prevalence_facts("row_id"))
    folds_df = facts_df.select(
        "row_id", F.col("year").alias("fold"), *DRIVERS, "data_value"
    )
    return Experiment(folds_df, DRIVERS, "data_value", ["row_id"], test_fold=None)


def fit_mart_model(compact_df: DataFrame) -> LinearModel | None:
    """Fit a linear model on the mart rows that have all four measures."""
    return fit_linear_model(compact_df, DRIVERS, PREVALENCE, COPIES)


def evaluate_mart_holdout(compact_df: DataFrame) -> DataFrame:
    """Run leave-one-year-out validation of the linear model on the mart."""
    return holdout_by_year(compact_df, DRIVERS, PREVALENCE, COPIES)


def save_mart_model(compact_df: DataFrame, path: str) -> LinearModel | None:
    """Fit a model with :func:`fit_mart_model`, save it to ``path`` and return the reloaded model."""
    model = fit_mart_model(compact_df)
    if model is None:
        return None
    model.save(compact_df.sparkSession, path)
    return LinearModel.load(compact_df.sparkSession, path)


def _get_rows_missing_prevalence(compact_df: DataFrame) -> DataFrame:
    return expand_mart_with_keys(
        compact_df.filter(F.col(PREVALENCE).isNull()).dropna(subset=DRIVERS)
    )


def estimate_missing(compact_df: DataFrame, model: LinearModel | None) -> DataFrame:
    """Score the mart rows that have all drivers but a null prevalence."""
    return add_predictions(
        _get_rows_missing_prevalence(compact_df).select(*NAME_YEAR, *DRIVERS), model
    )


def load_best_model(
    spark: SparkSession, report_dir: str
) -> tuple[str | None, Model | None]:
    """Load a report's best model as ``(name, model)``, or ``(None, None)`` if there is none."""
    best_row = (
        spark.read.parquet(f"{report_dir}/model_comparison").filter("is_best").first()
    )
    if best_row is None:
        return None, None
    return best_row.model, MODEL_TYPES[best_row.model].load(
        spark, f"{report_dir}/{SAVED_WINNER}"
    )


def write_model_report(study: Study, output_dir: str) -> dict[str, DataFrame]:
    """Train each model once, write all model reports and return them keyed by name.

    The best model is saved, then reloaded to score the mart. The linear model fitted on the full
    mart is also saved.
    """
    spark = study.spark
    compact_df = materialize(build_compact_mart(MartSources.of(study)))
    experiment = mart_experiment(compact_df)
    linear_model = save_mart_model(compact_df, f"{output_dir}/{SAVED_MODEL}")
    saved_reports = write_results(
        spark,
        output_dir,
        model_comparison=reports.comparison(experiment),
        cross_validation_folds=reports.cross_validation(experiment),
        best_model_explanation=reports.explain_best_model(experiment),
        actual_vs_predicted=reports.actual_vs_predicted(experiment, NAME_YEAR),
        boosting_loss_curve=reports.loss_curve(experiment),
        linear_coefficients=coefficient_table(spark, linear_model),
        year_holdout_validation=evaluate_mart_holdout(compact_df),
    )
    if best_trial := experiment.best():
        best_trial.model.save(spark, f"{output_dir}/{SAVED_WINNER}")
    model_name, best_model = load_best_model(spark, output_dir)

    df = experiment.split().unionByName(
        _get_rows_missing_prevalence(compact_df), allowMissingColumns=True
    )
    df = df.select(
        *NAME_YEAR,
        *MEASURES,
        "is_test",
        F.lit(model_name).cast("string").alias("model"),
    )
    return saved_reports | write_results(
        spark, output_dir, **{SCORED_MART: add_predictions(df, best_model)}
    )
