"""Entry points that run the streaming jobs on a directory of raw feeds.

Each processes all available files and returns its output table. Reusing a ``target`` resumes
from its checkpoint; omitting it starts a new run in a scratch directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from placewise.models.linear import LinearModel
from placewise.models.prevalence import SAVED_MODEL, fit_mart_model
from placewise.plans.facts import DriverLookup
from placewise.plans.mart import MartSources, build_compact_mart
from placewise.sources.disability import FACT_COLUMNS, FACT_TABLE
from placewise.sources.study import FeedStudy, Study
from placewise.stores.tables import BATCH_COLUMN, TableStore
from placewise.streaming import jobs
from placewise.streaming.target import StreamTarget, await_all
from placewise.workspace import create_scratch_dir


def _get_or_create_target(
    spark: SparkSession, target: StreamTarget | None
) -> StreamTarget:
    return target or StreamTarget.at(spark, create_scratch_dir(spark))


def _move_year_first(rows: DataFrame) -> DataFrame:
    return rows.select("year", *(name for name in rows.columns if name != "year"))


def _load_or_fit_model(tables: TableStore, study: Study) -> LinearModel | None:
    """Load the saved linear model, first fitting it on the mart and saving it if none exists."""
    if not tables.exists(SAVED_MODEL):
        model = fit_mart_model(build_compact_mart(MartSources.of(study)))
        if model is None:
            return None
        tables.create(SAVED_MODEL, model.as_table(tables.spark))
    return LinearModel.from_table(tables.read(SAVED_MODEL))


def stream_ingest_disability(
    spark: SparkSession, data_dir: str, target: StreamTarget | None = None
) -> DataFrame:
    """Ingest the disability stream and return the deduplicated fact table."""
    target = _get_or_create_target(spark, target)
    await_all(
        jobs.append_new_facts(target.arriving(data_dir, "disability_raw"), target)
    )
    return target.stores.tables.read(FACT_TABLE).select("row_id", *FACT_COLUMNS)


def stream_prevalence(
    spark: SparkSession, data_dir: str, target: StreamTarget | None = None
) -> DataFrame:
    """Return the running prevalence and fact count per place and year."""
    target = _get_or_create_target(spark, target)
    await_all(
        jobs.track_prevalence(target.arriving(data_dir, "disability_raw"), target)
    )
    return _move_year_first(target.stores.tables.read(jobs.PREVALENCE_TABLE))


def stream_no_doctor_rates(
    spark: SparkSession, data_dir: str, target: StreamTarget | None = None
) -> DataFrame:
    """Return the running share of adults without a doctor from the wide and long health feeds."""
    target = _get_or_create_target(spark, target)
    wide_df, long_df = (
        target.arriving(data_dir, feed) for feed in ("health_wide", "health_local")
    )
    await_all(jobs.track_no_doctor_rates(wide_df, long_df, target))
    return _move_year_first(target.stores.tables.read(jobs.NO_DOCTOR_TABLE))


def stream_daily_load_counts(
    spark: SparkSession, data_dir: str, target: StreamTarget | None = None
) -> DataFrame:
    """Return data quality counts per release day and category."""
    target = _get_or_create_target(spark, target)
    await_all(
        jobs.track_load_counts(target.arriving(data_dir, "disability_raw"), target)
    )
    return target.stores.tables.read(jobs.LOAD_COUNTS_TABLE).drop("year")


def stream_education_latest(
    spark: SparkSession, data_dir: str, target: StreamTarget | None = None
) -> DataFrame:
    """Return the latest education record and version count per place and year."""
    target = _get_or_create_target(spark, target)
    payloads_df = target.arriving(data_dir, "education_payloads")
    await_all(jobs.track_latest_education(payloads_df, target))
    return _move_year_first(target.stores.tables.read(jobs.LATEST_EDUCATION_TABLE))


def stream_education_correlation(
    spark: SparkSession, data_dir: str, target: StreamTarget | None = None
) -> DataFrame:
    """Return the running yearly correlation of streamed prevalence with static education rates."""
    target = _get_or_create_target(spark, target)
    raw_df = target.arriving(data_dir, "disability_raw")
    await_all(
        jobs.track_education_correlation(
            raw_df, FeedStudy(spark, data_dir).education(), target
        )
    )
    return target.stores.tables.read(jobs.CORRELATION_TABLE).select(
        "year", "pairs", "correlation"
    )


def stream_fact_scoring(
    spark: SparkSession, data_dir: str, target: StreamTarget | None = None
) -> DataFrame:
    """Score incoming facts with the mart's linear model and return predictions and residuals.

    The model is fitted and saved on the first run and reused on later runs.
    """
    target = _get_or_create_target(spark, target)
    study = FeedStudy(spark, data_dir)
    model = _load_or_fit_model(target.stores.tables, study)
    raw_df = target.arriving(data_dir, "disability_raw")
    await_all(jobs.score_facts(raw_df, DriverLookup(study), model, target))
    return target.stores.tables.read(jobs.SCORES_TABLE).drop(BATCH_COLUMN)
