"""Streaming jobs. Each takes raw streaming DataFrames and returns the queries it started."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from placewise.functions.numbers import read_double
from placewise.functions.statistics import correlation
from placewise.functions.text import empty_as_null
from placewise.models.experiment import add_predictions
from placewise.models.linear import LinearModel
from placewise.operators.correlation import merge_moments
from placewise.operators.lookup import LookupTable
from placewise.operators.pruning import (
    build_id_range_predicate,
    filter_possible_matches,
    filter_definite_non_matches,
)
from placewise.plans.education import EDUCATION_RATE, mean_rates
from placewise.plans.facts import SCORED_COLUMNS, DriverLookup
from placewise.plans.health import no_doctor_by_place
from placewise.plans.prevalence import NAME_YEAR, PLACE_YEAR, YEAR, prevalence_by
from placewise.sources import education, health
from placewise.sources.disability import FACT_TABLE, prevalence_facts, typed_facts
from placewise.streaming.target import StreamTarget, start_all
from placewise.workspace import materialize, staged

PREVALENCE_TABLE = "current_prevalence"
NO_DOCTOR_TABLE = "current_no_doctor_rates"
LOAD_COUNTS_TABLE = "daily_load_counts"
LATEST_EDUCATION_TABLE = "latest_education"
CORRELATION_TABLE = "education_correlation"
SCORES_TABLE = "fact_scores"
STREAMED_REJECTS_TABLE = "streamed_education_rejects"

_SECONDS_PER_DAY = 86400


def append_new_facts(raw_df: DataFrame, target: StreamTarget) -> list[StreamingQuery]:
    """Append new facts to the fact table, dropping duplicates no matter how late they arrive.

    Rows with the same ``row_id`` are exact duplicates. Batches are deduplicated against the table
    itself, because streaming deduplication would keep every row ID in state indefinitely and send
    all copies of a row to one task. Duplicates are detected from IDs alone, and rows known to be
    unique are written without a shuffle.
    """
    tables = target.stores.tables

    def deduplicate_batch(batch_df: DataFrame) -> DataFrame:
        duplicate_ids_df = (
            batch_df.groupBy("row_id").count().filter("count > 1").select("row_id")
        )
        existing_ids_df = duplicate_ids_df.limit(0)
        if tables.exists(FACT_TABLE):
            batch_lookup = LookupTable(batch_df.select("row_id").distinct(), ["row_id"])
            existing_df = tables.read(FACT_TABLE).filter(
                build_id_range_predicate(batch_lookup.table, "row_id")
            )
            existing_ids_df = materialize(
                batch_lookup.attach(existing_df.select("row_id"), "left_semi")
            )
        duplicate_ids_df = materialize(duplicate_ids_df.union(existing_ids_df))
        deduplicated_df = filter_possible_matches(
            batch_df, duplicate_ids_df, "row_id"
        ).distinct()
        # Sorting by ID keeps min/max statistics tight so later batches can skip row groups and pages.
        deduplicated_df = deduplicated_df.join(
            existing_ids_df, "row_id", "left_anti"
        ).sortWithinPartitions("row_id")
        return filter_definite_non_matches(
            batch_df, duplicate_ids_df, "row_id"
        ).unionByName(deduplicated_df)

    return [
        target.append(FACT_TABLE, typed_facts(raw_df, ["row_id"]), deduplicate_batch)
    ]


def track_prevalence(raw_df: DataFrame, target: StreamTarget) -> list[StreamingQuery]:
    """Maintain the running prevalence and fact count per place and year."""
    prevalence_df = prevalence_by(typed_facts(raw_df), PLACE_YEAR).drop("value_count")
    return [target.keep_current(PREVALENCE_TABLE, prevalence_df, PLACE_YEAR)]


def track_no_doctor_rates(
    wide_df: DataFrame, long_df: DataFrame, target: StreamTarget
) -> list[StreamingQuery]:
    """Maintain the share of adults without a doctor per place and year from both health feeds."""
    rates_df = no_doctor_by_place(health.union_health_cells(wide_df, long_df))
    return [target.keep_current(NO_DOCTOR_TABLE, rates_df, ["year", "state"])]


def track_load_counts(raw_df: DataFrame, target: StreamTarget) -> list[StreamingQuery]:
    """Count received, withheld, unreadable and usable rows per UTC release day and category."""
    days_since_epoch = F.floor(F.unix_seconds("published_at") / _SECONDS_PER_DAY).cast(
        "int"
    )
    parsed_df = raw_df.select(
        F.date_from_unix_date(days_since_epoch).alias("release_day"),
        empty_as_null("category").alias("category"),
        empty_as_null("data_value").alias("text"),
        read_double("data_value").alias("number"),
    )
    key_cols = ["release_day", "category"]
    counts_df = parsed_df.groupBy(*key_cols).agg(
        F.count("*").alias("received"),
        (F.count("*") - F.count("text")).alias("withheld"),
        (F.count("text") - F.count("number")).alias("unreadable"),
        F.count("number").alias("usable"),
    )
    output_df = counts_df.withColumn("year", F.year("release_day"))
    return [target.keep_current(LOAD_COUNTS_TABLE, output_df, key_cols)]


def track_latest_education(
    payloads_df: DataFrame, target: StreamTarget
) -> list[StreamingQuery]:
    """Maintain the latest education record per place and year, and quarantine rejected records."""
    key_cols = ["year", "state"]
    value_cols = ["state_code", education.PERCENT]
    accepted_df = education.extract_accepted_records(payloads_df).dropna(
        subset=key_cols
    )
    aggregated_df = accepted_df.groupBy(*key_cols).agg(
        F.max(F.struct(*education.ARRIVAL_ORDER, *value_cols)).alias("newest"),
        F.count("*").alias("versions"),
    )
    latest_df = aggregated_df.select(
        *key_cols, *(f"newest.{name}" for name in ["fetch_id", *value_cols]), "versions"
    )
    quarantine = target.stores.quarantine
    return start_all(
        lambda: target.keep_current(LATEST_EDUCATION_TABLE, latest_df, key_cols),
        lambda: target.append(
            STREAMED_REJECTS_TABLE, payloads_df, education.rejected_items, quarantine
        ),
    )


def _place_moments(facts_df: DataFrame, rates_df: DataFrame) -> DataFrame:
    """Compute moments of rate (x) and value (y) per place and year, where the rate is constant."""
    stats_df = facts_df.groupBy(*NAME_YEAR).agg(
        F.count("data_value").alias("pairs"),
        F.avg("data_value").alias("mean_y"),
        F.var_pop("data_value").alias("variance"),
        F.min("data_value").alias("min_y"),
        F.max("data_value").alias("max_y"),
    )
    moments = F.expr(f"""struct(
        pairs, {EDUCATION_RATE} AS mean_x, mean_y, 0D AS sxx, pairs * variance AS syy, 0D AS sxy,
        {EDUCATION_RATE} AS min_x, {EDUCATION_RATE} AS max_x, min_y, max_y)""")
    return (
        stats_df.filter("pairs > 0")
        .join(rates_df, NAME_YEAR)
        .select("year", moments.alias("moments"))
    )


def track_education_correlation(
    raw_df: DataFrame, education_df: DataFrame, target: StreamTarget
) -> list[StreamingQuery]:
    """Maintain the yearly correlation between prevalence values and their place's education rate.

    Each micro-batch is aggregated by place before joining to the rates, and its moments are merged
    with the stored moments. The table records the last batch ID so replayed batches are skipped.
    """
    tables = target.stores.tables
    rates_df = materialize(mean_rates(education_df).dropna())

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        moments_df = _place_moments(batch_df, rates_df)
        if tables.exists(CORRELATION_TABLE):
            existing_df = tables.read(CORRELATION_TABLE)
            if not existing_df.filter(F.col("last_batch") >= batch_id).isEmpty():
                return
            tables.reclaim(CORRELATION_TABLE)
            moments_df = existing_df.select(*moments_df.columns).union(moments_df)
        with staged(tables.spark, moments_df) as staged_moments_df:
            merged_df = merge_moments(staged_moments_df, YEAR).select(
                "year",
                "moments.pairs",
                correlation().alias("correlation"),
                "moments",
                F.lit(batch_id).cast("bigint").alias("last_batch"),
            )
            tables.replace(CORRELATION_TABLE, merged_df)

    prevalence_df = prevalence_facts(raw_df).select(*NAME_YEAR, "data_value")
    return [target.each_batch(CORRELATION_TABLE, prevalence_df, merge_batch)]


def score_facts(
    raw_df: DataFrame,
    driver_lookup: DriverLookup,
    model: LinearModel | None,
    target: StreamTarget,
) -> list[StreamingQuery]:
    """Append each incoming prevalence fact with its model prediction and residual."""

    def score_batch(batch_df: DataFrame) -> DataFrame:
        residual = (F.col("data_value") - F.col("prediction")).alias("residual")
        predictions_df = add_predictions(driver_lookup.complete_facts(batch_df), model)
        return predictions_df.select(*SCORED_COLUMNS, "prediction", residual)

    prevalence_df = prevalence_facts(raw_df, ["row_id"]).select(*SCORED_COLUMNS)
    return [target.append(SCORES_TABLE, prevalence_df, score_batch)]
