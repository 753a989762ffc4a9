"""Test that streams produce the same tables regardless of micro-batch boundaries and restarts."""

import os
import time
from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException

from placewise.ingest.loads import load_education
from placewise.ingest.sql import EDUCATION_REJECTS
from placewise.sources.feeds import read_feed, stream_feed
from placewise.streaming import jobs, queries, sql
from placewise.streaming.target import StreamTarget, await_all
from tests import feeds
from tests.comparing import assert_matches_sql, assert_same_rows

NUM_PARTS = 3
SECONDS_PER_YEAR = 365 * 86400


class CrashingTarget(StreamTarget):
    """Target that forces a replay by failing between a batch write and its checkpoint commit."""

    def each_batch(self, table, stream_df, write_batch, *args, **kwargs):
        def write_then_fail(batch_df, batch_id):
            write_batch(batch_df, batch_id)
            raise InterruptedError

        return super().each_batch(table, stream_df, write_then_fail, *args, **kwargs)


class FeedArrivalSimulator:
    """Write the edge-case feeds, delivering ``streamed_feeds`` one part file at a time.

    Modification times are a year apart, so an out-of-order part simulates a very late file.
    """

    def __init__(self, folder, streamed_feeds):
        self.folder = folder
        self.streamed = streamed_feeds
        self.rows = feeds.make_edge_case_rows()
        folder.mkdir()
        for feed, rows in self.rows.items():
            if feed in streamed_feeds:
                (folder / f"{feed}.parquet").mkdir()
            else:
                feeds.write_feed(folder / f"{feed}.parquet", feed, rows)

    def deliver(self, *parts):
        for part in parts:
            for feed in self.streamed:
                path = self.folder / f"{feed}.parquet" / f"{part}.parquet"
                feeds.write_feed(
                    path,
                    feed,
                    self.rows[feed][part::NUM_PARTS] if part < NUM_PARTS else [],
                )
                os.utime(path, (0, time.time() - (NUM_PARTS - part) * SECONDS_PER_YEAR))
        return str(self.folder)


def run_with_crash_recovery(spark, tmp_path, query, streamed_feeds):
    simulator = FeedArrivalSimulator(tmp_path / "feeds", streamed_feeds)
    store_dir = tmp_path / "store"
    query(spark, simulator.deliver(2), StreamTarget.at(spark, store_dir))
    with pytest.raises(StreamingQueryException, match="InterruptedError"):
        query(spark, simulator.deliver(0), CrashingTarget.at(spark, store_dir))
    query(spark, simulator.deliver(1), StreamTarget.at(spark, store_dir))
    return query(spark, simulator.deliver(NUM_PARTS), StreamTarget.at(spark, store_dir))


@pytest.mark.parametrize(
    "query, statement, streamed",
    [
        (queries.stream_ingest_disability, sql.DISTINCT_FACTS, ["disability_raw"]),
        (queries.stream_prevalence, sql.CURRENT_PREVALENCE, ["disability_raw"]),
        (queries.stream_daily_load_counts, sql.DAILY_LOAD_COUNTS, ["disability_raw"]),
        (
            queries.stream_education_correlation,
            sql.EDUCATION_CORRELATION_BY_YEAR,
            ["disability_raw"],
        ),
        (
            queries.stream_no_doctor_rates,
            sql.CURRENT_NO_DOCTOR_RATES,
            ["health_wide", "health_local"],
        ),
    ],
    ids=["facts", "prevalence", "load counts", "correlation", "no doctor"],
)
def test_late_files_and_replays_count_once(
    spark, tmp_path, odd_dir, query, statement, streamed
):
    assert_matches_sql(
        run_with_crash_recovery(spark, tmp_path, query, streamed), statement, odd_dir
    )


def test_keeps_latest_payloads_and_quarantines_rejects_once(spark, tmp_path, odd_dir):
    latest_df = run_with_crash_recovery(
        spark, tmp_path, queries.stream_education_latest, ["education_payloads"]
    )
    assert_matches_sql(latest_df, sql.CURRENT_EDUCATION, odd_dir)
    quarantine = StreamTarget.at(spark, tmp_path / "store").stores.quarantine
    rejects_df = quarantine.read(jobs.STREAMED_REJECTS_TABLE)
    assert_matches_sql(rejects_df.drop("raw_text", "batch"), EDUCATION_REJECTS, odd_dir)


def test_scores_each_fact_once_with_same_model(spark, tmp_path, odd_dir):
    scores_df = run_with_crash_recovery(
        spark, tmp_path, queries.stream_fact_scoring, ["disability_raw"]
    )
    single_run_df = queries.stream_fact_scoring(spark, odd_dir)
    assert_same_rows(
        scores_df.select("row_id", "data_value"),
        single_run_df.select("row_id", "data_value"),
    )
    predictions_df = scores_df.select("year", "state_name", "prediction").distinct()
    assert (
        predictions_df.count() == predictions_df.drop("prediction").distinct().count()
    )


def test_running_stream_processes_new_files_and_cleans_up_old_writes(
    spark, tmp_path, odd_dir
):
    simulator = FeedArrivalSimulator(tmp_path / "feeds", ["disability_raw"])
    target = StreamTarget.at(spark, tmp_path / "store", interval="100 milliseconds")
    raw_df = stream_feed(
        spark, simulator.deliver(0, 1), "disability_raw", files_per_batch=1
    )
    (streaming_query,) = jobs.track_prevalence(raw_df, target)
    try:
        streaming_query.processAllAvailable()
        simulator.deliver(2)
        streaming_query.processAllAvailable()
    finally:
        streaming_query.stop()
    tables = target.stores.tables
    prevalence_df = tables.sql(
        f"SELECT year, * EXCEPT (year) FROM {jobs.PREVALENCE_TABLE}"
    )
    assert_matches_sql(prevalence_df, sql.CURRENT_PREVALENCE, odd_dir)
    superseded_writes = {
        folder.split("/year=")[0] for folder in tables.unused_folders()
    }
    assert len(superseded_writes) == 1


def test_resume_fails_when_target_table_is_missing(spark, tmp_path):
    simulator = FeedArrivalSimulator(tmp_path / "feeds", ["disability_raw"])
    target = StreamTarget.at(spark, tmp_path / "store")
    queries.stream_prevalence(spark, simulator.deliver(0), target)
    target.stores.clear()
    raw_df = stream_feed(spark, simulator.deliver(1), "disability_raw")
    with pytest.raises(StreamingQueryException, match="is gone"):
        await_all(jobs.track_prevalence(raw_df, target))
    await_all(
        jobs.track_prevalence(
            raw_df, replace(target, progress_dir=str(tmp_path / "new"))
        )
    )
    assert target.stores.tables.names() == [jobs.PREVALENCE_TABLE]


def test_start_fails_on_populated_table_without_checkpoint(spark, tmp_path, odd_dir):
    target = StreamTarget.at(spark, tmp_path / "store")
    queries.stream_ingest_disability(spark, odd_dir, target)
    target_without_checkpoint = replace(target, progress_dir=str(tmp_path / "new"))
    with pytest.raises(RuntimeError, match="has no progress"):
        queries.stream_ingest_disability(spark, odd_dir, target_without_checkpoint)


def test_education_stream_starts_after_batch_load(spark, tmp_path, odd_dir):
    target = StreamTarget.at(spark, tmp_path / "store")
    load_education(target.stores, read_feed(spark, odd_dir, "education_payloads"))
    latest_df = queries.stream_education_latest(spark, odd_dir, target)
    assert_matches_sql(latest_df, sql.CURRENT_EDUCATION, odd_dir)


def test_failed_start_leaves_no_active_streams(spark, tmp_path, odd_dir):
    target = StreamTarget.at(spark, tmp_path / "store", interval="1 second")
    target.stores.quarantine.create(jobs.STREAMED_REJECTS_TABLE, spark.range(1))
    with pytest.raises(RuntimeError, match="has no progress"):
        queries.stream_education_latest(spark, odd_dir, target)
    assert spark.streams.active == []


def test_shuffles_only_rows_with_duplicate_ids(spark, tmp_path):
    unique_ids = list(range(300, 100, -1))
    folder = tmp_path / "disability_raw.parquet"
    folder.mkdir()
    for part, ids in enumerate([[1, 2], [7, None, 1, *unique_ids, 7, None, 7]]):
        rows = [feeds.make_disability_row(row_id=row_id) for row_id in ids]
        feeds.write_feed(folder / f"{part}.parquet", "disability_raw", rows)
        target = StreamTarget.at(spark, tmp_path / "store")
        facts_df = queries.stream_ingest_disability(spark, str(tmp_path), target)
    stored_ids = [row.row_id for row in facts_df.collect()]
    assert sorted(stored_ids, key=str) == sorted([1, 2, 7, None, *unique_ids], key=str)
    assert [row_id for row_id in stored_ids if row_id in unique_ids] == unique_ids
