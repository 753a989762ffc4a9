"""Tests for loads and merges. All input data, including the malformed files, is synthetic."""

import logging
import os
from collections import Counter
from dataclasses import replace

import pytest

from placewise.ingest import deliveries, loads, queries, updates
from placewise.ingest import sql as ingest_sql
from placewise.plans.sql import ANALYSIS_MART
from placewise.sources import sql as source_sql
from placewise.sources.disability import FACT_COLUMNS
from placewise.sources.feeds import read_feed
from placewise.sources.inbox import read_deliveries, read_api_responses
from placewise.sources.study import FeedStudy, StoredStudy
from placewise.stores import Stores
from placewise.stores.exports import CsvExport
from placewise.stores.landing import LandingStore
from tests.comparing import (
    SPARK_JOB_ERRORS,
    assert_matches_sql,
    assert_same_rows,
    run_sql,
)
from tests.feeds import (
    BYTE_ORDER_MARK,
    utc_datetime,
    make_response_body,
    write_csv_feed,
    write_csv_sources,
)
from tests.test_csv_files import write_csv_file

INCOME_HEADER = (
    "Year,Stratification, Characteristic ,Population Thousands,Median Income."
)


@pytest.fixture
def stores(spark, tmp_path):
    return Stores.at(spark, tmp_path / "store")


@pytest.fixture
def sources(tmp_path, odd_dir):
    return loads.SourceLocations(**write_csv_sources(tmp_path, odd_dir))


def save(path, text):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text, encoding="utf-8")


def stop(*arguments):
    raise InterruptedError


def test_load_income_normalizes_headers_and_keeps_unknown_columns(stores, tmp_path):
    text = f"{BYTE_ORDER_MARK}{INCOME_HEADER},No.\r\n2019,Region ,,12,NaN,007\r\n"
    assert loads.load_income(stores.tables, write_csv_file(tmp_path, text)) == [
        ("income_data", "written", 1)
    ]
    assert stores.tables.read("income_data").first().asDict() == {
        "year": 2019,
        "stratification": "Region ",
        "characteristic": None,
        "population_thousands": 12,
        "median_income": None,
        "no": "007",
    }


@pytest.mark.parametrize(
    "text, error",
    [
        (f"{INCOME_HEADER},No.,no\n", ValueError),
        (f"{INCOME_HEADER},YEAR\n", ValueError),
        ("Year,Median Income\n", ValueError),
        ("", ValueError),
        (f"{INCOME_HEADER}\n2019,Region\n", SPARK_JOB_ERRORS),
    ],
    ids=["collision", "same name", "missing columns", "no header", "cut record"],
)
def test_invalid_source_aborts_load(stores, tmp_path, text, error):
    with pytest.raises(error):
        loads.load_income(stores.tables, write_csv_file(tmp_path, text))
    assert stores.tables.names() == []


def test_load_health_unpivots_place_columns_into_place_names(stores, tmp_path):
    text = 'Year,METRIC,Demographic,north_vale,Isle of Ash,"St. O\'Ka`i, East"\n2019,m,,1,N/A,3\n'
    loads.load_health(stores.tables, write_csv_file(tmp_path, text), layout="long")
    values_by_place = {"North Vale": 1.0, "Isle of Ash": None, "St. O'Ka`i, East": 3.0}
    expected = [(2019, "m", None, *item) for item in values_by_place.items()]
    assert_same_rows(stores.tables.read("health_data"), expected)


def test_education_rows_have_unique_ids(spark, data_dir):
    education_df = queries.ingest_education(spark, data_dir)
    expected_sql = f"SELECT * EXCLUDE (fetch_id, fetched_at, item_no) FROM ({source_sql.EDUCATION})"
    assert education_df.dtypes[0] == ("_id", "string")
    assert_matches_sql(education_df.drop("_id"), expected_sql, data_dir)
    assert (
        education_df.select("_id").dropna().distinct().count() == education_df.count()
    )


def test_failed_requests_are_logged_and_quarantined(spark, stores, odd_dir, caplog):
    failed_df = read_feed(spark, odd_dir, "education_payloads").filter(
        "http_status = 503"
    )
    with caplog.at_level(logging.WARNING):
        assert loads.load_education(stores, failed_df) == []
    assert stores.tables.names() == stores.documents.collections() == []
    assert "1 set aside as request_failed" in caplog.text
    assert (
        stores.quarantine.read("education_rejects").first().raw_text
        == failed_df.first().body
    )


def test_unreadable_documents_and_malformed_lines_are_quarantined(
    spark, stores, odd_dir
):
    documents_df = read_feed(spark, odd_dir, "education_docs")
    result = loads.copy_documents(stores, documents_df)
    quarantined_df = stores.quarantine.read("unreadable_documents")
    assert result.row_count + quarantined_df.count() == documents_df.count()
    assert loads.copy_documents(stores, documents_df.limit(1)) == result._replace(
        action="skipped"
    )

    report_df = deliveries.audit_files(
        read_feed(spark, odd_dir, "landed_files"), stores.quarantine
    )
    malformed_df = stores.quarantine.read(deliveries.AUDITED_LINES_TABLE)
    reported_counts_df = report_df.filter("malformed > 0").select(
        "file_id", "malformed"
    )
    assert_same_rows(malformed_df.groupBy("file_id").count(), reported_counts_df)
    assert malformed_df.filter("line = 'short'").first().line_no == 4


def test_deliveries_are_loaded_exactly_once_after_interruption(
    spark, stores, odd_dir, tmp_path
):
    df = read_feed(spark, odd_dir, "landed_files")
    landing = LandingStore(spark, tmp_path / "in")
    df = df.withColumn("file_name", df.file_id.cast("string"))
    landing.receive(df.filter("file_id < 13"))
    patched_stores = Stores.at(spark, tmp_path / "store")
    patched_stores.quarantine.append = stop
    with pytest.raises(InterruptedError):
        deliveries.load_landed(landing, patched_stores)

    landing.receive(df)
    deliveries.load_landed(landing, stores)
    deliveries.load_landed(landing, patched_stores)
    for name, expected_sql in [
        ("delivered_facts", ingest_sql.DELIVERED_FACTS),
        ("delivered_income", ingest_sql.DELIVERED_INCOME),
        ("delivered_health", ingest_sql.DELIVERED_HEALTH_CELLS),
    ]:
        assert_matches_sql(
            stores.tables.read(name).drop("batch"), expected_sql, odd_dir
        )


def test_full_refresh_removes_stale_data(spark, stores, sources):
    report = loads.refresh(stores, sources).collect()
    stores.tables.create("stale", spark.range(1))
    stores.documents.append("education_data", spark.range(5), "stale")
    assert_same_rows(loads.refresh(stores, sources), report)
    assert stores.tables.sizes() == {
        name: count for store, name, count in report if store == "tables"
    }
    assert len(stores.tables.names()) == 7


def test_resumed_load_does_not_lose_or_duplicate_rows(spark, stores, sources, tmp_path):
    truncated_path = write_csv_file(
        tmp_path, f"{INCOME_HEADER}\n2019,Region,Coast,1,2\n2019,Reg"
    )
    with pytest.raises(SPARK_JOB_ERRORS):
        loads.load_missing_tables(stores, replace(sources, income=truncated_path))
    stores.tables.drop("education_data")
    fact_files = stores.tables.read("disability_stats").inputFiles()

    resumed = loads.load_missing_tables(
        stores, replace(sources, disability="no longer there")
    )
    written_tables = {name for name, action, _ in resumed if action == "written"}
    assert written_tables == {"income_data", "education_data"}
    assert stores.tables.read("disability_stats").inputFiles() == fact_files
    uninterrupted = loads.load_missing_tables(
        Stores.at(spark, tmp_path / "other"), sources
    )
    assert [result.row_count for result in resumed] == [
        result.row_count for result in uninterrupted
    ]


def test_preview_returns_subset_of_facts(spark, data_dir):
    expected_dtypes, fact_rows = run_sql(source_sql.FACTS, data_dir)
    preview_df = queries.preview_facts(spark, data_dir)
    row_counts = Counter(map(tuple, preview_df.collect()))
    assert preview_df.dtypes == expected_dtypes
    assert row_counts.total() == min(100, len(fact_rows)) and row_counts <= Counter(
        fact_rows
    )


def test_year_overwrite_is_idempotent_and_can_clear_partition(spark, stores, odd_dir):
    tables = stores.tables
    facts_df = FeedStudy(spark, odd_dir).facts()
    loads.write_fact_tables(tables, lambda: facts_df)
    for _ in range(2):
        updates.overwrite_year_partition(tables, facts_df, 2021)
        assert_same_rows(
            tables.read("disability_stats").select(*FACT_COLUMNS), facts_df
        )
    updates.overwrite_year_partition(tables, facts_df.filter("year = 2020"), 2021)
    other_years_df = facts_df.filter("NOT year <=> 2021")
    assert_same_rows(
        tables.read("disability_stats").select(*FACT_COLUMNS), other_years_df
    )


@pytest.mark.parametrize("limit", ["10MB", "-1"])
def test_fact_merge_is_order_independent_and_idempotent(
    spark, settings, stores, odd_dir, limit
):
    facts_df = FeedStudy(spark, odd_dir).facts("published_at", "row_id")
    newer = "year(published_at) >= 2022"
    older = "year(published_at) < 2022"
    with settings({"spark.sql.autoBroadcastJoinThreshold": limit}):
        for batch_filter in (newer, f"{older} AND year IS NULL", older, "false", newer):
            updates.merge_revisions(stores.tables, facts_df.filter(batch_filter))
    merged_df = stores.tables.read("disability_stats").select("row_id", *FACT_COLUMNS)
    assert_matches_sql(merged_df, ingest_sql.LATEST_FACT_VERSIONS, odd_dir)


def test_education_merge_is_order_independent_and_idempotent(spark, stores, odd_dir):
    documents_df = read_feed(spark, odd_dir, "education_docs").filter(
        "collection_name = 'education_data'"
    )
    payloads_df = read_feed(spark, odd_dir, "education_payloads")
    for batch_filter in (
        "fetch_id > 4",
        "fetch_id <= 4",
        "fetch_id = 5",
        "fetch_id = 4",
    ):
        updates.init_current_education(stores.tables, documents_df)
        updates.merge_education(stores.tables, payloads_df.filter(batch_filter))
    merged_df = stores.tables.read("education_current").drop("action", "arrival")
    assert_matches_sql(
        merged_df,
        f"SELECT * EXCLUDE (action) FROM ({ingest_sql.MERGED_EDUCATION})",
        odd_dir,
    )


def test_repeated_education_merge_preserves_action_column(spark, stores, odd_dir):
    documents_df = read_feed(spark, odd_dir, "education_docs")
    updates.init_current_education(
        stores.tables, documents_df.filter("collection_name = 'education_data'")
    )
    for _ in range(2):
        updates.merge_education(
            stores.tables, read_feed(spark, odd_dir, "education_payloads")
        )
    merged_df = stores.tables.read("education_current").drop("arrival")
    assert_matches_sql(merged_df, ingest_sql.MERGED_EDUCATION, odd_dir)


def test_year_overwrite_refreshes_lookup_tables(spark, stores, odd_dir):
    facts_df = FeedStudy(spark, odd_dir).facts().filter("year = 2021")
    loads.write_fact_tables(stores.tables, lambda: facts_df)
    updated_df = facts_df.withColumn("category", facts_df.year.cast("string"))
    updates.overwrite_year_partition(stores.tables, updated_df, 2021)
    assert_same_rows(stores.tables.read("categories"), [("2021",)])


def test_refresh_with_invalid_source_leaves_stores_unchanged(
    spark, stores, sources, tmp_path
):
    stores.tables.create("kept", spark.range(1))
    bad_path = str(tmp_path / "mistyped")
    for override in (
        {"income": bad_path},
        {"education": bad_path},
        {"disability": sources.income},
    ):
        with pytest.raises((*SPARK_JOB_ERRORS, ValueError)):
            loads.refresh(stores, replace(sources, **override))
    assert stores.tables.names() == ["kept"]


@pytest.mark.parametrize("failing_store", ["documents", "quarantine"])
def test_api_responses_are_appended_exactly_once_when_inbox_changes(
    spark, stores, tmp_path, failing_store
):
    inbox = tmp_path / "replies"
    save(
        inbox / "2019" / "a.json",
        make_response_body(["Alder", "1", "01"], ["Birch", "2", "02"], ["cut"]),
    )
    patched_stores = Stores.at(spark, tmp_path / "store")
    getattr(patched_stores, failing_store).append = stop
    with pytest.raises(InterruptedError):
        loads.load_education(patched_stores, read_api_responses(spark, str(inbox)))

    save(
        inbox / "2020" / "b.json",
        make_response_body(["Alder", "3", "01"], ["Birch", "many", "02"]),
    )
    os.utime(inbox / "2019" / "a.json", (0, 0))
    fresh_stores = Stores.at(spark, tmp_path / "fresh")
    for target in (stores, stores, fresh_stores):
        assert (
            loads.load_education(target, read_api_responses(spark, str(inbox)))[
                0
            ].row_count
            == 3
        )
    for read_output in (
        lambda s: s.tables.read("education_data"),
        lambda s: s.documents.read("education_data").drop("doc_id"),
        lambda s: s.quarantine.read("education_rejects").drop("batch"),
    ):
        assert_same_rows(read_output(stores), read_output(fresh_stores))


def test_rerun_does_not_reread_landed_files_or_add_empty_batch(
    spark, settings, tmp_path
):
    inbox = tmp_path / "in box"
    landing = LandingStore(spark, tmp_path / "landing")
    save(inbox / "income" / "old.csv", "Year\n" + "2019\n" * 100)
    landing.receive(read_deliveries(spark, str(inbox)))
    save(inbox / "income" / "new + 5%.csv", "Year\n2020\n")
    with settings({"spark.sql.sources.binaryFile.maxLength": "100"}):
        for action in ("stored", "skipped"):
            report_df = landing.receive(read_deliveries(spark, str(inbox)))
            expected = [("income/old.csv", "skipped"), ("income/new + 5%.csv", action)]
            assert_same_rows(report_df.select("file_name", "action"), expected)
    assert len(landing.batches()) == 2


def test_loads_nested_deliveries_and_logs_unknown_datasets(spark, tmp_path, caplog):
    for name in (
        "income/2024/a.csv",
        "income/late/2024/a.csv",
        "weather/a.csv",
        "a.csv",
    ):
        save(tmp_path / "inbox" / name, "Year\n2019\n")
    files_df = read_deliveries(spark, str(tmp_path / "inbox"))
    row_counts_df = deliveries.land_and_load(files_df, str(tmp_path / "store"))
    assert row_counts_df.filter("name = 'delivered_income'").first().row_count == 2
    assert "2 files not loaded, with status unknown_dataset" in caplog.text


def test_switching_to_long_layout_rewrites_only_health_data(
    stores, sources, tmp_path, odd_dir
):
    tables = stores.tables
    local_health_path = write_csv_feed(tmp_path, odd_dir, "health_local")
    loads.load_health(tables, sources.health, local_health_path)
    expected = StoredStudy(tables).health_cells().collect()
    local_health_files = tables.read("local_health_data").inputFiles()
    for action in ("written", "skipped"):
        results = loads.load_health(tables, sources.health, layout="long")
        assert results == [("health_data", action, len(expected))]
        assert_same_rows(StoredStudy(tables).health_cells(), expected)
    assert tables.read("local_health_data").inputFiles() == local_health_files


def test_mart_update_is_resumable_and_idempotent(spark, tmp_path, odd_dir, monkeypatch):
    def update_mart():
        directories = str(tmp_path / "export"), str(tmp_path / "store")
        return queries.update_published_mart(
            spark, odd_dir, *directories, utc_datetime(2024, hour=2)
        )

    original_replace = CsvExport.replace
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(
            CsvExport,
            "replace",
            lambda self, df: stop() if self.folder() else original_replace(self, df),
        )
        update_mart()
    resumed_rows = update_mart().collect()
    assert {row.action for row in resumed_rows} == {"inserted", "refreshed", "kept"}
    rerun_df = update_mart()
    assert_same_rows(rerun_df, resumed_rows)
    assert_matches_sql(rerun_df.drop("action"), ANALYSIS_MART, odd_dir)
    assert CsvExport(spark, tmp_path / "export").read().columns == rerun_df.columns[:-1]


def test_export_deletes_only_versions_written_by_same_instance(spark, tmp_path):
    CsvExport(spark, tmp_path).replace(spark.range(1))
    save(tmp_path / "version-000002" / "unfinished.csv", "id\n7\n")
    export = CsvExport(spark, tmp_path)
    assert_same_rows(export.read(), [("0",)])
    for row_count in (2, 3):
        export.replace(spark.range(row_count))
    assert export.read().count() == 3
    assert sorted(int(version_dir.name[-6:]) for version_dir in tmp_path.iterdir()) == [
        1,
        2,
        4,
    ]
