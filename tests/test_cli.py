import os
import subprocess
import sys
from pathlib import Path

import pandas as pd
import pytest

import placewise
from placewise.cli import BATCH_QUERIES, STREAM_QUERIES, main
from placewise.ingest.sql import (
    LATEST_EDUCATION,
    LATEST_FACT_VERSIONS,
    LOADED_DELIVERY_SIZES,
)
from placewise.plans.sql import ANALYSIS_MART, TOP_STATES
from placewise.sources.csv_files import read_csv
from placewise.sources.sql import FACTS
from placewise.stores import Stores
from placewise.stores.database import Database
from placewise.streaming.sql import CURRENT_PREVALENCE
from tests.comparing import (
    SPARK_JOB_ERRORS,
    assert_matches_sql,
    assert_same_rows,
    run_sql,
)
from tests.conftest import JVM_OPTIONS
from tests.feeds import make_response_body, write_csv_feed, write_csv_sources
from tests.test_loads import save

PROJECT_ROOT = Path(placewise.__file__).parents[1]


@pytest.fixture
def run(spark, tmp_path_factory):
    """Return a function that runs a CLI job and reads its output as a DataFrame."""

    def run_job(*args):
        output = tmp_path_factory.mktemp("job") / "output"
        main([*args, f"--output={output}"], spark)
        return spark.read.parquet(str(output))

    return run_job


@pytest.fixture
def store(tmp_path):
    return f"--store={tmp_path}/store"


@pytest.fixture
def sources(tmp_path, odd_dir):
    paths = write_csv_sources(tmp_path, odd_dir)
    paths["local-health"] = write_csv_feed(tmp_path, odd_dir, "health_local")
    return [f"--{name}={path}" for name, path in paths.items()]


def test_loaded_tables_can_be_analysed_profiled_and_published(
    spark, run, settings, store, sources, tmp_path, odd_dir, capsys
):
    run("refresh", store, *sources)
    run("reload-year", "2021", store, sources[0])
    written_df = run("resume", store, *sources, "--health-layout=long").where(
        "action = 'written'"
    )
    assert [row.table_name for row in written_df.collect()] == ["health_data"]
    run("report", store, f"--results={tmp_path}/report")
    mart_df = spark.read.parquet(f"{tmp_path}/report/analysis_mart")
    assert_matches_sql(mart_df, ANALYSIS_MART, odd_dir)
    assert (
        read_csv(spark, f"{tmp_path}/report/analysis_mart_csv").count()
        == mart_df.count()
    )

    main(["profile", store], spark)
    assert capsys.readouterr().out.count('{"_id":') == 5

    with pytest.raises(ValueError, match="jdbc.url"):
        run("publish", store)
    database = Database.embedded(spark)
    for name in ("categories", "of_another_store"):
        database.create(name, spark.range(1))
    with settings({"spark.placewise.jdbc.url": database.options["url"]}):
        assert {row.action for row in run("publish", store, "--replace").collect()} == {
            "written"
        }
        assert {row.action for row in run("publish", store).collect()} == {"skipped"}
    assert len(database.names()) == 9 and "of_another_store" in database.names()
    assert len(database.query("SELECT * FROM disability_stats").columns) == 14


def test_update_jobs_run_on_empty_store(run, store, odd_dir, tmp_path):
    feeds = f"--feeds={odd_dir}"
    education = f"--education={odd_dir}/education_payloads.parquet"
    row_counts_df = run(
        "load-deliveries", store, f"--deliveries={odd_dir}/landed_files.parquet"
    )
    assert_matches_sql(row_counts_df, LOADED_DELIVERY_SIZES, odd_dir)
    run("merge-revisions", store, feeds)
    latest_ids_df = run("sql", store, "SELECT row_id FROM disability_stats")
    assert_matches_sql(
        latest_ids_df, f"SELECT row_id FROM ({LATEST_FACT_VERSIONS})", odd_dir
    )
    education_count = len(run_sql(LATEST_EDUCATION, odd_dir)[1])
    for _ in range(2):
        assert_same_rows(
            run("merge-education", store, education), [("inserted", education_count)]
        )
    since = "--since=2030-01-01T00:00+00:00"
    export = f"--export={tmp_path}/export"
    mart_count = len(run_sql(ANALYSIS_MART, odd_dir)[1])
    assert_same_rows(
        run("update-mart", store, feeds, export, since), [("kept", mart_count)]
    )


def test_inbox_files_are_loaded_exactly_once(run, store, tmp_path, caplog):
    # All files, including the malformed ones, are synthetic test data.
    inbox = tmp_path / "inbox"
    save(inbox / "income" / "colliding.csv", "No.,no\n1,2\n")
    save(inbox / "income" / "a.csv", "Characteristic,YEAR\nÎle,2019\ncut\n")
    save(
        inbox / "health" / "a.csv",
        "Year,Metric,Demographic,Alder,Birch\n2019,m,All,1,2\n",
    )
    run("load-deliveries", store, f"--deliveries={inbox}")
    save(inbox / "income" / "a.csv", "Year\n1999\n")
    save(inbox / "income" / "b.csv", "Year\n2020\n")
    counts_df = run("load-deliveries", store, f"--deliveries={inbox}").select(
        "name", "row_count"
    )
    assert dict(counts_df.collect()) == {
        "delivered_facts": 0,
        "delivered_health": 2,
        "delivered_income": 2,
        "malformed_lines": 1,
    }
    income_df = run("sql", store, "SELECT year, characteristic FROM delivered_income")
    assert_same_rows(income_df, [(2019, "Île"), (2020, None)])
    assert caplog.text.count("1 files not loaded, with status bad_header") == 1


def test_api_response_year_is_parsed_from_directory_name(run, store, tmp_path):
    save(
        tmp_path / "replies" / "2019" / "states.json",
        make_response_body(["Alder", "31.5", "02"]),
    )
    save(
        tmp_path / "replies" / "2020" / "states.json",
        "<html>An error page, made up</html>",
    )
    run("merge-education", store, f"--education={tmp_path}/replies")
    education_df = run("sql", store, "SELECT * EXCEPT (arrival) FROM education_current")
    assert_same_rows(education_df, [(2019, "Alder", "02", 31.5, "inserted")])

    save(tmp_path / "replies" / "stray.json", make_response_body())
    with pytest.raises(SPARK_JOB_ERRORS, match="outside a year's folder"):
        run("merge-education", store, f"--education={tmp_path}/replies")


def test_drop_removes_tables_from_inventory_and_leaves_unused_directories(
    spark, run, store, tmp_path
):
    stores = Stores.at(spark, tmp_path / "store")
    stores.tables.create("numbers", spark.range(2))
    stores.documents.append("notes", spark.range(3), "batch")
    table_row = ("tables", "numbers", 2)
    collection_row = ("documents", "notes", 3)
    assert_same_rows(run("inventory", store), [table_row, collection_row])
    assert run("unused", store).isEmpty()
    assert_same_rows(run("drop", store, "--table=absent"), [table_row, collection_row])
    assert_same_rows(run("drop", store, "--collection=notes"), [table_row])
    assert run("drop", store, "--all").isEmpty()
    assert run("unused", store).count() == 2


def test_explore_infers_schema_of_new_source(run, tmp_path):
    (tmp_path / "new.csv").write_text(
        "Year, Median Income ,No.\n2019,1.5,1\n2020,,N/A\n"
    )
    profile_df = run("explore", f"--csv={tmp_path}/new.csv").drop("table_name")
    expected = [
        ("year", "int", 2, 0),
        ("median_income", "double", 2, 1),
        ("no", "string", 2, 0),
    ]
    assert_same_rows(profile_df, expected)


def test_models_job_saves_reports_and_best_model(run, tmp_path, small_dir):
    comparison_df = run("models", f"--feeds={small_dir}", f"--results={tmp_path}")
    assert (
        len(list(tmp_path.glob("*/_SUCCESS"))) >= 9
        and (tmp_path / "best_model").is_dir()
    )
    assert comparison_df.where("is_best").count() == 1


def test_queries_and_streams_run_by_name(run, store, odd_dir):
    feeds = f"--feeds={odd_dir}"
    assert_matches_sql(run("query", "top_states", feeds), TOP_STATES, odd_dir)
    prevalence_df = run(
        "stream", "stream_prevalence", feeds, store, "--files-per-batch=1"
    )
    assert_matches_sql(prevalence_df, CURRENT_PREVALENCE, odd_dir)


def test_all_queries_are_documented():
    guide = (PROJECT_ROOT / "docs" / "queries.md").read_text(encoding="utf-8")
    assert [
        name for name in [*BATCH_QUERIES, *STREAM_QUERIES] if f"`{name}`" not in guide
    ] == []


def test_tables_persist_across_processes(tmp_path, odd_dir, sources):
    def run_process(*args):
        result = subprocess.run(
            [sys.executable, "-m", "placewise", *args, "--store=store", *sources],
            cwd=tmp_path,
            env=os.environ
            | {"PYTHONPATH": str(PROJECT_ROOT), "SPARK_SUBMIT_OPTS": JVM_OPTIONS},
            capture_output=True,
            timeout=300,
        )
        assert result.returncode == 0, result.stderr.decode()[-3000:]

    run_process("refresh")
    run_process("resume", "--output=resumed")
    report_pdf = pd.read_parquet(tmp_path / "resumed").set_index("table_name")
    assert list(report_pdf.action) == ["skipped"] * 8
    assert report_pdf.row_count["disability_stats"] == len(run_sql(FACTS, odd_dir)[1])
