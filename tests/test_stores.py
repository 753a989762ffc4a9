import json

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from placewise.session import create_small_dataframe
from placewise.stores.database import Database
from placewise.stores.documents import DocumentStore
from placewise.stores.landing import LandingStore
from placewise.stores.tables import TableStore
from tests.comparing import SPARK_JOB_ERRORS, assert_same_rows
from tests.feeds import utc_datetime


@pytest.fixture
def tables(spark, tmp_path):
    return TableStore(spark, tmp_path / "it's a store")


def create_failing_df(spark):
    """Return a four-partition DataFrame whose last task raises an error."""
    return spark.range(0, 4, 1, 4).select(
        F.expr("if(id < 3, id, raise_error('stop')) AS id")
    )


def create_year_df(spark, *rows):
    return create_small_dataframe(spark, rows, "value string, year int")


def test_create_skips_existing_table(spark, tables):
    assert tables.create("numbers", spark.range(3)) == "written"
    assert tables.create("numbers", spark.range(9)) == "skipped"
    assert tables.sizes() == {"numbers": 3}
    assert TableStore(spark, tables.location).sizes() == {"numbers": 3}


def test_create_and_replace_are_atomic(spark, tables):
    with pytest.raises(SPARK_JOB_ERRORS):
        tables.create("numbers", create_failing_df(spark))
    assert tables.names() == []
    assert tables.create("numbers", spark.range(2)) == "written"
    with pytest.raises(SPARK_JOB_ERRORS):
        tables.replace("numbers", create_failing_df(spark))
    assert_same_rows(tables.read("numbers"), spark.range(2))


def test_replace_allows_self_overwrite_and_rejects_schema_mismatch(spark, tables):
    tables.replace("numbers", spark.range(3))
    tables.replace("numbers", tables.read("numbers").selectExpr("id + 1 AS id"))
    assert_same_rows(tables.read("numbers"), spark.range(1, 4))
    with pytest.raises(ValueError, match="differ"):
        tables.replace("numbers", spark.range(1).toDF("other"))


def test_replace_partitions_preserves_files_in_other_partitions(spark, tables):
    tables.create(
        "facts", create_year_df(spark, ("a", 2020), ("b", 2021), ("c", None)), ["year"]
    )
    files_2020 = {
        file for file in tables.read("facts").inputFiles() if "year=2020" in file
    }
    tables.replace_partitions(
        "facts", create_year_df(spark, ("B", 2021), ("C", None), ("D", -1)), ["year"]
    )
    replaced_partitions = [
        folder.rsplit("/", 1)[1] for folder in tables.unused_folders()
    ]
    assert replaced_partitions == ["year=2021", "year=__HIVE_DEFAULT_PARTITION__"]
    tables.reclaim("facts")
    assert tables.unused_folders() == []
    assert_same_rows(
        tables.read("facts"), [("a", 2020), ("B", 2021), ("C", None), ("D", -1)]
    )
    assert files_2020 and files_2020 <= set(tables.read("facts").inputFiles())


def test_append_is_idempotent_per_batch(spark, tables):
    assert tables.append("log", spark.range(2), "first") == "written"
    assert tables.append("log", spark.range(5), "first") == "skipped"
    with pytest.raises(SPARK_JOB_ERRORS):
        tables.append("log", create_failing_df(spark), "second")
    assert tables.append("log", spark.range(1), "second") == "written"
    assert_same_rows(tables.read("log"), [(0, "first"), (1, "first"), (0, "second")])


def test_table_names_are_not_interpreted_as_sql_or_paths(spark, tables):
    tables.create("kept", spark.range(1))
    # Synthetic unsafe names, including SQL injection and path traversal attempts.
    for name in ["kept; DROP TABLE kept", "`kept`", "../kept", "default.kept", ""]:
        assert tables.drop(name) == "missing"
        with pytest.raises(ValueError, match="table name"):
            tables.create(name, spark.range(1))
    assert tables.names() == ["kept"]


def test_drop_all_does_not_affect_other_stores(spark, tables, tmp_path):
    other_store = TableStore(spark, tmp_path / "neighbour")
    for store in (tables, other_store):
        store.create("numbers", spark.range(1))
    assert [tables.drop_all(), tables.drop_all()] == ["dropped", "empty"]
    assert other_store.sizes() == {"numbers": 1}
    with pytest.raises(ValueError, match="lies at"):
        TableStore(spark, tmp_path / "elsewhere", database=other_store.database)


def test_rejects_existing_store_missing_from_catalog(spark, tables):
    tables.create("numbers", spark.range(1))
    with pytest.raises(ValueError, match="does not know"):
        TableStore(spark, tables.location, database="stranger")


def test_drop_all_deletes_only_folders_from_current_run(spark, tmp_path):
    TableStore(spark, tmp_path).create("earlier", spark.range(1))
    tables = TableStore(spark, tmp_path)
    tables.create("own", spark.range(1))
    assert tables.unused_folders() == []
    tables.drop_all()
    assert list((tmp_path / "own").iterdir()) == []
    assert tables.unused_folders() == [
        f"file:{path}" for path in (tmp_path / "earlier").iterdir()
    ]
    assert list((tmp_path / "earlier").glob("*/*.parquet"))


def test_sql_returns_typed_results_and_raises_on_invalid_query(spark, tables):
    tables.create("numbers", spark.range(5))
    result = tables.sql(
        "SELECT avg(id) AS mean FROM numbers WHERE id > :least", {"least": 1}
    )
    assert (result.dtypes, result.toPandas()["mean"].tolist()) == (
        [("mean", "double")],
        [3.0],
    )
    with pytest.raises(AnalysisException):
        tables.sql("SELECT * FROM absent")
    assert spark.catalog.currentDatabase() == "default"


def test_document_append_is_ordered_and_idempotent(spark, tmp_path):
    documents = DocumentStore(spark, tmp_path)
    documents.append("pending", spark.range(0), "empty")
    assert documents.collections() == [] and documents.first("pending").isEmpty()
    for batch_id, df in [
        ("a", spark.range(7, 10)),
        ("b", spark.range(2)),
        ("a", spark.range(9)),
    ]:
        documents.append("Notes/1", df, batch_id)
    stored_rows = sorted(documents.read("Notes/1").collect())
    assert [json.loads(row.doc)["id"] for row in stored_rows] == [7, 8, 9, 0, 1]
    assert len({row.doc_id for row in stored_rows}) == 5
    assert documents.first("Notes/1").collect() == stored_rows[:1]


def test_dropped_collection_is_recreated_empty(spark, tmp_path):
    documents = DocumentStore(spark, tmp_path)
    for name in ("a b", "A B"):
        documents.append(name, spark.range(3), "batch")
    assert [documents.drop("a b"), documents.drop("a b")] == ["dropped", "missing"]
    documents.append("a b", spark.range(1), "batch")
    assert_same_rows(documents.sizes(), [("a b", 1), ("A B", 3)])
    with pytest.raises(ValueError, match="empty document store"):
        documents.restore(documents.read_all())
    assert [documents.drop_all(), documents.drop_all()] == ["dropped", "empty"]


def test_landing_store_deduplicates_by_file_name(spark, tmp_path):
    def create_files_df(*rows):
        schema = "file_id bigint, file_name string, content string, landed_at timestamp"
        return create_small_dataframe(
            spark, [(*row, utc_datetime(2024)) for row in rows], schema
        )

    landing = LandingStore(spark, tmp_path)
    files_df = create_files_df(
        (1, "a", None), (2, "a", "é"), (3, "a", None), (4, "b", None), (5, "c", "")
    )
    expected = [
        ("failed", None),
        ("stored", 2),
        ("skipped", None),
        ("failed", None),
        ("stored", 0),
    ]
    assert [row[2:] for row in sorted(landing.receive(files_df).collect())] == expected
    assert landing.receive(files_df).where("action = 'stored'").isEmpty()
    actions_df = landing.receive(create_files_df((0, "a", "other"), (6, "b", "now")))
    assert_same_rows(actions_df, [(0, "a", "skipped", None), (6, "b", "stored", 3)])
    contents = dict(landing.files().select("file_name", "content").collect())
    assert contents == {"a": "é", "b": "now", "c": ""}


def test_database_create_is_atomic(spark):
    database = Database.embedded(spark)
    with pytest.raises(SPARK_JOB_ERRORS):
        database.create("numbers", create_failing_df(spark))
    assert database.names() == []
    assert database.create("numbers", spark.range(100)) == "written"
    assert database.create("numbers", spark.range(5)) == "skipped"
    assert database.names() == ["numbers"]
    assert_same_rows(database.read("numbers"), spark.range(100))
    partitioned_df = database.read("numbers", split_by="id")
    assert_same_rows(partitioned_df, spark.range(100))
    assert partitioned_df.select(F.spark_partition_id()).distinct().count() == 8
    assert database.query('SELECT max("id") AS top FROM numbers').first()[0] == 99
    with pytest.raises(SPARK_JOB_ERRORS):
        database.query("SELECT * FROM absent")
    assert [database.drop("numbers"), database.drop("numbers")] == [
        "dropped",
        "missing",
    ]


def test_database_create_retries_after_duplicate_commits(spark, monkeypatch):
    database = Database.embedded(spark)
    duplicate_counts = iter([7, 0, 1, 1, 1])
    original_write = database._write

    def write_with_duplicates(table, df):
        return original_write(table, df.union(df.limit(next(duplicate_counts))))

    monkeypatch.setattr(database, "_write", write_with_duplicates)
    assert database.create("numbers", spark.range(20)) == "written"
    assert_same_rows(database.read("numbers"), spark.range(20))
    with pytest.raises(RuntimeError, match="did not arrive whole"):
        database.create("others", spark.range(20))
    assert database.names() == ["numbers"]


def test_database_drop_all_preserves_unlisted_tables(spark):
    database = Database.embedded(spark)
    spark.range(3).write.jdbc(database.options["url"], "theirs")
    database.create("ours", spark.range(1))
    assert [database.drop_all(["ours"]) for _ in range(2)] == ["dropped", "empty"]
    assert database.names() == ["theirs"]
    assert_same_rows(database.read("theirs"), spark.range(3))


def test_database_reads_jdbc_url_from_session_config(spark, settings):
    assert Database.from_settings(spark) is None
    database = Database.embedded(spark)
    database.create("numbers", spark.range(1))
    with settings({"spark.placewise.jdbc.url": database.options["url"]}):
        assert Database.from_settings(spark).names() == ["numbers"]
