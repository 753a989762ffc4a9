"""Test that writes partitioned by year skip the per-task sort, even in an external session."""

from contextlib import ExitStack

import pytest

from placewise.ingest import queries
from placewise.session import create_small_dataframe, unsorted_writes
from placewise.stores.tables import TableStore

MAX_FILE_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"


def test_sort_is_disabled_until_last_unsorted_writes_context_exits(
    spark, tmp_path, sorts_before_writing
):
    store = TableStore(spark, tmp_path)
    store.create(
        "facts",
        create_small_dataframe(spark, [(1, 2020)], "id bigint, year int"),
        ["year"],
    )

    def plan_has_sort():
        explain_sql = "EXPLAIN INSERT INTO facts SELECT id, int(id % 3) FROM range(9)"
        return "Sort [" in store.sql(explain_sql).first()[0]

    assert plan_has_sort()
    with ExitStack() as outer_stack:
        outer_stack.enter_context(unsorted_writes(spark))
        with pytest.raises(InterruptedError), unsorted_writes(spark):
            outer_stack.close()
            assert not plan_has_sort()
            raise InterruptedError
    assert plan_has_sort()


def test_unsorted_writes_preserves_configured_writer_limit(spark, settings):
    with settings({MAX_FILE_WRITERS_KEY: "3"}):
        with unsorted_writes(spark):
            assert spark.conf.get(MAX_FILE_WRITERS_KEY) == "3"
        assert spark.conf.get(MAX_FILE_WRITERS_KEY) == "3"


@pytest.mark.parametrize(
    "query",
    [
        queries.sql_over_stored_tables,
        queries.table_lifecycle,
        queries.table_profiles,
        queries.reload_year,
        queries.stored_analysis_mart,
    ],
)
def test_facts_are_written_without_sorting(spark, odd_dir, sorts_before_writing, query):
    query(spark, odd_dir)
    assert sorts_before_writing and not any(sorts_before_writing)
