import re

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from placewise.plans import facts, mart, queries, sql
from placewise.sources.sql import (
    ANY_DISABILITY,
    FACTS,
    INCOME,
    MEAN_PREVALENCE,
    PUBLISHED_FACTS,
)
from placewise.sources.study import FeedStudy
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    get_physical_plan,
    run_sql,
)
from tests.feeds import (
    NO_DOCTOR,
    make_disability_row,
    utc_datetime,
    make_response_body,
    write_feed,
    write_feeds,
)


def published_mart(spark, data_dir):
    return mart.build_published_mart(
        mart.build_compact_mart(mart.MartSources.of(FeedStudy(spark, data_dir)))
    )


@pytest.fixture
def one_place(tmp_path):
    """Write feeds where one place name has two codes and another lacks the prevalence stratum."""
    return write_feeds(
        tmp_path,
        disability_raw=[
            make_disability_row(data_value="2.67"),
            make_disability_row(data_value="2.68"),
            make_disability_row(data_value="99", stratification1="No Disability"),
            make_disability_row(locationabbr=None, data_value="10"),
            make_disability_row(
                locationabbr="AL", locationdesc="Alder", stratification1="No Disability"
            ),
        ],
        income_raw=[
            (2019, "Region", "Coast", 1, 100.0),
            (2019, "Region", "Plains", 3, 200.0),
        ],
        health_wide=[
            (2019, NO_DOCTOR, "All", 20.0),
            (2019, f"{NO_DOCTOR} by Sex", "Men", 30.0),
        ],
        health_local=[(2019, NO_DOCTOR, "All", "Elsewhere", 5.0)],
        education_payloads=[
            (
                1,
                2019,
                utc_datetime(2024),
                200,
                make_response_body(*[["North Vale", "35", "01"]] * 2),
            )
        ],
    )


def test_name_with_two_codes_fans_out_to_four_mart_rows(spark, one_place):
    shared_values = (2019, "North Vale", "North Vale", 25.0, 150.0, 35.0)
    assert_same_rows(
        queries.analysis_mart(spark, one_place),
        [(*shared_values, 2.68), (*shared_values, 10.0)] * 2,
    )


def test_fan_out_is_spread_across_partitions_and_skipped_for_averages(spark, one_place):
    rows = [
        make_disability_row(locationabbr=str(code), data_value=str(code))
        for code in range(400)
    ]
    write_feed(f"{one_place}/disability_raw.parquet", "disability_raw", rows)
    partition_counts_df = (
        published_mart(spark, one_place).groupBy(F.spark_partition_id()).count()
    )
    sizes = [size for _, size in partition_counts_df.collect()]
    assert sum(sizes) == 400**2 and max(sizes) < 400**2 / 4

    averages_df = queries.state_averages(spark, one_place)
    assert "explode(sequence" not in get_physical_plan(averages_df)
    assert_same_rows(averages_df, [("North Vale", 400**2, 1, 25.0, 150.0, 35.0, 199.5)])


def test_single_year_has_no_trend(spark, one_place):
    assert queries.yearly_trends(spark, one_place).isEmpty()


@pytest.mark.parametrize(
    "keep, unmatched",
    [
        ("neither", []),
        ("health", ["health_only"]),
        ("disability", ["disability_only"]),
        ("both", ["disability_only", "health_only"]),
    ],
)
def test_unmatched_rows_are_kept_on_request(spark, one_place, keep, unmatched):
    rows = queries.health_prevalence_outer(spark, one_place, keep).collect()
    assert sorted(row.side for row in rows) == ["both", "both", *unmatched]


@pytest.mark.parametrize(
    "query",
    [
        queries.prevalence_by_state,
        queries.prevalence_by_state_year,
        queries.education_prevalence,
    ],
)
def test_prevalence_is_sorted_descending_with_nulls_first(spark, sample_dir, query):
    values = [row.disability_prevalence for row in query(spark, sample_dir).collect()]
    non_null_values = sorted(
        (value for value in values if value is not None), reverse=True
    )
    assert values[0] is None and values == [None] * values.count(None) + non_null_values


def test_pre_aggregated_join_matches_fan_out_join(spark, odd_dir):
    fan_out_sql = f"""
        SELECT year, {MEAN_PREVALENCE} AS disability_prevalence,
               avg(median_income) AS avg_median_income
        FROM ({FACTS}) JOIN ({INCOME}) USING (year) WHERE stratification = 'Region' GROUP BY year"""
    assert_matches_sql(queries.income_prevalence(spark, odd_dir), fan_out_sql, odd_dir)


def test_mart_csv_export_round_trips(spark, odd_dir, tmp_path):
    mart_df = queries.analysis_mart(spark, odd_dir, str(tmp_path / "mart"))
    exported_df = spark.read.csv(
        str(tmp_path / "mart"), mart_df.schema, header=True, enforceSchema=False
    )
    assert_same_rows(exported_df, mart_df)


def test_report_outputs_match_reference_sql(spark, odd_dir, tmp_path):
    queries.analysis_report(spark, odd_dir, str(tmp_path))
    mart_df = spark.read.parquet(f"{tmp_path}/analysis_mart")
    csv_dir = tmp_path / "analysis_mart_csv"
    assert_same_rows(spark.read.csv(str(csv_dir), mart_df.schema, header=True), mart_df)
    output_dirs = set(tmp_path.iterdir()) - {csv_dir}
    assert len(output_dirs) == 10
    for output_dir in output_dirs:
        assert_matches_sql(
            spark.read.parquet(str(output_dir)),
            getattr(sql, output_dir.name.upper()),
            odd_dir,
        )


def test_report_writes_nothing_if_table_or_column_is_missing(
    spark, one_place, tmp_path
):
    with pytest.raises(AnalysisException):
        queries.analysis_report(
            spark, str(tmp_path / "absent"), str(tmp_path / "report")
        )
    income_path = f"{one_place}/income_raw.parquet"
    pq.write_table(
        pq.read_table(income_path).drop_columns("median_income"), income_path
    )
    with pytest.raises(ValueError, match="median_income"):
        queries.analysis_report(spark, one_place, str(tmp_path / "report"))
    assert not (tmp_path / "report").exists()


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    expected_dtypes, exact_counts = run_sql(
        f"""SELECT year, count(*) AS fact_rows, count(DISTINCT state_name) AS places,
                   count(DISTINCT indicator) AS indicators, count(DISTINCT row_id) AS distinct_rows
            FROM ({PUBLISHED_FACTS}) GROUP BY year""",
        data_dir,
    )
    actual_df = queries.approx_distinct_by_year(spark, data_dir)
    estimates = {row[:2]: row[2:] for row in actual_df.collect()}
    assert actual_df.dtypes == expected_dtypes
    assert estimates == {
        row[:2]: pytest.approx(row[2:], rel=0.05, abs=2) for row in exact_counts
    }


def test_approx_distinct_counts_ignore_duplicate_rows(spark):
    facts_df = spark.range(200000).selectExpr(
        "2019 AS year",
        "id AS row_id",
        "string(id % 70000) AS state_name",
        "string(NULL) AS indicator",
    )
    baseline = facts.estimate_distinct_counts(facts_df.coalesce(1)).first()
    with_duplicates = facts.estimate_distinct_counts(
        facts_df.union(facts_df).repartition(5)
    ).first()
    assert (
        baseline[2:]
        == with_duplicates[2:]
        == pytest.approx((70000, 0, 200000), rel=0.05)
    )


def test_approx_quantiles_are_input_values_within_rank_tolerance(spark, data_dir):
    _, groups = run_sql(
        f"""SELECT year, category, list(data_value ORDER BY data_value) FROM ({FACTS})
            WHERE {ANY_DISABILITY} AND data_value IS NOT NULL GROUP BY ALL""",
        data_dir,
    )
    actual = {
        row[:2]: row
        for row in queries.approx_value_quantiles(spark, data_dir).collect()
    }
    assert len(actual) == len(groups)
    for year, category, values in groups:
        row, size = actual[year, category], len(values)
        assert (row.value_count, row.min_value, row.max_value) == (
            size,
            values[0],
            values[-1],
        )
        for quantile, estimate in [(0.05, row.p05), (0.5, row.p50), (0.95, row.p95)]:
            assert estimate in values
            assert (
                np.searchsorted(values, estimate, "left")
                <= (quantile + 0.01) * size + 1
            )
            assert (
                np.searchsorted(values, estimate, "right")
                >= (quantile - 0.01) * size - 1
            )


def test_mart_scans_each_feed_once_with_column_pruning(spark, settings, sample_dir):
    with settings({"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_physical_plan(published_mart(spark, sample_dir))
    scans = re.findall(r"/(\w+)\.parquet.*ReadSchema: struct<(.*)>", plan)
    assert len(scans) == len(dict(scans)) == 5
    assert len(dict(scans)["disability_raw"].split(",")) == 6
    assert (
        "Cartesian" not in plan
        and "NestedLoop" not in plan
        and "SinglePartition" not in plan
    )


def test_joins_do_not_reparse_year(spark, sample_dir):
    plan = get_physical_plan(published_mart(spark, sample_dir))
    assert plan.count("RLIKE(year#") == 1


@pytest.mark.parametrize(
    "query",
    [
        queries.top_states_by_year,
        queries.indicator_education_trends,
        queries.approx_value_quantiles,
    ],
)
def test_stratum_filter_is_pushed_down_to_scan(spark, settings, sample_dir, query):
    with settings({"spark.sql.maxMetadataStringLength": "1000"}):
        assert "EqualTo(stratification1,Any Disability)" in get_physical_plan(
            query(spark, sample_dir)
        )


def test_coverage_includes_year_with_only_null_place_names(spark, tmp_path):
    feeds_dir = write_feeds(
        tmp_path, disability_raw=[make_disability_row(locationdesc=None)]
    )
    assert_same_rows(
        queries.mart_coverage(spark, feeds_dir), [(2019, 0, 0, 0, False, 0, 0)]
    )


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.facts_with_drivers, sql.FACTS_WITH_DRIVERS),
        (queries.fact_zscores, sql.FACT_Z_SCORES),
        (queries.top_states_by_year, sql.TOP_STATES_BY_YEAR),
    ],
    ids=["drivers", "z-scores", "listed states"],
)
def test_row_level_results_match_reference_sql_with_broadcast_disabled(
    spark, settings, odd_dir, query, statement
):
    with settings({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_matches_sql(query(spark, odd_dir), statement, odd_dir)
