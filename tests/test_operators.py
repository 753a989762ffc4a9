import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from placewise.functions.statistics import pair_moments
from placewise.operators.bootstrap import (
    bootstrap_mean_intervals,
    add_bootstrap_weights,
    bootstrap_trend_band,
)
from placewise.operators.correlation import (
    correlation_matrix,
    merge_moments,
    fit_linear_trend,
    wide_correlations,
)
from placewise.operators.lookup import LookupTable, with_group_aggregates
from placewise.operators.pruning import (
    build_id_range_predicate,
    filter_possible_matches,
    filter_by_ids,
)
from placewise.operators.quantiles import with_cumulative_share
from placewise.operators.ranking import filter_near_maximum, get_top_n
from placewise.operators.shuffling import with_random_position
from placewise.operators.versions import earliest_per_key, latest_per_key
from placewise.session import create_small_dataframe
from tests.comparing import assert_same_rows, get_physical_plan
from tests.feeds import NAN

NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.mark.parametrize("limit", ["10MB", "-1"])
@pytest.mark.parametrize("null_safe", [False, True])
def test_lookup_left_joins_matching_values(spark, settings, limit, null_safe):
    keys = ["hot"] * 60 + [None] * 40 + ["a", "b", "unknown", ""]
    values = {"hot": 1, None: 2, "a": 3, "b": 4, "unused": 5}
    df = create_small_dataframe(spark, zip(keys), "key string").repartition(6)
    with settings({"spark.sql.autoBroadcastJoinThreshold": limit}):
        lookup = LookupTable(
            create_small_dataframe(spark, values.items(), "key string, value int"),
            ["key"],
            null_safe,
        )
        expected = [
            (key, values.get(key) if null_safe or key else None) for key in keys
        ]
        assert_same_rows(lookup.attach(df), expected)


def test_lookup_is_broadcast_only_within_threshold(spark, settings):
    lookup = LookupTable(
        spark.range(1000).withColumn("value", F.lit("x" * 100)), ["id"]
    )
    df = spark.range(10**6)
    assert "hashpartitioning" not in get_physical_plan(lookup.attach(df))
    with settings({"spark.sql.autoBroadcastJoinThreshold": "10k"}):
        assert "hashpartitioning" in get_physical_plan(lookup.attach(df))


def test_lookup_spreads_skewed_key_across_partitions(spark, settings):
    df = spark.range(0, 96000, 1, 32).select(
        F.expr("if(id % 3 = 0, 0, id % 1000) AS key")
    )
    with settings(NO_BROADCAST_CONF | {"spark.sql.shuffle.partitions": "32"}):
        lookup = LookupTable(
            spark.range(1000).select(F.col("id").alias("key"), "id"), ["key"]
        )
        counts_df = lookup.attach(df).groupBy(F.spark_partition_id()).agg(F.count("id"))
        partition_sizes = [size for _, size in counts_df.collect()]
    assert sum(partition_sizes) == 96000
    assert max(partition_sizes) < 96000 / 6


def test_latest_and_earliest_per_key_use_all_order_columns(spark):
    rows = [
        (None, 1, 9, "a"),
        (None, 2, 1, "b"),
        (None, 2, 2, None),
        ("k", 0, 0, "c"),
        ("k", 0, 0, "c"),
    ]
    df = create_small_dataframe(
        spark, rows, "key string, day int, id int, value string"
    )
    assert_same_rows(latest_per_key(df, ["key"], ["day", "id"]), [rows[2], rows[3]])
    assert_same_rows(earliest_per_key(df, ["key"], ["day", "id"]), [rows[0], rows[3]])


def test_degenerate_pairs_have_null_correlation(spark):
    groups = {
        "none": [(None, 1.0)],
        "one": [(1.0, 2.0)],
        "flat x": [(0.1 + 0.2, 1.0), (0.3, 2.0)],
        "flat y": [(1.0, 5.0), (2.0, 5.0)],
        "gaps": [(1.0, 3.0), (2.0, 5.0), (NAN, 9.0), (7.0, None)],
    }
    rows = [(name, *pair) for name, pairs in groups.items() for pair in pairs]
    assert_same_rows(
        fit_linear_trend(
            create_small_dataframe(spark, rows, "name string, x double, y double"),
            "x",
            "y",
            ["name"],
        ),
        [
            ("none", 0, None, None, None),
            ("one", 1, None, None, None),
            ("flat x", 2, None, None, None),
            ("flat y", 2, 0.0, 5.0, None),
            ("gaps", 2, 2.0, 1.0, 1.0),
        ],
    )


@pytest.fixture(scope="module")
def gappy():
    rng = np.random.default_rng(1)
    values = rng.normal(size=(500, 4)) @ rng.normal(size=(4, 4)) + [0, 10, 1e3, 1e6]
    return pd.DataFrame(
        np.where(rng.random(values.shape) < 0.2, NAN, values), columns=[*"abcd"]
    )


def test_correlation_matrices_use_pairwise_complete_rows(spark, settings, gappy):
    df = spark.createDataFrame(gappy).repartition(3)
    pair_counts = gappy.notna().astype(int).T @ gappy.notna()
    expected = gappy.corr()
    full_matrix = [
        (x, y, int(pair_counts[x][y]), expected[x][y]) for x in "abcd" for y in "abcd"
    ]
    lower_triangle = [cell for cell in full_matrix if cell[0] > cell[1]]
    assert_same_rows(correlation_matrix(df, "abcd", square=True), full_matrix)
    assert_same_rows(correlation_matrix(df, "abcd"), lower_triangle)
    with settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        assert_same_rows(wide_correlations(df, "abcd"), lower_triangle)


def test_merged_partial_moments_match_global_moments(spark, gappy):
    df = spark.createDataFrame(gappy.assign(whole=0, part=gappy.index % 150))
    moments = pair_moments("c", "d").alias("moments")
    merged_df = merge_moments(df.groupBy("whole", "part").agg(moments), ["whole"])
    assert_same_rows(merged_df.select("moments.*"), df.agg(moments).select("moments.*"))


def test_top_n_ignores_floating_point_noise_and_sorts_nulls_last(spark):
    rows = [("b", 0.1 + 0.2), ("a", 0.3), ("B", 0.3), ("c", None), ("d", 0.2)]
    ranked_df = get_top_n(
        create_small_dataframe(spark, rows, "name string, x double"), "x", ["name"], 4
    )
    assert_same_rows(ranked_df.select("place_rank", "name"), enumerate("Babd", start=1))


@pytest.mark.parametrize(
    "values, expected",
    [
        ([50.0, 50.0, 49.01, 49.0, None], [50.0, 50.0, 49.01]),
        ([3.5, 3.43], [3.5]),
        ([0.0, -1.0], []),
    ],
)
def test_filter_near_maximum_excludes_values_at_threshold(spark, values, expected):
    assert_same_rows(
        filter_near_maximum(
            create_small_dataframe(spark, zip(values), "x double"), "x", 98
        ),
        zip(expected),
    )


def test_random_positions_are_contiguous_and_independent_of_partitioning(
    spark, settings
):
    positions = dict(with_random_position(spark.range(1000), ["id"], 42).collect())
    with settings({"spark.sql.shuffle.partitions": "3"}):
        assert (
            dict(
                with_random_position(
                    spark.range(1000).repartition(7), ["id"], 42
                ).collect()
            )
            == positions
        )
    assert sorted(positions.values()) == list(range(1000))
    assert abs(np.corrcoef(list(positions), list(positions.values()))[0, 1]) < 0.1
    assert (
        dict(with_random_position(spark.range(1000), ["id"], 43).collect()) != positions
    )


def test_bootstrap_weights_are_poisson_distributed(spark):
    weights_df = add_bootstrap_weights(spark.range(200), ["id"], 1000, 42).where(
        "resample > 0"
    )
    stats = weights_df.selectExpr(
        "avg(weight)", "var_pop(weight)", "avg(int(weight = 0))"
    ).first()
    assert list(stats) == pytest.approx([1, 1, np.exp(-1)], abs=0.01)


def assert_band_matches_reference(lower, upper, reference_samples):
    assert (
        np.percentile(reference_samples, 0.5)
        <= lower
        <= np.percentile(reference_samples, 6)
    )
    assert (
        np.percentile(reference_samples, 94)
        <= upper
        <= np.percentile(reference_samples, 99.5)
    )


def test_mean_intervals_match_resampling_with_replacement(spark):
    rng = np.random.default_rng(2)
    groups = {"skewed": rng.exponential(5, 30), "large": rng.normal(40, 8, 400)}
    rows = [
        (name, row_id, x)
        for name, values in groups.items()
        for row_id, x in enumerate(values)
    ]
    rows += [("single", 0, 3.0), ("single", 1, None), ("none", 0, None)]
    rows += [("flat", row_id, 0.1) for row_id in range(7)]
    df = create_small_dataframe(spark, rows, "name string, id int, x double")
    intervals = {
        name: stats
        for name, *stats in bootstrap_mean_intervals(
            df, "x", ["name"], ["id"]
        ).collect()
    }

    assert set(intervals) == {"skewed", "large", "single", "flat"}
    assert intervals["single"] == [1, 3.0, None, None]
    assert intervals["flat"][2:] == [0.1, 0.1]
    for name, values in groups.items():
        assert intervals[name][:2] == pytest.approx([len(values), values.mean()])
        assert_band_matches_reference(
            *intervals[name][2:], rng.choice(values, (20000, len(values))).mean(1)
        )
    repartitioned_result = bootstrap_mean_intervals(
        df.repartition(5), "x", ["name"], ["id"]
    )
    assert_same_rows(
        repartitioned_result, [(name, *stats) for name, stats in intervals.items()]
    )


def test_trend_band_matches_resampling_with_replacement(spark):
    rng = np.random.default_rng(3)
    x = rng.uniform(10, 50, 40)
    y = 60 - x / 2 + rng.normal(0, 5, 40)
    df = create_small_dataframe(
        spark, zip(range(40), x, y), "id int, x double, y double"
    )
    band = sorted(bootstrap_trend_band(df, "x", "y", ["id"]).collect())
    reference_fits = np.array(
        [
            np.polyfit(x[indices], y[indices], 1)
            for indices in rng.integers(40, size=(20000, 40))
        ]
    )

    assert [row.grid_no for row in band] == list(range(100))
    assert [row.x for row in band] == pytest.approx(np.linspace(x.min(), x.max(), 100))
    for row in band:
        assert row.fitted == pytest.approx(np.polyval(np.polyfit(x, y, 1), row.x))
        assert_band_matches_reference(row.lower, row.upper, reference_fits @ [row.x, 1])


def test_large_sample_intervals_match_normal_approximation(spark):
    rng, size = np.random.default_rng(6), 81_920
    x = rng.uniform(10, 50, size)
    y = 60 - x / 2 + rng.normal(0, 5, size)
    df = spark.createDataFrame(
        pa.table({"all": [0] * size, "id": range(size), "x": x, "y": y})
    )

    interval = bootstrap_mean_intervals(df, "y", ["all"], ["id"]).first()
    assert (interval.value_count, interval.mean_value) == pytest.approx(
        (size, y.mean())
    )
    reference_means = rng.normal(y.mean(), y.std() / np.sqrt(size), 20000)
    assert_band_matches_reference(interval.lower, interval.upper, reference_means)

    coefficients, covariance = np.polyfit(x, y, 1, cov=True)
    reference_fits = rng.multivariate_normal(coefficients, covariance, 20000)
    for row in bootstrap_trend_band(df, "x", "y", ["id"]).collect():
        assert row.fitted == pytest.approx(np.polyval(coefficients, row.x))
        assert_band_matches_reference(row.lower, row.upper, reference_fits @ [row.x, 1])


def test_trend_band_requires_two_distinct_x_values(spark):
    df = create_small_dataframe(
        spark,
        [(1, 2.0, 1.0), (2, 2.0, 5.0), (3, 4.0, 9.0)],
        "id int, x double, y double",
    )
    assert bootstrap_trend_band(df.where("id < 3"), "x", "y", ["id"]).isEmpty()
    band = bootstrap_trend_band(df.where("id > 1"), "x", "y", ["id"]).collect()
    assert len(band) == 100
    assert all(
        [row.lower, row.upper] == pytest.approx([row.fitted] * 2) for row in band
    )


@pytest.mark.parametrize("limit", ["10MB", "-1"])
def test_group_aggregates_match_window_functions(spark, settings, limit):
    df = spark.range(300).selectExpr("id", "if(id < 200, 0, id DIV 3) AS key")
    windowed_df = df.selectExpr(
        "*",
        *(f"{func}(id) OVER (PARTITION BY key) {func}" for func in ("count", "max")),
    )
    with settings({"spark.sql.autoBroadcastJoinThreshold": limit}):
        result_df = with_group_aggregates(df, ["key"], F.max("id"), min_rows=2)
        assert_same_rows(result_df, windowed_df.where("count > 1"))


def test_cumulative_share_accumulates_across_range_partitions(spark, settings):
    df = spark.range(100).selectExpr(
        "id % 2 AS side", "id AS value", "id + 1 AS weight"
    )
    window = "(PARTITION BY side ORDER BY value)"
    total = "sum(weight) OVER (PARTITION BY side)"
    share_exprs = (
        f"(sum(weight) OVER {window} - {offset}) / {total}"
        for offset in ("weight", "0")
    )
    expected = df.selectExpr("*", f"lead(value) OVER {window}", *share_exprs)
    with settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert_same_rows(with_cumulative_share(df, "side", "value", "weight"), expected)


def test_outlier_id_does_not_widen_scan_ranges(spark):
    stored_df = spark.range(1_000_000)
    batch_df = stored_df.where("id = 17 OR id >= 999000")
    assert stored_df.where(build_id_range_predicate(batch_df, "id")).count() == 1001
    assert (
        stored_df.where(build_id_range_predicate(stored_df, "id")).count() == 1_000_000
    )
    assert stored_df.where(build_id_range_predicate(stored_df.limit(0), "id")).isEmpty()


@pytest.mark.parametrize("count", [0, 3, 30_000])
def test_filter_by_ids_handles_empty_small_and_large_id_sets(spark, count):
    assert_same_rows(
        filter_by_ids(spark.range(-5, 40_000), spark.range(count), "id"),
        spark.range(count),
    )


def test_bitmap_filter_keeps_all_matches_with_few_false_positives(spark):
    candidates_df = filter_possible_matches(
        spark.range(100_000), spark.range(5000), "id"
    )
    assert candidates_df.where("id < 5000").count() == 5000
    assert candidates_df.count() < 5100
