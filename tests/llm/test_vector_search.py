import math

import duckdb
import numpy as np
import pytest

from placewise.llm import queries, sql
from placewise.llm.neighbours import ForestIndex, compute_recall
from placewise.llm.projection_forest import ProjectionForest
from placewise.llm.top_k import quantize_vector, top_inner_products
from tests.llm.corpora import to_multiset, create_embeddings_df

INVALID_EMBEDDINGS = [
    (950, None),
    (951, [1, None, 1]),
    (952, []),
    (953, [1, 1]),
    (None, [1, 2, 3]),
]


def brute_force(rows, query_rows, k, similarity_fn):
    return [
        (query_id, rank, neighbour_id, -negated_score)
        for query_id, query_vector in query_rows
        for rank, (negated_score, neighbour_id) in enumerate(
            sorted(
                (-similarity_fn(query_vector, v), n) for n, v in rows if n != query_id
            )[:k],
            1,
        )
    ]


def product(one, other):
    return sum(a * b for a, b in zip(one, other))


def cosine(one, other):
    return product(one, other) / (
        math.sqrt(product(one, one)) * math.sqrt(product(other, other))
    )


@pytest.mark.parametrize(("largest", "bin_bits"), [(2, 2), (500_000_000, 16)])
def test_top_inner_products_match_brute_force_with_ties_and_large_scores(
    spark, largest, bin_bits
):
    vectors = (
        np.random.default_rng(0).integers(-largest, largest + 1, (150, 3)).tolist()
    )
    rows = list(enumerate([[0, 0, 0], *vectors, *[vectors[9]] * 70]))
    query_rows = rows[::10]
    actual_df = top_inner_products(
        create_embeddings_df(spark, rows + rows[:20] + INVALID_EMBEDDINGS, "long"),
        create_embeddings_df(
            spark, query_rows + query_rows + INVALID_EMBEDDINGS, "long"
        ),
        k=5,
        bin_bits=bin_bits,
        block_rows=16,
    )
    assert to_multiset(actual_df) == to_multiset(
        brute_force(rows, query_rows, 5, product)
    )


@pytest.mark.parametrize("count", [0, 1, 3])
def test_top_inner_products_with_fewer_than_k_rows(spark, count):
    rows = [(n, [n - 1, 2]) for n in range(count)]
    embeddings_df = create_embeddings_df(spark, rows, "long")
    assert to_multiset(
        top_inner_products(embeddings_df, embeddings_df, 5)
    ) == to_multiset(brute_force(rows, rows, 5, product))


def test_quantization_rounds_down_and_overflow_raises(spark):
    rows = [
        (0, [-0.001, 0.999]),
        (1, [math.nan, 1]),
        (2, [-math.inf, 1]),
        (3, [1e30, 1.0]),
    ]
    quantized_df = create_embeddings_df(spark, rows).withColumn(
        "embedding", quantize_vector("embedding", 256)
    )
    actual = dict(
        quantized_df.filter("vec_id < 3").select("vec_id", "embedding").collect()
    )
    assert actual == {0: [-1, 255], 1: None, 2: None}
    with pytest.raises(ValueError, match="64 bits"):
        top_inner_products(quantized_df, quantized_df, 5)


def test_top_inner_products_match_reference_sql(spark, sample_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{sample_dir}/embeddings.parquet").create_view(
        "embeddings"
    )
    expected = connection.sql(sql.TOP_INNER_PRODUCTS).fetchall()
    assert to_multiset(queries.exact_top_products(spark, sample_dir)) == to_multiset(
        expected
    )


def test_nearest_leaves_yields_query_leaves_first_and_every_leaf_once():
    vectors = np.random.default_rng(0).normal(size=(400, 6)).astype(np.float32)
    forest = ProjectionForest.grow(vectors, trees=3, depth=4, seed=0)
    visited = list(forest.nearest_leaves(vectors[7]))
    assert visited[:3] == forest.leaves(vectors)[7].tolist()
    assert sorted(visited) == list(range(48))
    assert set(np.bincount(forest.leaves(vectors).ravel())) == {25}


def test_search_reaches_target_recall_with_few_leaf_visits(spark):
    rows = list(enumerate(np.random.default_rng(0).normal(size=(4000, 16)).tolist()))
    queries_df = create_embeddings_df(spark, rows[::50])
    index = ForestIndex.build(create_embeddings_df(spark, rows), trees=4, leaf_rows=16)
    visits = index.visits_for_recall(5)
    assert 16 < visits < index.forest.value.thresholds.size / 8

    ground_truth_df = index.brute_force(queries_df, 5)
    expected = brute_force(rows, rows[::50], 5, cosine)
    assert np.array(sorted(ground_truth_df.collect())) == pytest.approx(
        np.array(expected), abs=1e-14
    )
    assert (
        0.9 <= compute_recall(index.search(queries_df, 5, visits), ground_truth_df) < 1
    )


def test_search_handles_duplicate_and_invalid_embeddings(spark):
    rows = [(n, [3.0, 4.0, 0.0]) for n in range(300)] + [(300, [0.0, 4.0, 3.0])]
    invalid_rows = [
        (960, [0.0] * 3),
        (961, [math.nan, 1, 1]),
        (962, [math.inf, 1, 1]),
        *INVALID_EMBEDDINGS,
    ]
    query_rows = [rows[2], rows[200], rows[300]]
    index = ForestIndex.build(
        create_embeddings_df(spark, rows + rows[:9] + invalid_rows)
    )
    actual_df = index.search(create_embeddings_df(spark, query_rows + invalid_rows), 5)
    assert to_multiset(actual_df) == to_multiset(
        brute_force(rows, query_rows, 5, cosine)
    )


@pytest.mark.parametrize("count", [0, 2])
def test_search_with_fewer_than_k_rows(spark, count):
    embeddings_df = create_embeddings_df(
        spark, [(0, [1e300, 0.0]), (1, [-1e-300, 0.0])][:count]
    )
    actual_df = ForestIndex.build(embeddings_df).search(embeddings_df, 5)
    assert to_multiset(actual_df) == to_multiset(
        [(0, 1, 1, -1.0), (1, 1, 0, -1.0)][:count]
    )


def test_recall_on_sample_embeddings(spark, sample_dir):
    embeddings_df = spark.read.parquet(f"{sample_dir}/embeddings.parquet")
    rows = sorted(embeddings_df.select("vec_id", "embedding").collect())
    ground_truth = {
        (q, n): score for q, _, n, score in brute_force(rows, rows[::50], 5, cosine)
    }
    actual = {
        (q, n): score
        for q, _, n, score in queries.forest_neighbours(spark, sample_dir).collect()
    }
    hits = actual.keys() & ground_truth.keys()
    assert len(hits) >= 0.9 * len(ground_truth)
    assert [actual[pair] for pair in hits] == pytest.approx(
        [ground_truth[pair] for pair in hits], abs=1e-14
    )
