import numpy as np
import pytest

from placewise.llm import queries
from placewise.llm.quality import (
    QualityModel,
    drop_low_quality,
    score_quality,
    train_quality,
)
from placewise.session import create_small_dataframe
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    LONG_DOCUMENT_ID,
    to_multiset,
    create_documents_df,
    generate_text,
)


def generate_low_quality_text(seed) -> str:
    """Generate text corrupted with symbols (odd seeds) or repeated words (even seeds)."""
    words = generate_text(seed, 40).split()
    return " ".join(f"{word}$$$" if seed % 2 else f"{word} " * 9 for word in words)


@pytest.fixture(scope="module")
def model(spark):
    documents_df = create_documents_df(
        spark,
        [
            (n, generate_low_quality_text(n) if n < 40 else generate_text(n, 80))
            for n in range(158)
        ],
    )
    labels_df = spark.range(158).selectExpr("id AS doc_id", "int(id >= 40) AS quality")
    return train_quality(documents_df, labels_df)


def test_votes_match_brute_force_knn():
    rng = np.random.default_rng(0)
    exemplars = rng.normal(size=(200, 8))
    vectors = rng.normal(size=(30, 8))
    labels = rng.integers(2, size=200)
    expected = []
    for similarities in vectors @ exemplars.T:
        nearest = np.argsort(-similarities)[:5]
        expected.append(np.average(labels[nearest], weights=similarities[nearest]))
    assert QualityModel(None, None, exemplars, labels, 5).votes(
        vectors
    ) == pytest.approx(expected)


def test_votes_include_exemplars_tied_with_kth_neighbour():
    model = QualityModel(
        None, None, np.ones((4, 1)), np.array([1, 0, 0, 0]), neighbours=1
    )
    assert model.votes(np.ones((1, 1))) == [0.25]


def test_drops_unseen_low_quality_text_even_with_clean_prefix(spark, model):
    clean_rows = [(n, generate_text(n, 80)) for n in range(200, 220)]
    low_quality_rows = [(n, generate_low_quality_text(n)) for n in range(220, 240)] + [
        (1, f"{generate_text(1, 300)} {generate_low_quality_text(3) * 400}")
    ]
    assert to_multiset(
        drop_low_quality(
            create_documents_df(spark, clean_rows + low_quality_rows), model
        )
    ) == to_multiset(create_documents_df(spark, clean_rows))


def test_scores_all_edge_case_documents(spark, model):
    scores = score_quality(
        create_documents_df(spark, EDGE_CASE_DOCUMENTS), model
    ).collect()
    assert to_multiset([[row.doc_id] for row in scores]) == to_multiset(
        [row[:1] for row in EDGE_CASE_DOCUMENTS]
    )
    assert all(0 <= row.score <= 1 for row in scores)
    assert [dict(scores)[n] for n in (901, 902, 903, LONG_DOCUMENT_ID)] == [
        119 / 160
    ] * 3 + [1]
    assert score_quality(create_documents_df(spark, []), model).collect() == []


def test_scores_default_to_half_without_labels(spark):
    model = train_quality(
        create_documents_df(spark, []),
        create_small_dataframe(spark, [], "doc_id long, quality int"),
    )
    assert {
        row.score
        for row in score_quality(
            create_documents_df(spark, EDGE_CASE_DOCUMENTS), model
        ).collect()
    } == {0.5}


def test_held_out_accuracy_on_sample_corpus(spark, sample_dir):
    scores_df = queries.quality_votes(spark, sample_dir)
    assert scores_df.columns == ["doc_id", "held_out", "score", "predicted"]
    labels_df = spark.read.parquet(f"{sample_dir}/labels.parquet")
    confusion_matrix = to_multiset(
        scores_df.filter("held_out")
        .join(labels_df, "doc_id")
        .select("quality", "predicted")
    )
    assert confusion_matrix[0, 0] >= 10 * confusion_matrix[0, 1]
    assert confusion_matrix[1, 1] >= 50 * confusion_matrix[1, 0]
