import pytest

import corpus_pipeline
from placewise.session import create_small_dataframe
from tests.llm.corpora import to_multiset, create_documents_df, generate_text
from tests.llm.test_quality import generate_low_quality_text
from tests.llm.test_toxicity import generate_toxic_text

SHARED_PASSAGE = generate_text("passage", 60)
CLEAN_DOCUMENTS = [(n, generate_text(n, 60)) for n in range(100)]
LOW_QUALITY_DOCUMENTS = [(n, generate_low_quality_text(n)) for n in range(100, 130)]
TOXIC_DOCUMENTS = [(n, generate_toxic_text(n)) for n in range(130, 160)]
EDGE_CASE_DOCUMENTS = [
    (300, None),
    (301, ""),
    (None, generate_text("nameless", 50)),
    (302, generate_text(302, 30_000)),
    CLEAN_DOCUMENTS[0],
]
SHARED_PASSAGE_DOCUMENTS = [
    (n, f"{generate_text(n, 60)}\n{SHARED_PASSAGE}") for n in (200, 201)
]
EXACT_COPY = (202, CLEAN_DOCUMENTS[1][1])
NEAR_COPY = (203, f"{CLEAN_DOCUMENTS[2][1]} ba")


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    rows = [
        *CLEAN_DOCUMENTS,
        *LOW_QUALITY_DOCUMENTS,
        *TOXIC_DOCUMENTS,
        *EDGE_CASE_DOCUMENTS,
        *SHARED_PASSAGE_DOCUMENTS,
        EXACT_COPY,
        NEAR_COPY,
    ]
    documents_df = create_documents_df(spark, rows).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )
    documents_df.write.parquet(f"{corpus_dir}/documents.parquet")
    label_rows = [
        (n, int(not 100 <= n < 130), int(n >= 130)) for n in range(160) if n % 5
    ]
    labels_df = create_small_dataframe(
        spark, label_rows, "doc_id long, quality int, toxic int"
    )
    labels_df.write.parquet(f"{corpus_dir}/labels.parquet")
    return str(corpus_dir)


def test_each_stage_removes_only_expected_documents(spark, tables, tmp_path):
    pieces_df = corpus_pipeline.run(spark, tables, str(tmp_path))
    current_df = spark.read.parquet(f"{tables}/documents.parquet")
    removals_by_stage = [
        LOW_QUALITY_DOCUMENTS,
        TOXIC_DOCUMENTS,
        [EXACT_COPY],
        [NEAR_COPY, CLEAN_DOCUMENTS[0]],
    ]
    for (stage_name, _), expected_removed in zip(
        corpus_pipeline.STAGES, removals_by_stage
    ):
        output_df = spark.read.parquet(f"{tmp_path}/{stage_name}")
        assert output_df.dtypes == current_df.dtypes
        removed_ids = to_multiset(current_df.select("doc_id")) - to_multiset(
            output_df.select("doc_id")
        )
        assert removed_ids == to_multiset([row[:1] for row in expected_removed])
        current_df = output_df

    trimmed_row = current_df.filter("doc_id = 201").first()
    assert (trimmed_row.text, trimmed_row.n_chars) == (
        generate_text(201, 60),
        len(generate_text(201, 60)),
    )
    assert to_multiset(pieces_df.filter("start = 0").select("doc_id")) == to_multiset(
        current_df.select("doc_id")
    )


def test_empty_corpus_returns_no_pieces(spark, tmp_path):
    create_documents_df(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    labels_df = create_small_dataframe(spark, [], "doc_id long, quality int, toxic int")
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
