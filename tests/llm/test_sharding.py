import zlib
from collections import defaultdict

import pytest

from placewise.llm import queries
from placewise.llm.sharding import shard_by_bytes, write_shards
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    to_multiset,
    create_documents_df,
    generate_text,
)


def get_shard_sizes(rows) -> dict[int, int]:
    """Return each shard's size in bytes, asserting that its slots are contiguous."""
    rows_by_shard = defaultdict(list)
    for row in rows:
        rows_by_shard[row.shard].append(row)
    for shard_rows in rows_by_shard.values():
        assert sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
    return {
        shard: sum(row.size for row in rows_by_shard[shard])
        for shard in sorted(rows_by_shard)
    }


def test_splits_hot_key_and_colocates_small_groups(spark):
    rows = [
        (n, "one hot text" if n % 3 == 0 else generate_text(n // 6, 2) + str(n // 6))
        for n in range(9000)
    ]
    sharded_rows = shard_by_bytes(
        create_documents_df(spark, rows), 8, tolerance=0.005, group_slack=0.005
    ).collect()
    sizes = get_shard_sizes(sharded_rows)
    shards_by_text = defaultdict(set)
    assert list(sizes.values()) == pytest.approx(
        [sum(sizes.values()) / 8] * 8, rel=0.01
    )
    for row in sharded_rows:
        shards_by_text[row.document.text].add(row.shard)
    assert [text for text, shards in shards_by_text.items() if len(shards) > 1] == [
        "one hot text"
    ]


@pytest.mark.parametrize("shards", [1, 40])
def test_edge_case_documents_round_trip(spark, tmp_path, shards):
    documents_df = create_documents_df(spark, EDGE_CASE_DOCUMENTS)
    write_shards(shard_by_bytes(documents_df, shards), str(tmp_path / "shards"))
    sharded_rows = spark.read.parquet(str(tmp_path / "shards")).collect()
    assert to_multiset([row.document for row in sharded_rows]) == to_multiset(
        documents_df
    )
    assert all(
        row.size == len((row.document.text or "").encode()) + 1 for row in sharded_rows
    )
    assert set(get_shard_sizes(sharded_rows)) <= set(range(shards))


def test_shard_assignment_is_independent_of_partitioning(spark, settings):
    documents_df = create_documents_df(
        spark, [(n, generate_text(n, n % 30)) for n in range(500)]
    )
    expected = to_multiset(shard_by_bytes(documents_df, 5))
    with settings({"spark.sql.shuffle.partitions": "3"}):
        assert to_multiset(shard_by_bytes(documents_df.repartition(7), 5)) == expected


def test_accepts_empty_input_and_rejects_zero_shards(spark):
    assert shard_by_bytes(create_documents_df(spark, []), 8).collect() == []
    with pytest.raises(ValueError, match="at least one"):
        shard_by_bytes(create_documents_df(spark, []), 0)


def test_balances_sample_corpus_without_python_udfs(spark, sample_dir):
    sharded_df = queries.byte_balanced_shards(spark, sample_dir)
    sharded_rows = sharded_df.collect()
    documents = spark.read.parquet(f"{sample_dir}/documents.parquet").collect()
    texts = [(row.doc_id, row.text.encode()) for row in documents]
    expected = [(n, len(text) + 1, zlib.crc32(text), "bytes") for n, text in texts]
    assert to_multiset([row[:4] for row in sharded_rows]) == to_multiset(expected)
    sizes = list(get_shard_sizes(sharded_rows).values())
    assert sizes == pytest.approx([sum(sizes) / 8] * 8, rel=0.05)
    plan = sharded_df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
