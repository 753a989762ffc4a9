import random
from itertools import combinations

import duckdb
import pytest

from placewise.llm import queries, sql
from placewise.llm.minhash import MinHashConfig
from placewise.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    LONG_DOCUMENT_ID,
    to_multiset,
    create_documents_df,
    generate_text,
    split_words,
)


def brute_force(rows, config):
    def get_shingles(words):
        starts = range(max(len(words) - config.shingle_words + 1, bool(words)))
        return {tuple(words[start : start + config.shingle_words]) for start in starts}

    shingle_sets = [get_shingles(split_words(text)) for _, text in rows]
    groups = list(range(len(rows)))
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        overlap = len(left & right)
        if left and 100 * overlap >= config.percent * (
            len(left) + len(right) - overlap
        ):
            groups = [groups[i] if group == groups[j] else group for group in groups]
    expected = []
    for (doc_id, _), shingles, group in zip(rows, shingle_sets, groups):
        member_ids = [
            n for (n, _), other_group in zip(rows, groups) if other_group == group
        ]
        min_id = min((n for n in member_ids if n is not None), default=None)
        expected.append((doc_id, len(shingles), min_id, len(member_ids)))
    return expected


def apply_random_edits(text, rng, num_edits):
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def make_near_duplicate_groups():
    """Generate groups of documents near the similarity threshold.

    Covers edits of one text, cumulative edits, a chain of overlapping texts and a shared passage.
    """
    rng = random.Random(0)
    texts = [
        apply_random_edits(generate_text("star", 100), rng, rng.randint(1, 3))
        for _ in range(70)
    ]
    for seed in range(4):
        variants = [generate_text(seed, 80)]
        for _ in range(25):
            variants.append(
                apply_random_edits(rng.choice(variants), rng, rng.randint(1, 3))
            )
        texts += variants
    words = generate_text("chain", 300).split()
    texts += [" ".join(words[start : start + 100]) for start in range(0, 200, 7)]
    texts += [
        f"{generate_text('passage', 60)} {generate_text(n, n % 12)}" for n in range(50)
    ]
    texts += [" ".join(f"w{n}" for n in range(size)) for size in (102, 87, 74)]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize(
    ("resemblance", "broadcast_limit"),
    [(MinHashConfig(3, 85), "-1"), (MinHashConfig(), "10m")],
)
def test_groups_match_brute_force(spark, settings, resemblance, broadcast_limit):
    rows = (
        make_near_duplicate_groups()
        + EDGE_CASE_DOCUMENTS
        + [(800, "THE  same\nrow twice"), (801, "One ID")]
    )
    with settings({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        actual = to_multiset(
            find_near_duplicate_groups(
                create_documents_df(spark, rows), resemblance, block_shingles=2000
            )
        )
    assert actual == to_multiset(brute_force(rows, resemblance))


def test_keeps_one_document_per_group_and_preserves_columns(spark):
    long_text = dict(EDGE_CASE_DOCUMENTS)[LONG_DOCUMENT_ID]
    different_ending = (991, f"{long_text[:200_000]} {generate_text('ending', 20_000)}")
    duplicates = [(990, f"{long_text} and more"), (None, "one id")]
    deduplicated_df = drop_near_duplicates(
        create_documents_df(
            spark, [*EDGE_CASE_DOCUMENTS, *duplicates, different_ending]
        )
    )
    assert to_multiset(deduplicated_df) == to_multiset(
        create_documents_df(spark, [*set(EDGE_CASE_DOCUMENTS), different_ending])
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(create_documents_df(spark, [])).collect() == []


def test_collision_threshold_increases_with_similarity():
    assert [MinHashConfig(percent=p).least_collisions for p in (1, 80, 85, 100)] == [
        1,
        33,
        37,
        64,
    ]


def test_sample_components_match_reference_sql(spark, sample_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{sample_dir}/documents.parquet").create_view("documents")
    expected = connection.sql(sql.NEAR_DUPLICATE_COMPONENTS).fetchall()
    assert to_multiset(
        queries.near_duplicate_components(spark, sample_dir)
    ) == to_multiset(expected)
