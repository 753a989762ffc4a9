from collections import Counter

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from placewise.llm import arrays
from placewise.llm.components import connected_components
from placewise.llm.frequent import select_most_frequent
from placewise.llm.labels import sample_labelled_documents
from placewise.llm.tiles import map_tiles
from placewise.llm.words import split_words, string_hashes
from placewise.session import create_small_dataframe
from tests.llm.corpora import to_multiset, create_documents_df


@settings(deadline=None)
@given(st.lists(st.none() | st.text("ab é\n\t")))
def test_split_words_respects_text_boundaries(texts):
    words = split_words(pa.array(["cut off", *texts], pa.string())[1:])
    actual = arrays.to_list_array(
        words.distinct.take(words.codes), words.offsets
    ).to_pylist()
    assert actual == [(text or "").split() for text in texts]


def test_string_hashes_are_independent_of_batch():
    strings = ["ab", "ba", "", "a", "a\x00", "ab"]
    hashes = string_hashes(pa.array(strings)).tolist()
    assert len(set(hashes)) == 5
    assert hashes == [string_hashes(pa.array([string]))[0] for string in strings]


def test_partial_sums_flush_at_key_limit_without_losing_counts(monkeypatch):
    monkeypatch.setattr(arrays, "_KEYS_HELD", 4)
    batches = [pa.table({"key": [0, i + 1], "n": [1, 2]}) for i in range(10)]
    partial_sums = list(arrays.partial_sum_by_key(batches))
    totals = Counter()
    for row in pa.concat_tables(partial_sums).to_pylist():
        totals[row["key"]] += row["n"]
    assert len(partial_sums) > 1
    assert totals == {0: 10, **dict.fromkeys(range(1, 11), 2)}


def test_map_tiles_covers_each_pair_in_skewed_cell_once(spark):
    left_df = spark.range(300).selectExpr("id", "if(id < 280, 0, id % 3 + 1) AS cell")
    right_df = spark.range(100).selectExpr("id", "if(id < 90, 0, id % 3 + 2) AS cell")

    def extract_ids(tiles):
        for left, right in tiles:
            yield pa.record_batch(
                {"a": [left["id"].to_pylist()], "b": [right["id"].to_pylist()]}
            )

    tiles = map_tiles(
        left_df, right_df, extract_ids, "a array<long>, b array<long>", 30
    ).collect()
    pairs = [(a, b) for tile in tiles for a in tile.a for b in tile.b]
    assert to_multiset(pairs) == to_multiset(
        left_df.join(right_df, "cell").drop("cell")
    )
    assert max(len(side) for tile in tiles for side in tile) < 60


def test_connected_components_of_chain_star_and_cycle(spark):
    chain_nodes = [7 * step % 23 for step in range(23)]
    edges = [
        *zip(chain_nodes, chain_nodes[1:]),
        *((200, leaf) for leaf in range(100, 150)),
    ]
    edges += [(31, 32), (32, 33), (33, 31), (32, 31), (40, 40)]
    expected = dict.fromkeys(range(1, 23), 0) | dict.fromkeys(
        [*range(101, 150), 200], 100
    )
    roots_df = connected_components(
        create_small_dataframe(spark, edges, "a long, b long")
    )
    assert to_multiset(roots_df) == to_multiset([*expected.items(), (32, 31), (33, 31)])


def test_samples_only_existing_documents_with_valid_labels(spark):
    documents_df = create_documents_df(
        spark, [(1, "a"), (1, "b"), (2, None), (3, "c"), (4, "d"), (None, "e")]
    )
    label_rows = [(1, 0), (1, 1), (2, 0), (3, None), (4, 7), (5, 1), (None, 1)]
    labels_df = create_small_dataframe(spark, label_rows, "doc_id long, good int")
    assert to_multiset(
        sample_labelled_documents(documents_df, labels_df, "good", 9)
    ) == to_multiset([(1, 1, "b"), (2, 0, "")])
    assert sample_labelled_documents(documents_df, labels_df, "good", 1).count() == 1


def test_select_most_frequent_respects_limit(spark):
    counts_df = create_small_dataframe(
        spark, [(n,) for n in (900, 40, 40, 7, 1, 1, 1)], "n long"
    )
    results = [
        select_most_frequent(counts_df, "n", limit).collect() for limit in (0, 2, 6, 7)
    ]
    assert [sum(row.n for row in top_rows) for top_rows in results] == [
        0,
        900,
        987,
        990,
    ]
