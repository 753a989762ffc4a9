import random
from hashlib import sha256
from itertools import product

import pytest
import tiktoken
from pyspark.sql import functions as F

from placewise.llm import bpe, queries
from placewise.llm.queries import BPE_RANKS_FILE, tokenizer_file
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, to_multiset, create_documents_df

BYTE_VOCABULARY = bpe.Vocabulary({bytes([byte]): byte for byte in range(256)})


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary.from_rank_file(tokenizer_file(BPE_RANKS_FILE))


@pytest.fixture(scope="module")
def ids_of(vocabulary):
    options = {"pat_str": bpe.SPLIT_PATTERN, "mergeable_ranks": vocabulary.ranks}
    return tiktoken.Encoding("test", special_tokens={}, **options).encode_ordinary


def test_token_ids_match_tiktoken_and_round_trip(spark, vocabulary, ids_of):
    rng = random.Random(0)
    fragments = [
        *"aab Z09'\n\t\r.=-éß世界я🙂 　\x85\x1ć²",
        "'s",
        "'LL",
        "<|endoftext|>",
    ]
    rows = [(doc_id, "".join(rng.choices(fragments, k=60))) for doc_id in range(150)]
    long_words = ["a" * 50_001, " " * 999 + "x", "=-" * 5000]
    long_words.append("".join(rng.choices("etaél", k=900)))
    rows += [*enumerate(long_words, 200), *EDGE_CASE_DOCUMENTS]

    encoded_df = bpe.encode(
        create_documents_df(spark, rows), vocabulary, tabled_words=500
    )
    actual = encoded_df.withColumn("decoded", vocabulary.decode("ids")).collect()
    expected = [
        (doc_id, tuple(ids_of(text or "")), (text or "").encode())
        for doc_id, text in rows
    ]
    assert to_multiset(
        [(doc_id, tuple(ids), bytes(decoded)) for doc_id, ids, decoded in actual]
    ) == to_multiset(expected)


def test_encode_word_applies_all_merges_at_any_length(spark, vocabulary, ids_of):
    rng = random.Random(1)
    alphabets = ["a", "an", "ther", "=-", "01", "éя世"]
    words = {
        "".join(rng.choices(letters, k=n))
        for letters in alphabets
        for n in range(1, 70)
    }
    words_df = create_documents_df(spark, list(enumerate(words)))
    actual = words_df.select("text", vocabulary.encode_word(F.col("text"))).collect()
    assert dict(actual) == {word: ids_of(word) for word in words}


def test_optimized_split_pattern_matches_reference(spark):
    fragments = ["'", " ", "\n", "1", "é", "S", "s", "t", "m", "d", "re", "ve", "l"]
    texts_df = create_documents_df(
        spark, list(enumerate(map("".join, product(fragments, repeat=4))))
    )
    optimized_split, reference_split = (
        F.regexp_extract_all("text", F.lit(f"(?U){pattern}"), 0)
        for pattern in (bpe._QUICK_SPLIT, bpe.SPLIT_PATTERN)
    )
    assert texts_df.filter(optimized_split != reference_split).collect() == []


def test_plan_does_not_inline_merges(spark, vocabulary):
    encoded_df = bpe.encode(
        create_documents_df(spark, [(1, "to be or not to be")]), vocabulary
    )
    plan_length = len(encoded_df._jdf.queryExecution().optimizedPlan().toString())
    assert plan_length < vocabulary.size


def test_singleton_words_are_encoded_but_excluded_from_lookup_table(spark, monkeypatch):
    lookup_words = []
    original_hash_table = bpe._hash_table

    def hash_table_spy(encoded_words_df, pack):
        lookup_words.extend(row.word for row in encoded_words_df.collect())
        return original_hash_table(encoded_words_df, pack)

    monkeypatch.setattr(bpe, "_hash_table", hash_table_spy)
    text = " to be or not to be"
    assert bpe.encode(
        create_documents_df(spark, [(1, text)]), BYTE_VOCABULARY
    ).first().ids == list(text.encode())
    assert sorted(lookup_words) == [" be", " to"]


def test_encode_handles_empty_input(spark):
    assert bpe.encode(create_documents_df(spark, []), BYTE_VOCABULARY).collect() == []


def test_encode_uses_single_projection_without_copying_lookup_tables(spark, small_dir):
    encoded_df = bpe.encode(
        spark.read.parquet(f"{small_dir}/documents.parquet"), BYTE_VOCABULARY
    )
    plan = encoded_df._jdf.queryExecution().optimizedPlan()
    assert (plan.nodeName(), plan.child().nodeName()) == ("Project", "LogicalRelation")


def test_rejects_tokens_unreachable_by_merges(spark):
    ranks = BYTE_VOCABULARY.ranks | {b"abc": 256}
    with pytest.raises(ValueError, match="abc"):
        bpe.encode(create_documents_df(spark, []), bpe.Vocabulary(ranks))


def test_sample_corpus_digests_match_reference(spark, small_dir, ids_of):
    expected = []
    for row in spark.read.parquet(f"{small_dir}/documents.parquet").collect():
        ids = ids_of(row.text)
        digests = (
            sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, ids)), row.text)
        )
        expected.append((row.doc_id, len(ids), *digests))
    assert to_multiset(queries.byte_pair_round_trip(spark, small_dir)) == to_multiset(
        expected
    )
