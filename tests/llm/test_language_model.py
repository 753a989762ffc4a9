import lzma
import math
import random
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from placewise.llm import bit_predictors, queries, sql
from placewise.llm.bit_predictors import (
    LOG_ODDS_STEP,
    ORDERS,
    PSEUDO_COUNT,
    BitPredictors,
)
from placewise.llm.context_mixing import (
    BLOCK_NIBBLES,
    Mixers,
    compute_code_lengths,
    score_by_context_mixing,
)
from placewise.llm.nibbles import HISTORY_NIBBLES, NibbleStreams
from placewise.llm.unigrams import score_by_unigrams
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    LONG_DOCUMENT_ID,
    to_multiset,
    create_documents_df,
    generate_text,
    split_words,
)

TRAINING_DOCUMENTS = [(n, generate_text(n, 300)) for n in range(60)]


@pytest.fixture(scope="module")
def predictors(spark):
    return BitPredictors.count(
        create_documents_df(spark, TRAINING_DOCUMENTS), bucket_bits=18
    )


def get_bit_contexts(code_table, text, context_fn):
    """Yield a ``(context, bit)`` pair for each bit in the model's encoding of ``text``."""
    encoded = code_table[list(f"{' '.join(split_words(text))}\n".encode())]
    nibbles = "0" * HISTORY_NIBBLES + "".join(
        f"{nibble % 16:x}" for nibble in encoded[encoded < 255]
    )
    for pos in range(HISTORY_NIBBLES, len(nibbles)):
        bits = f"{int(nibbles[pos], 16):04b}"
        for bit_index in range(4):
            yield (
                context_fn(nibbles[pos - HISTORY_NIBBLES : pos]),
                bits[:bit_index],
            ), int(bits[bit_index])


def test_predicted_log_odds_match_reference_bit_counts(spark):
    rows = [
        (1, "Ba ke  ba li\nba ke"),
        (2, "ke bö"),
        (2, "ke bö"),
        (3, None),
        (4, generate_text(4, 30)),
    ]
    text = " ba KE\t bü xyz"
    predictors = BitPredictors.count(create_documents_df(spark, rows))
    predictions, _ = predictors.predict(
        NibbleStreams(predictors.code, pa.array([text])).windows[None]
    )
    context_fns = [lambda history, order=order: history[-order:] for order in ORDERS]
    context_fns.append(lambda history: history.split("0")[-1])
    for context_fn, log_odds in zip(context_fns, predictions[0], strict=True):
        counts = Counter(
            pair
            for row in rows
            for pair in get_bit_contexts(predictors.code, row[1], context_fn)
        )
        expected = [
            math.log(
                (counts[context, bit] + PSEUDO_COUNT)
                / (counts[context, 1 - bit] + PSEUDO_COUNT)
            )
            for context, bit in get_bit_contexts(predictors.code, text, context_fn)
        ]
        assert log_odds == pytest.approx(expected, abs=0.51 * LOG_ODDS_STEP)


def generate_hash_collision_text(seed) -> str:
    """Generate random words with enough distinct contexts to cause hash bucket collisions."""
    return "".join(
        random.Random(seed).choices("abcdefghijklmnopqrstuvwxyz    ", k=2000)
    )


def test_all_training_contexts_are_known(spark):
    texts = [generate_hash_collision_text(n) for n in range(20)]
    predictors = BitPredictors.count(
        create_documents_df(spark, enumerate(texts)), bucket_bits=17
    )
    _, is_known = predictors.predict(
        NibbleStreams(predictors.code, pa.array(texts)).windows[None]
    )
    assert is_known.all()


def test_scores_are_independent_of_bucket_count(spark):
    rows = [(n, generate_hash_collision_text(n)) for n in range(30)]
    scores = []
    for bucket_bits in (17, 20):
        predictors = BitPredictors.count(
            create_documents_df(spark, rows[:20]), bucket_bits
        )
        scored_rows = sorted(
            score_by_context_mixing(
                create_documents_df(spark, rows), predictors
            ).collect()
        )
        scores.append([row.bits_per_byte * row.bytes for row in scored_rows])
    assert scores[0] == scores[1]
    local_lengths = compute_code_lengths(
        predictors, pa.array([text for _, text in rows])
    )
    assert scores[0] == pytest.approx(local_lengths.field("bits").to_pylist(), rel=1e-6)


def test_predict_hashes_only_word_contexts(predictors, monkeypatch):
    windows = NibbleStreams(
        predictors.code, pa.array([generate_text("read", 40)])
    ).windows
    table = predictors.table_for(windows)
    original_hashes = bit_predictors._hashes
    call_sizes = []

    def hashes_spy(contexts, predictor):
        call_sizes.append(contexts.size)
        return original_hashes(contexts, predictor)

    monkeypatch.setattr(bit_predictors, "_hashes", hashes_spy)
    table.predict(windows[None])
    assert call_sizes == [len(windows)]


def test_batched_code_lengths_match_sequential_block_coding(predictors):
    texts = pa.array([generate_text(n, 1 + 13 * n) for n in range(50)])
    streams = NibbleStreams(predictors.code, texts)
    expected = []
    table = predictors.table_for(streams.windows)
    for text, start, end in zip(texts, streams.starts, streams.ends, strict=True):
        windows, mixers = NibbleStreams(
            predictors.code, pa.array([text])
        ).windows, Mixers(1)
        assert np.array_equal(windows, streams.windows[start:end])
        blocks = np.split(windows, range(BLOCK_NIBBLES, len(windows), BLOCK_NIBBLES))
        nats = sum(
            float(mixers.code(*table.predict(block[None])).sum()) for block in blocks
        )
        expected.append(nats / math.log(2))
    bits = compute_code_lengths(predictors, texts).field("bits").to_pylist()
    assert bits == pytest.approx(expected, rel=1e-6)


def test_next_nibble_probabilities_sum_to_one_after_training(predictors):
    windows = NibbleStreams(
        predictors.code, pa.array([generate_text("read", 40)])
    ).windows
    mixers = Mixers(16)
    mixers.code(*predictors.predict(np.tile(windows[:100], (16, 1))))
    candidate_windows = windows[100] % (1 << 28) | np.arange(16, dtype=np.uint32) << 28
    nats = mixers.code(*predictors.predict(candidate_windows[:, None])).sum(axis=1)
    assert np.exp(-nats).sum() == pytest.approx(1, abs=1e-5)


def test_mixer_compresses_in_domain_text_and_adapts_to_out_of_domain_text(predictors):
    reversed_text = generate_text("new", 4000)[::-1]
    texts = [generate_text("new", 4000), reversed_text, reversed_text[:120]]
    code_lengths = compute_code_lengths(predictors, pa.array(texts)).to_pylist()
    in_domain_bpb, adapted_bpb, unadapted_bpb = (
        row["bits"] / row["bytes"] for row in code_lengths
    )
    assert in_domain_bpb < 2 < adapted_bpb < 0.8 * unadapted_bpb
    unbatched_bits = [
        compute_code_lengths(predictors, pa.array([text]))[0]["bits"].as_py()
        for text in texts
    ]
    assert unbatched_bits == pytest.approx(
        [row["bits"] for row in code_lengths], rel=1e-6
    )


def test_scores_edge_case_documents_without_truncation(spark, predictors):
    scores = score_by_context_mixing(
        create_documents_df(spark, EDGE_CASE_DOCUMENTS), predictors
    ).collect()
    expected_sizes = [
        (doc_id, len(" ".join(split_words(text)).encode()) + 1)
        for doc_id, text in EDGE_CASE_DOCUMENTS
    ]
    assert to_multiset([row[:2] for row in scores]) == to_multiset(expected_sizes)
    assert all(-math.inf < row.log10_probability < 0 for row in scores)
    assert [
        row.bits_per_byte < 2 for row in scores if row.doc_id == LONG_DOCUMENT_ID
    ] == [True]
    assert (
        score_by_context_mixing(create_documents_df(spark, []), predictors).collect()
        == []
    )


def test_untrained_model_uses_four_bits_per_nibble(spark):
    untrained = BitPredictors.count(create_documents_df(spark, []), bucket_bits=17)
    assert compute_code_lengths(untrained, pa.array(["abc"]))[0][
        "bits"
    ].as_py() == pytest.approx(4 * 10)


@pytest.mark.parametrize("last_learnt", [905, -(1 << 63)])
def test_unigram_scores_match_python_reference(spark, last_learnt):
    rows = TRAINING_DOCUMENTS[:5] + EDGE_CASE_DOCUMENTS
    tokenized_docs = [[*split_words(text), None] for _, text in rows]
    training_tokens = (
        t
        for (doc_id, _), tokens in zip(rows, tokenized_docs)
        if doc_id is not None and doc_id < last_learnt
        for t in tokens
    )
    counts = Counter(training_tokens)
    denominator = counts.total() + len(counts) + 1
    expected = [
        (doc_id, len(tokens), sum(t in counts for t in tokens), counts.total())
        + (round(sum(math.log10((counts[t] + 1) / denominator) for t in tokens), 4),)
        for (doc_id, _), tokens in zip(rows, tokenized_docs)
    ]
    is_training = F.col("doc_id") < last_learnt
    scores_df = score_by_unigrams(
        create_documents_df(spark, rows), is_training, "doc_id", common_words=20
    )
    assert to_multiset(
        scores_df.withColumn("base_score", F.round("base_score", 4))
    ) == to_multiset(expected)


def test_unigram_scoring_handles_empty_input(spark):
    assert (
        score_by_unigrams(
            create_documents_df(spark, []), F.lit(True), "doc_id"
        ).collect()
        == []
    )


def test_sample_scores_match_sql_and_beat_lzma_on_held_out_texts(spark, sample_dir):
    scores = (
        queries.context_mixing_scores(spark, sample_dir)
        .toPandas()
        .sort_values("doc_id")
    )
    connection = duckdb.connect()
    connection.read_parquet(f"{sample_dir}/documents.parquet").create_view("documents")
    connection.register("folds", scores[["doc_id", "held_out"]])
    expected = connection.sql(sql.UNIGRAM_SCORES).order("doc_id").df()
    assert scores[expected.columns].to_numpy(float) == pytest.approx(
        expected.to_numpy(float)
    )
    held_out_texts = connection.sql(
        "SELECT text FROM documents JOIN folds USING (doc_id) WHERE held_out"
    )
    normalized_text = "\n".join(
        " ".join(split_words(text)) for (text,) in held_out_texts.fetchall()
    )
    bits = -scores.score[scores.held_out].sum() / math.log10(2)
    assert bits < 8 * len(lzma.compress(normalized_text.encode()))
