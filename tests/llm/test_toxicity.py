import random
from itertools import pairwise, product

import numpy as np
import pytest

from placewise.llm import queries
from placewise.llm.crf import ChainPosterior
from placewise.llm.cues import tag_by_cues
from placewise.llm.span_tagger import train_tagger
from placewise.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    score_toxicity,
    train_toxicity,
)
from placewise.session import create_small_dataframe
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    to_multiset,
    create_documents_df,
    generate_text,
)

# Made-up insults.
TOXIC_WORDS = ["grobnik", "grobnak", "grobnuk", "dröxel"]


def generate_toxic_text(seed) -> str:
    rng = random.Random(seed)
    words = generate_text(seed, 60).split()
    for _ in range(3):
        words.insert(rng.randrange(len(words)), rng.choice(TOXIC_WORDS))
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (
            n,
            generate_toxic_text(n) if n % 4 == 0 else generate_text(n, 60),
            int(n % 4 == 0),
        )
        for n in range(240)
    ]
    rows += [
        (n, f"bystander {generate_toxic_text('copied')} {n}", 1)
        for n in range(240, 255)
    ]
    labels_df = create_small_dataframe(
        spark, [(n, toxic) for n, _, toxic in rows], "doc_id long, toxic int"
    )
    return train_toxicity(
        create_documents_df(spark, [row[:2] for row in rows]), labels_df
    )


@pytest.mark.parametrize("length", [1, 2, 5, 7])
def test_forward_backward_matches_brute_force(length):
    rng = np.random.default_rng(length)
    emissions = rng.normal(size=(3, length))
    transitions = rng.normal(size=(3, 3))
    start_mask = np.arange(length) % 4 == 0
    marginals = np.zeros((3, length))
    transition_counts = np.zeros((3, 3))
    for tags in product(range(3), repeat=length):
        pairs = [
            pair
            for pair, is_start in zip(pairwise(tags), start_mask[1:])
            if not is_start
        ]
        weight = np.exp(
            emissions[tags, range(length)].sum() + sum(transitions[p] for p in pairs)
        )
        marginals[tags, range(length)] += weight
        for pair in pairs:
            transition_counts[pair] += weight
    posterior = ChainPosterior(emissions, transitions, start_mask)
    normalizer = marginals[:, 0].sum()
    assert posterior.marginals() == pytest.approx(marginals / normalizer)
    assert posterior.expected_transitions() == pytest.approx(
        transition_counts / normalizer
    )


def test_spans_locate_toxic_words_even_at_end_of_long_text(spark, model):
    texts = {
        1: "wé zö 🙂 ba GROBNIK dröxel, ke li grobnak",
        2: f"{generate_text(2, 50_000)} dröxel ba grobnuk",
        3: f"bystander {generate_text(3, 40)}",
    }
    rows_by_id = {
        row.doc_id: row
        for row in score_toxicity(
            create_documents_df(spark, texts.items()), model
        ).collect()
    }
    spans = {
        n: [texts[n][start:end] for start, end in rows_by_id[n].spans] for n in texts
    }
    assert spans == {1: ["GROBNIK dröxel", "grobnak"], 2: ["dröxel", "grobnuk"], 3: []}
    assert rows_by_id[3].score < 0.3 < min(rows_by_id[1].score, rows_by_id[2].score)


def test_edge_case_documents_are_non_toxic_and_unchanged(spark, model):
    documents_df = create_documents_df(
        spark, [*EDGE_CASE_DOCUMENTS, (1, generate_toxic_text(1))]
    )
    assert to_multiset(drop_toxic(documents_df, model)) == to_multiset(
        create_documents_df(spark, EDGE_CASE_DOCUMENTS)
    )
    scores = score_toxicity(
        create_documents_df(spark, EDGE_CASE_DOCUMENTS), model
    ).collect()
    assert to_multiset([[row.doc_id] for row in scores]) == to_multiset(
        [row[:1] for row in EDGE_CASE_DOCUMENTS]
    )
    assert all(0 < row.score < 0.3 and row.spans == [] for row in scores)
    assert score_toxicity(create_documents_df(spark, []), model).collect() == []


def test_crf_learns_context_from_tagged_tokens(spark):
    tagged_rows = [
        (f"{generate_text(n, 3)} you ox", [0, 0, 0, 1, 1]) for n in range(40)
    ]
    tagged_rows += [(f"{generate_text(n, 3)} an ox", [0] * 5) for n in range(40)]
    tagged_rows += [(f"you {generate_text(n, 3)}", [0] * 4) for n in range(40)]
    tagger = train_tagger(
        create_small_dataframe(spark, tagged_rows, "text string, tags array<int>")
    )
    actual = score_toxicity(
        create_documents_df(spark, [(1, "an ox ba you ox")]), ToxicityModel(tagger)
    ).first()
    assert actual.spans == [(9, 15)]


@pytest.mark.parametrize(("vocabulary", "per_text"), [(2000, 10), (100, 100)])
def test_every_word_of_a_large_toxic_vocabulary_is_tagged(
    spark, caplog, vocabulary, per_text
):
    # Made-up insults. Each yields five candidate cues: the full word and four stems.
    rng, words, texts = random.Random(0), [f"{n:04}" for n in range(vocabulary)], []
    for _ in range(20):
        rng.shuffle(words)
        texts += [
            " ".join(words[start : start + per_text])
            for start in range(0, vocabulary, per_text)
        ]
    rows = [(n, 1, text) for n, text in enumerate(texts)]
    rows += [(-1 - n, 0, generate_text(n, 5)) for n in range(len(texts))]
    tagged_df = tag_by_cues(
        create_small_dataframe(spark, rows, "doc_id long, label int, text string")
    )
    assert {(row.label, tag) for row in tagged_df.collect() for tag in row.tags} == {
        (0, 0),
        (1, 1),
    }
    assert "leaves out" not in caplog.text


def test_warns_when_candidate_cue_limits_are_exceeded(spark, caplog):
    rows = [
        (n, generate_toxic_text(n) if n % 2 else generate_text(n, 60))
        for n in range(40)
    ]
    labels_df = create_small_dataframe(
        spark, [(n, n % 2) for n, _ in rows], "doc_id long, toxic int"
    )
    train_toxicity(
        create_documents_df(spark, rows),
        labels_df,
        max_suspects=6,
        max_suspects_per_document=2,
    )
    assert "max_suspects=6 leaves out" in caplog.text
    assert "max_suspects_per_document=2 leaves out" in caplog.text


def test_keeps_all_documents_without_labels(spark):
    model = train_toxicity(
        create_documents_df(spark, []),
        create_small_dataframe(spark, [], "doc_id long, toxic int"),
    )
    assert drop_toxic(
        create_documents_df(spark, EDGE_CASE_DOCUMENTS), model
    ).count() == len(EDGE_CASE_DOCUMENTS)


def test_held_out_accuracy_on_sample_corpus(spark, sample_dir):
    scores_df = queries.toxic_spans(spark, sample_dir)
    assert scores_df.columns[:4] == ["doc_id", "held_out", "score", "predicted"]
    labels_df = spark.read.parquet(f"{sample_dir}/labels.parquet")
    confusion_matrix = to_multiset(
        scores_df.filter("held_out")
        .join(labels_df, "doc_id")
        .select("toxic", "predicted")
    )
    assert confusion_matrix[1, 1] >= 3 * confusion_matrix[1, 0]
    assert confusion_matrix[0, 0] >= 20 * confusion_matrix[0, 1]
