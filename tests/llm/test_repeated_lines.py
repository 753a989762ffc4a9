import random
from itertools import pairwise

import pytest

from placewise.llm import queries
from placewise.llm.repeated_lines import drop_repeated_lines, find_repeated_lines
from placewise.llm.words import WHITE_SPACE
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    LONG_DOCUMENT_ID,
    to_multiset,
    create_documents_df,
    generate_text,
)


def brute_force(rows, min_lines, min_words):
    """Remove repeated runs of lines by comparing runs of every length with all earlier runs."""
    seen_runs, cleaned = set(), []
    for doc_id, text in sorted(rows):
        lines, drop_indices = text.split("\n"), set()
        non_blank = [
            (n, stripped)
            for n, line in enumerate(lines)
            if (stripped := line.strip(WHITE_SPACE))
        ]
        for start in range(len(non_blank)):
            for end in range(start + 1, len(non_blank) + 1):
                line_indices, run = zip(*non_blank[start:end])
                meets_threshold = (
                    len(run) >= min_lines or len(" ".join(run).split()) >= min_words
                )
                if meets_threshold and run in seen_runs:
                    drop_indices.update(line_indices)
                seen_runs.add(run)
        for (prev_index, _), (next_index, _) in pairwise(non_blank):
            if {prev_index, next_index} <= drop_indices:
                drop_indices.update(range(prev_index, next_index))
        remaining = (line for n, line in enumerate(lines) if n not in drop_indices)
        cleaned.append((doc_id, "\n".join(remaining), len(drop_indices)))
    return cleaned


@pytest.mark.parametrize(("min_lines", "min_words"), [(1, 99), (3, 8), (5, 12)])
def test_removed_lines_match_brute_force(spark, min_lines, min_words):
    rng = random.Random(min_lines)
    line_pool = [
        "",
        " ",
        "a",
        " a\r",
        "b c",
        "d e f",
        generate_text(1, 5),
        generate_text(2, 9),
    ]
    rows = [
        (n, "\n".join(rng.choices(line_pool, k=rng.randint(1, 14)))) for n in range(120)
    ]
    actual_df = find_repeated_lines(
        create_documents_df(spark, rows), min_lines, min_words
    ).drop("runs")
    assert to_multiset(actual_df) == to_multiset(
        brute_force(rows, min_lines, min_words)
    )


def test_run_extends_in_both_directions_and_reports_source_document(spark):
    last_lines = dict(EDGE_CASE_DOCUMENTS)[LONG_DOCUMENT_ID].split("\n")[-20:]
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (990, "\n".join(["before", *last_lines, "after"])),
        (None, "\n".join(last_lines)),
    ]
    actual = find_repeated_lines(create_documents_df(spark, rows)).collect()
    expected = [(n, text, 0) for n, text in EDGE_CASE_DOCUMENTS]
    expected += [
        (990, "before\nafter", 20, (1, 20, LONG_DOCUMENT_ID)),
        (None, "", 20, (0, 19, LONG_DOCUMENT_ID)),
    ]
    assert to_multiset([(*row[:3], *row.runs) for row in actual]) == to_multiset(
        expected
    )


def test_drops_emptied_documents_and_preserves_columns(spark):
    passage = generate_text("passage", 51)
    rows = [
        (1, passage),
        (1, passage),
        (2, f"{passage}\n "),
        (3, f"own\n{passage}"),
        *EDGE_CASE_DOCUMENTS,
    ]
    expected = [(1, passage), (1, passage), (3, "own"), *EDGE_CASE_DOCUMENTS]
    assert to_multiset(
        drop_repeated_lines(create_documents_df(spark, rows))
    ) == to_multiset(create_documents_df(spark, expected))


def test_empty_input_returns_no_rows(spark):
    assert find_repeated_lines(create_documents_df(spark, [])).collect() == []


def test_matches_brute_force_on_sample_corpus(spark, small_dir):
    rows = (
        spark.read.parquet(f"{small_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    actual_df = queries.winnowed_lines(spark, small_dir).drop("runs")
    assert to_multiset(actual_df) == to_multiset(brute_force(rows, 3, 30))
