"""Deduplicate runs of lines across a corpus using winnowing fingerprints.

A window is a run of lines long enough to count as a duplicate. Its fingerprint is the line with the
minimum hash, so identical windows always share a fingerprint (Schleimer, Wilkerson and Aiken,
2003). Positions are joined on fingerprint, and each match is extended backwards and forwards to the
windows that selected it. Extensions are compared by grouping rather than pairwise, so a footer on
every page costs one row per page. Every occurrence after the first is marked for removal, and
overlapping or adjacent marked windows are merged into maximal runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placewise.llm.columns import DOCUMENT_KEY, document_order, with_document_key, let
from placewise.llm.words import WHITE_SPACE
from placewise.operators.lookup import join_on, with_group_aggregates
from placewise.workspace import materialize


def _explode_and_hash_lines(documents: DataFrame) -> DataFrame:
    """Return the line number, word count and two independent hashes of each non-blank line."""
    exploded = with_document_key(documents).select(
        *DOCUMENT_KEY, F.posexplode(F.split("text", "\n")).alias("line", "content")
    )
    trimmed = exploded.withColumn("content", F.btrim("content", F.lit(WHITE_SPACE)))
    lines = trimmed.filter("content != ''").select(
        *DOCUMENT_KEY,
        "line",
        F.size(F.array_remove(F.split("content", " "), "")).alias("words"),
        F.xxhash64("content").alias("hash"),
        F.xxhash64(F.lit(1), "content").alias("check"),
    )
    return lines.repartition(*DOCUMENT_KEY).distinct()


def _winnow_fingerprints(lines: DataFrame, min_lines: int, min_words: int) -> DataFrame:
    """Return lines with the minimum hash in a window, listing those windows as ``extensions``."""
    window_spec = Window.partitionBy(*DOCUMENT_KEY).orderBy("line")
    line_struct = F.struct("line", "words", "hash", "check")
    neighbour_cols = {
        f"near{offset + min_lines}": F.lead(line_struct, offset).over(window_spec)
        for offset in range(1 - min_lines, min_lines)
    }

    def build_extension(preceding: int, following: int) -> Column:
        window = [
            F.col(f"near{offset + min_lines}")
            for offset in range(-preceding, following + 1)
        ]
        word_count = sum(line["words"] for line in window)
        meets_min_length = word_count >= (0 if len(window) == min_lines else min_words)
        hashes = F.array(*(line["hash"] for line in window))
        is_fingerprint = F.array_position(hashes, F.array_min(hashes)) == preceding + 1
        return F.when(
            meets_min_length & is_fingerprint,
            F.struct(
                F.xxhash64(*(line["check"] for line in window)).alias("content"),
                (F.col("rank") - preceding).alias("first_rank"),
                (F.col("rank") + following).alias("last_rank"),
                window[0]["line"].alias("first_line"),
                window[-1]["line"].alias("last_line"),
            ),
        )

    extensions = [
        build_extension(preceding, following)
        for preceding in range(min_lines)
        for following in range(min_lines - preceding)
    ]
    return (
        lines.withColumns({"rank": F.row_number().over(window_spec), **neighbour_cols})
        .select(
            *DOCUMENT_KEY,
            "hash",
            F.array_compact(F.array(*extensions)).alias("extensions"),
        )
        .filter(F.size("extensions") > 0)
    )


def _find_duplicate_windows(fingerprints: DataFrame) -> DataFrame:
    """Return windows that duplicate an earlier one, with the first occurrence as ``source``."""
    matches = with_group_aggregates(fingerprints, ["hash"], min_rows=2)
    windows = materialize(matches.select(*DOCUMENT_KEY, "hash", F.inline("extensions")))
    position = F.struct(*document_order(), "first_line")
    duplicates = with_group_aggregates(
        windows, ["hash", "content"], F.min(position).alias("source"), min_rows=2
    )
    return duplicates.filter(position != F.col("source"))


def _merge_windows_into_runs(windows: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent windows into a sorted ``runs`` array."""
    window_spec = Window.partitionBy(*DOCUMENT_KEY).orderBy("first_rank", "last_rank")
    prev_max_rank = F.max("last_rank").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_run_start = F.coalesce(
        F.col("first_rank") > prev_max_rank + 1, F.lit(True)
    ).cast("int")
    run = F.struct(
        F.min("first_line").alias("first_line"),
        F.max("last_line").alias("last_line"),
        F.min("source.doc_id").alias("source_id"),
    )
    return (
        windows.withColumn("begins", is_run_start)
        .withColumn("number", F.sum("begins").over(window_spec))
        .groupBy(*DOCUMENT_KEY, "number")
        .agg(run.alias("run"))
        .groupBy(*DOCUMENT_KEY)
        .agg(F.sort_array(F.collect_list("run")).alias("runs"))
    )


def _remove_line_runs(text: Column, runs: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        lower_bounds = F.concat(F.array(F.lit(-1)), runs["last_line"])
        upper_bounds = F.concat(runs["first_line"], F.array(F.size(lines)))
        segments = F.zip_with(
            lower_bounds,
            upper_bounds,
            lambda low, high: F.slice(lines, low + 2, high - low - 1),
        )
        return F.array_join(F.flatten(segments), "\n")

    return F.when(runs.isNull(), text).otherwise(
        let(F.split(text, "\n"), join_remaining_lines)
    )


def _with_deduplicated_text(
    documents: DataFrame, min_lines: int, min_words: int
) -> DataFrame:
    if min_lines < 1:
        raise ValueError("a run has at least one line")
    fingerprints = materialize(
        _winnow_fingerprints(_explode_and_hash_lines(documents), min_lines, min_words)
    )
    runs = materialize(_merge_windows_into_runs(_find_duplicate_windows(fingerprints)))
    with_runs = join_on(
        with_document_key(documents).drop("text"), runs, DOCUMENT_KEY, "left"
    )
    return with_runs.withColumn(
        "text", _remove_line_runs(F.col("row.text"), F.col("runs"))
    )


def find_repeated_lines(
    documents: DataFrame, min_lines: int = 3, min_words: int = 30
) -> DataFrame:
    """Return ``doc_id``, deduplicated ``text``, ``removed_lines`` and removed ``runs`` per row.

    A run qualifies if it has at least ``min_lines`` lines or ``min_words`` space-separated words.
    It is removed if the same sequence of lines starts earlier, either in a document with a smaller
    id or in the same document. Lines are compared after trimming whitespace. Blank lines are
    ignored for matching and removed only between two removed lines. Each entry in ``runs`` has a
    zero-based ``first_line`` and ``last_line``, and the earliest ``source_id`` that it duplicates.

    Null and empty texts are unchanged, and long texts are never truncated. Rows with the same id
    and text are treated as one document and get the same result. Rows with the same id but
    different texts are ordered by text hash, and null ids sort last. Other columns are ignored, and
    empty input returns an empty result.
    """
    runs = F.coalesce("runs", F.array())
    removed_count = F.aggregate(
        runs, F.lit(0), lambda acc, run: acc + run["last_line"] - run["first_line"] + 1
    )
    return _with_deduplicated_text(documents, min_lines, min_words).select(
        "doc_id", "text", removed_count.alias("removed_lines"), runs.alias("runs")
    )


def drop_repeated_lines(
    documents: DataFrame, min_lines: int = 3, min_words: int = 30
) -> DataFrame:
    """Remove the runs found by :func:`find_repeated_lines`, preserving all columns.

    Documents left blank by the removal are dropped.
    """
    deduplicated = _with_deduplicated_text(documents, min_lines, min_words)
    filtered = deduplicated.filter(F.col("runs").isNull() | F.col("text").rlike(r"\S"))
    return filtered.select(
        F.col("row").withField("text", F.col("text")).alias("row")
    ).select("row.*")
