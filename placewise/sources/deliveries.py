"""Parse delivered CSV files, stored one per row, with varying headers and possibly malformed data.

Each file is parsed by the task that scans its row, so there is no shuffle. Headers are never
collected to the driver: array functions resolve columns by name for each file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placewise.functions import csv_text
from placewise.functions.text import clean_name_of
from placewise.sources import health
from placewise.sources.disability import FACT_LAYOUT, typed_facts
from placewise.sources.income import INCOME_LAYOUT
from placewise.sources.layout import Field, conform_to_layout

DATASETS = ("disability", "income", "health")
LINE_KEY = ["file_id", "line_no"]


def parse_headers(files: DataFrame) -> DataFrame:
    """Add each file's ``header`` line, ``raw_names``, ``clean_names`` and ``status``.

    The status is 'empty', 'bad_header' (malformed, or normalized names collide) or 'ok'. The names
    are null without a well-formed header, and ``column_count`` is null unless the status is 'ok'.
    """
    header = F.col("header")
    clean_names = F.col("clean_names")
    raw_names = F.when(
        (header != "") & csv_text.is_well_formed(header),
        F.transform(csv_text.split_fields(header), csv_text.unescape),
    )
    status = (
        F.when(header.isNull() | (header == ""), "empty")
        .when(
            clean_names.isNull()
            | (F.size(F.array_distinct(clean_names)) < F.size(clean_names)),
            "bad_header",
        )
        .otherwise("ok")
    )
    return (
        files.withColumn("header", csv_text.first_line("content"))
        .withColumn("raw_names", raw_names)
        .withColumn("clean_names", F.transform("raw_names", clean_name_of))
        .withColumn("status", status)
        .withColumn(
            "column_count", F.when(F.col("status") == "ok", F.size(clean_names))
        )
    )


def parse_file_lines(parsed_files_df: DataFrame) -> DataFrame:
    """Explode :func:`parse_headers` output into one row per line, with ``fields`` and ``role``.

    The role is 'header', 'record', 'malformed', or null for an empty line. A file whose status
    is not 'ok' produces a single row with a null line.
    """
    line = F.col("line")
    lines = F.when(F.col("status") == "ok", csv_text.split_lines("content"))
    # Use a generator so the fields are split only once, however many filters reference them.
    fields = F.explode_outer(
        F.when(csv_text.is_well_formed(line), F.array(csv_text.split_fields(line)))
    )
    role = (
        F.when(F.col("line_no") == F.col("header_no"), "header")
        .when(F.size("fields") == F.col("column_count"), "record")
        .otherwise("malformed")
    )
    return (
        parsed_files_df.withColumn("lines", lines)
        .withColumn("header_no", F.array_position("lines", F.col("header")))
        .select("*", F.posexplode_outer("lines").alias("position", "line"))
        .select("*", (F.col("position") + 1).alias("line_no"), fields.alias("fields"))
        .withColumn("role", F.when(line != "", role))
        .drop("content", "lines", "position")
    )


def _extract_records(
    files: DataFrame, dataset: str, columns: Sequence[str]
) -> DataFrame:
    """Extract a dataset's records with ``columns`` as strings, using null for missing columns."""

    def get_column_index(name: Column) -> Column:
        return (F.array_position("clean_names", name) - 1).cast("int")

    parsed_files_df = parse_headers(files.filter(F.col("dataset") == dataset))
    indexed_df = parsed_files_df.withColumn(
        "indexes", F.transform(F.lit(list(columns)), get_column_index)
    )
    column_exprs = {
        name: csv_text.unescape(F.get("fields", F.get("indexes", position)))
        for position, name in enumerate(columns)
    }
    return (
        parse_file_lines(indexed_df)
        .filter(F.col("role") == "record")
        .withColumns(column_exprs)
    )


def delivered_facts(files: DataFrame) -> DataFrame:
    """Parse all disability files into typed facts, regardless of column order."""
    records_df = _extract_records(
        files, "disability", [field.source for field in FACT_LAYOUT]
    )
    return typed_facts(records_df, keep=LINE_KEY)


def delivered_income(files: DataFrame) -> DataFrame:
    """Parse all income files into typed rows, matching columns by normalized name."""
    records_df = _extract_records(
        files, "income", [field.source for field in INCOME_LAYOUT]
    )
    return conform_to_layout(records_df, INCOME_LAYOUT, keep=LINE_KEY)


def delivered_health_cells(files: DataFrame) -> DataFrame:
    """Unpivot health files to one row per record and place, skipping files missing a key column.

    Place columns vary by file; ``state`` holds the place column's original header name.
    """
    unpivoted_df = (
        _extract_records(files, "health", health.KEY_COLUMNS)
        .select("*", F.posexplode(F.when(F.array_min("indexes") >= 0, F.col("fields"))))
        .filter(~F.array_contains("indexes", F.col("pos")))
        .withColumns({"state": F.get("raw_names", F.col("pos")), "value": F.col("col")})
    )
    typed_df = conform_to_layout(
        unpivoted_df,
        [*health.KEY_LAYOUT, Field("value", "double")],
        [*LINE_KEY, "state"],
    )
    return typed_df.select(*LINE_KEY, *health.CELL_COLUMNS)
