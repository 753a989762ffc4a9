"""Read and write CSV files with a common header on any Spark-supported file system.

In multiline mode, Spark's CSV reader assigns each file to a single task. This module scans the
files as plain text instead, so they remain splittable. The first and last lines of a multiline
record each contain an odd number of quotes. These odd-quote lines are paired in order, and only
the lines spanned by each pair are merged.
"""

from __future__ import annotations

from functools import partial
from itertools import groupby

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from placewise.functions.csv_text import is_well_formed
from placewise.functions.text import clean_header, quoted
from placewise.session import run_concurrently, create_small_dataframe
from placewise.workspace import materialize_as_parquet

# RFC 4180: quotes are escaped by doubling them, and whitespace is part of the field.
_CSV_OPTIONS = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Lines are mostly unique but share substrings, which Zstandard compresses far better than Snappy.
# Small row groups let many tasks read the compressed lines in parallel.
_LINE_PARQUET_OPTIONS = {"compression": "zstd", "parquet.block.size": 16 << 20}

# Gzip files are not splittable, so limit the number of records per file.
_GZIP_OPTIONS = {
    "compression": "gzip",
    "zlib.compress.level": "THREE",
    "maxRecordsPerFile": 100_000,
}

# Zero-based row index within a partition: the lower 33 bits of monotonically_increasing_id().
_PARTITION_ROW_INDEX_SQL = f"(monotonically_increasing_id() & {2**33 - 1})"

# Candidate types, narrowest first. A column gets the first type that all its values can be cast to.
_INFERRED_TYPES = ("int", "bigint", "double", "boolean", "timestamp", "string")


def read_header(spark: SparkSession, path: str) -> list[str]:
    """Return the column names of the first file at ``path``. Raise if normalized names collide."""
    first_record = spark.read.options(**_CSV_OPTIONS, multiLine=True).csv(path).first()
    if first_record is None:
        raise ValueError(f"no CSV header found at {path}")
    header = [name or "" for name in first_record]
    clean_header(header)
    return header


def _scan_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines with a per-partition ``id`` and count of preceding odd-quote lines.

    The result is materialized because another scan could produce different input splits.
    """
    lines_df = spark.read.text(path, lineSep="\n").selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS block",
        f"{_PARTITION_ROW_INDEX_SQL} AS id",
        "(octet_length(value) - octet_length(replace(value, '\"'))) % 2 = 1 AS is_odd",
        "value AS text",
    )
    # Each branch's counter advances only when it is evaluated. A window would shuffle every line.
    odd_before = F.expr(
        f"if(is_odd, {_PARTITION_ROW_INDEX_SQL}, id - {_PARTITION_ROW_INDEX_SQL})"
    )
    return materialize_as_parquet(
        lines_df.withColumn("odd_before", odd_before), **_LINE_PARQUET_OPTIONS
    )


def _summarize_splits(lines_df: DataFrame) -> list[Row]:
    """Collect line statistics for each input split, sorted by file and block offset."""
    split_stats_df = lines_df.groupBy("file", "block").agg(
        F.min("id").alias("first_id"),
        F.min("odd_before").alias("odd_before"),
        F.count("*").alias("lines"),
        F.count_if("is_odd").alias("odd_lines"),
    )
    return sorted(split_stats_df.collect())


def _add_line_numbers(lines_df: DataFrame, splits: list[Row]) -> DataFrame:
    """Add a global line ``number`` and make ``odd_before`` cumulative across all files."""
    offsets, line_count, odd_line_count = [], 0, 0
    for file, file_splits in groupby(splits, lambda split: split.file):
        header_number = line_count
        for split in file_splits:
            split_offsets = (
                line_count - split.first_id,
                odd_line_count - split.odd_before,
            )
            offsets.append((file, split.block, *split_offsets, header_number))
            line_count = line_count + split.lines
            odd_line_count = odd_line_count + split.odd_lines
        if odd_line_count % 2:
            raise ValueError(f"a quote is never closed in {file}")
    schema = "file string, block long, shift long, odd_shift long, header_number long"
    offsets = F.broadcast(
        create_small_dataframe(lines_df.sparkSession, offsets, schema)
    )
    global_counters = {
        "number": F.expr("id + shift"),
        "odd_before": F.expr("odd_before + odd_shift"),
    }
    return lines_df.join(offsets, ["file", "block"]).withColumns(global_counters)


def _merge_multiline_records(lines_df: DataFrame) -> DataFrame:
    """Merge each multiline record into one row with the ``number`` of its first line."""
    is_multiline = F.expr("is_odd OR odd_before % 2 = 1")
    text = F.array_join(
        F.sort_array(F.collect_list(F.struct("number", "text")))["text"], "\n"
    )
    is_valid = is_well_formed(F.regexp_replace("text", r"\r\z", ""))
    quote_error = F.raise_error(
        F.expr("'a stray quote in the CSV line ' || left(text, 200)")
    )
    merged_df = (
        lines_df.filter(is_multiline)
        .withColumn("pair", F.shiftright("odd_before", 1))
        .groupBy("pair", "header_number")
        .agg(F.min("number").alias("number"), text.alias("text"))
        .select(
            "number",
            "header_number",
            F.when(is_valid, F.col("text")).otherwise(quote_error),
        )
    )
    return (
        lines_df.filter(~is_multiline)
        .select("number", "header_number", "text")
        .union(merged_df)
    )


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files as string columns named by the header, splitting large files across tasks.

    Records end in LF or CRLF, and both are preserved inside quoted fields. Column name collisions,
    mismatched headers between files, records with the wrong field count and unbalanced quotes
    raise errors.
    """
    header, lines_df = run_concurrently(
        spark, [partial(job, spark, path) for job in (read_header, _scan_lines)]
    )
    splits = _summarize_splits(lines_df)
    records_df = _add_line_numbers(lines_df, splits)
    if any(split.odd_lines for split in splits):
        records_df = _merge_multiline_records(records_df)

    text_without_cr = F.expr(
        r"if(endswith(text, '\r'), left(text, length(text) - 1), text)"
    )
    schema = ", ".join(f"field{position} string" for position in range(len(header)))
    fields = F.from_csv(text_without_cr, schema, {**_CSV_OPTIONS, "mode": "FAILFAST"})
    expected_header = F.struct(*(F.lit(name or None).cast("string") for name in header))
    is_data = (
        F.when(F.col("number") != F.col("header_number"), ~F.col("text").isin("", "\r"))
        .when(fields == expected_header, False)
        .otherwise(
            F.raise_error(F.concat(F.lit("a CSV file has another header: "), "text"))
        )
    )
    # A generator parses each record once and, unlike a filter, is never pushed down to unmerged lines.
    return records_df.select(F.inline(F.when(is_data, F.array(fields)))).toDF(*header)


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files with normalized column names and an inferred schema, to explore a new source.

    Inference takes an extra pass over the data, and one uncastable value makes a column a string.
    """
    df = read_csv(spark, path)
    columns = [F.col(quoted(name)) for name in df.columns]

    def infer_type(column: Column) -> Column:
        cast_checks = {
            dtype: F.count(column.try_cast(dtype)) == F.count(column)
            for dtype in _INFERRED_TYPES
        }
        return F.coalesce(
            *(F.when(can_cast, dtype) for dtype, can_cast in cast_checks.items())
        )

    dtypes = df.agg(*map(infer_type, columns)).first()
    typed_columns = (
        column.cast(dtype) for column, dtype in zip(columns, dtypes, strict=True)
    )
    return df.select(*typed_columns).toDF(*clean_header(df.columns))


def write_csv(df: DataFrame, path: str, compressed: bool = False) -> None:
    """Write ``df`` to a new directory of CSV files with headers, preserving string values.

    If ``compressed``, write gzip files, which :func:`read_csv` reads transparently.
    """
    df.write.options(**_CSV_OPTIONS, **(_GZIP_OPTIONS if compressed else {})).csv(
        path, header=True
    )
