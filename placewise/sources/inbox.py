"""Read whole files from a directory or object store into rows matching the feed schemas.

Executors read the files directly; nothing is downloaded first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placewise.workspace import hadoop_path


def _read_whole_files(spark: SparkSession, base_dir: str, pattern: str) -> DataFrame:
    """Return each matching file's ``name`` (relative to ``base_dir``), ``saved_at`` and ``text``.

    The name comes from the file listing, so filtering on it prunes files without opening them.
    """
    files_df = spark.read.load(
        base_dir, "binaryFile", pathGlobFilter=pattern, recursiveFileLookup=True
    )
    depth = hadoop_path(spark, base_dir)[1].depth()
    relative_path = F.regexp_replace(
        "_metadata.file_path", rf"^[^/]*(//[^/]*)?(/[^/]+){{{depth}}}/", ""
    )
    return files_df.select(
        F.url_decode(F.replace(relative_path, F.lit("+"), F.lit("%2B"))).alias("name"),
        F.col("modificationTime").alias("saved_at"),
        F.col("content").cast("string").alias("text"),
    )


def _is_feed(location: str) -> bool:
    return location.rstrip("/").endswith(".parquet")


def read_deliveries(spark: SparkSession, location: str) -> DataFrame:
    """Read delivered CSV files from a ``.parquet`` feed or a directory of ``<dataset>/**/*.csv``."""
    if _is_feed(location):
        return spark.read.parquet(location)
    return _read_whole_files(spark, location, "*.csv").select(
        F.xxhash64("name").alias("file_id"),
        F.substring_index("name", "/", 1).alias("dataset"),
        F.col("name").alias("file_name"),
        F.col("saved_at").alias("landed_at"),
        F.col("text").alias("content"),
    )


def read_api_responses(spark: SparkSession, location: str) -> DataFrame:
    """Read education API responses from a ``.parquet`` feed or bodies saved as ``<year>/*.json``.

    An overwritten file counts as a new response only if its body has changed.
    """
    if _is_feed(location):
        return spark.read.parquet(location)
    responses_df = _read_whole_files(spark, location, "*.json")
    year = F.substring_index("name", "/", 1).try_cast("int")
    invalid_path_error = F.raise_error(
        F.concat(F.lit("reply outside a year's folder: "), F.col("name"))
    )
    return responses_df.select(
        F.xxhash64("name", "text").alias("fetch_id"),
        F.coalesce(year, invalid_path_error).alias("year"),
        F.col("saved_at").alias("fetched_at"),
        F.lit(200).alias("http_status"),
        F.col("text").alias("body"),
    )
