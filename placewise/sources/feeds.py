"""Read raw feeds from ``<data_dir>/<feed>.parquet``, which may be a Parquet file or directory."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

# Explicit schemas for streaming reads. The wide health feed is omitted as it has a column per place.
STREAM_SCHEMAS = {
    "disability_raw": """
        row_id bigint, year string, locationabbr string, locationdesc string, category string,
        indicator string, response string, data_value_type string, data_value string,
        number string, weightednumber string, stratificationcategory1 string,
        stratification1 string, stratificationcategory2 string, stratification2 string,
        published_at timestamp""",
    "health_local": "year int, metric string, demographic string, state string, value double",
    "education_payloads": (
        "fetch_id bigint, year int, fetched_at timestamp, http_status int, body string"
    ),
}

# By default, Spark silently skips new files that are over a week older than the latest one seen.
_MAX_FILE_AGE = "36500d"


def require_columns(
    df: DataFrame, required_columns: Iterable[str], source: str
) -> None:
    """Raise ``ValueError`` listing any ``required_columns`` missing from ``df``."""
    present = set(df.columns)
    missing = [name for name in required_columns if name not in present]
    if missing:
        raise ValueError(f"the {source} source lacks the columns {missing}")


def read_feed(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    """Read a feed's current contents as a batch DataFrame. Raise if the feed does not exist."""
    return spark.read.parquet(f"{data_dir}/{feed}.parquet")


def stream_feed(
    spark: SparkSession, data_dir: str, feed: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a feed as a file stream, optionally limiting the number of files per micro-batch."""
    schema = STREAM_SCHEMAS.get(feed) or read_feed(spark, data_dir, feed).schema
    reader = spark.readStream.schema(schema).option("maxFileAge", _MAX_FILE_AGE)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source rejects a single-file path but accepts a glob matching a file or directory.
    escaped_dir = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", str(data_dir))
    return reader.parquet(f"{escaped_dir}/{{{feed}.parquet}}")
