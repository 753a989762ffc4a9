"""Parse the education source: JSON API responses and the documents derived from them.

A response body is an array of arrays: a header, then rows of ``[place name, percent, place code]``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placewise.functions.json_text import parse_json_strict, get_json_string
from placewise.functions.numbers import read_double, read_int
from placewise.sources.feeds import require_columns

EDUCATION_TABLE = EDUCATION_COLLECTION = "education_data"

# The years for which education data is requested.
REQUESTED_YEARS = range(2015, 2023)

PERCENT = "percent_bachelors_or_higher"
FIGURE_COLUMNS = ["year", "state", "state_code", PERCENT]

# Sort key that orders the records for a place and year from oldest to newest.
ARRIVAL_ORDER = ["fetched_at", "fetch_id", "item_no"]

_PAYLOAD_COLUMNS = ["fetch_id", "year", "fetched_at", "http_status", "body"]
_DOCUMENT_SCHEMA = f"""struct<
    _id: variant, year: string, state: string, state_code: string, {PERCENT}: string>"""


def is_requested_year() -> Column:
    """Return a predicate matching rows whose ``year`` is in :data:`REQUESTED_YEARS`."""
    return F.col("year").between(REQUESTED_YEARS[0], REQUESTED_YEARS[-1])


def parse_response_items(payloads: DataFrame) -> DataFrame:
    """Explode API responses into items, with a rejection ``reason`` for invalid ones.

    ``item_no`` 0 represents the whole response. A valid response has an additional item for each
    inner array after the header. ``raw_text`` holds the response body or the inner array.
    """
    require_columns(payloads, _PAYLOAD_COLUMNS, "education")
    arrays = F.col("arrays")
    response_error = (
        F.when(~is_requested_year(), "year_not_requested")
        .when(~F.col("http_status").eqNullSafe(200), "request_failed")
        .when(arrays.isNull() | F.exists(arrays, F.isnull), "bad_body")
    )
    valid_arrays = F.when(F.col("reply_fault").isNull(), arrays)
    items_df = (
        payloads.withColumn("arrays", parse_json_strict("body", "array<array<string>>"))
        .withColumn("reply_fault", response_error)
        .select("*", F.posexplode_outer(valid_arrays).alias("position", "item"))
        .withColumns(
            {"item_no": F.coalesce("position", F.lit(0)), "percent": F.get("item", 1)}
        )
    )
    is_response = F.col("item_no") == 0
    rejection_reason = (
        F.when(is_response, F.col("reply_fault"))
        .when(F.size("item") < 3, "short_row")
        .when((F.col("percent") != "") & read_double("percent").isNull(), "bad_number")
    )
    return items_df.select(
        *ARRIVAL_ORDER,
        "year",
        F.get("item", 0).alias("state"),
        F.get("item", 2).alias("state_code"),
        read_double("percent").alias(PERCENT),
        rejection_reason.alias("reason"),
        F.when(is_response, F.col("body"))
        .otherwise(F.to_json("item"))
        .alias("raw_text"),
    )


def is_accepted() -> Column:
    """Return a predicate matching the valid data rows from :func:`parse_response_items`."""
    return (F.col("item_no") > 0) & F.col("reason").isNull()


def extract_accepted_records(payloads: DataFrame) -> DataFrame:
    """Return the valid records from all responses with their arrival order, including duplicates."""
    require_columns(payloads, _PAYLOAD_COLUMNS, "education")
    successful_df = payloads.filter(is_requested_year() & (F.col("http_status") == 200))
    return (
        parse_response_items(successful_df)
        .filter(is_accepted())
        .select(*ARRIVAL_ORDER, *FIGURE_COLUMNS)
    )


def rejected_items(payloads: DataFrame) -> DataFrame:
    """Return rejected responses and inner arrays with their rejection reason and raw text."""
    rejected_df = parse_response_items(payloads).filter(F.col("reason").isNotNull())
    return rejected_df.select("fetch_id", "item_no", "year", "reason", "raw_text")


def parse_documents(
    documents_df: DataFrame, passthrough_columns: Sequence[str] = ()
) -> DataFrame:
    """Parse loosely typed JSON documents into records, dropping any that are not JSON objects.

    ``_id`` may be a string or ``{"$oid": string}``, numbers may be strings, and fields may be missing.
    """
    fields = F.inline(
        F.array_compact(F.array(parse_json_strict("doc", _DOCUMENT_SCHEMA)))
    )
    return documents_df.select(*passthrough_columns, "doc_id", fields).select(
        *passthrough_columns,
        "doc_id",
        F.coalesce(
            get_json_string("_id", "$"), get_json_string("_id", "$['$oid']")
        ).alias("_id"),
        read_int("year").alias("year"),
        "state",
        "state_code",
        read_double(PERCENT).alias(PERCENT),
    )
