"""Column expressions shared by the operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Composite key of id and text hash, which distinguishes documents with null or duplicate ids.
DOCUMENT_KEY = ["doc_id", "digest"]


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce("text", F.lit("")).alias("text")


def with_document_key(documents: DataFrame) -> DataFrame:
    """Select ``DOCUMENT_KEY``, ``text`` and a ``row`` struct of all the input columns.

    The struct keeps the caller's columns from colliding with those that an operator adds.
    """
    return documents.select(
        F.col("doc_id").cast("long"),
        F.xxhash64("text").alias("digest"),
        "text",
        F.struct("*").alias("row"),
    )


def document_order() -> list[Column]:
    """Return the sort columns for keyed documents: id with nulls last, then digest."""
    return [F.isnull("doc_id").alias("nameless"), F.col("doc_id"), F.col("digest")]


def join_deduplicated(
    keyed_rows: DataFrame, selected: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join ``keyed_rows`` with the ``selected`` documents and deduplicate by document key.

    The join key uses a hash of the nullable id, so that both steps share one shuffle.
    """
    join_key = ["id_hash", "digest"]
    id_hash = F.xxhash64("doc_id")
    selected = selected.withColumn("id_hash", id_hash).drop("doc_id")
    return (
        keyed_rows.withColumn("id_hash", id_hash)
        .join(selected, join_key, how)
        .dropDuplicates(join_key)
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a lambda in ``body`` reuses it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]
