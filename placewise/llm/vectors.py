"""Input validation and result ranking shared by the two vector search implementations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def is_finite(vector: Column | str) -> Column:
    """Return whether a vector is non-empty and all its components are finite."""
    all_finite = F.forall(
        vector, lambda value: F.abs(value.cast("double")) < float("inf")
    )
    return F.coalesce(all_finite & (F.size(vector) > 0), F.lit(False))


def infer_dimension(vectors_df: DataFrame) -> int:
    """Return the most common length of the finite vectors (largest on ties), or 0 if none exist."""
    lengths_df = vectors_df.filter(is_finite("embedding")).select(
        F.size("embedding").alias("length")
    )
    mode_row = (
        lengths_df.groupBy("length")
        .count()
        .orderBy(F.desc("count"), F.desc("length"))
        .first()
    )
    return mode_row["length"] if mode_row else 0


def select_valid_vectors(vectors_df: DataFrame, dimension: int) -> DataFrame:
    """Return ``id`` and ``vector`` for rows with an id and a finite vector of size ``dimension``.

    Rows are deduplicated by id, keeping the lexicographically largest vector.
    """
    embeddings_df = vectors_df.select(
        F.col("vec_id").cast("long").alias("id"), "embedding"
    )
    is_valid = (
        F.col("id").isNotNull()
        & is_finite("embedding")
        & (F.size("embedding") == dimension)
    )
    return (
        embeddings_df.filter(is_valid)
        .groupBy("id")
        .agg(F.max("embedding").alias("vector"))
    )


def rank_top_k(candidates_df: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` highest-scoring candidates per query, breaking ties by smallest id.

    Each task preselects its local top ``k``.
    """
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked_df = candidates_df.select(
        "query_id", F.row_number().over(rank_window).alias("rank"), "vec_id", "score"
    )
    return ranked_df.filter(F.col("rank") <= k)
