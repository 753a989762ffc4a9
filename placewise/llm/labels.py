"""Sample labelled documents for classifier training."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placewise.llm.columns import text_or_empty


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, label_column: str, max_documents: int
) -> DataFrame:
    """Return ``doc_id``, ``label`` and ``text`` for up to ``max_documents``, sampled by id hash.

    Labels other than 0 and 1, null ids and labels without a matching document are ignored.
    Rows are deduplicated by id, keeping the maximum label and the maximum text.
    """
    texts = documents.select("doc_id", text_or_empty())
    int_labels = labels.select("doc_id", F.col(label_column).cast("int").alias("label"))
    sampled_labels = (
        int_labels.filter(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .join(texts.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_documents)
    )
    sample = texts.join(F.broadcast(sampled_labels), "doc_id")
    return sample.groupBy("doc_id", "label").agg(
        F.make_valid_utf8(F.max("text")).alias("text")
    )
