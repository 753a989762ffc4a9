"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output, and the input table directory. The two
classifiers are trained on ``documents`` and ``labels`` in that directory, since the labels refer to
the original, unmodified texts.

Null and empty texts are packed as an end-of-document token, unless most labelled documents are low
quality, in which case the first stage drops them. Long texts are not truncated. Deduplication keeps
the smallest id (nulls last), and the fourth stage collapses identical rows into one. Other columns
pass through the first four stages, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placewise.llm.near_duplicates import drop_near_duplicates
from placewise.llm.packing import pack_documents
from placewise.llm.quality import drop_low_quality, train_quality
from placewise.llm.queries import (
    END_OF_DOCUMENT_ID,
    PACKING_TOKENIZER_FILE,
    tokenizer_file,
)
from placewise.llm.repeated_lines import drop_repeated_lines
from placewise.llm.toxicity import drop_toxic, train_toxicity
from placewise.sources.feeds import read_feed
from placewise.workspace import create_scratch_dir


def _read_documents_and_labels(
    spark: SparkSession, sf_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_feed(spark, sf_dir, "documents"), read_feed(spark, sf_dir, "labels")


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as low quality based on their nearest labelled neighbours."""
    return drop_low_quality(
        docs, train_quality(*_read_documents_and_labels(spark, sf_dir))
    )


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents in which the tagger finds toxic spans."""
    return drop_toxic(docs, train_toxicity(*_read_documents_and_labels(spark, sf_dir)))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate line sequences, keeping the first, and drop documents that this leaves empty."""
    deduplicated_df = drop_repeated_lines(docs)
    if "n_chars" not in docs.columns:
        return deduplicated_df
    return deduplicated_df.withColumn("n_chars", F.length("text").cast("long"))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate group (five-word shingle overlap >= 80%)."""
    return drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack their chunks into sequences of 4096 tokens."""
    return pack_documents(
        docs, tokenizer_file(PACKING_TOKENIZER_FILE), END_OF_DOCUMENT_ID
    )


STAGES = [
    ("quality", filter_quality),
    ("toxicity", filter_toxicity),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing each result as Parquet for the next stage to read.

    Results go to a new ``output_dir``, or by default to a shared scratch directory that lasts until
    the application ends.
    """
    output_dir = output_dir or create_scratch_dir(spark)
    docs = read_feed(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs
