"""Queries that run each operator with production parameters, given a session and a data directory.

The directory contains the ``documents``, ``labels`` and ``embeddings`` tables. Tokenizer files are
read from the directory set in the TOKENIZER_DIR environment variable.
"""

from __future__ import annotations

import math
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from placewise.llm import bpe
from placewise.llm.bit_predictors import BitPredictors
from placewise.llm.columns import DOCUMENT_KEY, with_document_key, let
from placewise.llm.context_mixing import compute_document_code_lengths
from placewise.llm.minhash import MinHashConfig
from placewise.llm.near_duplicates import find_near_duplicate_groups
from placewise.llm.neighbours import ForestIndex
from placewise.llm.packing import pack_documents
from placewise.llm.quality import score_quality, train_quality
from placewise.llm.repeated_lines import find_repeated_lines
from placewise.llm.sharding import shard_by_bytes
from placewise.llm.top_k import quantize_vector, top_inner_products
from placewise.llm.toxicity import score_toxicity, train_toxicity
from placewise.llm.unigrams import score_by_unigrams
from placewise.operators.lookup import join_on
from placewise.sources.feeds import read_feed

PACKING_TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2
BPE_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to TOKENIZER_DIR."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def in_fold(fold: int, folds: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string, modulo ``folds``, equals ``fold``."""
    return (F.crc32(F.col("doc_id").cast("string")) % folds).eqNullSafe(fold)


def _select_predictions(
    scores: DataFrame, held_out: Column, threshold: float, *extra_cols: str
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", predicted, *extra_cols
    )


def _sample_query_vectors(vectors: DataFrame) -> DataFrame:
    return vectors.filter(F.col("vec_id") % 50 == 0)


def toxic_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic spans, holding out 1/4 of the labels."""
    documents = read_feed(spark, data_dir, "documents")
    held_out = in_fold(2, 4)
    model = train_toxicity(
        documents, read_feed(spark, data_dir, "labels").filter(~held_out)
    )
    return _select_predictions(
        score_toxicity(documents, model), held_out, 0.3, "evidence", "spans"
    )


def forest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find 5 approximate nearest neighbours by cosine similarity for every 50th embedding."""
    vectors = read_feed(spark, data_dir, "embeddings")
    return ForestIndex.build(vectors).search(_sample_query_vectors(vectors), k=5)


def context_mixing_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability and unigram baseline, with a 1/7 holdout."""
    documents = read_feed(spark, data_dir, "documents")
    held_out = in_fold(2, 7)
    code_lengths = compute_document_code_lengths(
        documents, BitPredictors.count(documents.filter(~held_out))
    )
    unigram_scores = score_by_unigrams(
        with_document_key(documents), ~held_out, *DOCUMENT_KEY
    )
    return join_on(unigram_scores, code_lengths, DOCUMENT_KEY, "left").select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        (-math.log10(2) * F.col("coded.bits")).alias("score"),
        (F.col("coded.bits") / F.col("coded.bytes")).alias("bits_per_byte"),
    )


def quality_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's kNN quality score, holding out 1/3 of the labels."""
    documents = read_feed(spark, data_dir, "documents")
    held_out = in_fold(1, 3)
    model = train_quality(
        documents, read_feed(spark, data_dir, "labels").filter(~held_out)
    )
    return _select_predictions(score_quality(documents, model), held_out, 0.5)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4096-token sequences and return each piece's placement and checksum."""
    documents = read_feed(spark, data_dir, "documents")
    pieces = pack_documents(
        documents, tokenizer_file(PACKING_TOKENIZER_FILE), END_OF_DOCUMENT_ID
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "cost",
    )


def exact_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 inner products for every 50th embedding, quantizing to steps of 1/256."""
    vectors = read_feed(spark, data_dir, "embeddings")
    vectors = vectors.select(
        "vec_id", quantize_vector("embedding", 256).alias("embedding")
    )
    return top_inner_products(vectors, _sample_query_vectors(vectors), k=5)


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using 3-word shingles at 85% similarity."""
    documents = read_feed(spark, data_dir, "documents")
    groups = find_near_duplicate_groups(
        documents, MinHashConfig(shingle_words=3, percent=85)
    )
    is_canonical = F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")
    return groups.select(
        "doc_id", "n_shingles", "component_id", is_canonical, "component_size"
    )


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return SHA-256 digests of each document's BPE token ids and of the decoded bytes."""
    vocabulary = bpe.Vocabulary.from_rank_file(tokenizer_file(BPE_RANKS_FILE))
    # Strip the JSON brackets as binary, since trimming a string scans all of its characters.
    ids_json = F.to_json("ids").cast("binary")
    ids_csv = let(ids_json, lambda text: F.substring(text, 2, F.length(text) - 2))
    return bpe.encode(read_feed(spark, data_dir, "documents"), vocabulary).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(ids_csv, 256).alias("ids_sha256"),
        F.sha2(vocabulary.decode("ids"), 256).alias("decoded_sha256"),
    )


def winnowed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's deduplicated text and the repeated line runs removed from it."""
    return find_repeated_lines(read_feed(spark, data_dir, "documents"))


def byte_balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot across 8 shards of roughly equal byte size."""
    return shard_by_bytes(read_feed(spark, data_dir, "documents"), shards=8).select(
        "document.doc_id",
        "size",
        F.zeroifnull(F.crc32("document.text")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
