"""Unigram model with add-one (Laplace) smoothing, used as a baseline for language model scores.

Tokens are whitespace-delimited, ASCII-lowercased words, plus one end token per text. Vocabulary
counts are exact and stay distributed. The most frequent words are broadcast and aggregated
map-side, so only rare words are shuffled, which avoids hot keys.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placewise.llm.arrays import (
    to_list_array,
    to_struct_array,
    rechunk_batches,
    offsets_to_segment_ids,
    partial_sum_by_key,
    make_text_udf,
)
from placewise.llm.frequent import select_most_frequent
from placewise.llm.words import split_words
from placewise.workspace import materialize

_CHUNK_BYTES = 4 << 20
_MAX_COMMON_WORD_LENGTH = 32
_WORD_STATS_SCHEMA = "words long, known long, log_counts double, rare array<struct<word: string, n: long>>"


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def count_chunk_words(chunk: pa.RecordBatch) -> pa.Table:
        words = split_words(pc.ascii_lower(chunk["text"]))
        is_training = chunk["training"].to_numpy(zero_copy_only=False)[
            offsets_to_segment_ids(words.offsets)
        ]
        train_counts = np.bincount(
            words.codes[is_training], minlength=len(words.distinct)
        )
        distinct_words = words.distinct.cast(pa.string())
        return pa.table(
            {
                "word": distinct_words,
                "learnt": train_counts,
                "seen": np.bincount(words.codes),
            }
        )

    for table in partial_sum_by_key(
        map(count_chunk_words, rechunk_batches(batches, _CHUNK_BYTES))
    ):
        yield from table.to_batches()


def _compute_word_stats(common: Broadcast, texts: pa.Array) -> pa.StructArray:
    """Aggregate each text's common words, and list its rare words with their counts."""
    words = split_words(pc.ascii_lower(texts))
    rows = offsets_to_segment_ids(words.offsets)
    distinct_words = words.distinct.cast(pa.string())
    train_counts = common.value["learnt"].take(
        pc.index_in(distinct_words, common.value["word"])
    )
    is_rare = train_counts.is_null().to_numpy()[words.codes]
    train_counts = train_counts.fill_null(0).to_numpy()
    rare_keys, rare_counts = np.unique(
        rows[is_rare] << 32 | words.codes[is_rare], return_counts=True
    )
    return to_struct_array(
        words=np.diff(words.offsets),
        known=np.bincount(rows[train_counts[words.codes] > 0], minlength=len(texts)),
        log_counts=np.bincount(
            rows, np.log10(train_counts + 1)[words.codes], len(texts)
        ).astype(float),
        rare=to_list_array(
            to_struct_array(
                word=distinct_words.take(rare_keys & 0xFFFFFFFF), n=rare_counts
            ),
            np.searchsorted(rare_keys >> 32, np.arange(len(texts) + 1)),
        ),
    )


def score_by_unigrams(
    documents_df: DataFrame,
    is_training: Column,
    *passthrough_cols: Column | str,
    common_words: int = 1 << 18,
) -> DataFrame:
    """Score every row with a unigram model trained on the rows where ``is_training`` is true.

    Returns ``passthrough_cols``, ``n_tokens``, ``n_known``, ``train_tokens`` and ``base_score``
    (the log10 probability).

    ``common_words`` limits the broadcast size and does not affect the result. A null, empty or
    blank text has only the end token, and long texts are not truncated. Duplicate rows are counted
    and scored once per occurrence. Empty input gives an empty result.
    """
    flagged_df = documents_df.select(
        "text", F.coalesce(is_training, F.lit(False)).alias("training")
    )
    vocab_df = materialize(
        flagged_df.mapInArrow(_count_words, "word string, learnt long, seen long")
        .groupBy("word")
        .agg(F.sum("learnt").alias("learnt"), F.sum("seen").alias("seen"))
    )
    num_end_tokens = flagged_df.filter("training").count()
    num_train_words, vocab_size = vocab_df.agg(
        F.sum("learnt"), F.count_if(F.col("learnt") > 0)
    ).first()
    num_train_tokens = (num_train_words or 0) + num_end_tokens
    vocab_size = vocab_size + (num_end_tokens > 0)

    short_words_df = vocab_df.filter(F.octet_length("word") <= _MAX_COMMON_WORD_LENGTH)
    common_vocab = (
        select_most_frequent(short_words_df, "seen", common_words)
        .drop("seen")
        .toArrow()
    )
    common_vocab = documents_df.sparkSession.sparkContext.broadcast(
        common_vocab.combine_chunks()
    )
    word_stats_df = materialize(
        documents_df.select(
            F.struct(*passthrough_cols).alias("carried"),
            make_text_udf(
                partial(_compute_word_stats, common_vocab),
                _WORD_STATS_SCHEMA,
                _CHUNK_BYTES,
            )("text").alias("tally"),
        ).withColumn("row", F.monotonically_increasing_id())
    )
    rare_stats_df = (
        word_stats_df.select("row", F.inline("tally.rare"))
        .join(vocab_df.filter("learnt > 0"), "word")
        .groupBy("row")
        .agg(
            F.sum("n").alias("known"),
            F.sum(F.col("n") * F.log10(F.col("learnt") + 1)).alias("log_counts"),
        )
    )
    n_tokens = F.col("tally.words") + 1
    log_counts = (
        F.col("tally.log_counts")
        + F.zeroifnull("log_counts")
        + F.log10(F.lit(num_end_tokens + 1))
    )
    return word_stats_df.join(rare_stats_df, "row", "left").select(
        "carried.*",
        n_tokens.alias("n_tokens"),
        (F.col("tally.known") + F.zeroifnull("known") + int(num_end_tokens > 0)).alias(
            "n_known"
        ),
        F.lit(num_train_tokens).cast("long").alias("train_tokens"),
        (
            log_counts - n_tokens * F.log10(F.lit(num_train_tokens + vocab_size + 1))
        ).alias("base_score"),
    )
