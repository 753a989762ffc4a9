"""Sequence packing: pack documents into full training sequences with balanced compute cost.

With per-document attention masking, a piece of n tokens costs n in the linear layers and a multiple
of n^2 in attention. Pieces are hash-partitioned into pools of bounded size. Within each pool they
are assigned greedily, longest first, to the lowest-cost sequence with enough remaining capacity.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from placewise.llm.arrays import rechunk_batches, release_memory
from placewise.llm.columns import text_or_empty
from placewise.llm.tokenizing import TextEncoder

# Each task encodes a distinct word only once, so larger tasks amortize the encoding cost better.
_TEXT_BYTES_PER_TASK = 256 << 20
_CHUNK_BYTES = 4 << 20

_PIECE_SCHEMA = "doc_id long, repeat long, start long, doc_tokens long, ids binary"
_PACKED_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "cost double, ids binary"
)


class Placement(NamedTuple):
    """Maps ``length`` tokens of a piece, starting at ``skipped``, to an offset in a sequence."""

    sequence: int
    offset: int
    piece: int
    skipped: int
    length: int


@dataclass(frozen=True)
class Packer:
    """Greedy, cost-balancing bin packer for sequences of ``capacity`` tokens.

    ``attention_parity`` is the length at which attention costs as much as all other layers.
    """

    capacity: int = 4096
    attention_parity: int = 12_288

    def cost(self, length):
        """Estimate the training cost for a piece length, or elementwise for an array of lengths."""
        return length + length * length / self.attention_parity

    def assign(self, lengths: Sequence[int]) -> list[Placement]:
        """Assign pieces of 1 to ``capacity`` tokens to the minimum number of sequences.

        A piece that fits in no sequence is split: it fills the one with the most free space, and
        the remainder is requeued. Ties are broken by lowest piece index and lowest sequence index.
        """
        num_sequences = math.ceil(sum(lengths) / self.capacity)
        free_space = [self.capacity] * num_sequences
        costs = [0.0] * num_sequences
        pending = sorted((-length, piece, 0) for piece, length in enumerate(lengths))
        space_heap = [(-self.capacity, sequence) for sequence in range(num_sequences)]
        cost_heap: list[tuple[float, int]] = []
        placements = []
        while pending:
            negative_length, piece, skipped = heapq.heappop(pending)
            # Piece lengths never increase, so a sequence stays eligible until it is assigned one.
            while space_heap and space_heap[0][0] <= negative_length:
                sequence = heapq.heappop(space_heap)[1]
                heapq.heappush(cost_heap, (costs[sequence], sequence))
            sequence = heapq.heappop(cost_heap or space_heap)[1]
            placed_length = min(-negative_length, free_space[sequence])
            offset = self.capacity - free_space[sequence]
            placements.append(
                Placement(sequence, offset, piece, skipped, placed_length)
            )
            free_space[sequence] -= placed_length
            costs[sequence] += self.cost(placed_length)
            if free_space[sequence]:
                heapq.heappush(space_heap, (-free_space[sequence], sequence))
            if negative_length + placed_length:
                heapq.heappush(
                    pending,
                    (negative_length + placed_length, piece, skipped + placed_length),
                )
        return sorted(placements)


def _tokenize_and_split(
    chunk: pa.RecordBatch,
    encoder: TextEncoder,
    end_id: int,
    capacity: int,
    id_dtype: str,
) -> pa.RecordBatch:
    """Tokenize documents and split them into pieces of at most ``capacity`` tokens.

    The ``repeat`` column distinguishes rows in the chunk that share a ``doc_id``.
    """
    ids, offsets = encoder.encode(chunk["text"])
    ids = np.insert(ids.astype(id_dtype), offsets[1:], end_id)
    bounds = pairwise((offsets + np.arange(len(offsets))).tolist())
    pieces, doc_id_counts = [], Counter()
    for doc_id, (doc_start, doc_end) in zip(
        chunk["doc_id"].to_pylist(), bounds, strict=True
    ):
        doc_id_counts[doc_id] += 1
        for start in range(doc_start, doc_end, capacity):
            piece = ids[start : min(start + capacity, doc_end)].tobytes()
            pieces.append(
                (
                    doc_id,
                    doc_id_counts[doc_id],
                    start - doc_start,
                    doc_end - doc_start,
                    piece,
                )
            )
    *int_columns, token_bytes = zip(*pieces, strict=True)
    columns = [
        *(pa.array(column, pa.int64()) for column in int_columns),
        pa.array(token_bytes),
    ]
    return pa.record_batch(columns, ["doc_id", "repeat", "start", "doc_tokens", "ids"])


def _pack_pool(pool: pa.Table, packer: Packer, id_dtype: str) -> pa.Table:
    pool = pool.sort_by(
        [(name, "ascending") for name in ("doc_id", "start", "doc_tokens", "ids")]
    )
    ids = [np.frombuffer(piece, id_dtype) for piece in pool["ids"].to_pylist()]
    placements = packer.assign([len(piece) for piece in ids])
    sequence, offset, piece, skipped, length = np.array(placements).T
    id_slices = (
        ids[p.piece][p.skipped :][: p.length].astype("<u4") for p in placements
    )
    return pa.table(
        {
            "doc_id": pool["doc_id"].take(piece),
            "start": pool["start"].to_numpy()[piece] + skipped,
            "length": length,
            "doc_tokens": pool["doc_tokens"].take(piece),
            "sequence_id": pool["pool"][0].as_py() << 32 | sequence,
            "offset": offset,
            "cost": packer.cost(length),
            "ids": pa.array(
                (id_slice.tobytes() for id_slice in id_slices), pa.binary()
            ),
        }
    )


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str,
    end_id: int,
    packer: Packer = Packer(),
    pool_bytes: int = 16 << 20,
) -> DataFrame:
    """Tokenize and pack documents in one shuffle, returning a row per piece with its placement.

    Each document is encoded as its token ids followed by ``end_id``. Output columns are ``doc_id``,
    ``start`` (position within the document's ``doc_tokens`` tokens), ``length``, ``sequence_id``,
    ``offset``, ``cost`` and ``ids`` (little-endian uint32). Each pool covers about ``pool_bytes``
    of text and needs less than one sequence of padding. Sequence ids are unique but not contiguous.

    Null or empty text is encoded as just ``end_id``, and long text spans multiple sequences.
    Duplicate rows are packed once per occurrence, and rows with a null id are packed normally.
    Pieces of equal length are placed in id order. Other columns are ignored, and empty input
    returns an empty result.
    """
    sc = documents.sparkSession.sparkContext
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    max_token_id = max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values())
    id_dtype = "<u2" if max_token_id < 1 << 16 else "<u4"
    broadcast_tokenizer = sc.broadcast(tokenizer_json)

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(broadcast_tokenizer.value)
        for chunk in rechunk_batches(batches, _CHUNK_BYTES):
            yield _tokenize_and_split(chunk, encoder, end_id, packer.capacity, id_dtype)
        del encoder
        release_memory()

    texts = documents.select(F.col("doc_id").cast("long"), text_or_empty())
    total_bytes = texts.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 1
    num_pools = math.ceil(total_bytes / pool_bytes)
    num_partitions = max(
        math.ceil(total_bytes / _TEXT_BYTES_PER_TASK), sc.defaultParallelism
    )
    return (
        texts.coalesce(num_partitions)
        .mapInArrow(tokenize_partition, _PIECE_SCHEMA)
        .withColumn(
            "pool",
            F.pmod(F.xxhash64("doc_id", "repeat", "start", "ids"), F.lit(num_pools)),
        )
        .groupBy("pool")
        .applyInArrow(lambda pool: _pack_pool(pool, packer, id_dtype), _PACKED_SCHEMA)
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = 4096
) -> DataFrame:
    """Return one row per sequence with its padded ``ids``, piece ``lengths`` and total ``cost``.

    A sequence is padded to ``capacity`` unless its length is a power of two.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "length", "ids")))
    num_tokens = F.sum("length")
    pad_length = (
        F.when(F.bit_count(num_tokens) == 1, 0)
        .otherwise(capacity - num_tokens)
        .cast("int")
    )
    padding = F.array_repeat(F.lit(pad_id.to_bytes(4, "little")), pad_length)
    ids = F.array_join(
        F.concat(sorted_pieces["ids"], padding).cast("array<string>"), ""
    ).cast("binary")
    return pieces.groupBy("sequence_id").agg(
        ids.alias("ids"),
        sorted_pieces["length"].alias("lengths"),
        F.sum("cost").alias("cost"),
    )
