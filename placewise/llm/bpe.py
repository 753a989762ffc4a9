"""Byte-level byte-pair encoding (BPE) and decoding with Spark higher-order functions.

Each word starts as an array of bytes, and ``aggregate`` applies the merges in rank order. Repeated
words are encoded once and cached in a size-bounded lookup table that every task reads. Rarer words
are encoded inline, so documents and their tokens are never shuffled.
"""

from __future__ import annotations

import base64
import json
from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from placewise.llm.columns import text_or_empty
from placewise.llm.frequent import select_most_frequent
from placewise.workspace import materialize

# Pre-tokenization pattern that splits text into words for common byte-level vocabularies.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Equivalent pattern with less backtracking. Letters can go first, as contractions start with "'".
_QUICK_SPLIT = (
    r" \p{L}+|\p{L}+|'(?:[stmd]|re|ve|ll)| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Spark map lookups are linear scans, so a large map is stored as an array of small hash buckets.
_WORDS_PER_BUCKET = 3

# A pair's bucket is its right id XOR its shifted left id. Within a bucket, the left id is unique.
_LEFT_SHIFT = 7

# A cell packs a token id in its low bits and the id of its merge with the next token in its high
# bits. The minimum cell is therefore the next to merge, and a merge affects at most three cells.
_ID_BITS = 32
_ID_MASK = (1 << _ID_BITS) - 1
_NO_MERGE = 1 << 62

# The most frequent fifth of the cached words is stored in maps. The rest are serialized as strings,
# delimited by two bytes that never occur in UTF-8.
_MAPPED_SHARE = 5
_ENTRY_MARK, _IDS_MARK = b"\xff", b"\xfe"

_LONGEST_TABLED_WORD = 32
_SHORT_WORD = 32


def _find_last_merge(token: bytes, ranks: dict[bytes, int]) -> tuple[int, int]:
    """Return the ids of the two tokens left after encoding ``token`` with lower ranks only."""
    parts = [bytes([byte]) for byte in token]
    limit = ranks[token]
    while len(parts) > 2:
        rank, index = min(
            (ranks.get(a + b, limit), i) for i, (a, b) in enumerate(pairwise(parts))
        )
        if rank >= limit:
            raise ValueError(f"no merges of lower rank lead to the piece {token!r}")
        parts[index : index + 2] = [parts[index] + parts[index + 1]]
    return ranks[parts[0]], ranks[parts[1]]


def _large_literal(value: list, data_type: str) -> Column:
    """Build a large literal. The optimizer parses it once; ``lit`` makes a call per element."""
    return F.from_json(F.lit(json.dumps(value, separators=(",", ":"))), data_type)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Avoids ``transform``'s result copy."""
    empty_array = F.array().cast("array<int>")
    return F.aggregate(empty_array, value, lambda acc, _: acc, lambda acc: body(acc))


def _if(condition: Column, then: Column, otherwise: Column) -> Column:
    """Build a SQL ``if``, which is faster than ``when`` inside Spark's interpreted lambdas."""
    return F.call_function("if", condition, then, otherwise)


@dataclass(frozen=True)
class Vocabulary:
    """A mapping from byte tokens to merge ranks, which also serve as token ids."""

    ranks: dict[bytes, int]

    @classmethod
    def from_rank_file(cls, path: str) -> Vocabulary:
        """Load a file with one Base64 token and its rank per line. Only the driver reads it."""
        with open(path, "rb") as rank_file:
            entries = [line.split() for line in rank_file if line.strip()]
        return cls({base64.b64decode(token): int(rank) for token, rank in entries})

    @property
    def size(self) -> int:
        """The highest token id plus one."""
        return max(self.ranks.values()) + 1

    def encode_word(self, word: Column) -> Column:
        """Encode a single non-empty word as token ids."""
        return _let(self._rank_map, lambda rank_map: self._fold(word, rank_map))

    def decode(self, ids: Column | str) -> Column:
        """Decode an array of token ids to bytes. An unknown id is an error."""
        tokens = [None] * self.size
        for token, rank in self.ranks.items():
            tokens[rank] = base64.b64encode(token).decode()
        table = _large_literal(tokens, "array<binary>")
        # Casts between binary and string preserve the bytes, and ``array_join`` requires strings.
        decoded = F.transform(ids, lambda token_id: table[token_id]).cast(
            "array<string>"
        )
        return F.array_join(decoded, "").cast("binary")

    def _fold(self, word: Column, rank_map: Column) -> Column:
        mask = F.lit(self._bucket_mask).cast("long")

        def make_cell(left: Column, right: Column) -> Column:
            """Return the cell for id ``left`` followed by ``right`` (an id, a cell or null)."""
            bucket = F.shiftleft(left, _LEFT_SHIFT).bitwiseXOR(right).bitwiseAND(mask)
            return F.coalesce(rank_map[bucket][left], left.bitwiseOR(_NO_MERGE))

        # Each step shortens the word, and a long word needs at most one step per rank.
        max_steps = F.least(F.octet_length(word) - _SHORT_WORD, F.lit(self.size))
        return F.aggregate(
            F.array_repeat(F.lit(0), max_steps),
            _make_merge_state(self._byte_ids(word), False),
            lambda state, _: _merge_all_occurrences(state, make_cell),
            lambda state: _merge_incrementally(state["ids"], make_cell),
        )

    def _byte_ids(self, word: Column) -> Column:
        ids = _large_literal(
            [self.ranks[bytes([byte])] for byte in range(256)], "array<long>"
        )
        byte_chars = F.split(F.decode(word.cast("binary"), "ISO-8859-1"), "")
        return F.transform(byte_chars, lambda byte: ids[F.ascii(byte)])

    @property
    def _bucket_mask(self) -> int:
        return (1 << self.size.bit_length()) - 1

    @cached_property
    def _rank_map(self) -> Column:
        """A bucketed map literal from each mergeable pair of ids to the left token's cell."""
        buckets = defaultdict(dict)
        mask = self._bucket_mask
        for token, rank in self.ranks.items():
            if len(token) > 1:
                left, right = _find_last_merge(token, self.ranks)
                buckets[((left << _LEFT_SHIFT) ^ right) & mask][left] = (
                    rank << _ID_BITS
                ) | left
        sorted_buckets = [buckets.get(bucket) for bucket in range(mask + 1)]
        return _large_literal(sorted_buckets, "array<map<string, long>>").cast(
            "array<map<long, long>>"
        )


def _make_merge_state(ids: Column, done: bool) -> Column:
    return F.struct(ids.alias("ids"), F.lit(done).alias("done"))


def _cells(ids: Column, make_cell: Callable[[Column, Column], Column]) -> Column:
    return F.transform(ids, lambda left, index: make_cell(left, F.get(ids, index + 1)))


def _apply_lowest_rank_merge(
    cells: Column, apply_merge: Callable[[Column, Column], Column], default: Column
) -> Column:
    """Return ``apply_merge(pos, id)`` for the leftmost lowest-rank merge, or else ``default``."""

    def merge_or_default(min_cell: Column) -> Column:
        pos = F.array_position(cells, min_cell).cast("int")
        merged_id = F.shiftright(min_cell, _ID_BITS)
        merged = _let(pos, lambda pos: _let(merged_id, partial(apply_merge, pos)))
        return _if(min_cell < _NO_MERGE, merged, default)

    return _let(F.array_min(cells), merge_or_default)


def _merge_all_occurrences(
    state: Column, make_cell: Callable[[Column, Column], Column]
) -> Column:
    """Run one step on a long word, merging every occurrence of its lowest-rank pair."""
    ids = state["ids"]

    def serialize(tokens: Column) -> Column:
        return F.concat(
            F.lit(" "), F.array_join(tokens.cast("array<string>"), "  "), F.lit(" ")
        )

    def apply_merge(pos: Column, merged_id: Column) -> Column:
        pair = F.slice(ids, pos, 2)
        replaced = F.replace(
            serialize(ids), serialize(pair), serialize(F.array(merged_id))
        )
        return _make_merge_state(
            F.split(F.trim(replaced), "  ").cast("array<long>"), False
        )

    next_state = _let(
        _cells(ids, make_cell),
        lambda cells: _apply_lowest_rank_merge(
            cells, apply_merge, _make_merge_state(ids, True)
        ),
    )
    return F.when(state["done"], state).otherwise(next_state)


def _merge_incrementally(
    ids: Column, make_cell: Callable[[Column, Column], Column]
) -> Column:
    """Apply all merges to a short word, looking up only the two new pairs after each merge."""

    def merge_step(cells: Column, _: Column) -> Column:
        def apply_merge(pos: Column, merged_id: Column) -> Column:
            def update_cell(cell: Column, index: Column) -> Column:
                preceding_cell = make_cell(cell.bitwiseAND(_ID_MASK), merged_id)
                pair_cell = _if(
                    index < pos, make_cell(merged_id, F.get(cells, pos + 1)), F.lit(-1)
                )
                updated = _if(
                    index < pos - 2,
                    cell,
                    _if(index < pos - 1, preceding_cell, pair_cell),
                )
                return _if(index > pos, cell, updated)

            return F.array_remove(F.transform(cells, update_cell), -1)

        return _apply_lowest_rank_merge(cells, apply_merge, cells)

    def extract_ids(cells: Column) -> Column:
        return F.transform(cells, lambda cell: cell.bitwiseAND(_ID_MASK).cast("int"))

    steps = F.array_repeat(F.lit(0), F.least(F.size(ids), F.lit(_SHORT_WORD)) - 1)
    return F.aggregate(steps, _cells(ids, make_cell), merge_step, extract_ids)


def _pack_constant(spark: SparkSession, constant: Column) -> Column:
    """Wrap a large constant in a scalar subquery so it is serialized as one block of bytes.

    A literal would be printed in every plan description and serialized to tasks object by object.
    """
    return materialize(
        spark.range(1, numPartitions=1).select(constant.alias("table"))
    ).scalar()


def _with_token_ids(
    rows: DataFrame, tables: list[Column], body: Callable[..., Column]
) -> DataFrame:
    """Add ``body(*tables)`` to ``rows`` as the ``ids`` column.

    Lambdas cannot reference subqueries, so the tables are added as columns, which Spark inlines.
    """
    names = [f"table_{i}" for i in range(len(tables))]

    def bind(*bound: Column) -> Column:
        if len(bound) == len(names):
            return body(*bound)
        return _let(F.col(names[len(bound)]), partial(bind, *bound))

    return rows.withColumns(dict(zip(names, tables))).select(
        *rows.columns, bind().alias("ids")
    )


def _encode_frequent_words(
    words: DataFrame, vocabulary: Vocabulary, rank_map: Column, max_words: int
) -> DataFrame:
    """Return ``word``, ``count`` and ``ids`` for the most frequent words seen more than once."""
    counts = (
        words.filter(F.octet_length("word") <= _LONGEST_TABLED_WORD)
        .groupBy("word")
        .count()
    )
    frequent = select_most_frequent(
        materialize(counts.filter(F.col("count") > 1)), "count", max_words
    )
    repartitioned = frequent.repartition(
        words.sparkSession.sparkContext.defaultParallelism
    )
    return materialize(
        _with_token_ids(
            repartitioned, [rank_map], partial(vocabulary._fold, F.col("word"))
        )
    )


def _hash_table(folded: DataFrame, pack: Callable[[Column], Column]) -> Column:
    """Hash encoded words into an array of buckets, packing entries in descending frequency."""
    num_buckets = folded.count() // _WORDS_PER_BUCKET + 1
    entry = F.struct("count", "word", "ids").alias("entry")
    bucketed = folded.select(
        F.pmod(F.hash("word"), F.lit(num_buckets)).alias("bucket"), entry
    )
    # Add a placeholder row per bucket so that empty buckets keep their array position.
    buckets = (
        bucketed.unionByName(
            folded.sparkSession.range(num_buckets).toDF("bucket"),
            allowMissingColumns=True,
        )
        .groupBy("bucket")
        .agg(F.sort_array(F.collect_list("entry"), asc=False).alias("entries"))
    )
    sorted_buckets = F.sort_array(F.collect_list(F.struct("bucket", "entries")))[
        "entries"
    ]
    return materialize(
        buckets.agg(F.transform(sorted_buckets, pack).alias("table"))
    ).scalar()


def _get_bucket(table: Column, word: Column) -> Column:
    return table[F.pmod(F.hash(word), F.size(table))]


def _entries_to_map(entries: Column) -> Column:
    return F.map_from_arrays(entries["word"], entries["ids"])


def _entry_prefix(word: Column) -> Column:
    return F.concat(
        F.lit(_ENTRY_MARK).cast("string"), word, F.lit(_IDS_MARK).cast("string")
    )


def _serialize_bucket(entries: Column) -> Column:
    """Serialize a bucket to a string under half the size of a map; each hit must parse its ids."""

    def serialize_entry(entry: Column) -> Column:
        ids = F.array_join(entry["ids"].cast("array<string>"), ",")
        return F.concat(_entry_prefix(entry["word"]), ids)

    # Lookups search from the end of the string, so put the most frequent entries last.
    return F.array_join(F.transform(F.reverse(entries), serialize_entry), "")


def _lookup_serialized_ids(bucket: Column, word: Column) -> Column:
    suffix = F.call_function("substring_index", bucket, _entry_prefix(word), F.lit(-1))
    serialized_ids = F.call_function(
        "substring_index", suffix, F.lit(_ENTRY_MARK).cast("string"), F.lit(1)
    )
    return _let(
        serialized_ids,
        lambda ids: F.when(ids != "", F.split(ids, ",").cast("array<int>")),
    )


def encode(
    documents: DataFrame,
    vocabulary: Vocabulary,
    pattern: str = SPLIT_PATTERN,
    tabled_words: int = 650_000,
) -> DataFrame:
    """Return ``doc_id`` and the token ``ids`` for every row; each match of ``pattern`` is a word.

    ``tabled_words`` limits the lookup table of pre-encoded words; it does not affect the result.
    Texts and words are never truncated, and a null or empty text yields no ids. Duplicate rows and
    rows with a null id are encoded like any other. Other columns are ignored, and empty input gives
    an empty result. Letter and digit classes follow the JVM's Unicode version.
    """
    pattern = _QUICK_SPLIT if pattern == SPLIT_PATTERN else pattern
    words = F.regexp_extract_all(text_or_empty(), F.lit(f"(?U){pattern}"), 0)
    occurrences = documents.select(F.explode(words).alias("word"))
    rank_map = _pack_constant(documents.sparkSession, vocabulary._rank_map)
    encoded_words = _encode_frequent_words(
        occurrences, vocabulary, rank_map, tabled_words
    )
    top_words = select_most_frequent(
        encoded_words, "count", tabled_words // _MAPPED_SHARE
    )
    min_count = top_words.agg(F.min("count")).first()[0]
    tail_words = (
        encoded_words
        if min_count is None
        else encoded_words.filter(F.col("count") < min_count)
    )
    tables = [
        _hash_table(top_words, _entries_to_map),
        _hash_table(tail_words, _serialize_bucket),
        rank_map,
    ]

    def encode_words(
        map_table: Column, serialized_table: Column, ranks: Column
    ) -> Column:
        def lookup_or_encode(word: Column) -> Column:
            return F.coalesce(
                _get_bucket(map_table, word)[word],
                _lookup_serialized_ids(_get_bucket(serialized_table, word), word),
                vocabulary._fold(word, ranks),
            )

        return F.transform(words, lookup_or_encode)

    # Outside the lambdas, ``flatten`` uses codegen and copies the ids as primitives.
    ids_by_word = _with_token_ids(
        documents.select("doc_id", "text"), tables, encode_words
    )
    return ids_by_word.select("doc_id", F.flatten("ids").alias("ids"))
