"""Shingle sets, MinHash signatures and collision thresholds for a given Jaccard similarity."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from placewise.llm.arrays import (
    to_list_array,
    to_struct_array,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    mix_hash64,
    make_text_udf,
)
from placewise.llm.words import split_words, string_hashes

_CHUNK_BYTES = 256 << 10
_SKETCH_SCHEMA = "n_shingles long, set_hash array<long>, signature array<long>"


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold and signature settings for near-duplicate detection.

    Two texts are near duplicates if their sets of ``shingle_words``-word shingles have a Jaccard
    similarity of at least ``percent`` percent. The false negative rate is below ``miss_chance`` at
    that threshold, and much lower for more similar pairs.
    """

    shingle_words: int = 5
    percent: int = 80
    coordinates: int = 64
    miss_chance: float = 1e-7

    @property
    def least_collisions(self) -> int:
        """The number of coordinates a pair must match, set as high as ``miss_chance`` allows."""
        n, p = self.coordinates, self.percent / 100
        binomial_pmf = (math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return max(1, sum(cdf < self.miss_chance for cdf in accumulate(binomial_pmf)))

    def holds(self, overlap, size, other_size):
        """Check whether sets of these sizes sharing ``overlap`` shingles are near duplicates."""
        return 100 * overlap >= self.percent * (size + other_size - overlap)

    def sketch(self, text: Column | str, with_shingles: bool = False) -> Column:
        """Return a struct of ``n_shingles``, a 128-bit ``set_hash`` and the ``signature``.

        Each signature element is a hash of both its coordinate and that coordinate's minimum.
        With ``with_shingles``, the distinct ``shingles`` are appended as 64-bit hashes.
        """
        schema = (
            f"{_SKETCH_SCHEMA}, shingles array<long>"
            if with_shingles
            else _SKETCH_SCHEMA
        )
        return make_text_udf(
            partial(self._sketches, with_shingles), schema, _CHUNK_BYTES
        )(text)

    def _sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = split_words(pc.ascii_lower(texts))
        hashes = string_hashes(words.distinct)[words.codes]
        lengths = np.diff(words.offsets)
        counts = np.maximum(lengths - self.shingle_words + 1, lengths > 0)
        shingle_starts = concat_ranges(words.offsets[:-1], words.offsets[:-1] + counts)
        words_left = np.repeat(words.offsets[1:], counts) - shingle_starts
        shingles = np.zeros(len(shingle_starts), np.uint64)
        for step in range(self.shingle_words):
            next_words = hashes.take(shingle_starts + step, mode="clip") * (
                step < words_left
            )
            shingles = mix_hash64(shingles) + next_words

        offsets = lengths_to_offsets(counts)
        for start, end in pairwise(offsets.tolist()):
            shingles[start:end].sort()
        distinct_mask = run_start_mask(shingles)
        distinct_mask[offsets[:-1][counts > 0]] = True
        return shingles[distinct_mask], lengths_to_offsets(distinct_mask)[offsets]

    def _sketches(self, with_shingles: bool, texts: pa.Array) -> pa.StructArray:
        shingles, offsets = self._sets(texts)
        non_empty = np.diff(offsets) > 0
        starts = offsets[:-1][non_empty]
        set_hashes = np.zeros((len(texts), 2), np.uint64)
        for half, values in enumerate((shingles, mix_hash64(shingles))):
            set_hashes[non_empty, half] = np.add.reduceat(mix_hash64(values), starts)
        signatures = np.zeros((len(texts), self.coordinates), np.uint64)
        for coordinate, factor in enumerate(
            mix_hash64(np.arange(self.coordinates)) | 1
        ):
            signatures[non_empty, coordinate] = (
                np.minimum.reduceat(shingles * factor, starts) ^ factor
            )
        extra_fields = (
            {"shingles": to_list_array(shingles.view(np.int64), offsets)}
            if with_shingles
            else {}
        )
        return to_struct_array(
            n_shingles=np.diff(offsets),
            set_hash=to_list_array(set_hashes.view(np.int64)),
            signature=to_list_array(signatures.view(np.int64)),
            **extra_fields,
        )
