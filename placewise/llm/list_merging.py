"""Inverted-index join within one tile, matching probe rows to near-duplicate indexed rows.

Only the short posting lists of a signature's prefix are merged. The long lists are skipped, and the
candidates from the merge are checked against them directly by comparing coordinates. Candidates
already connected to the probe row are also skipped, so a group of n near duplicates costs about n
set comparisons and yields n - 1 edges.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from placewise.llm.arrays import (
    as_matrix,
    flatten_lists,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
)
from placewise.llm.minhash import MinHashConfig
from placewise.llm.tiles import Tiles


class _PrefixIndex:
    """An inverted index over the prefixes of a tile's rows that also tracks their groups."""

    def __init__(self, rows: pa.RecordBatch, resemblance: MinHashConfig):
        self.resemblance = resemblance
        self.least_collisions = resemblance.least_collisions
        self.ids = rows["id"].to_numpy()
        self.signatures = as_matrix(rows["signature"], np.int64)
        tokens, offsets = flatten_lists(rows["prefix"])
        order = np.argsort(tokens)
        self.tokens = tokens[order]
        self.posted = offsets_to_segment_ids(offsets)[order]
        shingles, self.offsets = flatten_lists(rows["shingles"])
        self.shingles, self.codes = np.unique(shingles, return_inverse=True)
        self.groups = np.arange(len(rows)) * (not rows["settled"][0].as_py())

    def candidates(
        self, prefix: np.ndarray, signature: np.ndarray, allowed: np.ndarray
    ) -> np.ndarray:
        """Return the indices of ``allowed`` rows with enough collisions, highest count first."""
        postings = concat_ranges(
            *(np.searchsorted(self.tokens, prefix, side) for side in ("left", "right"))
        )
        merged = np.flatnonzero(
            np.bincount(self.posted[postings], minlength=len(self.ids)) * allowed
        )
        collisions = (self.signatures[merged] == signature).sum(axis=1)
        order = np.argsort(-collisions, kind="stable")
        return merged[order[: np.sum(collisions >= self.least_collisions)]]

    def link(self, shingles: np.ndarray, candidates: np.ndarray) -> list[int]:
        """Return one verified match from each group similar to the set, and merge those groups."""
        positions = np.searchsorted(self.shingles, shingles) % len(self.shingles)
        in_set = np.zeros(len(self.shingles), np.int64)
        in_set[positions[self.shingles[positions] == shingles]] = 1

        linked, batch_size = [], 1
        while len(candidates):
            batch = candidates[:batch_size]
            candidates = candidates[batch_size:]
            starts = self.offsets[batch]
            ends = self.offsets[batch + 1]
            hits = in_set[self.codes[concat_ranges(starts, ends)]]
            overlaps = np.add.reduceat(hits, lengths_to_offsets(ends - starts)[:-1])
            matches = batch[
                self.resemblance.holds(overlaps, len(shingles), ends - starts)
            ]
            groups, first_indices = np.unique(self.groups[matches], return_index=True)
            linked.extend(matches[first_indices])
            candidates = candidates[~np.isin(self.groups[candidates], groups)]
            batch_size = 8 * batch_size
        if len(linked) > 1:
            self.groups[np.isin(self.groups, self.groups[linked])] = self.groups[
                linked[0]
            ]
        return linked


def _find_tile_edges(
    rows: pa.RecordBatch, probes: pa.RecordBatch, resemblance: MinHashConfig
) -> Iterator[tuple[int, int]]:
    index = _PrefixIndex(rows, resemblance)
    probes = probes.sort_by("id")
    in_home_cell = probes["home"].to_numpy() == probes["cell"].to_numpy()
    signatures = as_matrix(probes["signature"], np.int64)
    for row, probe_id in enumerate(probes["id"].to_numpy()):
        # Sets in the same cell probe each other, so compare each pair only once.
        allowed = (index.ids < probe_id) | ~in_home_cell[row]
        prefix = probes["prefix"][row].values.to_numpy()
        candidates = index.candidates(prefix, signatures[row], allowed)
        if len(candidates):
            for match in index.link(
                probes["shingles"][row].values.to_numpy(), candidates
            ):
                index.groups[index.ids == probe_id] = index.groups[match]
                yield probe_id, index.ids[match]


def links_in_tiles(
    resemblance: MinHashConfig, tiles: Tiles
) -> Iterator[pa.RecordBatch]:
    """Yield verified edges with the same connectivity as all near-duplicate pairs in the tiles."""
    for rows, probes in tiles:
        edges = np.array(list(_find_tile_edges(rows, probes, resemblance)), np.int64)
        if len(edges):
            yield pa.record_batch({"id": edges[:, 0], "other": edges[:, 1]})
