"""Encode text as nibbles, so that a frequent byte takes four binary decisions instead of eight.

The code is prefix-free and lossless, except for what the language model ignores anyway: the case of
A-Z, and the type and amount of whitespace between words.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from placewise.llm.arrays import rechunk_batches, flatten_strings

_SPACE, _END = ord(" "), ord("\n")
_NORMALISATION_TABLE = (
    bytes(range(256)).lower().translate(bytes.maketrans(b"\t\n\v\f\r", b"     "))
)

# Nibble 0 always encodes a space. Prefix 14 is followed by one more nibble, and prefix 15 by two.
_CODEWORDS = [
    *product(range(1, 14)),
    *product([14], range(1, 16)),
    *product([15], range(1, 16), range(1, 16)),
]
_UNUSED = 0xFF
_END_OF_TEXT_FLAG = 0x10

HISTORY_NIBBLES = 7

# Number of bytes or nibbles processed at a time, chosen to fit in the CPU cache.
_SLICE_SIZE = 1 << 16


def _normalise_texts(texts: pa.Array) -> np.ndarray:
    """Return the texts as ASCII-lowercased bytes, with collapsed whitespace and end markers."""
    data, offsets = flatten_strings(pc.ascii_trim_whitespace(texts))
    data = np.insert(
        np.frombuffer(data.tobytes().translate(_NORMALISATION_TABLE), np.uint8),
        offsets[1:],
        _END,
    )
    is_space = data == _SPACE
    return np.delete(data, np.flatnonzero(is_space[1:] & is_space[:-1]))


def _count_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(256, np.int64)
    for chunk in rechunk_batches(batches):
        counts += np.bincount(_normalise_texts(chunk["text"]), minlength=256)
    yield pa.record_batch({"byte": np.arange(256), "n": counts})


def build_nibble_code(documents: DataFrame) -> np.ndarray:
    """Build a ``[byte, position]`` nibble table in which frequent bytes get shorter codewords."""
    partial_counts = documents.select("text").mapInArrow(
        _count_bytes, "byte long, n long"
    )
    counts = dict(partial_counts.groupBy("byte").sum("n").collect())
    ranked_bytes = sorted(
        {*_NORMALISATION_TABLE, _END} - {_SPACE},
        key=lambda byte: (-counts.get(byte, 0), byte),
    )
    codebook = np.full((256, 4), _UNUSED, np.uint8)
    for byte, nibbles in [(_SPACE, [0]), *zip(ranked_bytes, _CODEWORDS)]:
        codebook[byte, -len(nibbles) :] = nibbles
    codebook[_END, -1] |= _END_OF_TEXT_FLAG
    return codebook


def _encode_nibbles(codebook: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Encode the bytes as a flat array of nibbles."""
    padded = codebook.view(np.uint32).ravel()
    starts = range(0, len(data), _SLICE_SIZE)
    chunks = (
        padded.take(data[start : start + _SLICE_SIZE], mode="wrap") for start in starts
    )
    nibbles = b"".join(
        chunk.tobytes().translate(None, bytes([_UNUSED])) for chunk in chunks
    )
    return np.frombuffer(nibbles, np.uint8)


def _build_context_windows(nibbles: np.ndarray) -> np.ndarray:
    """Pack each nibble with the preceding seven, ignoring text boundaries."""
    windows = np.empty(len(nibbles), np.uint32)
    for start in range(0, len(nibbles), _SLICE_SIZE):
        overlap = min(start, HISTORY_NIBBLES)
        chunk = nibbles[start - overlap : start + _SLICE_SIZE].astype(np.uint32)
        chunk <<= 4 * HISTORY_NIBBLES
        for shift in (1, 2, 4):
            chunk[shift:] |= chunk[:-shift] >> 4 * shift
        windows[start : start + _SLICE_SIZE] = chunk[overlap:]
    return windows


class NibbleStreams:
    """A batch of texts encoded with a codebook from :func:`build_nibble_code`.

    ``windows[p]`` holds the nibble at position p in its top four bits, and the preceding seven in
    the lower bits. Text i spans ``starts[i]`` to ``ends[i]``, with its context left-padded with
    spaces.
    """

    def __init__(self, codebook: np.ndarray, texts: pa.Array):
        data = _normalise_texts(texts)
        self.bytes = np.diff(np.flatnonzero(data == _END), prepend=-1)
        nibbles = _encode_nibbles(codebook, data)
        self.ends = np.flatnonzero(nibbles >= _END_OF_TEXT_FLAG) + 1
        self.starts = np.append(0, self.ends[:-1])

        self.windows = _build_context_windows(nibbles)
        for offset in range(HISTORY_NIBBLES):
            positions = self.starts[self.starts + offset < self.ends] + offset
            self.windows[positions] &= ~np.uint32(
                (1 << 4 * (HISTORY_NIBBLES - offset)) - 1
            )
