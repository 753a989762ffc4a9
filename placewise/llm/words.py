"""Split a batch of texts into dictionary-encoded words, so each distinct word is processed once."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from placewise.llm.arrays import lengths_to_offsets, mix_hash64, flatten_strings

WHITE_SPACE = " \t\n\v\f\r"

# Lookup tables that flag which byte values belong to a word.
NOT_SPACE = bytes(chr(byte) not in WHITE_SPACE for byte in range(256))
LETTER_OR_DIGIT = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))


class Words(NamedTuple):
    """Dictionary-encoded words from a batch of texts, in their original order."""

    distinct: pa.Array
    codes: np.ndarray  # index of each word in ``distinct``
    offsets: np.ndarray  # index of each text's first word
    starts: np.ndarray  # byte offset of each word in the concatenated texts
    ends: np.ndarray


def split_words(texts: pa.Array, word_byte_table: bytes = NOT_SPACE) -> Words:
    """Split texts into maximal runs of the bytes flagged in ``word_byte_table``."""
    data, text_offsets = flatten_strings(texts)
    is_word_byte = np.frombuffer(data.tobytes().translate(word_byte_table), bool)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[text_offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
    word_bytes = data.tobytes().translate(
        None, bytes(byte for byte in range(256) if not word_byte_table[byte])
    )
    buffers = pa.py_buffer(lengths_to_offsets(ends - starts)), pa.py_buffer(word_bytes)
    words = pa.LargeStringArray.from_buffers(len(starts), *buffers).dictionary_encode()
    codes = words.indices.to_numpy().astype(np.int64)
    return Words(
        words.dictionary, codes, np.searchsorted(starts, text_offsets), starts, ends
    )


class ByteHasher:
    """64-bit hasher for byte strings and their prefixes, stable across batches and processes."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self._starts = offsets[:-1]
        self._lengths = np.diff(offsets)
        positions = np.arange(len(data)) - np.repeat(self._starts, self._lengths)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(mix_hash64(positions << 8 | data), out=self._sums[1:])

    def hashes(self, prefix_length: int | None = None) -> np.ndarray:
        """Hash each string, using at most its first ``prefix_length`` bytes if given."""
        lengths = (
            self._lengths
            if prefix_length is None
            else np.minimum(self._lengths, prefix_length)
        )
        return mix_hash64(self._sums[self._starts + lengths] - self._sums[self._starts])


def string_hashes(strings: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each string."""
    return ByteHasher(*flatten_strings(strings)).hashes()
