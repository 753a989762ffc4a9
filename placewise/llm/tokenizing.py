"""Encode texts to token ids using a ``tokenizers`` JSON file, with a per-word cache."""

from __future__ import annotations

import os
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from placewise.llm.arrays import lengths_to_offsets, concat_ranges
from placewise.llm.words import WHITE_SPACE, split_words, string_hashes

_WORDS_PER_CALL = 256


def _splits_on_whitespace(tokenizer: Tokenizer) -> bool:
    """Check whether the tokenizer splits on and drops whitespace, so words encode independently."""

    def pre_tokenize(text: str) -> list[str]:
        if tokenizer.normalizer is not None:
            text = tokenizer.normalizer.normalize_str(text)
        return [piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    return tokenizer.pre_tokenizer is not None and all(
        pre_tokenize(f"{sep}{word}{sep}{word}{sep}{sep}{word}{sep}")
        == 3 * pre_tokenize(word)
        for word in ("a", "1", ".")
        for sep in WHITE_SPACE
    )


class TextEncoder:
    """Per-task batch encoder that caches up to ``max_words`` words, keyed by 64-bit hash."""

    def __init__(self, tokenizer_json: str, max_words: int = 2_000_000):
        # Disable tokenizer parallelism because Spark allocates one core per task.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _splits_on_whitespace(self._tokenizer)
        self._max_words = max_words
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and per-text offsets, without adding special tokens."""
        if not self._by_word:
            full_texts = texts.fill_null("").to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                full_texts, add_special_tokens=False
            )
            ids = np.fromiter(
                chain.from_iterable(encoding.ids for encoding in encodings), np.uint32
            )
            return ids, lengths_to_offsets([len(encoding) for encoding in encodings])

        words = split_words(texts)
        cache_indices = self._entries_of(words.distinct)
        starts = self._offsets[cache_indices][words.codes]
        ends = self._offsets[cache_indices + 1][words.codes]
        return (
            self._ids[concat_ranges(starts, ends)],
            lengths_to_offsets(ends - starts)[words.offsets],
        )

    def _forget(self) -> None:
        self._hashes = np.zeros(0, np.uint64)
        self._entries = np.zeros(0, np.int32)
        self._offsets = np.zeros(1, np.int64)
        self._ids = np.zeros(0, np.uint32)

    def _entries_of(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each distinct word, encoding and caching any misses."""
        if len(self._hashes) > self._max_words or len(self._ids) > 8 * self._max_words:
            self._forget()
        hashes = string_hashes(words)
        order = np.argsort(hashes)
        hashes = hashes[order]
        positions = np.searchsorted(self._hashes, hashes)
        is_miss = positions == len(self._hashes)
        is_miss[~is_miss] = self._hashes[positions[~is_miss]] != hashes[~is_miss]

        cache_indices = np.empty(len(words), np.int64)
        cache_indices[order[~is_miss]] = self._entries[positions[~is_miss]]
        cache_indices[order[is_miss]] = new_indices = len(self._hashes) + np.arange(
            is_miss.sum()
        )
        self._hashes = np.insert(self._hashes, positions[is_miss], hashes[is_miss])
        self._entries = np.insert(self._entries, positions[is_miss], new_indices)
        self._append(words.take(order[is_miss]).to_pylist())
        return cache_indices

    def _append(self, words: list[str]) -> None:
        ids = [self._ids]
        lengths = [np.zeros(0, np.int64)]
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[start : start + _WORDS_PER_CALL]
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoding.ids, np.uint32))
            lengths.append(
                np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(batch))
            )
        ends = self._offsets[-1] + np.cumsum(np.concatenate(lengths))
        self._offsets, self._ids = np.concatenate(
            [self._offsets, ends]
        ), np.concatenate(ids)
