"""Vectorized whitespace tokenization of a batch of texts, without per-word Python objects.

A word is a run of characters other than space, tab, line feed, vertical tab, form feed and
carriage return. A null text has no words.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from halfstar.llm.kernels.arrays import (
    GOLDEN_GAMMA,
    get_bytes_and_offsets,
    to_list_array,
    counts_to_offsets,
    concat_ranges,
    mix64,
)

# Words are hashed in 8-byte chunks; mask n keeps the first n bytes of a chunk.
_CHUNK_BYTES = 8
_CHUNK_MASKS = np.array([(1 << 8 * n) - 1 for n in range(_CHUNK_BYTES + 1)], np.uint64)


class WordBatch:
    """The words of all texts, indexed consecutively. ``counts`` holds each text's word count."""

    def __init__(self, texts: pa.Array):
        texts = texts.cast(pa.string()).fill_null("")
        # Space padding separates the texts and makes it safe to read a chunk past the last word.
        padded = pc.binary_join_element_wise(texts, "", " " * _CHUNK_BYTES)
        self.data, self.borders = get_bytes_and_offsets(padded)
        in_word = np.zeros(len(self.data) + 1, bool)
        in_word[1:] = (self.data != 0x20) & (self.data - np.uint8(0x09) > 0x0D - 0x09)
        self._edges = np.flatnonzero(in_word[1:] != in_word[:-1])
        self.starts, self.ends = self._edges[0::2], self._edges[1::2]
        self.offsets = np.searchsorted(self._edges, self.borders) // 2
        self.counts = np.diff(self.offsets)

    def __len__(self) -> int:
        return len(self.starts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across batches."""
        n_chunks = max(len(self.data) - _CHUNK_BYTES + 1, 0)
        chunks = np.ndarray(n_chunks, "<u8", self.data, strides=(1,))
        lengths = self.ends - self.starts
        hashes = mix64(
            chunks[self.starts] & _CHUNK_MASKS[np.minimum(lengths, _CHUNK_BYTES)]
        )
        long_words = np.flatnonzero(lengths > _CHUNK_BYTES)
        n_extra_chunks = (lengths[long_words] - 1) // _CHUNK_BYTES
        word_indices = np.repeat(long_words, n_extra_chunks)
        byte_offsets = concat_ranges(1, n_extra_chunks) * _CHUNK_BYTES
        masks = _CHUNK_MASKS[
            np.minimum(lengths[word_indices] - byte_offsets, _CHUNK_BYTES)
        ]
        chunk_hashes = mix64(
            (chunks[self.starts[word_indices] + byte_offsets] & masks)
            + mix64(byte_offsets)
        )
        hashes[long_words] += np.add.reduceat(
            chunk_hashes, counts_to_offsets(n_extra_chunks)[:-1]
        )
        return mix64(hashes + lengths.view(np.uint64))

    def codes(self) -> np.ndarray:
        """Dictionary-encode the words as positive integers, comparable only within this batch."""
        words = self._words_and_gaps().take(np.arange(0, 2 * len(self), 2))
        return pc.dictionary_encode(words).indices.to_numpy() + 1

    def join(self, word_indices: np.ndarray, counts: np.ndarray) -> pa.Array:
        """Join the words in each list of indices with single spaces."""
        return pc.binary_join(
            to_list_array(self._words_and_gaps().take(2 * word_indices), counts), " "
        )

    def join_with_gaps(self, word_indices: np.ndarray, counts: np.ndarray) -> pa.Array:
        """Join the words in each list of indices, using the original whitespace after each word."""
        parts = self._words_and_gaps().take(
            (2 * word_indices[:, None] + np.arange(2)).ravel()
        )
        return pc.ascii_rtrim_whitespace(
            pc.binary_join(to_list_array(parts, 2 * counts), "")
        )

    def _words_and_gaps(self) -> pa.Array:
        offsets = np.append(self._edges, len(self.data)).astype(np.int32)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.string(), len(self._edges), buffers)


def hash_ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Return the hash of every window of ``n`` consecutive words."""
    n_grams = max(len(hashes) - n + 1, 0)
    combined = hashes[:n_grams].copy()
    for offset in range(1, n):
        combined *= GOLDEN_GAMMA
        combined += hashes[offset : offset + n_grams]
    return mix64(combined)
