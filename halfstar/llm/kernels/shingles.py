"""Word shingle sets, as hashes for indexing and as collision-free codes for verification.

ASCII letters are lowercased. A text with fewer words than the shingle width forms a single shingle.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from halfstar.llm.kernels.arrays import (
    distinct_per_list,
    counts_to_offsets,
    counts_to_parent_indices,
    concat_ranges,
    runs,
)
from halfstar.llm.kernels.words import WordBatch, hash_ngrams

# Shingles found in more sets than the threshold are counted by batched matrix multiplication.
_RARE_SHINGLE_THRESHOLD = 12
_COLUMN_BATCH_SIZE = 2048


def hash_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct shingles, and the set sizes."""
    words = WordBatch(pc.ascii_lower(texts))
    hashes, starts, counts = _pad_texts(words, words.hashes(), width)
    return distinct_per_list(hash_ngrams(hashes, width)[starts], counts)


def encode_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Like ``hash_shingle_sets``, but return collision-free codes valid only within this batch."""
    words = WordBatch(pc.ascii_lower(texts))
    codes, starts, counts = _pad_texts(words, words.codes(), width)
    windows = np.lib.stride_tricks.sliding_window_view(codes, width)[starts]
    shingle_type = pa.binary(width * codes.itemsize)
    shingles = pa.Array.from_buffers(
        shingle_type, len(windows), [None, pa.py_buffer(windows.ravel())]
    )
    return distinct_per_list(pc.dictionary_encode(shingles).indices.to_numpy(), counts)


def count_intersections(elements: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return a matrix of the intersection sizes of sets ``i < j``, with zeros elsewhere."""
    n_sets = len(sizes)
    order = np.argsort(elements, kind="stable")
    elements = elements[order]
    set_ids = counts_to_parent_indices(sizes)[order]
    starts, lengths = runs(elements)

    counts = np.zeros(n_sets * n_sets, np.int64)
    is_rare = lengths <= _RARE_SHINGLE_THRESHOLD
    for lag in range(1, lengths[is_rare].max(initial=0)):
        has_pairs = is_rare & (lengths > lag)
        left_idx = concat_ranges(starts[has_pairs], lengths[has_pairs] - lag)
        np.add.at(counts, set_ids[left_idx] * n_sets + set_ids[left_idx + lag], 1)

    counts = counts.reshape(n_sets, n_sets)
    starts = starts[~is_rare]
    lengths = lengths[~is_rare]
    for offset in range(0, len(starts), _COLUMN_BATCH_SIZE):
        batch = slice(offset, offset + _COLUMN_BATCH_SIZE)
        incidence = np.zeros((n_sets, len(starts[batch])), np.float32)
        incidence[
            set_ids[concat_ranges(starts[batch], lengths[batch])],
            counts_to_parent_indices(lengths[batch]),
        ] = 1
        counts += np.triu(incidence @ incidence.T, 1).astype(np.int64)
    return counts


def _pad_texts(
    words: WordBatch, values: np.ndarray, width: int
) -> tuple[np.ndarray, ...]:
    """Return word values zero-padded after each text, shingle offsets, and shingles per text."""
    text_offsets = counts_to_offsets(words.counts + width)
    padded = np.zeros(text_offsets[-1], values.dtype)
    padded[concat_ranges(text_offsets[:-1], words.counts)] = values
    counts = np.maximum(words.counts - width + 1, np.minimum(words.counts, 1))
    return padded, concat_ranges(text_offsets[:-1], counts), counts
