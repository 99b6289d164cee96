"""Tokenize texts in fixed-size byte batches, producing exactly the tokenizer's own token ids.

A safe boundary is an offset where the tokenizer would split the text anyway, so the two sides can
be encoded independently. Texts are split into fragments at every safe boundary. This lets a batch
end in the middle of a long text and, since words repeat, only uncached fragments need encoding.
"""

import json
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from halfstar.llm.kernels.arrays import (
    get_bytes_and_offsets,
    to_list_array,
    counts_to_offsets,
    slice_by_weight,
)

BATCH_BYTES = 4 << 20
TOKENIZER_CALL_BYTES = 32 << 10
MEMO_FRAGMENTS = 2_000_000
MAX_CACHED_FRAGMENT_BYTES = 32

_WHITE_SPACE = " \t\n\r"
_PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
_SPACE_MARK = "▁"

# Second-to-last UTF-8 byte of the SentencePiece space marker and of all non-ASCII whitespace.
_SPACE_PENULTIMATE_BYTES = (0x80, 0x81, 0x96, 0x9A, 0xA0, 0xC2)


@lru_cache(maxsize=2)
def load_encoder(path: str) -> "Encoder":
    """Load an encoder from a ``.json`` or ``.model`` file, cached across this worker's tasks."""
    return Encoder(
        _SentencePieceTokenizer(path)
        if path.endswith(".model")
        else _TokenizersFile(path)
    )


class Encoder:
    """A tokenizer wrapper with a bounded cache of encoded fragments."""

    def __init__(self, tokenizer: "_TokenizersFile | _SentencePieceFile"):
        self._library = tokenizer
        self._starts_fragment = np.zeros(256, bool)
        self._starts_fragment[list(tokenizer.cut_before.encode())] = True
        self._known = pa.array([], pa.large_binary())
        self._known_ids = pa.array([], pa.list_(pa.uint32()))

    def lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text."""
        counts = np.zeros(len(texts), np.int64)
        for batch_counts, _, _ in self._batches(texts):
            counts += batch_counts
        return counts

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all texts and the token count of each text."""
        counts = np.zeros(len(texts), np.int64)
        chunks = [np.empty(0, np.uint32)]
        for batch_counts, fragment_token_ids, indices in self._batches(texts):
            counts += batch_counts
            chunks.append(fragment_token_ids.take(indices).flatten().to_numpy())
        return np.concatenate(chunks), counts

    def _batches(
        self, texts: pa.Array
    ) -> Iterator[tuple[np.ndarray, pa.Array, np.ndarray]]:
        """Yield (tokens per text, token ids per distinct fragment, fragment indices) per batch."""
        data, text_offsets = get_bytes_and_offsets(self._library.prepare(texts))
        consumed = 0
        for low in range(0, len(data), BATCH_BYTES):
            high = min(low + BATCH_BYTES, len(data))
            splits = np.append(consumed, self._cuts(data, text_offsets, low, high))
            buffers = [None, pa.py_buffer(splits), pa.py_buffer(data)]
            encoded = pc.dictionary_encode(
                pa.Array.from_buffers(pa.large_binary(), len(splits) - 1, buffers)
            )
            fragment_token_ids = self._encode(encoded.dictionary)
            indices = encoded.indices.to_numpy()
            token_offsets = counts_to_offsets(
                pc.list_value_length(fragment_token_ids).to_numpy()[indices]
            )
            text_starts = np.searchsorted(
                splits, text_offsets.clip(consumed, splits[-1])
            )
            yield np.diff(token_offsets[text_starts]), fragment_token_ids, indices
            consumed = splits[-1]

    def _cuts(
        self, data: np.ndarray, text_offsets: np.ndarray, low: int, high: int
    ) -> np.ndarray:
        """Return the byte offsets of the safe boundaries and text ends in ``(low, high]``."""
        candidates = (
            low + 1 + np.flatnonzero(self._starts_fragment[data[low + 1 : high + 1]])
        )
        prev_byte = data[candidates - 1]
        prev_prev_byte = data[candidates - 2]
        after_visible = np.where(
            prev_byte < 0x80,
            prev_byte > 0x20,
            ~np.isin(prev_prev_byte, _SPACE_PENULTIMATE_BYTES),
        )
        # Latin-1 letters have the UTF-8 lead byte C3, as do the multiplication and division signs.
        after_letter = ((prev_byte | 0x20) - np.uint8(ord("a")) < 26) | (
            (prev_prev_byte == 0xC3) & (prev_byte | 0x20 != 0xB7)
        )
        is_split = np.zeros(high - low + 1, bool)
        is_split[candidates - low] = np.where(
            data[candidates] <= 0x20, after_visible, after_letter
        )
        is_split[text_offsets[(text_offsets > low) & (text_offsets <= high)] - low] = (
            True
        )
        return low + np.flatnonzero(is_split)

    def _encode(self, fragments: pa.Array) -> pa.Array:
        """Return the token ids of distinct fragments, using the cache where possible."""
        cache_to_fragment = (
            pc.index_in(self._known, value_set=fragments).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(cache_to_fragment >= 0)
        take_indices = np.full(len(fragments), -1)
        take_indices[cache_to_fragment[hits]] = np.arange(len(hits))
        misses = np.flatnonzero(take_indices < 0)
        take_indices[misses] = len(hits) + np.arange(len(misses))
        cached_ids = self._known_ids.take(hits)
        new_ids = self._encode_new(fragments.take(misses))
        return pa.concat_arrays([cached_ids, new_ids]).take(take_indices)

    def _encode_new(self, fragments: pa.Array) -> pa.Array:
        sizes = pc.binary_length(fragments).to_numpy()
        chunks = [self._known_ids[:0]]
        for batch in slice_by_weight(sizes, TOKENIZER_CALL_BYTES):
            id_lists = self._library.encode(
                fragments[batch].cast(pa.large_string()).to_pylist()
            )
            ids = np.fromiter(chain.from_iterable(id_lists), np.uint32)
            chunks.append(to_list_array(ids, np.fromiter(map(len, id_lists), np.int64)))
        new_ids = pa.concat_arrays(chunks)
        cacheable = np.flatnonzero(sizes <= MAX_CACHED_FRAGMENT_BYTES)
        # Frequent fragments tend to appear early, so a full cache evicts its newer half.
        n_retained = (
            len(self._known)
            if len(self._known) < MEMO_FRAGMENTS
            else MEMO_FRAGMENTS // 2
        )
        self._known, self._known_ids = (
            pa.concat_arrays([self._known[:n_retained], fragments.take(cacheable)]),
            pa.concat_arrays([self._known_ids[:n_retained], new_ids.take(cacheable)]),
        )
        return new_ids


class _TokenizersFile:
    """A Hugging Face ``.json`` tokenizer. Only plain byte-level ones have known safe boundaries."""

    def __init__(self, path: str):
        # Spark gives each task one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(self._tokenizer.to_str())
        pre_tokenizer = config["pre_tokenizer"] or {}
        added_tokens = config["added_tokens"]
        is_splittable = (
            config["normalizer"] is None
            and pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer["use_regex"]
            and not pre_tokenizer["add_prefix_space"]
            and not any(
                t["lstrip"] or t["rstrip"] or t["single_word"] for t in added_tokens
            )
        )
        reserved_chars = "".join(token["content"] for token in added_tokens)
        delimiters = _WHITE_SPACE + _PUNCTUATION if is_splittable else ""
        self.cut_before = "".join(
            char for char in delimiters if char not in reserved_chars
        )

    def prepare(self, texts: pa.Array) -> pa.Array:
        return texts

    def encode(self, texts: list[str]) -> list[list[int]]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]


class _SentencePieceTokenizer:
    """A SentencePiece ``.model`` tokenizer.

    Spaces are safe boundaries if normalization preserves all of them and no piece spans one.
    """

    def __init__(self, path: str):
        self._model = SentencePieceProcessor(model_file=path)
        pieces = self._model.id_to_piece(list(range(len(self._model))))
        preserves_spaces = self._model.normalize(" a  b ") == "  a  b ".replace(
            " ", _SPACE_MARK
        )
        is_splittable = preserves_spaces and not any(
            _SPACE_MARK in p.lstrip(_SPACE_MARK) for p in pieces
        )
        self.cut_before = " " if is_splittable else ""

    def prepare(self, texts: pa.Array) -> pa.Array:
        """Prepend the model's implicit prefix space so that every fragment starts with a space."""
        if not self.cut_before:
            return texts
        texts = texts.cast(pa.string())
        return pc.if_else(
            pc.equal(texts, ""), "", pc.binary_join_element_wise("", texts, " ")
        )

    def encode(self, texts: list[str]) -> list[list[int]]:
        if not self.cut_before:
            return self._model.encode(texts, num_threads=1)
        encoded = self._model.encode([text[1:] for text in texts], num_threads=1)
        return [ids or [self._model.piece_to_id(_SPACE_MARK)] for ids in encoded]
