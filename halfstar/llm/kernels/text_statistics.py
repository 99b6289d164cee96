"""Language-agnostic, document-level features that distinguish prose from low-quality text.

Ratios are converted to smoothed log odds and lengths to logarithms, so that each feature is closer
to normally distributed.
"""

import string

import numpy as np
import pyarrow as pa

from halfstar.llm.kernels.arrays import distinct_per_list, concat_ranges, sum_per_list
from halfstar.llm.kernels.words import WordBatch, hash_ngrams

# Pseudocounts: ratios are smoothed as if the text had this many extra words or bytes of typical
# prose.
_PRIOR_WORDS = 20
_PRIOR_BYTES = 5 * _PRIOR_WORDS

# Byte class -> (characters, typical ratio in prose, prior weight in bytes). Digits occur in bursts,
# such as phone numbers, so they need a stronger prior.
_BYTE_CLASSES = {
    "capitals": (string.ascii_uppercase, 0.02, _PRIOR_BYTES),
    "digits": (string.digits, 0.005, 20 * _PRIOR_BYTES),
    "stops": (".,;:", 0.03, _PRIOR_BYTES),
    "exclamations": ("!?", 0.002, _PRIOR_BYTES),
    "symbols": ("#$%&*+<=>@[\\]^_`{|}~", 0.002, _PRIOR_BYTES),
}

FEATURE_NAMES = (*_BYTE_CLASSES, "short_words", "stutters", "looping", "word_length")

# Added to both terms of the odds, so that a stray symbol does not make clean prose an outlier.
_ODDS_SMOOTHING = 0.1

# Exponent for the duplicate bigram ratio. Normal prose may repeat a line, so only heavily
# repetitive text should score high.
_REPETITION_EXPONENT = 4


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Return a matrix of finite values with a row per text and a column per ``FEATURE_NAMES``."""
    words = WordBatch(texts)
    n_words = words.counts
    lengths = words.ends - words.starts
    hashes = words.hashes()
    n_bytes = sum_per_list(lengths, n_words)
    n_bigrams = np.maximum(n_words - 1, 0)
    bigram_starts = concat_ranges(words.offsets[:-1], n_bigrams)
    _, n_distinct_bigrams = distinct_per_list(
        hash_ngrams(hashes, 2)[bigram_starts], n_bigrams
    )

    class_ids = _build_byte_class_table()[words.data]
    features = []
    for class_id, (_, prior_ratio, prior_weight) in enumerate(
        _BYTE_CLASSES.values(), 1
    ):
        counts = np.diff(
            np.searchsorted(np.flatnonzero(class_ids == class_id), words.borders)
        )
        features.append(_smoothed_log_odds(counts, n_bytes, prior_ratio, prior_weight))
    features += [
        _smoothed_log_odds(
            sum_per_list(lengths <= 3, n_words), n_words, 0.35, _PRIOR_WORDS
        ),
        _smoothed_log_odds(
            sum_per_list(hashes[bigram_starts] == hashes[bigram_starts + 1], n_bigrams),
            n_bigrams,
            0,
            _PRIOR_WORDS,
        ),
        ((n_bigrams - n_distinct_bigrams) / (n_bigrams + _PRIOR_WORDS))
        ** _REPETITION_EXPONENT,
        np.log((n_bytes + _PRIOR_BYTES) / (n_words + _PRIOR_WORDS)),
    ]
    return np.column_stack(features)


def _build_byte_class_table() -> np.ndarray:
    table = np.zeros(256, np.uint8)
    for class_id, (chars, _, _) in enumerate(_BYTE_CLASSES.values(), 1):
        table[list(chars.encode())] = class_id
    return table


def _smoothed_log_odds(
    counts: np.ndarray, totals: np.ndarray, prior_ratio: float, prior_weight: int
) -> np.ndarray:
    ratio = (counts + prior_ratio * prior_weight) / (totals + prior_weight)
    return np.log((ratio + _ODDS_SMOOTHING) / (1 - ratio + _ODDS_SMOOTHING))
