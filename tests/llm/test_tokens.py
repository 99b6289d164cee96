"""Tests that token counts and IDs match the tokenizer libraries' output on unsplit text."""

import os
from functools import cache

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from halfstar.llm import tokens
from halfstar.llm.kernels import encoder
from tests.comparison import get_physical_plan, collect_sorted_rows
from tests.llm.data import generate_text, table, add_conflicting_columns

TOKENIZER_FILES = ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]

# Splitting text next to these strings could change its tokenization.
EDGE_CASE_FRAGMENTS = [
    *" \t\n\r\x0b\x0c\x1c\x00\x7f\x85\xa0 ᠎   　▁",
    *"aZ7éàß×÷中😀́.,'!|<>-",
    *["  ", "\n\n", "'s", "'ll", " the", "<|endoftext|>", "</s>"],
]


def get_tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def library_encoder(name=tokens.DEFAULT_TOKENIZER):
    if name.endswith(".model"):
        return SentencePieceProcessor(model_file=get_tokenizer_path(name)).encode
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(deadline=None, database=None, max_examples=150)
@given(
    texts=st.lists(
        st.none()
        | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), min_size=8).map("".join)
    )
)
def test_splitting_batching_and_caching_preserve_token_ids(name, texts):
    expected = [library_encoder(name)(text or "") for text in texts]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(encoder, "BATCH_BYTES", 37)
        patch.setattr(encoder, "MEMO_FRAGMENTS", 50)
        ids, counts = encoder.load_encoder(get_tokenizer_path(name)).ids(
            pa.array(texts, pa.string())
        )
    assert (ids.tolist(), counts.tolist()) == (
        sum(expected, []),
        [len(token_ids) for token_ids in expected],
    )


@pytest.mark.parametrize("name", TOKENIZER_FILES[::2])
def test_handles_edge_case_rows_without_shuffle(spark, name):
    rows = [
        (None, "é"),
        (1, None),
        (2, ""),
        (3, "a<|endoftext|> "),
        (3, "a<|endoftext|> "),
    ]
    rows += [
        (4, "a" + " a" * 511),
        (5, "a" + " a" * 512),
        (6, generate_text(1, 60_000)),
        (7, "中" * 5000),
    ]
    counts_df = tokens.count_tokens(
        add_conflicting_columns(table(spark, rows)), get_tokenizer_path(name)
    )
    token_counts = [len(library_encoder(name)(text or "")) for _, text in rows]
    byte_sizes = [len((text or "").encode()) for _, text in rows]
    assert collect_sorted_rows(counts_df) == [
        (row[0], size, n, n > 512)
        for row, size, n in zip(rows, byte_sizes, token_counts)
    ]
    assert "Exchange" not in get_physical_plan(counts_df)


def test_rejects_unsupported_tokenizer_format(spark):
    with pytest.raises(ValueError, match="json"):
        tokens.count_tokens(table(spark, []), "ranks.txt")
