"""Removing repeated passages, against reading the corpus from front to back."""

import random

import pyarrow as pa
import pytest

from halfstar.llm import substrings
from halfstar.llm.kernels.suffix_trees import iter_deep_branchings
from tests.comparison import collect_sorted_rows
from tests.llm import brute_force
from tests.llm.data import (
    apply_random_edits,
    preserves_conflicting_columns,
    generate_text,
    table,
    add_conflicting_columns,
)


def make_overlapping_texts():
    """Build documents with shared excerpts, repeated phrases, near-duplicates and a frequent passage."""
    rng = random.Random(2)
    sources = [generate_text(seed, 300).split() for seed in range(30)]

    def sample_passage():
        start = rng.randrange(280)
        excerpt = " ".join(
            rng.choice(sources)[start : start + rng.choice([8, 19, 20, 21, 70])]
        )
        phrase = generate_text(rng.randrange(9), rng.choice([1, 2, 7, 15]))
        repeated_phrase = " ".join([phrase] * rng.randint(2, 30))
        return rng.choice(
            [
                excerpt,
                excerpt,
                repeated_phrase,
                generate_text("hot", 45),
                generate_text(rng.random(), 25),
            ]
        )

    texts = [
        "\n".join(sample_passage() for _ in range(rng.randint(1, 6)))
        for _ in range(150)
    ]
    texts += [
        apply_random_edits(generate_text("long", 3000), 2 * seed, seed)
        for seed in range(5)
    ]
    texts += [generate_text(seed, 1500, vocabulary=2) for seed in range(4)]
    rng.shuffle(texts)
    return list(enumerate(texts, -20))


@pytest.mark.parametrize("window", [20, 1, 7])
def test_removes_only_later_occurrences_of_each_window(spark, window):
    documents = make_overlapping_texts()
    result_df = substrings.remove_repeats(
        table(spark, documents).repartition(8), window
    )
    assert collect_sorted_rows(result_df) == brute_force.remove_duplicate_substrings(
        documents, window
    )


def test_extends_prefixes_until_groups_fit_size_limit(
    spark, monkeypatch, configure, no_broadcasts
):
    monkeypatch.setattr(substrings, "GROUP_WORDS", 100)
    monkeypatch.setattr(substrings, "MAX_CONTINUATIONS", 10)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 9)
    documents = make_overlapping_texts()
    result_df = substrings.remove_repeats(table(spark, documents))
    assert collect_sorted_rows(result_df) == brute_force.remove_duplicate_substrings(
        documents
    )


def test_handles_edge_case_rows(spark):
    passage = generate_text(1, 20)
    long_text = generate_text(2, 250_000)
    rows = [(1, None), (2, ""), (3, passage), (3, passage), (None, f"{passage} end")]
    rows += [
        (4, passage.upper()),
        (5, "la " * 100_000),
        (6, long_text),
        (7, f"so {long_text}"),
    ]
    result_df = substrings.remove_repeats(add_conflicting_columns(table(spark, rows)))
    assert collect_sorted_rows(result_df) == [
        (None, 21, 20, "end"),
        (1, 0, 0, ""),
        (2, 0, 0, ""),
        (3, 20, 0, passage),
        (3, 20, 0, passage),
        (4, 20, 0, passage.upper()),
        (5, 100_000, 99_999, "la"),
        (6, 250_000, 0, long_text),
        (7, 250_001, 250_000, "so"),
    ]


def test_strip_repeats_preserves_whitespace_and_columns(spark):
    passage = generate_text(1, 25)
    rows = [
        (1, f"  {passage}\n"),
        (2, f"one\n\n{passage}\ntwo\tthree "),
        (3, passage),
        (4, None),
    ]
    actual = substrings.strip_repeats_from_text(
        add_conflicting_columns(table(spark, rows))
    ).collect()
    assert sorted(row[:2] for row in actual) == [
        rows[0],
        (2, "one\n\ntwo\tthree"),
        rows[3],
    ]
    assert preserves_conflicting_columns(actual)


def test_node_depth_equals_common_prefix_length_in_words():
    suffixes = {"head": ["a b"] * 4 + ["a c"], "tail": ["c de", "", "c d e", "c d", ""]}
    assert list(iter_deep_branchings(pa.record_batch(suffixes), 2)) == [
        (4, 2, 3),
        (3, 0, 2),
        (2, 0, 1),
    ]
