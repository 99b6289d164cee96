"""Tests for the Jaccard similarity join against a brute-force all-pairs reference."""

import random
from itertools import combinations

import numpy as np
import pytest

from halfstar.llm import jaccard
from halfstar.llm.kernels.arrays import mix64
from halfstar.llm.kernels.pigeonhole import (
    SizeBands,
    SegmentedSets,
    allocate_signature_budget,
)
from tests.comparison import collect_sorted_rows
from tests.llm import brute_force
from tests.llm.data import (
    apply_random_edits,
    preserves_conflicting_columns,
    generate_text,
    table,
    add_conflicting_columns,
)


def make_near_duplicate_texts():
    """Generate mixed-length texts with variants straddling the threshold and shared boilerplate."""
    rng, texts = random.Random(3), []
    for base_seed in range(60):
        text = generate_text(base_seed, rng.choice([6, 9, 14, 30, 60, 130, 400]))
        n_words = text.count(" ") + 1
        texts += [
            apply_random_edits(text, rng.randint(0, 1 + n_words // 30), seed)
            for seed in range(4)
        ]
        texts.append(
            " ".join(text.split()[: 4 + round((n_words - 4) * rng.uniform(0.75, 0.85))])
        )
    texts += [
        f"{generate_text('notice', 40)} {generate_text(-i, i % 30)}"
        for i in range(1, 60)
    ]
    texts += [
        generate_text(seed, rng.randint(5, 40), vocabulary=2) for seed in range(60)
    ]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize(("threshold", "width"), [("0.8", 5), ("0.5", 2)])
def test_components_match_brute_force(spark, threshold, width):
    documents = make_near_duplicate_texts()
    actual = jaccard.find_similar_components(
        table(spark, documents), float(threshold), width
    )
    assert collect_sorted_rows(actual) == brute_force.find_jaccard_components(
        documents, threshold, width
    )


def test_verifies_large_group_in_blocks(spark, monkeypatch, no_broadcasts):
    monkeypatch.setattr(jaccard, "BLOCK_BYTES", 10 * jaccard.MIN_TEXT_WEIGHT)
    words = generate_text(1, 600).split()
    texts = [
        apply_random_edits(generate_text(0, 100), seed % 7, seed) for seed in range(200)
    ] + [generate_text(0, 100)] * 100
    texts += [" ".join(words[start : start + 104]) for start in range(0, 490, 10)]
    documents = list(enumerate(texts))
    actual = jaccard.find_similar_components(table(spark, documents))
    assert collect_sorted_rows(actual) == brute_force.find_jaccard_components(documents)


def test_finds_all_similar_pairs_of_distinct_texts(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "BLOCK_BYTES", 10 * jaccard.MIN_TEXT_WEIGHT)
    documents = make_near_duplicate_texts()
    canonical_ids = {text: doc_id for doc_id, text in reversed(documents)}
    shingle_sets = sorted(
        (doc_id, brute_force.get_shingles(text))
        for text, doc_id in canonical_ids.items()
    )
    scored_pairs = [
        (i, j, len(a & b) / len(a | b))
        for (i, a), (j, b) in combinations(shingle_sets, 2)
    ]
    pairs, members = jaccard.find_similar_pairs(table(spark, documents))
    assert collect_sorted_rows(pairs) == [
        pair for pair in scored_pairs if pair[2] >= 0.8
    ]
    assert collect_sorted_rows(members) == [
        (doc_id, canonical_ids[text]) for doc_id, text in documents
    ]


LONG_TEXT = generate_text(5, 250_000)
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \n"),
    (3, " \n"),
    (4, "Two\tWords"),
    (5, "two words\n"),
    (5, "two words\n"),
    (6, "É"),
    (7, "é"),
    (8, "a b c d e f g h i"),
    (9, "a b c d e f g h"),
    (None, "é"),
    (None, "nameless"),
    (2**63 - 1, LONG_TEXT),
    (-(2**63), f"{LONG_TEXT} end"),
]


def test_finds_components_for_edge_case_rows(spark):
    actual = jaccard.find_similar_components(
        add_conflicting_columns(table(spark, EDGE_CASE_ROWS))
    )
    assert collect_sorted_rows(actual) == [
        (None, 1, None),
        (None, 1, 7),
        (-(2**63), 249_997, -(2**63)),
        (1, 0, 1),
        (2, 0, 2),
        (3, 0, 3),
        (3, 0, 3),
        (4, 1, 4),
        (5, 1, 4),
        (5, 1, 4),
        (6, 1, 6),
        (7, 1, 7),
        (8, 5, 8),
        (9, 4, 8),
        (2**63 - 1, 249_996, -(2**63)),
    ]


def test_deduplication_keeps_one_row_per_component_and_preserves_columns(spark):
    documents = add_conflicting_columns(table(spark, EDGE_CASE_ROWS[:-2]))
    deduped_rows = jaccard.drop_near_duplicates(documents).orderBy("doc_id").collect()
    assert [row.doc_id for row in deduped_rows] == [None, 1, 2, 3, 4, 6, 7, 8]
    assert preserves_conflicting_columns(deduped_rows)


def test_similar_sets_share_band_with_enough_matching_segments():
    bands = SizeBands(0.8)
    elements = mix64(np.arange(700))
    for size in range(1, 500):
        sizes = np.array([size, size * 5 // 4])
        segments = SegmentedSets(
            bands, np.concatenate([np.sort(elements[:n]) for n in sizes]), sizes
        )
        band, *_ = np.intersect1d(
            *(segments.bands[segments.sets == i] for i in (0, 1))
        )[::-1]
        units = bands.units(sizes, np.array([band, band]))
        assert sizes[1] - sizes[0] < units.min() <= units.max() < bands.n_segments[band]


def test_signature_budget_prefers_deletion_neighborhood_over_long_posting_list():
    # The first of three segments is shared by 1,000 sets. The second has a short posting list, as
    # does one of its deletion variants. Two of the six budget units may be left unallocated.
    probes, costs = allocate_signature_budget(
        owners=np.zeros(3, int),
        segments=np.array([0, 1, 1]),
        deleted=np.array([False, False, True]),
        n_whole=np.array([1000, 3, 4]),
        n_deleted=np.array([0, 0, 1]),
        n_spare=np.full(3, 2),
    )
    assert (probes.tolist(), costs.tolist()) == ([False, True, True], [6, 6, 6])
