"""Tests for data mixing: hand-computed targets, allocation error and inclusion probabilities."""

from collections import Counter, defaultdict

import pytest

from halfstar.llm import mixing
from tests.comparison import collect_sorted_rows
from tests.llm.data import preserves_conflicting_columns, table, add_conflicting_columns

SCHEMA = "doc_id bigint, source string, text string"
RECIPE = mixing.MixConfig(mixing.cyclic_weights(1, 2, 3))

# In code point order, the source weights are 1, 2, 3, 1 and 2. Of the 1,000-word budget, "z" is
# capped at 0, "a" at 30 and then the null source at 270. That leaves 700 for "Z" and "é".
EDGE_CASE_ROWS = [
    *[(1, "Z", "w " * 10)] * 70,
    (2, "a", "w " * 10),
    (3, "a", ""),
    (4, "z", None),
    *[(None, "é", f"{i} w") for i in range(100)],
    (5, None, "w\n" * 90),
]


def test_redistributes_excess_budget_from_capped_sources(spark):
    allocated = mixing.allocate_copies(
        add_conflicting_columns(table(spark, EDGE_CASE_ROWS, SCHEMA)), RECIPE
    )
    words_by_source = Counter()
    rows = allocated.collect()
    for row in rows:
        words_by_source[row.source, row.source_size, row.target] += row.taken
    assert len(rows) == len(EDGE_CASE_ROWS)
    assert words_by_source == {
        ("Z", 700, 350): 350,
        ("a", 10, 30): 30,
        ("z", 0, 0): 0,
        ("é", 200, 350): 350,
        (None, 90, 270): 270,
    }


def test_mixing_replicates_rows_and_preserves_columns(spark):
    mixed = mixing.mix_documents(
        add_conflicting_columns(table(spark, EDGE_CASE_ROWS, SCHEMA)), RECIPE
    ).collect()
    assert Counter(row.doc_id for row in mixed) == {1: 35, 2: 3, None: 175, 5: 3}
    assert preserves_conflicting_columns(mixed)


def test_sampling_is_proportional_to_measure_and_deterministic(spark, no_broadcasts):
    # The source contributes one full copy plus 110,000 sampled words. With probability proportional
    # to size, the long and 40-word texts are always sampled, and the others at rates 0.2 and 0.6.
    rows = [(doc_id, "web", "w " * (1, 3, 40)[doc_id % 3]) for doc_id in range(3000)]
    rows += [(-1, "web", "w " * 68_000), (-2, "unwanted", "w " * 36_000)]
    config = mixing.MixConfig(
        mixing.named_weights({"web": 1}), 1.5, measure=lambda size: size
    )
    allocated = mixing.allocate_copies(table(spark, rows, SCHEMA), config)
    copies_by_size = defaultdict(list)
    for size, n_copies in collect_sorted_rows(allocated, "size", "copies"):
        copies_by_size[size].append(n_copies)
    mean_copies = {
        size: sum(counts) / len(counts) for size, counts in copies_by_size.items()
    }
    assert mean_copies == pytest.approx(
        {1: 1.2, 3: 1.6, 40: 2, 68_000: 2, 36_000: 0}, abs=0.04
    )
    assert sum(
        size * sum(counts) for size, counts in copies_by_size.items()
    ) == pytest.approx(222_000, abs=1.5)
    rerun = mixing.allocate_copies(
        table(spark, rows[::-1], SCHEMA).repartition(3), config
    )
    assert collect_sorted_rows(rerun) == collect_sorted_rows(allocated)
