"""Tests for word splitting, key collisions and connected components."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from halfstar.llm.common import collisions, components
from halfstar.llm.common.steps import store
from halfstar.llm.kernels.words import WordBatch
from tests.comparison import collect_sorted_rows
from tests.llm import brute_force
from tests.llm.data import table


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.none() | st.text("ab é\t\n\x0b\x0c\r\x00\x1f\xa0😀", max_size=40), max_size=6
    )
)
def test_word_batch_splits_and_hashes_words(texts):
    words = WordBatch(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [brute_force.split_words(text) for text in texts]
    joined = words.join(np.arange(len(words)), words.counts)
    assert joined.to_pylist() == [" ".join(doc_words) for doc_words in expected]
    all_words = sum(expected, [])
    hashes = words.hashes().tolist()
    assert len(set(all_words)) == len(set(hashes)) == len(set(zip(all_words, hashes)))


def test_finds_collisions_within_and_across_batches(spark, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    rng = random.Random(1)
    entry_dtype = np.dtype([("key", "<u8"), ("passive", "?")])
    keys = [rng.getrandbits(63) for _ in range(400)]
    entry_lists = [
        [(rng.choice(keys), rng.random() < 0.5) for _ in range(15)] for _ in range(40)
    ]
    entry_lists = [[*entries, (7, True)] for entries in entry_lists] + [[]]
    rows = [
        (owner, np.array(entries, entry_dtype).tobytes(), len(entries))
        for owner, entries in enumerate(entry_lists)
    ]
    stored = store(table(spark, rows, "owner bigint, entries binary, n_entries bigint"))

    all_entries = [
        (owner, *entry)
        for owner, entries in enumerate(entry_lists)
        for entry in entries
    ]
    key_counts = Counter(key for _, key, _ in all_entries)
    active_keys = {k for _, k, p in all_entries if not p}
    expected = [
        e
        for e in all_entries
        if key_counts[e[1]]
        > (1 if e[1] in active_keys else collisions.HOT_KEY_THRESHOLD)
    ]
    assert collect_sorted_rows(
        collisions.find_colliding_entries(stored, entry_dtype, "passive")
    ) == sorted(expected)


def test_labels_components_when_edges_exceed_task_limit(spark, monkeypatch):
    monkeypatch.setattr(components, "LINKS_PER_TASK", 150)
    edges = [(node, node + 1) for node in range(400) if node != 250]
    edges += [(leaf, -(2**63)) for leaf in range(1000, 1200)]
    stored = store(table(spark, edges, "node bigint, other bigint").repartition(8))
    labels = dict(collect_sorted_rows(components.label_components(stored).rows))
    expected = brute_force.components({node for edge in edges for node in edge}, edges)
    assert labels.keys() == expected.keys()
    assert (
        len(set(labels.values()))
        == len({(labels[n], expected[n]) for n in labels})
        == 3
    )
