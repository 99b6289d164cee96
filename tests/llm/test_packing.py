"""Tests for sequence packing: lossless token id round trips and plans against known optima."""

from collections import defaultdict

import numpy as np
import pytest

from halfstar.llm import packing
from halfstar.llm.kernels.cutting_stock import plan_sequences, solve_lp_relaxation
from halfstar.operators import ordering
from tests.comparison import collect_sorted_rows
from tests.llm.data import generate_text, table, add_conflicting_columns
from tests.llm.test_tokens import library_encoder


def decode_token_ids(packed, bytes_per_id=4):
    return np.frombuffer(packed, f"<u{bytes_per_id}").tolist()


def assemble_sequences(chunks, capacity):
    """Return each sequence's token ids, asserting its chunks are contiguous and within capacity."""
    sequences = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == len(sequences[chunk.sequence_id])
        sequences[chunk.sequence_id] += decode_token_ids(
            chunk.ids, len(chunk.ids) // chunk.length
        )
    assert sorted(sequences) == list(range(len(sequences)))
    assert max(map(len, sequences.values())) <= capacity
    return sequences


def test_packing_is_lossless_and_deterministic_with_low_padding(spark, monkeypatch):
    rows = [(doc_id, generate_text(doc_id, doc_id * 37 % 200)) for doc_id in range(300)]
    rows += [(None, "nameless"), (-1, None), (-2, generate_text(0, 30_000))]
    chunks_df = packing.pack_documents(
        add_conflicting_columns(table(spark, rows)), capacity=256
    )
    tokens_by_doc = defaultdict(list)
    chunks = chunks_df.orderBy("start").collect()
    for chunk in chunks:
        assert (chunk.start, chunk.length) == (
            len(tokens_by_doc[chunk.doc_id]),
            len(chunk.ids) // 4,
        )
        tokens_by_doc[chunk.doc_id] += decode_token_ids(chunk.ids)
    assert tokens_by_doc == {
        doc_id: [*library_encoder()(text or ""), 1] for doc_id, text in rows
    }
    assert all(chunk.doc_tokens == len(tokens_by_doc[chunk.doc_id]) for chunk in chunks)
    assert 256 * len(assemble_sequences(chunks, 256)) < 1.01 * sum(
        map(len, tokens_by_doc.values())
    )

    monkeypatch.setattr(ordering, "ROWS_PER_TASK", 10)
    rerun = packing.pack_documents(
        table(spark, rows[::-1]).repartition(5), capacity=256
    )
    assert collect_sorted_rows(rerun) == collect_sorted_rows(chunks_df)


def test_splits_duplicate_rows_further_to_reduce_padding(spark):
    chunks = packing.pack_documents(
        table(spark, [(1, " a" * 35)] * 64), capacity=64
    ).collect()
    assert (
        sorted((c.start, c.length) for c in chunks) == [(0, 32)] * 64 + [(32, 4)] * 64
    )
    assert len(assemble_sequences(chunks, 64)) == 36


def test_pads_sequences_unless_length_is_power_of_two(spark):
    chunks = [(0, 2, [7]), (0, 0, [5, 6]), (1, 0, [8, 8, 8, 8])]
    rows = [
        (*position, len(ids), np.array(ids, "<u4").tobytes())
        for *position, ids in chunks
    ]
    schema = "sequence_id bigint, offset bigint, length bigint, ids binary"
    assembled = packing.assemble_sequences(
        table(spark, rows, schema), capacity=8, pad_id=9
    )
    assert [
        (*row[:3], decode_token_ids(row[3])) for row in collect_sorted_rows(assembled)
    ] == [
        (0, 3, [0, 2], [5, 6, 7, 9, 9, 9, 9, 9]),
        (1, 4, [0], [8, 8, 8, 8]),
    ]


def test_column_generation_outperforms_first_fit_decreasing():
    # First-fit decreasing needs 11 sequences for every 9 in the optimal packing.
    sizes = np.array([23, 26, 27, 51])
    demands = np.array([12, 6, 6, 6]) * 1000
    patterns, pattern_counts = solve_lp_relaxation(sizes, demands, 100)
    assert pattern_counts.sum() == pytest.approx(9000)
    np.testing.assert_allclose(pattern_counts @ patterns, demands)


@pytest.mark.parametrize("scale", [1, 10**9])
@pytest.mark.parametrize("seed", range(4))
def test_plan_allocates_exactly_one_slot_per_chunk(seed, scale):
    rng = np.random.default_rng(seed)
    histogram = (
        np.bincount(rng.integers(1, 300 // (seed + 1), 900), minlength=301) * scale
    )
    plan = plan_sequences(histogram)
    assert (plan.repeats @ plan.patterns).tolist() == plan.demands.tolist()
    assert (
        plan.demands.sum() == histogram.sum()
        and (plan.patterns @ plan.sizes).max() <= 300
    )
