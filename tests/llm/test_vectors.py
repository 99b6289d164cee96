"""Tests for nearest-neighbor search and near-duplicate detection against brute force."""

import math

import numpy as np
import pytest

from halfstar.llm import forest, neighbors
from halfstar.llm.kernels.projection_trees import Forest
from halfstar.llm.kernels.small_world import Graph
from halfstar.llm.neighbors import NeighborIndex
from tests.comparison import collect_sorted_rows
from tests.llm import brute_force
from tests.llm.data import table, add_conflicting_columns

SCHEMA = "vec_id bigint, embedding array<double>"
INVALID_VECTOR_ROWS = list(
    enumerate([None, [], [0, -0.0], [1, None], [1, math.nan], [-math.inf, 1]], 100)
)


def embeddings(spark, vectors):
    return table(spark, list(enumerate(vectors.tolist())), SCHEMA)


def make_vectors_with_cosine(vectors, cosine, rng):
    """Return a unit vector for each input vector with exactly the given cosine similarity."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    orthogonal = rng.normal(size=unit_vectors.shape)
    orthogonal -= (orthogonal * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
    return cosine * unit_vectors + math.sqrt(1 - cosine**2) * orthogonal


def test_recall_across_shards_with_varying_norms_and_duplicate_vectors(spark, tmp_path):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(6000, 32)) * rng.lognormal(0, 0.3, (6000, 1))
    vectors[1::3] = vectors[1]
    embeddings_df = embeddings(spark, vectors)
    NeighborIndex.build(embeddings_df, shard_rows=2000).shards.write.parquet(
        str(tmp_path / "index")
    )
    index = NeighborIndex(spark.read.parquet(str(tmp_path / "index")))
    actual = collect_sorted_rows(
        index.search(embeddings_df.filter("vec_id % 20 = 0"), block_rows=200)
    )

    query_ids = range(0, 6000, 20)
    assert [row[:2] for row in actual] == [
        (query_id, rank) for query_id in query_ids for rank in range(1, 21)
    ]
    scores = [vectors[query_id] @ vectors[vec_id] for query_id, _, vec_id, _ in actual]
    np.testing.assert_allclose([row[3] for row in actual], scores, rtol=1e-12)
    expected = {
        (query_id, vec_id)
        for query_id in query_ids
        for vec_id in brute_force.find_nearest_neighbors(vectors, query_id, 20)
    }
    assert len(
        expected & {(query_id, vec_id) for query_id, _, vec_id, _ in actual}
    ) >= 0.97 * len(expected)


def test_widens_beam_to_reach_target_recall(spark, configure):
    vectors = np.random.default_rng(3).normal(size=(4000, 128))
    embeddings_df = embeddings(spark, vectors)
    index = NeighborIndex.build(embeddings_df, shard_rows=1000)
    queries_df = embeddings_df.filter("vec_id % 8 = 0")
    expected = {
        (query_id, vec_id)
        for query_id in range(0, 4000, 8)
        for vec_id in brute_force.find_nearest_neighbors(vectors, query_id, 20)
    }

    def search_pairs(recall):
        return set(
            collect_sorted_rows(
                index.search(queries_df, beam=21, recall=recall), "query_id", "vec_id"
            )
        )

    narrow_pairs = search_pairs(0)
    widened_pairs = search_pairs(0.96)
    assert len(narrow_pairs & expected) < 0.9 * len(expected) and len(
        widened_pairs & expected
    ) >= 0.95 * len(expected)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    assert search_pairs(0.96) == widened_pairs


def test_ties_do_not_widen_beam_and_full_recall_is_reachable():
    vectors = np.random.default_rng(4).normal(size=(600, 48)).astype(np.float32)
    vectors[:, 0] = 1
    graph = Graph.build(vectors, 4, 16)
    tied_query = np.eye(1, 48, dtype=np.float32)
    assert graph.search_with_recall(tied_query, 8, 1, np.ones(5)).shape == (1, 8)
    nodes = graph.search_with_recall(vectors[:50], 8, 1, np.ones(5))
    np.testing.assert_array_equal(
        nodes[:, :5], np.argsort(-vectors[:50] @ vectors.T)[:, :5]
    )


def test_shard_size_scales_with_row_count_up_to_byte_limit():
    assert neighbors.rows_per_part(1000, 64) == neighbors.PART_ROWS
    assert neighbors.rows_per_part(4_000_000, 64) == 2 * neighbors.rows_per_part(
        1_000_000, 64
    )
    for dim in (2, 64, 4096):
        assert neighbors.rows_per_part(10**12, dim) * dim * 8 <= neighbors.PART_BYTES


def test_search_handles_edge_case_rows(spark):
    rows = [
        (1, [1, 0]),
        (1, [1, 0]),
        (2, [2, 5]),
        (3, [2]),
        (4, [2]),
        (-5, [-1e300, 0]),
    ]
    rows = add_conflicting_columns(
        table(spark, [*rows, (None, [9, 9]), *INVALID_VECTOR_ROWS], SCHEMA)
    )
    result_df = NeighborIndex.build(rows, shard_rows=3).search(
        rows.filter("vec_id IN (1, 3, 102)")
    )
    assert collect_sorted_rows(result_df) == [
        (1, 1, 2, 2),
        (1, 2, 3, 2),
        (1, 3, 4, 2),
        (1, 4, -5, -1e300),
        (3, 1, 2, 4),
        (3, 2, 4, 4),
        (3, 3, 1, 2),
        (3, 4, -5, -2e300),
    ]


def test_edges_are_counted_once_across_trees_and_tiles(
    spark, monkeypatch, no_broadcasts
):
    monkeypatch.setattr(forest, "BLOCK_ROWS", 100)
    rng = np.random.default_rng(1)
    base_vectors = rng.normal(size=(900, 32))
    cluster = make_vectors_with_cosine(np.tile(base_vectors[0], (400, 1)), 0.99, rng)
    chain = [base_vectors[[1]]]
    for _ in range(20):
        chain.append(make_vectors_with_cosine(chain[-1], 0.94, rng))
    above_threshold = 7 * make_vectors_with_cosine(base_vectors[2:50], 0.95, rng)
    below_threshold = make_vectors_with_cosine(base_vectors[50:99], 0.8999, rng)
    vectors = rng.permutation(
        np.vstack(
            [
                base_vectors,
                cluster,
                *chain,
                above_threshold,
                below_threshold,
                base_vectors[[2] * 50],
            ]
        )
    )
    result_df = forest.find_near_duplicate_vectors(
        embeddings(spark, vectors), leaf_rows=60
    )
    assert collect_sorted_rows(result_df) == brute_force.find_cosine_components(vectors)


@pytest.mark.parametrize(("n_vectors", "offset"), [(10**4, 0), (10**8, 0), (10**5, 1)])
def test_pairs_at_threshold_share_leaf_at_any_dataset_size(n_vectors, offset):
    rng = np.random.default_rng(2)
    vectors = make_vectors_with_cosine(rng.normal(offset, size=(300, 32)), 1, rng)
    trees = Forest.design(
        n_vectors, vectors.mean(axis=0), 0.9, 0.998, leaf_rows=400, seed=1
    )
    assignments = (
        trees.leaves(side)
        for side in (vectors, make_vectors_with_cosine(vectors, 0.9, rng))
    )
    left_leaves, right_leaves = (
        np.split(leaves, np.cumsum(counts)[:-1]) for leaves, counts in assignments
    )
    assert (
        np.mean(
            [len(np.intersect1d(*pair)) > 0 for pair in zip(left_leaves, right_leaves)]
        )
        >= 0.98
    )
    assert (
        np.mean(
            [
                len(np.intersect1d(*pair)) > 0
                for pair in zip(left_leaves, right_leaves[1:])
            ]
        )
        < 0.4
    )


@pytest.mark.parametrize("n_vectors", [40_000, 10**6, 10**7])
@pytest.mark.parametrize("share", [1 / 3, 2 / 3])
def test_pairs_in_large_cluster_share_leaf_without_recall_loss(n_vectors, share):
    rng = np.random.default_rng(5)
    cluster = make_vectors_with_cosine(np.ones((1500, 64)), math.sqrt(0.9), rng)
    trees = Forest.design(
        n_vectors, share * cluster.mean(axis=0), 0.9, 0.998, leaf_rows=400, seed=1
    )
    center = make_vectors_with_cosine(np.ones((1, 64)), 1, rng)
    orthogonal = rng.normal(size=cluster.shape)
    for axis in (
        center,
        make_vectors_with_cosine(cluster - math.sqrt(0.9) * center, 1, rng),
    ):
        orthogonal -= (orthogonal * axis).sum(axis=1, keepdims=True) * axis
    paired_vectors = math.sqrt(0.9) * center + math.sqrt(
        0.1
    ) * make_vectors_with_cosine(orthogonal, 1, rng)
    np.testing.assert_allclose((cluster * paired_vectors).sum(axis=1), 0.9)
    assignments = (trees.leaves(side) for side in (cluster, paired_vectors))
    left_leaves, right_leaves = (
        np.split(leaves, np.cumsum(counts)[:-1]) for leaves, counts in assignments
    )
    assert (
        np.mean(
            [len(np.intersect1d(*pair)) > 0 for pair in zip(left_leaves, right_leaves)]
        )
        >= 0.995
    )


def test_deduplication_handles_edge_case_rows(spark):
    rows = [
        (1, [3, 1]),
        (2, [3, 0, 1]),
        (3, [0, 1e-300]),
        (4, [0, 1e300]),
        (4, [0, 1e300]),
    ]
    rows = add_conflicting_columns(
        table(spark, [*rows, (None, [0, 2]), *INVALID_VECTOR_ROWS], SCHEMA)
    )
    assert collect_sorted_rows(forest.find_near_duplicate_vectors(rows)) == [
        (None, 3, 3, False),
        (1, 1, 1, True),
        (2, 1, 1, False),
        (3, 3, 3, True),
        (4, 3, 3, False),
        (4, 3, 3, False),
        *((vec_id, 0, vec_id, True) for vec_id, _ in INVALID_VECTOR_ROWS),
    ]
