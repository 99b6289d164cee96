"""Tests for holdout repair shuffle volume and correctness across ID types and ranges."""

import random
from collections import defaultdict

import pytest

from halfstar.functions.ratings import RATING_KEY
from halfstar.operators import holdouts
from halfstar.sources import scratch
from tests.comparison import assert_same_rows, get_physical_plan


@pytest.fixture
def stored(monkeypatch):
    """Capture the DataFrames written to scratch storage, with their original lineage."""
    original_write, captured_dfs = scratch._write, []

    def write_spy(df, path, **options):
        captured_dfs.append(df)
        return original_write(df, path, **options)

    monkeypatch.setattr(scratch, "_write", write_spy)
    return captured_dfs


def make_single_rating_users_df(spark, n_splits):
    """Return one rating for each of 6,400 users, spread across 16 movies."""
    return spark.range(6400, numPartitions=2).selectExpr(
        "id AS user_id",
        "id % 16 AS movie_id",
        "3D AS rating",
        f"pmod(xxhash64(id), {1 << n_splits}) AS drawn",
    )


def count_shuffled_rows(df):
    """Execute ``df`` and return the total shuffle records written. Assumes a single-input plan."""
    df.collect()
    node = df._jdf.queryExecution().executedPlan()
    n_rows = 0
    while node.children().nonEmpty():
        if node.nodeName() == "Exchange":
            n_rows += node.longMetric("shuffleRecordsWritten").value()
        node = node.children().head()
    return n_rows


@pytest.mark.parametrize(("n_splits", "most_rows"), [(1, 210), (5, 810)])
def test_adjacent_ids_are_packed_into_one_shuffle_record(
    spark, configure, stored, n_splits, most_rows
):
    configure("spark.sql.adaptive.enabled", "false")
    holdouts.repair_holdouts(make_single_rating_users_df(spark, n_splits), n_splits)
    assert 0 < count_shuffled_rows(stored[0]) <= most_rows


def test_many_unseen_users_are_joined_in_one_packed_shuffle(spark, configure, stored):
    configure("spark.sql.autoBroadcastJoinThreshold", "12k")
    holdouts.repair_holdouts(make_single_rating_users_df(spark, 5), 5)
    plan = get_physical_plan(stored[-1])
    assert plan.count("FlatMapGroupsInArrow") == 1
    assert not any(f"hashpartitioning({key}" in plan for key in RATING_KEY)


@pytest.mark.parametrize(
    ("kind", "n_bits", "n_splits", "threshold"),
    [
        ("bigint", 64, 1, "1m"),
        ("bigint", 64, 5, "-1"),
        ("bigint", 64, 31, "1m"),
        ("bigint", 64, 63, "1m"),
        ("int", 32, 2, "-1"),
        ("tinyint", 8, 1, "1m"),
        ("string", 64, 5, "-1"),
    ],
)
def test_repair_is_exact_across_id_types_and_ranges(
    spark, configure, kind, n_bits, n_splits, threshold
):
    rng = random.Random(n_splits)
    bound = 1 << (n_bits - 1)
    numeric_ids = [
        -bound,
        bound - 1,
        *range(-40, 40),
        *(rng.randrange(-bound, bound) for _ in range(40)),
    ]
    ids = [None, *(map(str, numeric_ids) if kind == "string" else numeric_ids)] * 2
    pairs = zip(ids, rng.sample(ids, len(ids)))
    rows = [(*pair, 3.0, rng.getrandbits(n_splits)) for pair in pairs]
    user_train_masks, movie_train_masks = (
        defaultdict(int, {None: -1}) for _ in RATING_KEY
    )
    for user, movie, _, mask in rows:
        user_train_masks[user] |= ~mask
        movie_train_masks[movie] |= ~mask
    expected = [
        (u, m, rating, mask & user_train_masks[u] & movie_train_masks[m])
        for u, m, rating, mask in rows
    ]

    configure("spark.sql.autoBroadcastJoinThreshold", threshold)
    schema = f"user_id {kind}, movie_id {kind}, rating double"
    repaired = holdouts.repair_holdouts(
        spark.createDataFrame(rows, f"{schema}, drawn bigint"), n_splits
    )
    assert_same_rows(
        repaired.rows, spark.createDataFrame(expected, f"{schema}, held_out bigint")
    )
