"""Tests for stratified sampling, checked against a full-sort reference, and holdout repair."""

import hashlib
import math
import random
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from halfstar.operators import holdouts, ordering, sampling
from halfstar.operators.sampling import draw_stratified_samples, in_sample
from halfstar.plans.ingest import require_known_ids
from halfstar.sources.scratch import CHECKPOINT_DIR_KEY
from halfstar.sources.tables import RATING_SCHEMA
from tests.comparison import assert_same_rows, get_physical_plan, collect_sorted_rows
from tests.data import make_arrow_table, make_df, make_ratings_df


def digest(row, repetition=1):
    return hashlib.md5(f"1:tag:{repetition}:{row[0]}:{row[1]}".encode()).hexdigest()


def sample_by_sorting(rows, fraction, repetition):
    boundaries = np.unique(
        np.quantile([row[2] for row in rows], [0, 0.25, 0.5, 0.75, 1])
    )
    strata = {}
    for row in rows:
        strata.setdefault(max(1, int((boundaries < row[2]).sum())), []).append(row)
    flagged_rows = []
    for stratum, members in strata.items():
        members.sort(
            key=lambda r: (digest(r, repetition), *r[:3], r[3] is not None, r[3] or 0)
        )
        quota = math.ceil(len(members) * Fraction(str(fraction)))
        flagged_rows += [
            (*row, stratum, int(rank < quota)) for rank, row in enumerate(members)
        ]
    return make_arrow_table(flagged_rows, f"{RATING_SCHEMA}, stratum int, drawn int")


def assert_matches_sorted_sample(spark, rows, fraction, n_samples=1):
    sampled = draw_stratified_samples(
        make_ratings_df(spark, rows), fraction, "tag", n_samples
    )
    for index in range(n_samples):
        sample = sampled.withColumn("drawn", in_sample("drawn", index).cast("int"))
        assert_same_rows(sample, sample_by_sorting(rows, fraction, index + 1))


def generate_rating_rows(n_rows):
    rng = random.Random(n_rows)
    return [
        (i // 7, rng.randrange(500), rng.randint(1, 10) / 2, i) for i in range(n_rows)
    ]


def test_strata_are_right_closed_intervals(spark):
    rows = [(i, i, rating) for i, rating in enumerate([1, 2, 3, 3, 4, 4, 4, 4, 5])]
    sampled = draw_stratified_samples(make_ratings_df(spark, rows), 0.2, "tag")
    stratum_counts = sampled.groupBy("stratum").agg(F.count("*"), F.sum("drawn"))
    assert collect_sorted_rows(stratum_counts) == [(1, 4, 1), (2, 4, 1), (3, 1, 1)]


@pytest.mark.parametrize(
    "rows",
    [
        [(1, 1, 3.0, None)],
        [(1, 1, 1.0, 0), (2, 2, 5.0, 0)],
        [(i, 1, 4.0, 0) for i in range(30)],
        [(i, i, 5 * random.Random(i).random(), 0) for i in range(300)],
    ],
    ids=["one row", "empty strata", "constant ratings", "continuous ratings"],
)
def test_sample_matches_reference_on_edge_cases(spark, rows):
    assert_matches_sorted_sample(spark, rows, 0.1)


def test_multiple_samples_match_reference(spark):
    assert_matches_sorted_sample(spark, generate_rating_rows(5000), 0.2, n_samples=3)


@pytest.mark.parametrize("rows_per_task", [100_000, 50])
def test_cutoff_can_fall_within_hot_key_and_duplicate_rows(
    spark, monkeypatch, rows_per_task
):
    monkeypatch.setattr(ordering, "ROWS_PER_TASK", rows_per_task)
    pairs = ((-user, 1) for user in range(1, 10_000))
    low_hash_pair = next(
        pair for pair in pairs if max(digest(pair, 1), digest(pair, 2)) < "2"
    )
    hot_key_rows = [(*low_hash_pair, 4.0, None)] * 900 + [
        (*low_hash_pair, 2.0, ts % 400) for ts in range(800)
    ]
    assert_matches_sorted_sample(
        spark, generate_rating_rows(3000) + hot_key_rows, 0.2, n_samples=2
    )


def test_cutoff_search_converges_over_multiple_passes(spark, monkeypatch):
    monkeypatch.setattr(sampling, "CELLS", 4)
    assert_matches_sorted_sample(spark, generate_rating_rows(2000), 0.3)


def test_split_is_independent_of_partitioning_and_row_order(odd_ratings):
    shuffled = odd_ratings.repartition(5, "ts_epoch").sortWithinPartitions(
        F.desc("rating")
    )
    first, second = (
        holdouts.validation_split(df).rows for df in (odd_ratings, shuffled)
    )
    assert_same_rows(first, second)


def test_different_seeds_produce_different_splits(odd_ratings):
    first, second = (
        holdouts.validation_split(odd_ratings, seed).holdout() for seed in (1, 2)
    )
    assert collect_sorted_rows(first.test) != collect_sorted_rows(second.test)


def test_repair_moves_unseen_ids_to_train_in_single_pass(spark):
    holdout_pairs = [(1, 20), (3, 10), (3, 20), (1, 30)]
    ratings = make_ratings_df(
        spark, [(*pair, 3.0, None) for pair in [(1, 10), (2, 20), *holdout_pairs]]
    )
    pairs_df = make_df(
        spark, holdout_pairs * 2 + [(9, 9)], "user_id bigint, movie_id bigint"
    )
    train, test = holdouts.split_by_pairs(ratings, pairs_df).holdout()
    assert collect_sorted_rows(test) == [(1, 20, 3.0, None)]
    assert train.count() == 5
    with pytest.raises(ValueError, match="2 users and movies"):
        require_known_ids(holdouts.unrepaired_holdout(ratings, pairs_df))


def test_three_way_split_preserves_rows_and_holds_out_only_known_ids(odd_ratings):
    subsets = holdouts.split_train_test_validation(odd_ratings)
    assert_same_rows(subsets.dev.union(subsets.validation), odd_ratings)
    require_known_ids(holdouts.Holdout(subsets.train, subsets.test))
    require_known_ids(holdouts.Holdout(subsets.dev, subsets.validation))


def test_holdout_is_read_from_checkpoint_dir_to_survive_executor_loss(
    spark, odd_ratings
):
    df = holdouts.validation_split(odd_ratings).rows
    assert all(spark.conf.get(CHECKPOINT_DIR_KEY) in file for file in df.inputFiles())
    assert not any(
        node in get_physical_plan(df)
        for node in ("hashpartitioning", "RDD", "InMemoryTable")
    )


def test_folds_hold_out_each_rating_exactly_once(odd_ratings):
    held_out = holdouts.folds(odd_ratings, k=3).listed().filter("held_out")
    assert_same_rows(held_out.select(*odd_ratings.columns), odd_ratings)


@pytest.mark.parametrize(
    ("share", "n_samples"), [(0, 1), (1.5, 1), (0.1, 0), (0.1, 64)]
)
def test_rejects_invalid_sampling_parameters(odd_ratings, share, n_samples):
    with pytest.raises(ValueError):
        draw_stratified_samples(odd_ratings, share, "tag", n_samples)
