"""Tests that adding user groups neither increases movie row replication nor changes results."""

import numpy as np
import pytest

from halfstar.models import backtests, effects, evaluation, joint, tuning
from halfstar.operators import gathering, holdouts
from tests.comparison import assert_same_rows, get_physical_plan
from tests.data import make_ratings_df

N_MOVIES = 3


@pytest.fixture
def ratings(spark):
    """Return multi-year ratings dense enough that every user group references every movie."""
    return spark.range(1500, numPartitions=2).selectExpr(
        "id div 5 AS user_id",
        f"id % {N_MOVIES} AS movie_id",
        "double(1 + pmod(hash(id), 4)) AS rating",
        "id % 7 * 40000000 AS ts_epoch",
    )


@pytest.fixture
def assert_sent_once_per_task(spark, configure, monkeypatch):
    """Return a function asserting that a job replicates movie rows at most once per task.

    The job runs once as a baseline, then again with broadcast joins disabled and two groups
    per core. Both runs must return the same rows.
    """
    n_cores = spark.sparkContext.defaultParallelism
    original_pack = gathering._packed
    row_counts = []

    def pack_spy(df):
        if "user_id" not in df.columns:
            row_counts.append(df.count())
        return original_pack(df)

    def check_replication(job):
        expected = job().toArrow()
        configure("spark.sql.autoBroadcastJoinThreshold", "-1")
        monkeypatch.setattr(gathering, "count_groups", lambda *_: 2 * n_cores)
        monkeypatch.setattr(gathering, "_packed", pack_spy)
        assert_same_rows(job(), expected)
        assert row_counts and max(row_counts) <= N_MOVIES * n_cores

    return check_replication


def test_grouped_residuals_handle_duplicate_and_unseen_pairs(
    spark, ratings, assert_sent_once_per_task
):
    unseen = make_ratings_df(
        spark, [(-1, 1, 3.0), (1, None, 2.0), (None, 1, 4.0), (-2, 2, None)]
    )
    model = effects.EffectsModel.fit(ratings.filter("movie_id > 0"))
    assert_sent_once_per_task(lambda: model.pair_residuals(ratings.unionByName(unseen)))


def test_backtest_sends_yearly_totals_as_one_row_per_movie(
    ratings, assert_sent_once_per_task
):
    assert_sent_once_per_task(lambda: backtests.backtest_by_year(ratings))


def test_joint_fit_sends_each_update_once_per_task(ratings, assert_sent_once_per_task):
    assert_sent_once_per_task(lambda: joint.fit_jointly(ratings).model.effects())


def test_leaderboard_sends_totals_once_per_task(ratings, assert_sent_once_per_task):
    subsets = holdouts.split_train_test_validation(ratings)
    assert_sent_once_per_task(lambda: evaluation.leaderboard(subsets, 3.0))


def test_cross_validation_sends_totals_once_per_task(
    ratings, assert_sent_once_per_task
):
    folds = holdouts.folds(ratings)
    assert_sent_once_per_task(lambda: tuning.sweep_penalties(folds))


def test_fit_does_not_shuffle_ratings_by_movie(ratings, assert_sent_once_per_task):
    totals = effects.ratings_to_totals(ratings)
    mu, movie_effects = effects.fit_movie_effects(totals, 3.0)
    assert_sent_once_per_task(
        lambda: effects.fit_user_effects(totals, mu, movie_effects, 3.0)
    )
    assert "FlatMapGroupsInArrow" in get_physical_plan(
        effects.fit_user_effects(totals, mu, movie_effects, 3.0)
    )


def test_model_comparison_sends_effects_once_per_task(
    ratings, assert_sent_once_per_task
):
    holdout = holdouts.folds(ratings).holdout()
    assert_sent_once_per_task(lambda: evaluation.predict_with_each_model(holdout))


def test_grid_search_sends_totals_once_per_task(ratings, assert_sent_once_per_task):
    split = holdouts.Splits.of(holdouts.folds(ratings).holdout())
    assert_sent_once_per_task(lambda: tuning.grid_search_penalties(split))
