"""Tests that processing by user group matches plain joins, however users are partitioned."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from halfstar.models import joint
from halfstar.models.effects import EffectsModel
from halfstar.operators import gathering
from halfstar.operators.holdouts import Holdout
from halfstar.operators.joins import Lookup, attach
from halfstar.queries import accuracy, predictions, selection
from tests.comparison import (
    assert_same_rows,
    get_physical_plan,
    collect_sorted_rows,
    run_sql,
)
from tests.data import make_df, make_ratings_df
from tests.statements import SQL_STATEMENTS


@pytest.fixture
def several_groups(spark, monkeypatch, no_broadcasts):
    """Force three user groups, with the most active user handled separately as a hot key."""

    def get_most_active_user(df, keys):
        top_row = df.groupBy(*keys).count().orderBy(F.desc("count"), *keys).first()
        return make_df(spark, [(top_row.user_id,)], "user_id bigint")

    monkeypatch.setattr(gathering, "count_groups", lambda *_: 3)
    monkeypatch.setattr(gathering, "hot_keys", get_most_active_user)


def assert_matches_sql(spark, query, data_dir):
    assert_same_rows(
        query(spark, data_dir), run_sql(SQL_STATEMENTS[query.__name__], data_dir)
    )


def test_grouped_rolling_backtest_matches_sql(spark, odd_dir, several_groups):
    assert_matches_sql(spark, accuracy.rolling_backtest, odd_dir)


def test_grouped_cross_validation_matches_sql(spark, odd_dir, several_groups):
    assert_matches_sql(spark, selection.kfold_cross_validation, odd_dir)


def test_grouped_joint_fit_matches_ridge_solution(spark, several_groups):
    rows = [(i % 7, i * i % 3, 1.0 + i % 4) for i in range(40)]
    design = np.array(
        [np.eye(9)[movie] + np.eye(9)[2 + user] for user, movie, _ in rows]
    )
    ratings = np.array([rating for *_, rating in rows])
    expected = np.linalg.solve(
        design.T @ design + 5 * np.eye(9), design.T @ (ratings - ratings.mean())
    )
    actual = collect_sorted_rows(
        joint.fit_jointly(make_ratings_df(spark, rows)).model.effects()
    )
    np.testing.assert_allclose([effect for *_, effect in actual], expected, atol=4e-4)


def test_grouped_join_preserves_null_unmatched_and_duplicate_keys(
    spark, several_groups
):
    ratings = make_ratings_df(spark, [(i % 5, i % 4 or None, 3.0) for i in range(21)])
    movies = make_df(
        spark, [(1, "a"), (1, "b"), (2, None), (None, "c")], "movie_id bigint, s string"
    )
    users = spark.range(2, 30).selectExpr("id AS user_id", "id / 2 AS half")
    lookups = Lookup.build(movies, "movie_id"), Lookup.build(users, "user_id")
    joined = gathering.attach_by_user(ratings, *lookups)
    assert "FlatMapGroupsInArrow" in get_physical_plan(joined)
    assert_same_rows(joined, attach(ratings, *lookups))


def test_grouped_extended_model_comparison_matches_sql(spark, odd_dir, several_groups):
    assert_matches_sql(spark, accuracy.extended_model_comparison, odd_dir)


def test_grouped_genre_taste_predictions_match_sql(spark, odd_dir, several_groups):
    assert_matches_sql(spark, predictions.genre_taste_predictions, odd_dir)


def test_grouped_rmse_by_support_matches_sql(spark, odd_dir, several_groups):
    assert_matches_sql(spark, accuracy.rmse_by_support, odd_dir)
