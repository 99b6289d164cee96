"""Tests that model diagnostics detect known patterns in synthetic ratings."""

import random
from datetime import date

import pytest

from halfstar.models import diagnostics
from halfstar.models.effects import EffectsModel
from halfstar.operators import holdouts, trends
from halfstar.sources.tables import SCHEMAS
from tests.comparison import collect_sorted_rows
from tests.data import BASE_EPOCH, make_event, make_df, make_ratings_df

SECONDS_PER_WEEK = 7 * 86_400


def test_clipping_reduces_error_only_for_out_of_range_predictions(spark):
    rows = [(5.0, 5.5), (3.0, 3.25), (4.0, 3.5), (1.0, None)]
    calibration_df = diagnostics.compute_calibration(
        make_df(spark, rows, "rating double, pred double")
    )
    in_range_rmse = pytest.approx(((0.25**2 + 0.5**2) / 2) ** 0.5)
    assert collect_sorted_rows(calibration_df) == [
        (3.5, 2, 3.375, 3.5, in_range_rmse, in_range_rmse),
        (5.5, 1, 5.5, 5, 0.5, 0),
    ]


def test_duplicate_user_rows_do_not_reduce_gain_standard_error(spark):
    rows = [(1, 4.0, 3.0, 4.0), (2, 4.0, 2.0, 3.0)]
    schema = "user_id bigint, rating double, old double, new double"
    for n_copies in (1, 50):
        gains_df = diagnostics.compute_paired_mse_gains(
            make_df(spark, rows * n_copies, schema), ["old", "new"]
        )
        assert collect_sorted_rows(gains_df) == [
            ("new", "old", 2 * n_copies, 2, 2, pytest.approx(1))
        ]


def test_estimated_penalties_match_known_variance_ratios(spark):
    rng = random.Random(3)
    rows = [
        (
            user,
            movie,
            3 + (movie % 2 - 0.5) / 2 + (user % 2 - 0.5) / 4 + rng.choice([-0.5, 0.5]),
        )
        for user in range(600)
        for movie in rng.sample(range(300), 20 + user % 50)
    ]
    penalties = dict(
        collect_sorted_rows(
            diagnostics.estimate_penalties_from_variance(make_ratings_df(spark, rows)),
            "side",
            "lam",
        )
    )
    # For the movie penalty, the variance of the user effects counts as noise.
    assert penalties["movie"] == pytest.approx((0.5**2 + 0.125**2) / 0.25**2, rel=0.1)
    assert penalties["user"] == pytest.approx(0.5**2 / 0.125**2, rel=0.15)


def test_estimated_penalties_are_null_for_constant_ratings(spark):
    ratings_df = make_ratings_df(
        spark, [(user, movie, 3.3) for user in range(5) for movie in range(7)]
    )
    assert collect_sorted_rows(
        diagnostics.estimate_penalties_from_variance(ratings_df), "lam"
    ) == [(None,), (None,)]


def test_detects_anomalous_week_of_low_ratings(spark):
    rows = [
        (
            user,
            movie,
            3.5 + (user + movie) % 2,
            BASE_EPOCH + user // 12 * SECONDS_PER_WEEK,
        )
        for user in range(240)
        for movie in (1, 2)
    ]
    rows += [(1000 + user, 2, 0.5, BASE_EPOCH - SECONDS_PER_WEEK) for user in range(10)]
    ratings_df = make_ratings_df(spark, rows)
    (anomaly,) = diagnostics.detect_anomalous_weeks(
        EffectsModel.fit(ratings_df), ratings_df
    ).collect()
    assert (anomaly.movie_id, anomaly.week, anomaly.n) == (2, date(2024, 12, 23), 10)
    assert anomaly.shift < -2


def test_drift_ranges_from_zero_for_identical_to_one_for_disjoint_distributions(spark):
    history_df = make_ratings_df(spark, [(1, 1, 2.0), (1, 2, 4.0)])
    daily_ratings = [(2.1, 4.0), (2.0, 5.0), (0.0, 1.0)]
    rows = [
        make_event(0, 1, 1, rating, day * 86_400)
        for day, ratings in enumerate(daily_ratings)
        for rating in ratings
    ]
    drift_df = trends.daily_drift(
        make_df(spark, rows, SCHEMAS["rating_feed"]), history_df
    )
    assert [
        distance for _, distance in collect_sorted_rows(drift_df, "day", "distance")
    ] == [0, 0.5, 1]


def test_holds_out_last_rating_only_if_user_and_movie_remain_in_train(spark):
    returning_user_rows = [
        (1, 10, 3.0, 5),
        (1, 20, 3.0, 9),
        (1, 30, 3.0, None),
        (1, 30, 3.0, 10**13),
    ]
    single_rating_rows = [(2, 10, 3.0, 1)]
    unseen_movie_rows = [(3, 20, 3.0, 1), (3, 40, 3.0, 2)]
    split = holdouts.leave_last_out_split(
        make_ratings_df(
            spark, returning_user_rows + single_rating_rows + unseen_movie_rows
        )
    )
    assert collect_sorted_rows(split.holdout().test) == [(1, 20, 3.0, 9)]
