"""Tests of queries against hand-computed results on small tables, independent of the reference SQL."""

import math
from datetime import UTC, date, datetime

import pytest

from tests.comparison import collect_sorted_rows
from tests.data import add_file
from tests.statements import QUERIES


def to_epoch_seconds(year, month=1, day=1):
    return int(datetime(year, month, day, tzinfo=UTC).timestamp())


@pytest.fixture
def check(spark, tmp_path):
    """Return a function that runs a query on the given tables and asserts it returns the expected rows."""

    def assert_query_result(query_name, expected, **tables):
        for table_name, rows in tables.items():
            add_file(tmp_path, table_name, rows)
        expected_approx = [
            tuple(
                pytest.approx(x, abs=1e-9) if isinstance(x, float) else x for x in row
            )
            for row in expected
        ]
        assert (
            collect_sorted_rows(QUERIES[query_name](spark, str(tmp_path)))
            == expected_approx
        )

    return assert_query_result


def test_quality_audit(check):
    ratings = [
        (1, 1, math.nan, None),
        (1, 1, math.nan, None),
        (1, 1, None, to_epoch_seconds(2000)),
        (2, 1, 5.5, to_epoch_seconds(2000) - 1),
        (3, 9, 5.0, -1),
    ]
    failure_counts = {
        "before_release": 1,
        "missing_rating": 3,
        "missing_time": 2,
        "rating_out_of_range": 1,
        "repeated_pair": 2,
        "repeated_row": 1,
        "time_out_of_range": 1,
        "unknown_movie": 1,
    }
    expected = [
        (check_name, n_failed, 5) for check_name, n_failed in failure_counts.items()
    ]
    check(
        "ratings_quality_audit", expected, ratings=ratings, movies=[(1, "A (2000)", "")]
    )


def test_single_genre_stats(check):
    movies = [(1, "A", "War| War |"), (2, "B", "war|War"), (3, "C", None)]
    ratings = [(1, 1, 1.0, 0), (2, 1, 2.0, 0), (1, 2, 3.0, 0), (1, 3, 5.0, 0)]
    expected = [("War", 3, 2, 2, 2.0, 1 / math.sqrt(3)), ("war", 1, 1, 1, 3.0, None)]
    check("single_genre_stats", expected, ratings=ratings, movies=movies)


def test_rating_concentration(check):
    ratings = [(1, movie_id, 3.0, 0) for movie_id in (7, 7, 7, 8, 9)]
    expected_movie_rows = [
        ("movie", 1, 1, 3, 0.6),
        ("movie", 34, 1, 1, 0.8),
        ("movie", 67, 1, 1, 1.0),
    ]
    check(
        "rating_concentration",
        [*expected_movie_rows, ("user", 1, 1, 5, 1.0)],
        ratings=ratings,
    )


def test_monthly_trend_window_includes_eleven_preceding_calendar_months(check):
    ratings = [
        (1, 1, 1.0, to_epoch_seconds(2020)),
        (1, 1, 2.0, to_epoch_seconds(2020, 12)),
        (2, 1, 3.0, to_epoch_seconds(2021) - 1),
    ]
    ratings += [(2, 1, 4.0, to_epoch_seconds(2021)), (3, 1, 5.0, None)]
    expected = [
        (date(2020, 1, 1), 1, 1, 1, 1.0, 1.0),
        (date(2020, 12, 1), 2, 2, 1, 2.5, 2.0),
        (date(2021, 1, 1), 1, 1, 0, 4.0, 3.0),
    ]
    check("monthly_rating_trend", expected, ratings=ratings)


def test_rating_by_movie_age(check):
    movies = [(1, "A (2000)", ""), (2, "B (2001)", ""), (3, "C (2000) ", "")]
    ratings = [
        (1, 1, 1.0, to_epoch_seconds(2000) - 1),
        (1, 1, 2.0, to_epoch_seconds(2002)),
        (1, 2, 5.0, to_epoch_seconds(2003)),
    ]
    ratings += [(1, 3, 4.0, to_epoch_seconds(2002))]
    check(
        "rating_by_movie_age",
        [(-1, 1, 1, 1.0), (2, 2, 2, 3.5)],
        ratings=ratings,
        movies=movies,
    )


def test_each_additional_effect_halves_training_residual(check):
    # Every feature splits the training data into the same two five-row groups, 2 above and below the mean.
    ratings = (
        [(1, 1, 5.0, to_epoch_seconds(2020))] * 5
        + [(2, 2, 1.0, to_epoch_seconds(2021))] * 5
        + [(2, 1, 5.0, to_epoch_seconds(2020))]
    )
    movies = [(1, "A (2000)", "War"), (2, "B (2001)", "")]
    rmse_by_effect = {
        "movie": 1.0,
        "user": 1.5,
        "genres": 1.25,
        "release_year": 1.125,
        "month": 1.0625,
    }
    expected = [
        (step, effect, 2, 1, rmse_by_effect[effect])
        for step, effect in enumerate(rmse_by_effect, 1)
    ]
    tables = {"ratings": ratings, "movies": movies, "probe_pairs": [(2, 1)]}
    check("extended_model_comparison", expected, **tables)


def test_backtest_trains_only_on_prior_years(check):
    # Trained on 2020: the global mean is 3, the effect of movie 1 is 1 and that of user 1 is 0.5.
    ratings = [(1, 1, 5.0, to_epoch_seconds(2020))] * 5 + [
        (2, 2, 1.0, to_epoch_seconds(2020))
    ] * 5
    ratings += [
        (1, 1, 4.5, to_epoch_seconds(2022)),
        (9, 1, 3.0, to_epoch_seconds(2022)),
    ]
    expected = [(2022, 10, 2, 1, math.sqrt(1.5**2 / 2), math.sqrt(1 / 2))]
    check("rolling_backtest", expected, ratings=ratings)


def test_support_is_rounded_down_to_a_power_of_two(check):
    # The unregularized model predicts 3 + 2 + 0; the regularized model predicts 3 + 1 - 1/6.
    ratings = (
        [(1, 1, 5.0, 0)] * 5 + [(2, 2, 1.0, 0)] * 4 + [(3, 2, 1.0, 0), (3, 1, 4.0, 0)]
    )
    expected = [("movie", 4, 1, 1.0, 1 / 6), ("user", 1, 1, 1.0, 1 / 6)]
    check("rmse_by_support", expected, ratings=ratings, probe_pairs=[(3, 1)])


# The global mean is 3. Movie 1 has the highest raw mean; movie 2 has the highest after shrinkage.
THREE_MOVIE_RATINGS = [(1, 1, 5.0, 0)] + [(1, 2, 4.0, 0)] * 5 + [(1, 3, 2.0, 0)] * 7
CATALOG = [(1, "A", "War|Noir"), (2, "B", "War")]
