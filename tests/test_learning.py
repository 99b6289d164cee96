"""Tests for user segmentation and cold-start models on degenerate inputs."""

from itertools import count

import numpy as np
import pandas as pd
import pytest
from halfstar.models import evaluation, segments
from halfstar.models.cold_start import fit_cold_start
from halfstar.models.effects import EffectsModel
from halfstar.operators.holdouts import folds
from halfstar.sources.tables import SCHEMAS
from tests.comparison import collect_sorted_rows
from tests.data import make_df, make_ratings_df

ENTRY_SCHEMA = "user_id bigint, movie_id bigint, value double"


def gain(predictions):
    """Return the factor model's relative RMSE reduction over the effects-only baseline."""
    rmse = dict(
        collect_sorted_rows(
            evaluation.score(predictions, ["pred", "pred_base"]), "model", "rmse"
        )
    )
    return 1 - rmse["pred"] / rmse["pred_base"]


@pytest.fixture(scope="module")
def two_camps(spark):
    """Return ratings with a user-movie parity interaction that additive effects cannot model."""
    pairs = [(user, movie) for user in range(60) for movie in range(40)]
    rows = [
        (2**62 + u, -(2**40) - m, 4.0 if (u + m) % 2 else 2.0, u * m % 7)
        for u, m in pairs
    ]
    return make_ratings_df(spark, rows)


def test_identical_profiles_form_one_segment(spark):
    ratings = make_ratings_df(spark, [(user, 1, 3.0) for user in (1, 2)])
    profiles = segments.build_genre_profiles(
        ratings, make_df(spark, [], SCHEMAS["movies"]), min_ratings=1
    )
    assert collect_sorted_rows(segments.segment_users(profiles).members) == [
        (1, 1, 0, 0),
        (2, 1, 0, 0),
    ]


@pytest.mark.parametrize(
    ("ratings", "expected"),
    [([(1, 9, 4.0)], None), ([(1, 1, 4.0)], 4), ([(1, 1, 4.0), (1, 2, 2.0)], 3)],
    ids=["no example", "one example", "no feature varies"],
)
def test_cold_start_handles_degenerate_training_data(spark, ratings, expected):
    movies = [(1, None, None), (2, "", ""), (3, "New (2020)", "Drama")]
    fit = fit_cold_start(
        make_ratings_df(spark, ratings), make_df(spark, movies, SCHEMAS["movies"])
    )
    assert (
        collect_sorted_rows(fit.predictions, "pred") == [(pytest.approx(expected),)] * 3
    )
