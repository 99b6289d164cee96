"""Tests for fitting, scoring and tuning the effects model."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from halfstar.models import evaluation, joint, tuning
from halfstar.models.effects import EffectsModel
from halfstar.operators.holdouts import Holdout, Splits, folds
from halfstar.queries import accuracy, inputs
from tests.comparison import assert_same_rows, get_physical_plan, collect_sorted_rows
from tests.data import make_df, make_ratings_df

TRAIN_ROWS = [(1, 10, 5), (1, 20, 3), (2, 10, 4), (2, 30, 2), (3, 20, 3), (3, 30, 1)]
TEST_ROWS = [(1, 30, 2), (2, 20, 3.5), (3, 10, 4)]
SCORE_SCHEMA = "rep int, lam double, rmse double"


@pytest.fixture(scope="module")
def example(spark):
    return Holdout(
        make_ratings_df(spark, TRAIN_ROWS), make_ratings_df(spark, TEST_ROWS)
    )


@pytest.mark.parametrize(
    ("lam", "effects", "predictions"),
    [
        (0, [1.5, 0, -1.5, 0.25, 0, -0.25], [1.75, 3, 4.25]),
        (2, [0.75, 0, -0.75, 0.3125, 0, -0.3125], [2.5625, 3, 3.4375]),
    ],
)
def test_fit_matches_hand_computed_values(example, lam, effects, predictions):
    model = EffectsModel.fit(example.train, lam)
    assert model.mu == 3
    assert [row[-1] for row in collect_sorted_rows(model.effects())] == effects
    actual = collect_sorted_rows(model.predict(example.test), "user_id", "pred")
    assert [pred for _, pred in actual] == predictions


def test_scores_match_hand_computed_values(example):
    penalties = [(math.inf, math.inf), (0, math.inf), (0, 0), (2, 2)]
    scores = collect_sorted_rows(
        tuning.score_penalties(Splits.of(example), penalties), "candidate", "rmse"
    )
    expected = [0.866025, 0.5, 0.353553, 0.542467]
    assert [rmse for _, rmse in scores] == pytest.approx(expected, abs=1e-6)
    assert collect_sorted_rows(evaluation.evaluate_mean_baseline(example)) == [
        (6, 3, 3, pytest.approx(0.75**0.5))
    ]


def test_unseen_user_yields_null_prediction_and_rmse(spark, example):
    with_unseen_user_df = make_ratings_df(spark, [*TEST_ROWS, (9, 10, 4)])
    predictions_df = EffectsModel.fit(example.train, 0).predict(with_unseen_user_df)
    assert collect_sorted_rows(
        predictions_df.where("user_id = 9"), "pred", "pred_fallback"
    ) == [(None, 4.5)]
    assert collect_sorted_rows(evaluation.score(predictions_df)) == [
        ("pred", 4, 3, pytest.approx(0.125**0.5), None)
    ]


def test_model_save_load_round_trip(spark, example, tmp_path):
    model = EffectsModel.fit(example.train, 2)
    model.save(str(tmp_path))
    loaded = EffectsModel.load(spark, str(tmp_path))
    assert (loaded.mu, loaded.lam) == (3, 2)
    assert_same_rows(loaded.effects(), model.effects())


def test_rejects_negative_penalty(example):
    with pytest.raises(ValueError, match="negative"):
        EffectsModel.fit(example.train, -1)
    with pytest.raises(ValueError, match="negative"):
        tuning.sweep_penalties(Splits.of(example), [-1])


def test_sweep_matches_separate_fits_without_python_udfs_or_cross_joins(odd_ratings):
    splits = folds(odd_ratings, k=2)
    scores_df = tuning.sweep_penalties(splits)
    plan = get_physical_plan(scores_df)
    assert not any(
        operator in plan for operator in ("Python", "Arrow", "Cartesian", "NestedLoop")
    )
    sweep_rmse = {(row.rep, row.lam): row.rmse for row in scores_df.collect()}
    for fold_index, lam in [(0, 2.0), (1, 6.75)]:
        train_df, test_df = splits.holdout(fold_index)
        predictions_df = EffectsModel.fit(train_df, lam).predict(test_df)
        expected_rmse = evaluation.score(predictions_df, ["pred_fallback"]).first().rmse
        assert sweep_rmse[fold_index + 1, lam] == pytest.approx(
            expected_rmse, abs=1e-12
        )


@pytest.mark.parametrize(
    ("scores", "best_split", "mean"),
    [
        (
            [(1, 2, 0.8), (1, 3, 0.85), (2, 2, 0.99), (2, 3, 0.86)],
            (1, 2, 0.8),
            (None, 3, 0.855),
        ),
        (
            [(1, 2, 1.0), (1, 3, 0.5), (2, 2, 0.5), (2, 3, 1.0)],
            (1, 3, 0.5),
            (None, 2, 0.75),
        ),
        (
            [(1, 2, None), (1, 3, None), (2, 2, 1.0), (2, 3, 0.5)],
            (2, 3, 0.5),
            (None, 3, 0.5),
        ),
        ([(1, 3, None), (1, 2, None)], (None, 2, None), (None, 2, None)),
    ],
    ids=["rules differ", "ties", "one split unscored", "nothing scored"],
)
def test_selects_penalty_for_each_rule(spark, scores, best_split, mean):
    choices_df = tuning.choices(make_df(spark, scores, SCORE_SCHEMA))
    assert collect_sorted_rows(choices_df) == [
        ("best_split", *best_split),
        ("mean", *mean),
    ]
    assert tuning.get_chosen_penalty(choices_df, "mean") == mean[1]


def test_joint_fit_is_unchanged_with_broadcast_joins_disabled(example, configure):
    broadcast_effects_df = joint.fit_jointly(example.train).model.effects()
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert_same_rows(
        joint.fit_jointly(example.train).model.effects(), broadcast_effects_df
    )


def test_joint_fit_raises_when_not_converged(odd_ratings):
    with pytest.raises(RuntimeError, match="after 1 steps"):
        joint.fit_jointly(odd_ratings, max_iterations=1)


def test_bootstrap_intervals_match_normal_approximation(spark, small_dir):
    predictions = evaluation.predict_with_each_model(
        inputs.reserved(spark, small_dir)
    ).toPandas()
    intervals = accuracy.rmse_bootstrap_interval(spark, small_dir).collect()
    assert sorted(row.model for row in intervals) == sorted(evaluation.MODELS)
    for row in intervals:
        squared_errors = (predictions["rating"] - predictions[row.model]) ** 2
        rmse = math.sqrt(squared_errors.mean())
        std_error = squared_errors.std() / (2 * rmse * math.sqrt(len(squared_errors)))
        assert (row.n, row.rmse) == (len(squared_errors), pytest.approx(rmse))
        assert row.ci_low == pytest.approx(rmse - 1.96 * std_error, abs=0.6 * std_error)
        assert row.ci_high == pytest.approx(
            rmse + 1.96 * std_error, abs=0.6 * std_error
        )


def test_bootstrap_returns_model_with_null_metrics_for_empty_input(example):
    empty_df = example.test.withColumn("pred", F.lit(3.0)).limit(0)
    intervals_df = evaluation.bootstrap_intervals(empty_df, ["pred"])
    assert collect_sorted_rows(intervals_df) == [("pred", 0, None, None, None)]
