"""Retrain with new ratings and promote the candidate only if it has a lower holdout RMSE."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.ratings import (
    has_valid_rating,
    root_mean_squared_error,
    drop_timestamps,
)
from halfstar.models.effects import EffectsModel
from halfstar.operators.holdouts import Holdout
from halfstar.operators.joins import union_by_name
from halfstar.operators.ordering import split_top_k
from halfstar.plans.training import split_and_tune
from halfstar.session import map_concurrently
from halfstar.sources.scratch import materialize, scratch_scope
from halfstar.sources.store import Store
from halfstar.sources.tables import create_small_df

HOLDOUT_FRACTION = Fraction(1, 5)

COMPARISON_SCHEMA = "model string, lam double, n_train bigint, n bigint, n_cold bigint, rmse double, served boolean"


def retrain_and_promote(
    history: DataFrame, events: DataFrame, model_dir: str
) -> DataFrame:
    """Evaluate a newly tuned model against the one in ``model_dir`` and return the ``comparison``.

    Both models are evaluated on the latest events. The candidate is trained on the valid
    ``history`` and the remaining events. If its RMSE is lower, it replaces the served model in one
    atomic commit, so an interrupted run never leaves a partially written model.
    """
    spark = history.sparkSession
    with scratch_scope(spark):
        current = EffectsModel.load(spark, model_dir)
        train_events, test_events = _hold_out_latest_events(events)
        train = union_by_name(drop_timestamps(history), train_events)
        candidate = EffectsModel.fit(train, split_and_tune(train)[1])
        current_metrics, candidate_metrics = map_concurrently(
            spark,
            lambda model: _evaluate_model(model, test_events),
            (current, candidate),
        )
        should_promote = None not in (
            current_metrics[-1],
            candidate_metrics[-1],
        ) and round(candidate_metrics[-1], 9) < round(current_metrics[-1], 9)
        rows = [
            ("current", *current_metrics, not should_promote),
            ("candidate", *candidate_metrics, should_promote),
        ]
        tables = candidate.tables() if should_promote else {}
        tables["comparison"] = create_small_df(spark, rows, COMPARISON_SCHEMA)
        return Store(spark, model_dir).publish(**tables)["comparison"]


def _hold_out_latest_events(events: DataFrame) -> Holdout:
    deduplicated = events.filter(has_valid_rating()).distinct()
    valid_events = materialize(deduplicated.drop("ts_epoch"), compact=True)
    arrival_time = F.coalesce(F.col("received_at").cast("double"), F.lit(-math.inf))
    latest_first = [F.desc("received_at"), F.desc("event_id")]
    n_events = valid_events.count()
    n_test = math.ceil(n_events * HOLDOUT_FRACTION)
    test_events, train_events = split_top_k(
        valid_events, arrival_time, latest_first, n_test, n_events
    )
    return Holdout(drop_timestamps(train_events), drop_timestamps(test_events))


def _evaluate_model(model: EffectsModel, ratings: DataFrame) -> tuple:
    """Return the penalty, training row count, test row count, cold-start count and test RMSE."""
    n_train = model.movies.rows.agg(F.sum("n")).first()[0] or 0
    metrics = (
        F.count("*"),
        F.count_if(F.isnull("pred")),
        root_mean_squared_error("pred_fallback"),
    )
    return model.lam, n_train, *model.predict(ratings).agg(*metrics).first()
