"""Tests that tuning and training materialize and shuffle only the data they need."""

from unittest.mock import Mock
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from halfstar.functions.ratings import RATING_KEY
from halfstar.models import evaluation, tuning
from halfstar.models.effects import EffectsModel
from halfstar.operators import gathering, holdouts, ordering, sampling
from halfstar.operators.joins import Lookup
from halfstar.plans import promotion
from halfstar.queries import selection
from halfstar.sources import scratch
from tests.comparison import assert_same_rows, get_physical_plan, run_sql


def generate_ratings(spark, n_rows):
    """Generate ratings of 40 movies, each repeated three times so sample cutoffs fall among duplicates."""
    return spark.range(n_rows, numPartitions=2).selectExpr(
        "id div 30 AS user_id",
        "pmod(xxhash64(id div 3), 40) AS movie_id",
        "(1 + pmod(hash(id div 3), 10)) / 2 AS rating",
        "bigint(hash(id)) AS ts_epoch",
    )


@pytest.fixture
def assert_stores_no_times(spark, tmp_path, monkeypatch):
    """Return a function asserting that a query matches its SQL and its scratch tables omit ts_epoch."""
    generate_ratings(spark, 1500).write.parquet(f"{tmp_path}/ratings.parquet")
    original_write = scratch._write
    written_columns = set()

    def record_write(df, path, **options):
        written_columns.update(df.columns)
        return original_write(df, path, **options)

    def check_query(query, reference_sql):
        monkeypatch.setattr(scratch, "_write", record_write)
        assert_same_rows(
            query(spark, str(tmp_path)), run_sql(reference_sql, str(tmp_path))
        )
        assert "rating" in written_columns and "ts_epoch" not in written_columns

    return check_query


def test_holdout_splits_do_not_depend_on_timestamps(spark):
    ratings_df = generate_ratings(spark, 1500)
    splits_with_ts, splits_without_ts = map(
        holdouts.tuning_splits, (ratings_df, ratings_df.select(*RATING_KEY, "rating"))
    )
    assert_same_rows(
        splits_without_ts.listed(), splits_with_ts.listed().drop("ts_epoch")
    )


def test_leaderboard_does_not_materialize_timestamps(assert_stores_no_times):
    assert_stores_no_times(selection.model_leaderboard, selection.MODEL_LEADERBOARD_SQL)


def test_large_penalty_sweep_with_few_movies_uses_arrow_grouped_map(spark):
    folds = holdouts.folds(generate_ratings(spark, 100_000))
    scores_df = tuning.sweep_penalties(folds)
    assert "FlatMapGroupsInArrow" in get_physical_plan(scores_df)
    assert not any(
        f"hashpartitioning({key}" in get_physical_plan(scores_df) for key in RATING_KEY
    )
    train_df, test_df = folds.holdout(3)
    expected_df = evaluation.score(
        EffectsModel.fit(train_df, 6.75).predict(test_df), ["pred_fallback"]
    )
    actual_df = scores_df.filter("rep = 4 AND lam = 6.75")
    assert_same_rows(actual_df.select("n", "rmse"), expected_df.select("n", "rmse"))


def test_cross_validation_does_not_materialize_timestamps(assert_stores_no_times):
    assert_stores_no_times(
        selection.kfold_cross_validation, selection.CROSS_VALIDATION_SQL
    )


@pytest.mark.parametrize(("n_tasks", "n_masks"), [(64, 1), (65, 0)])
def test_lookup_is_replicated_to_same_tasks_with_or_without_bitmasks(
    spark, monkeypatch, n_tasks, n_masks
):
    monkeypatch.setattr(gathering, "count_groups", lambda *_: 150)
    monkeypatch.setattr(gathering, "count_tasks", lambda *_: n_tasks)
    ratings_df = generate_ratings(spark, 15_000)
    user_groups = gathering.UserGroups(ratings_df)
    masks = gathering.task_masks(ratings_df, 15_000)
    movie_counts_df = ratings_df.groupBy("movie_id").agg(
        F.count("*").alias("n"), *masks
    )
    movie_lookup = Lookup.build(movie_counts_df, "movie_id")
    assert len(masks) == n_masks
    assert_same_rows(
        user_groups._copies(movie_lookup), user_groups._copies(movie_lookup.select("n"))
    )


@pytest.mark.parametrize(
    ("n_events", "second", "most_ranked"),
    [
        (5001, "pmod(hash(id), 2000)", 50),
        (5001, "7", 5001),
        (5001, "IF(id % 10 = 0, id, NULL)", 4500),
        (1, "7", 1),
        (0, "7", 0),
    ],
    ids=["spread", "one instant", "mostly without a time", "one event", "no events"],
)
def test_only_events_near_holdout_cutoff_are_ranked(
    spark, monkeypatch, n_events, second, most_ranked
):
    events_df = spark.range(n_events, numPartitions=2).selectExpr(
        "id AS event_id",
        "id AS user_id",
        "id % 9 AS movie_id",
        "3D AS rating",
        "0L AS ts_epoch",
        f"timestamp_seconds({second}) AS received_at",
    )
    monkeypatch.setattr(ordering, "ROWS_PER_TASK", 1000)
    monkeypatch.setattr(
        ordering, "weight_before", rank_spy := Mock(wraps=ordering.weight_before)
    )
    train_df, holdout_df = promotion._hold_out_latest_events(
        events_df.union(events_df.filter("event_id % 7 = 0"))
    )

    latest_first_df = events_df.orderBy(F.desc("received_at"), F.desc("event_id"))
    expected = latest_first_df.select(*RATING_KEY, "rating").toArrow()
    n_holdout = (n_events + 4) // 5
    assert_same_rows(holdout_df, expected[:n_holdout])
    assert_same_rows(train_df, expected[n_holdout:])
    assert sum(call.args[0].count() for call in rank_spy.call_args_list) <= most_ranked


@pytest.mark.parametrize(
    "threshold", ["2k", "-1"], ids=["many users", "many users and movies"]
)
def test_predict_uses_single_arrow_grouped_map_above_broadcast_threshold(
    spark, configure, threshold
):
    ratings_df = generate_ratings(spark, 6000)
    model = EffectsModel.fit(ratings_df.filter("user_id > 0 AND movie_id > 0"))
    expected = model.predict(ratings_df).toArrow()
    configure("spark.sql.autoBroadcastJoinThreshold", threshold)
    predictions_df = model.predict(ratings_df, by_user=True)
    assert get_physical_plan(predictions_df).count("FlatMapGroupsInArrow") == 1
    assert "hashpartitioning(user_id" not in get_physical_plan(predictions_df)
    assert_same_rows(predictions_df, expected)


def test_final_validation_does_not_materialize_timestamps(assert_stores_no_times):
    assert_stores_no_times(
        selection.final_validation_rmse, selection.FINAL_VALIDATION_RMSE_SQL
    )


def test_final_model_training_does_not_materialize_timestamps(assert_stores_no_times):
    assert_stores_no_times(selection.train_final_model, selection.FINAL_MODEL_SQL)


def test_penalty_selection_does_not_materialize_timestamps(assert_stores_no_times):
    assert_stores_no_times(selection.select_lambda, selection.PENALTY_CHOICES_SQL)


def test_tuning_samples_dictionary_encode_ratings_and_store_mostly_null_positions(
    spark,
):
    samples_df = sampling.draw_stratified_samples(
        generate_ratings(spark, 100_000), 0.2, "tune"
    )
    file_metadata = (
        pq.read_metadata(urlparse(file).path) for file in samples_df.inputFiles()
    )
    row_group = (
        max(file_metadata, key=lambda metadata: metadata.num_rows)
        .row_group(0)
        .to_dict()
    )
    columns = {column["path_in_schema"]: column for column in row_group["columns"]}
    assert columns["rating"]["has_dictionary_page"]
    assert columns["place_0"]["statistics"]["null_count"] > row_group["num_rows"] / 2
