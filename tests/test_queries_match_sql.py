"""Tests that each query with a reference SQL statement matches the DuckDB result."""

import pytest

from tests.comparison import assert_same_rows, run_sql
from tests.data import add_file, make_edge_case_tables
from tests.statements import MODULES, QUERIES, SQL_STATEMENTS


def assert_matches_sql(spark, name, data_dir):
    assert_same_rows(
        QUERIES[name](spark, data_dir), run_sql(SQL_STATEMENTS[name], data_dir)
    )


def test_all_sql_statements_are_registered():
    members = (member for module in MODULES for member in vars(module).items())
    defined_statements = {value for name, value in members if name.endswith("_SQL")}
    assert defined_statements == set(SQL_STATEMENTS.values())


def test_every_query_documents_its_output_columns(odd_dir):
    for name, statement in SQL_STATEMENTS.items():
        columns = run_sql(f"DESCRIBE {statement}", odd_dir)["column_name"].to_pylist()
        assert not [c for c in columns if f"``{c}``" not in QUERIES[name].__doc__], name


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_matches_sql_on_edge_case_tables(spark, odd_dir, name):
    assert_matches_sql(spark, name, odd_dir)


def test_injected_rating_campaign_is_flagged_as_unusual_week(odd_dir):
    assert (
        101
        in run_sql(SQL_STATEMENTS["unusual_movie_weeks"], odd_dir)[
            "movie_id"
        ].to_pylist()
    )


@pytest.mark.parametrize(
    "name",
    [
        "column_summary",
        "genre_average_ranking",
        "model_leaderboard",
        "prepare_ratings",
        "rating_concentration",
        "top_rated_min_support",
        "yearly_count_boxplot",
    ],
)
def test_matches_sql_on_sample_tables(spark, small_dir, name):
    assert_matches_sql(spark, name, small_dir)


@pytest.mark.parametrize(
    "name",
    [
        "anti_join_rows",
        "kfold_cross_validation",
        "merge_rating_feed",
        "predict_regularized",
        "replay_movie_predictions",
        "rolling_backtest",
        "score_requested_pairs",
        "train_test_holdout",
    ],
)
def test_matches_sql_without_broadcast_joins(spark, odd_dir, no_broadcasts, name):
    assert_matches_sql(spark, name, odd_dir)


@pytest.mark.parametrize(
    "name",
    [
        "column_summary",
        "exploration_report",
        "feed_drift",
        "genre_rating_counts",
        "implied_penalties",
        "kfold_cross_validation",
        "model_leaderboard",
        "movie_effect_histogram",
        "ratings_quality_audit",
        "replay_movie_predictions",
        "score_requested_pairs",
    ],
)
def test_matches_sql_without_valid_ratings(spark, tmp_path, name):
    for table_name, rows in {
        **make_edge_case_tables(),
        "ratings": [(1, 100, None, None)],
    }.items():
        add_file(tmp_path, table_name, rows)
    assert_matches_sql(spark, name, str(tmp_path))
