"""Tests for the CLI, with table maintenance commands chained as a scheduler would run them."""

import pytest

from halfstar import cli
from halfstar.models.effects import EffectsModel
from halfstar.plans import upkeep
from halfstar.sources.store import Store
from tests.comparison import assert_same_rows, collect_sorted_rows, run_sql
from tests.data import write_lines
from tests.statements import SQL_STATEMENTS


def test_merge_feed_updates_stored_ratings(spark, odd_dir, tmp_path):
    cli.main(["store-ratings", f"{odd_dir}/ratings.parquet", str(tmp_path)])
    cli.main(["merge-feed", f"{odd_dir}/rating_feed.parquet", str(tmp_path)])
    current_df = upkeep.CURRENT_RATINGS.read(Store(spark, str(tmp_path)))
    assert_same_rows(current_df, run_sql(SQL_STATEMENTS["merge_rating_feed"], odd_dir))


def test_refresh_catalog_updates_stored_catalog(spark, odd_dir, tmp_path):
    catalog_dir = str(tmp_path / "catalog")
    cli.main(["store-catalog", f"{odd_dir}/movies.parquet", catalog_dir])
    cli.main(
        [
            "refresh-catalog",
            write_lines(tmp_path / "release", ["7::Fresh::Drama"]),
            catalog_dir,
        ]
    )
    changed_df = Store(spark, catalog_dir).read("movies").filter("status != 'absent'")
    assert collect_sorted_rows(changed_df) == [(7, "Fresh", "Drama", "inserted")]


def test_compare_with_identity_column_mapping_matches_model_leaderboard(
    spark, odd_dir, tmp_path
):
    mapping_args = [
        "user_id",
        "movie_id",
        "rating",
        "--time",
        "ts_epoch",
        "--range",
        "0",
        "5",
    ]
    cli.main(["compare", f"{odd_dir}/ratings.parquet", str(tmp_path), *mapping_args])
    leaderboard_df = Store(spark, str(tmp_path)).read("leaderboard")
    assert_same_rows(
        leaderboard_df, run_sql(SQL_STATEMENTS["model_leaderboard"], odd_dir)
    )


def test_describe_prints_query_description(capsys):
    cli.main(["describe", "select_lambda"])
    assert "best_split" in capsys.readouterr().out


def test_every_option_requires_streaming_query(spark, odd_dir, tmp_path):
    with pytest.raises(SystemExit, match="needs a stream"):
        options = ["--output-dir", str(tmp_path), "--every", "1 minute"]
        cli.main(["query", "rating_distribution", odd_dir, *options])
