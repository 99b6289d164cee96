"""Example-based tests for thresholds, rankings, distributions and approximate aggregations."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from halfstar.operators import density, distributions, sketches, totals
from halfstar.queries import overview
from halfstar.sources.store import Store
from halfstar.sources.tables import read_table, read_valid_ratings
from tests.comparison import get_physical_plan, collect_sorted_rows, run_sql
from tests.data import make_df, make_ratings_df

MOVIE_STATS_SCHEMA = (
    "movie_id bigint, n bigint, total double, title string, genres string"
)


def test_row_count_gate_returns_all_rows_or_none(spark):
    assert totals.gate_on_row_count(spark.range(99), 100).count() == 0
    assert totals.gate_on_row_count(spark.range(100), 100).count() == 100


@pytest.mark.parametrize(
    ("values", "logarithmic", "expected"),
    [
        ([0, 1, 2, 3, 4], False, [(0, -1, 1, 2), (1, 1, 3, 2), (2, 3, 5, 1)]),
        (
            [1, 10, 10_000],
            True,
            [(0, 0.1, 10, 2), (1, 10, 1000, 0), (2, 1000, 100_000, 1)],
        ),
        ([100, 100], True, [(0, 100, 100, 2)]),
        ([], False, []),
    ],
)
def test_histogram_bins(spark, values, logarithmic, expected):
    df = make_df(spark, [(value,) for value in values], "value double")
    bins = distributions.histogram(df, F.col("value"), bins=3, logarithmic=logarithmic)
    np.testing.assert_allclose(collect_sorted_rows(bins), expected)


def test_yearly_boxplot_stats(spark):
    counts = make_df(
        spark, [(1999, n) for n in (1, 2, 3, 4, 100)], "year int, n bigint"
    )
    assert collect_sorted_rows(distributions.yearly_boxplot_stats(counts)) == [
        (1999, 5, 1, 2, 3, 4, 4, 1)
    ]


@pytest.mark.parametrize(("min_pairs", "has_core"), [(10, True), (13, False)])
def test_k_core_matches_iterative_pruning(odd_ratings, min_pairs, has_core):
    pairs = set(collect_sorted_rows(odd_ratings, "user_id", "movie_id"))
    while True:
        user_degrees, movie_degrees = Counter(u for u, _ in pairs), Counter(
            m for _, m in pairs
        )
        low_degree_pairs = {
            (u, m)
            for u, m in pairs
            if min(user_degrees[u], movie_degrees[m]) < min_pairs
        }
        if not low_degree_pairs:
            break
        pairs -= low_degree_pairs
    expected = [("user", *item) for item in user_degrees.items()]
    expected += [("movie", *item) for item in movie_degrees.items()]
    assert bool(expected) == has_core
    assert collect_sorted_rows(
        density.compute_k_core(odd_ratings, min_pairs)
    ) == sorted(expected)


def test_k_core_pruning_cascades_through_chain(spark):
    cycle = [(user, movie, 3.0) for user in (0, 1) for movie in (0, 1)]
    chain = [(user, movie, 3.0) for user in (2, 3, 4) for movie in (user - 1, user)]
    core = density.compute_k_core(
        make_ratings_df(spark, cycle * 2 + chain), min_pairs=2
    )
    assert collect_sorted_rows(core) == [
        (side, i, 2) for side in ("movie", "user") for i in (0, 1)
    ]


def test_approx_distinct_counts_are_within_tolerance_and_persist_sketches(
    spark, medium_dir, tmp_path
):
    exact = run_sql(
        """
        SELECT coalesce(period, 'all'), count(*), count(DISTINCT user_id), count(DISTINCT movie_id)
        FROM (SELECT *, CASE WHEN ts_epoch BETWEEN 0 AND 253402300799
                             THEN year(make_timestamp(ts_epoch * 1000000))::VARCHAR
                             ELSE 'unknown' END AS period
              FROM ratings WHERE rating BETWEEN 0 AND 5)
        GROUP BY ROLLUP (period) ORDER BY 1
        """,
        medium_dir,
    )
    estimates = collect_sorted_rows(
        overview.approx_distinct_users_movies(spark, medium_dir, str(tmp_path))
    )
    for estimate, expected in zip(
        estimates, exact.to_pandas().itertuples(False), strict=True
    ):
        assert estimate[:2] == expected[:2]
        assert estimate[2:] == pytest.approx(expected[2:], rel=0.03, abs=2)
    assert Store(spark, str(tmp_path)).read("sketches").count() == len(estimates) - 1


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_approx_quartiles_are_within_rank_error(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    ratings = read_table(spark, data_dir, "ratings").toArrow().to_pandas()
    estimates = overview.approx_column_quartiles(spark, data_dir)
    for column, n, min_value, *quartiles, max_value in collect_sorted_rows(estimates):
        values = np.sort(ratings[column].dropna().to_numpy(dtype=float))
        assert (n, min_value, max_value) == (len(values), values[0], values[-1])
        for p, quartile in zip((0.25, 0.5, 0.75), quartiles):
            ranks = np.flatnonzero(values == quartile) + 1
            assert np.abs(ranks - p * n).min() <= 0.001 * n + 1


def test_scans_use_column_pruning_and_predicate_pushdown(spark, small_dir):
    plan = get_physical_plan(
        totals.rating_totals(read_valid_ratings(spark, small_dir), "movie_id"),
        "formatted",
    )
    assert "ReadSchema: struct<movie_id:bigint,rating:double>" in plan
    assert "LessThanOrEqual(rating,5.0)" in plan


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    movie_id_expr = "IF(id % 20 = 0, -1, IF(id >= 95000, -2, IF(id < 5200, -3, id)))"
    ratings = spark.range(100_264, numPartitions=6).selectExpr(
        f"{movie_id_expr} AS movie_id"
    )
    assert collect_sorted_rows(sketches.find_heavy_hitter_movies(ratings, 20)) == [
        (-1, 5014, 100_264)
    ]
    assert collect_sorted_rows(
        sketches.find_heavy_hitter_movies(ratings, 21), "movie_id"
    ) == [(-3,), (-2,), (-1,)]


def test_sketches_handle_empty_input(odd_ratings):
    empty_df = odd_ratings.where("rating * rating < 0")
    assert collect_sorted_rows(sketches.find_heavy_hitter_movies(empty_df)) == []
    assert collect_sorted_rows(sketches.estimate_quartiles(empty_df, ["rating"])) == [
        ("rating", 0, *[None] * 5)
    ]
    yearly_sketches = sketches.build_yearly_sketches(empty_df)
    assert collect_sorted_rows(sketches.estimate_distinct_counts(yearly_sketches)) == [
        ("all", 0, 0, 0)
    ]
