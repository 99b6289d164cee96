"""Tests for the core join, ranking and quantile operators."""

import math
import random
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from halfstar.operators import history, joins, matching, ordering, quantiles
from halfstar.operators.joins import Lookup, attach
from halfstar.sources.scratch import materialize
from halfstar.sources.tables import SCHEMAS
from tests.comparison import assert_same_rows, get_physical_plan, collect_sorted_rows
from tests.data import BASE_TIME, make_event, make_df, make_ratings_df


@pytest.fixture(scope="module")
def skewed(spark):
    """Return skewed keys: a third share one value, a third are null and the rest are uniform."""
    key = F.expr("CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN NULL ELSE id % 5000 END")
    return spark.range(60_000, numPartitions=12).select(key.alias("key"))


@pytest.fixture(scope="module")
def names(spark):
    return Lookup.build(
        spark.range(4000).selectExpr("id AS key", "string(id) AS name"), "key"
    )


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_salted_join_matches_plain_join(skewed, names, no_broadcasts, how):
    assert_same_rows(
        attach(skewed, names, how=how), skewed.join(names.rows, "key", how)
    )


def test_hot_keys_are_spread_across_partitions(skewed, names, no_broadcasts, configure):
    configure("spark.sql.adaptive.enabled", "false")
    assert collect_sorted_rows(joins.hot_keys(skewed, ["key"]), "key") == [
        (None,),
        (7,),
    ]
    partition_counts = (
        attach(skewed, names).groupBy("key", F.spark_partition_id()).count()
    )
    assert partition_counts.agg(F.max("count")).first()[0] <= 10_000


@pytest.mark.parametrize(
    "columns", [["id", "key"], ["key"]], ids=["different rows", "copies"]
)
def test_hot_key_from_single_file_is_spread_across_partitions(
    spark, names, no_broadcasts, configure, columns
):
    configure("spark.sql.adaptive.enabled", "false")
    df = spark.range(40_000, numPartitions=1).withColumn("key", F.lit(7).cast("bigint"))
    materialized = materialize(df.select(*columns))
    partition_counts = (
        attach(materialized, names).groupBy(F.spark_partition_id()).count()
    )
    assert partition_counts.agg(F.max("count")).first()[0] <= 15_000


def test_lookup_is_broadcast_only_below_size_threshold(spark, names):
    large_df = spark.range(100).selectExpr("id AS key", "repeat('x', 1000000) AS name")
    uniform_df = spark.range(10).toDF("key")
    assert "BroadcastHashJoin" in get_physical_plan(attach(uniform_df, names))
    assert "BroadcastHashJoin" not in get_physical_plan(
        attach(uniform_df, Lookup.of_stored(large_df, "key"))
    )


@pytest.mark.parametrize(
    ("threshold", "is_small"),
    [("-1", False), ("1000", False), ("100k", False), ("1MB", True)],
)
def test_lookup_respects_session_broadcast_threshold(
    names, configure, threshold, is_small
):
    configure("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert names.is_small == is_small


def test_null_safe_anti_join_treats_nulls_as_equal(spark):
    left_df = make_df(
        spark, [(1, None), (1, None), (1, "a"), (2, None)], "id bigint, name string"
    )
    right_df = make_df(spark, [(1, None, 0)], "id bigint, name string, extra int")
    assert collect_sorted_rows(joins.null_safe_anti_join(left_df, right_df)) == [
        (1, "a"),
        (2, None),
    ]


def test_range_partitioned_ranking_matches_single_partition(
    spark, monkeypatch, configure
):
    df = spark.range(3000, numPartitions=5).withColumn(
        "score", F.col("id") * 7919 % 101
    )
    order_by = [F.desc("score"), "id"]
    expected = ordering.top_rows(df, order_by, 2000).toArrow()
    monkeypatch.setattr(ordering, "ROWS_PER_TASK", 10)
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    assert_same_rows(ordering.top_rows(df, order_by, 2000), expected)


def test_group_limit_is_applied_before_shuffle(spark):
    df = spark.range(100, numPartitions=4).withColumn("group", F.col("id") % 2)
    top_df = ordering.top_rows_per_group(df, ["group"], [F.desc("id")], 1)
    assert "Partial" in get_physical_plan(top_df).rpartition("WindowGroupLimit")[2]
    assert collect_sorted_rows(top_df, "id") == [(98,), (99,)]


@pytest.mark.parametrize("border_sample", [0.0, 1.0], ids=["one slice", "many slices"])
def test_prior_totals_accumulate_across_range_partitions(
    spark, monkeypatch, border_sample
):
    monkeypatch.setattr(history, "BORDER_SAMPLE", border_sample)
    timestamps = [-11, -1, 0, 0, 3, 9, 10, 11, *[50] * 9, 51, 95]
    rows = [
        (i, movie, (i + movie) % 5, ts)
        for movie in (1, 2)
        for i, ts in enumerate(timestamps)
    ]

    def compute_prior_totals(cutoff_ts, movie_ids):
        ratings = [
            rating
            for _, movie, rating, ts in rows
            if movie in movie_ids and ts < cutoff_ts
        ]
        return len(ratings), sum(ratings)

    expected = [
        (
            *row,
            *compute_prior_totals(row[3], (1, 2)),
            *compute_prior_totals(row[3], [row[1]]),
        )
        for row in rows
    ]
    actual = history.with_prior_totals(make_ratings_df(spark, rows), "movie_id")
    assert collect_sorted_rows(actual) == sorted(expected)


def test_prior_totals_spread_hot_timestamp_and_movie_across_partitions(spark):
    ratings = spark.range(60_000, numPartitions=1).selectExpr(
        "IF(id % 3 = 0, 7, id) AS movie_id",
        "1D AS rating",
        "IF(id % 2 = 0, 999, id) AS ts_epoch",
    )
    prior_totals = history.with_prior_totals(ratings, "movie_id")
    partition_counts = prior_totals.groupBy(F.spark_partition_id()).agg(
        F.count_if(F.expr("n_before <= n_all"))
    )
    assert max(n_rows for _, n_rows in collect_sorted_rows(partition_counts)) <= 15_000


def test_iterative_joins_shuffle_input_only_once(spark, skewed, names, no_broadcasts):
    lengths = names.select(F.length("name").alias("length"))
    with joins.IterativeJoiner(skewed) as joiner:
        for lookup in (names, lengths):
            joined = joiner.attach(lookup)
            plan_above_cache = get_physical_plan(joined).partition("InMemoryTableScan")[
                0
            ]
            assert "Join" in plan_above_cache and "Exchange" not in plan_above_cache
            assert_same_rows(joined, skewed.join(lookup.rows, "key", "left"))
    assert "InMemoryTableScan" not in get_physical_plan(joined.select("key"))


def test_quantiles_are_exact_on_pathological_distributions(spark):
    rng = random.Random(1)
    columns = {
        "clustered": [
            rng.choice([0, 5e12]) + rng.randrange(10**6) for _ in range(4001)
        ],
        "geometric": [
            rng.choice([-1, 1]) * 2.0 ** rng.randint(-1070, 1020) for _ in range(4001)
        ],
        "adjacent": [1 + rng.randrange(50) * 2**-52 for _ in range(4001)],
        "mostly_zero": [rng.choice([0.0, 0.0, rng.gauss(0, 1)]) for _ in range(4001)],
        "holes": [rng.choice([None, math.nan, rng.random()]) for _ in range(4001)],
    }
    df = make_df(
        spark, list(zip(*columns.values())), ", ".join(f"{c} double" for c in columns)
    )
    probabilities = [0, 0.25, 0.333, 0.5, 0.75, 1]
    actual = quantiles.exact_quantiles(df, list(columns), probabilities)
    for name, values in columns.items():
        expected = np.nanquantile(np.array(values, dtype=float), probabilities)
        np.testing.assert_allclose(actual[name], expected, rtol=1e-13, err_msg=name)


def test_quantiles_interpolate_and_handle_infinite_or_missing_values(spark):
    rows = [
        (1, -math.inf, None),
        (2, 0, None),
        (3, math.inf, None),
        (4, math.inf, math.nan),
    ]
    df = make_df(spark, rows, "plain bigint, wild double, empty double")
    assert quantiles.exact_quantiles(df, df.columns, quantiles.QUARTILES) == {
        "plain": [1.75, 2.5, 3.25],
        "wild": [-math.inf, math.inf, math.inf],
        "empty": [None, None, None],
    }


def test_requests_for_same_pair_each_match_earliest_event_in_window(spark):
    rng = random.Random(5)
    events = [
        make_event(i, 1, i % 2, i % 5, rng.randrange(-900, 900, 30)) for i in range(40)
    ]
    timestamps = [
        BASE_TIME + timedelta(seconds=second) for second in range(-1200, 1200, 15)
    ]
    requests = [
        (i, None if i % 9 == 0 else 1, 0, ts) for i, ts in enumerate(timestamps)
    ]

    def find_earliest_match(_, user, movie, request_ts):
        pair_events = [(e[5], e[0], e[3]) for e in events if e[1:3] == (user, movie)]
        in_window = [
            event
            for event in pair_events
            if 0 <= (event[0] - request_ts).total_seconds() <= 90
        ]
        return min(in_window, default=(None, None, None))[1:]

    requests_df = make_df(spark, requests, SCHEMAS["score_requests"])
    actual = matching.match_requests_to_events(
        requests_df, make_df(spark, events, SCHEMAS["rating_feed"]), 90
    )
    expected = [(request[0], *find_earliest_match(*request)) for request in requests]
    assert collect_sorted_rows(actual, "request_id", "event_id", "rating") == expected


def test_broadcast_columns_are_not_shuffled(spark, names, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "1k")
    small_lookup = Lookup.build(
        spark.range(3).selectExpr("id AS digit", "id / 2 AS half"), "digit"
    )
    df = spark.range(5).selectExpr("id * 1000 AS key", "id AS digit")
    joined = attach(df, small_lookup, names)
    assert get_physical_plan(joined).index("BroadcastHashJoin") < get_physical_plan(
        joined
    ).index("ShuffledHashJoin")
    expected = df.join(small_lookup.rows, "digit", "left").join(
        names.rows, "key", "left"
    )
    assert_same_rows(joined, expected.select("key", "digit", "half", "name"))
