"""Tests that splits keep per-rating storage low and avoid shuffling unnecessary rows."""

from pathlib import Path
from urllib.parse import urlparse

import pytest

from halfstar.operators import holdouts, joins, sampling
from halfstar.operators.joins import Lookup
from tests.comparison import assert_same_rows


def generate_ratings(spark, n_rows, pair="id"):
    return spark.range(n_rows, numPartitions=1).selectExpr(
        f"({pair}) div 3 AS user_id",
        f"({pair}) % 50 AS movie_id",
        "double(1 + id % 4) AS rating",
        "0L AS ts_epoch",
    )


def test_only_hash_positions_near_cutoff_are_stored(spark):
    sampled = sampling.draw_stratified_samples(
        generate_ratings(spark, 200_000), 0.2, "tune", n_samples=2
    )
    n_bytes = sum(
        Path(urlparse(file).path).stat().st_size for file in sampled.inputFiles()
    )
    assert n_bytes / 200_000 < 7
    assert sampled.filter(sampling.in_sample("drawn", 1)).count() == 40_000


def test_sample_is_exact_when_cutoff_is_far_from_estimate(spark, monkeypatch):
    ratings = generate_ratings(spark, 6000, pair="IF(id < 5000, 7, id)")
    monkeypatch.setattr(sampling, "MIN_REACH", 1.0)
    expected = sampling.draw_stratified_samples(ratings, 0.1, "test")
    monkeypatch.setattr(sampling, "MIN_REACH", 0.001)
    monkeypatch.setattr(sampling, "REACH", 0)
    assert_same_rows(sampling.draw_stratified_samples(ratings, 0.1, "test"), expected)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys = Lookup.build(spark.range(0, 20_000, 20).selectExpr("int(id) AS id"), "id")
    candidates = joins.with_bloom_filter_flag(spark.range(20_000), keys).filter(
        "may_match"
    )
    assert candidates.filter("id % 20 = 0").count() == 1000
    assert candidates.count() < 1500


@pytest.mark.parametrize(
    "threshold", ["12k", "2k"], ids=["roomy filter", "crowded filter"]
)
def test_split_by_pairs_with_bloom_filter_matches_broadcast_join(
    spark, configure, threshold
):
    ratings = generate_ratings(spark, 6000)
    pairs = ratings.filter("user_id % 5 = 0 OR movie_id IN (3, 4)")
    expected = holdouts.split_by_pairs(ratings, pairs).rows
    configure("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert_same_rows(holdouts.split_by_pairs(ratings, pairs).rows, expected)
