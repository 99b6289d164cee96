"""Tests for mapping arbitrary source tables to the ratings schema."""

import math

import pytest
from pyspark.sql import functions as F

from halfstar.sources.mapping import ColumnMapping
from tests.comparison import collect_sorted_rows
from tests.data import make_df

SCORE_ROWS = [
    (1, 2, 10),
    (1, 2, -10),
    (None, 2, 1),
    (1, None, 1),
    (1, 2, 11),
    (1, 2, math.nan),
]


@pytest.mark.parametrize(
    "time",
    [
        "86400L",
        "DATE '1970-01-02'",
        "TIMESTAMP_NTZ '1970-01-02 00:00:00'",
        "TIMESTAMP_LTZ '1970-01-02 00:00:00Z'",
    ],
)
def test_maps_valid_rows_to_ratings_schema_with_epoch_seconds(spark, time):
    df = make_df(spark, SCORE_ROWS, "movie_id int, a.b bigint, user_id double")
    mapping = ColumnMapping("movie_id", "a.b", "user_id", "rating", low=-10, high=10)
    ratings = mapping.ratings(df.withColumn("rating", F.expr(time)))
    assert collect_sorted_rows(ratings) == [(1, 2, -10, 86400), (1, 2, 10, 86400)]


def test_rejects_non_integer_id_columns(spark):
    with pytest.raises(TypeError, match="whole numbers"):
        ColumnMapping("a", "b", "b").ratings(
            make_df(spark, [("x", 1)], "a string, b int")
        )
