"""Data profiling for the ratings: shape, column statistics, preview, genres and title format.

``stats`` is always the result of ``totals.movie_stats``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.functions.genres import MAIN_GENRES, mentions_genre
from halfstar.functions.ratings import RATING_COLUMNS, RATING_TYPES, is_missing
from halfstar.functions.titles import release_year
from halfstar.operators.ordering import top_rows
from halfstar.operators.quantiles import QUARTILES, exact_quantiles
from halfstar.operators.totals import (
    movie_stats,
    movie_stats,
    count_ratings_where,
    summary_rows,
)
from halfstar.sources.scratch import materialize

PREVIEW_ROWS = 6


def joined_shape(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return one row with the row and column counts of the ratings joined to the catalog.

    Joins per-movie counts instead of individual ratings, which still exposes duplicate join keys.
    """
    n_cols = F.lit(len({*ratings.columns, *movies.columns})).alias("n_cols")
    return movie_stats(ratings, movies).agg(
        count_ratings_where(F.lit(True)).alias("n_rows"), n_cols
    )


def n_distinct(column: str) -> Column:
    """Return an aggregate expression for the exact distinct count, counting null as a value."""
    return F.count_distinct(F.struct(column))


def count_distinct_ids(ratings: DataFrame) -> DataFrame:
    """Return one row with the exact distinct counts of ``users`` and ``movies``."""
    return ratings.agg(
        F.count_distinct("user_id").alias("users"),
        F.count_distinct("movie_id").alias("movies"),
    )


def summarize_columns(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Profile each column of the ratings joined to the catalog, without a row-level join.

    Reports the data type and missing value count of every column, plus the min, max, mean and
    exact quartiles of the numeric rating columns.
    """
    quartiles = exact_quantiles(ratings, RATING_COLUMNS, QUARTILES)

    def summarize_numeric(name: str, dtype: str) -> Column:
        value = F.when(~is_missing(name), F.col(name)).cast("double")
        q1, median, q3 = (
            F.lit(quartile).cast("double") for quartile in quartiles[name]
        )
        return F.struct(
            F.lit(name).alias("column_name"),
            F.lit(dtype).alias("dtype"),
            F.count("*").alias("n"),
            F.count_if(value.isNull()).alias("n_null"),
            F.min(value).alias("min"),
            q1.alias("q1"),
            median.alias("median"),
            F.avg(value).alias("mean"),
            q3.alias("q3"),
            F.max(value).alias("max"),
        )

    def summarize_string(name: str) -> Column:
        return F.struct(
            F.lit(name).alias("column_name"),
            F.lit("string").alias("dtype"),
            count_ratings_where(F.lit(True)).alias("n"),
            count_ratings_where(F.col(name).isNull()).alias("n_null"),
        )

    numeric_stats = summary_rows(
        ratings, [summarize_numeric(*column) for column in RATING_TYPES.items()]
    )
    string_stats = summary_rows(
        movie_stats(ratings, movies),
        [summarize_string("title"), summarize_string("genres")],
    )
    return numeric_stats.unionByName(string_stats, allowMissingColumns=True)


def preview(ratings: DataFrame, movies: DataFrame, k: int = PREVIEW_ROWS) -> DataFrame:
    """Return the first ``k`` ratings sorted by the rating columns, with title and genres."""
    head = materialize(top_rows(ratings.select(*RATING_COLUMNS), RATING_COLUMNS, k))
    return head.join(movies.join(head, "movie_id", "semi"), "movie_id", "left").select(
        "position", *RATING_COLUMNS, "title", "genres"
    )


def count_by_genre(stats: DataFrame, genres: Sequence[str] = MAIN_GENRES) -> DataFrame:
    """Count ratings per genre. A rating counts toward every genre its movie matches."""
    counts = stats.agg(
        *(count_ratings_where(mentions_genre(genre)).alias(genre) for genre in genres)
    )
    return counts.unpivot([], None, "genre", "n")


def check_title_format(stats: DataFrame) -> DataFrame:
    """Return one row reporting whether every rated movie's title ends in a parenthesized year."""
    has_year = release_year().isNotNull()
    return stats.agg(
        count_ratings_where(F.lit(True)).alias("n"),
        count_ratings_where(has_year).alias("n_matching"),
        F.count_if(~has_year).alias("n_failing_movies"),
    ).withColumn("all_match", F.col("n_matching") == F.col("n"))
