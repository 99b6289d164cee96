"""Rating counts and sums per movie and per user.

Most analyses start here. Totals are partially aggregated before the shuffle, so even a skewed movie
or user with a third of all ratings is reduced to one row ahead of any join or window.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.functions.ratings import RATING_KEY, explode_movie_and_user_ids
from halfstar.sources.scratch import materialize


def rating_totals(ratings: DataFrame, *keys: Column | str) -> DataFrame:
    """Return the rating count ``n`` and rating sum ``total`` for each group."""
    return ratings.groupBy(*keys).agg(
        F.count("*").alias("n"), F.sum("rating").alias("total")
    )


def roll_up_totals(subtotals: DataFrame, *keys: Column | str) -> DataFrame:
    """Roll up subtotals to the coarser grain defined by ``keys``."""
    return subtotals.groupBy(*keys).agg(
        F.sum("n").alias("n"), F.sum("total").alias("total")
    )


def count_ratings(group_totals: DataFrame) -> int:
    """Return the overall rating count from group totals."""
    return group_totals.agg(F.sum("n")).first()[0] or 0


def counts_by_id(df: DataFrame) -> DataFrame:
    """Return ``side``, ``id`` and the row count ``n`` for each movie and each user."""
    return (
        df.select(explode_movie_and_user_ids())
        .groupBy("side", "id")
        .agg(F.count("*").alias("n"))
    )


def avg_rating() -> Column:
    """Compute the mean rating from the ``total`` and ``n`` columns."""
    return F.try_divide("total", "n").alias("avg_rating")


def count_ratings_where(condition: Column) -> Column:
    """Return an aggregate expression summing the rating counts of totals matching ``condition``."""
    return F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0))


def global_mean(group_totals: DataFrame) -> Column:
    """Return the global mean rating from group totals as a scalar subquery."""
    return roll_up_totals(group_totals).select(avg_rating()).scalar()


def summary_rows(df: DataFrame, summaries: Iterable[Column]) -> DataFrame:
    """Return one row per struct of aggregates, all computed in a single pass."""
    return df.agg(F.array(*summaries).alias("summaries")).select(F.inline("summaries"))


def movie_stats(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return each rated movie's totals with its title and genres (null if not in the catalog)."""
    return rating_totals(ratings, "movie_id").join(movies, "movie_id", "left")


def user_means(ratings: DataFrame) -> DataFrame:
    """Return each user's unweighted mean rating."""
    return rating_totals(ratings, "user_id").select("user_id", avg_rating())


def user_stats(ratings: DataFrame) -> DataFrame:
    """Return each user's rating count, distinct movie count and unweighted mean rating."""
    return (
        rating_totals(ratings, *RATING_KEY)
        .groupBy("user_id")
        .agg(
            F.sum("n").alias("n"),
            F.count("*").alias("n_movies"),
            F.sum("total").alias("total"),
        )
        .select("user_id", "n", "n_movies", avg_rating())
    )


def filter_min_support(group_totals: DataFrame, min_ratings: int) -> DataFrame:
    """Keep the groups with at least ``min_ratings`` ratings."""
    return group_totals.filter(F.col("n") >= min_ratings)


def gate_on_row_count(df: DataFrame, min_rows: int) -> DataFrame:
    """Return all rows if there are at least ``min_rows``, otherwise an empty DataFrame."""
    materialized = materialize(df)
    return materialized if materialized.count() >= min_rows else materialized.limit(0)
