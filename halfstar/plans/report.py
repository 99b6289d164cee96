"""Exploratory data analysis (EDA) report tables, for review before fitting a model."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.times import rated_at
from halfstar.functions.titles import strip_year_suffix, release_year
from halfstar.operators import distributions, profile, rankings
from halfstar.operators.cleaning import PREPARED_COLUMNS
from halfstar.operators.joins import union_by_name
from halfstar.operators.totals import (
    avg_rating,
    gate_on_row_count,
    movie_stats,
    global_mean,
    count_ratings_where,
    rating_totals,
    user_means,
)
from halfstar.session import map_concurrently
from halfstar.sources.scratch import materialize, scratch_scope
from halfstar.sources.store import Store


def write_report(
    dev: DataFrame, movies: DataFrame, n_total: int, output_dir: str
) -> DataFrame:
    """Write all report tables for the development set and return the one-row ``headline``.

    ``dev`` is scanned several times and should be materialized. The validation set is not read;
    it only contributes its row count to ``n_total``.
    """
    spark = dev.sparkSession
    with scratch_scope(spark), Store(spark, output_dir).commit() as commit:
        stats, user_totals = map_concurrently(
            spark,
            materialize,
            [movie_stats(dev, movies), rating_totals(dev, "user_id")],
        )
        n_cols = len({*dev.columns, *movies.columns})
        builders = {
            "column_summary": lambda: profile.summarize_columns(dev, movies),
            "headline": lambda: _build_headline(stats, user_totals, n_total, n_cols),
            "preview_rows": lambda: profile.preview(dev, movies),
            "genre_rating_counts": lambda: profile.count_by_genre(stats),
            "most_rated_movies": lambda: rankings.most_rated(stats),
            "top_rated_movies": lambda: rankings.best_rated(stats),
            "top_rated_min_support": lambda: rankings.best_rated(
                stats, rankings.MOVIE_SUPPORT
            ),
            "genre_average_ranking": lambda: rankings.rank_genre_combinations(stats),
            "rating_distribution": lambda: distributions.rating_frequencies(dev),
            "movie_popularity_histogram": lambda: distributions.count_histogram(stats),
            "user_activity_histogram": lambda: distributions.count_histogram(
                user_totals
            ),
            "yearly_count_boxplot": lambda: distributions.yearly_boxplot_stats(
                distributions.counts_with_year(stats)
            ),
        }
        written = map_concurrently(
            spark, lambda name: commit.write(name, builders[name]()), builders
        )
        return dict(zip(builders, written))["headline"]


def write_training_report(
    dev: DataFrame, train: DataFrame, movies: DataFrame, output_dir: str
) -> DataFrame:
    """Write the ``prepared_preview`` of ``dev``, and write and return ``histograms`` of ``train``.

    The histograms show the variation that movie and user effects can explain.
    """
    spark = dev.sparkSession
    with scratch_scope(spark):
        movie_totals = materialize(rating_totals(train, "movie_id"))
        user_averages = gate_on_row_count(
            user_means(train), distributions.MIN_USERS_TO_PLOT
        )
        movie_effect = avg_rating() - global_mean(movie_totals)
        charts = {
            "movie_effect": distributions.histogram(movie_totals, movie_effect),
            "user_mean": distributions.histogram(user_averages, F.col("avg_rating")),
        }
        labeled = (
            bins.select(F.lit(chart).alias("chart"), "*")
            for chart, bins in charts.items()
        )
        prepared = profile.preview(dev, movies).withColumns(
            {
                "rated_at": rated_at(),
                "year": release_year(),
                "title": strip_year_suffix(),
            }
        )
        return Store(spark, output_dir).publish(
            prepared_preview=prepared.select("position", *PREPARED_COLUMNS),
            histograms=union_by_name(*labeled),
        )["histograms"]


def _build_headline(
    stats: DataFrame, user_totals: DataFrame, n_total: int, n_cols: int
) -> DataFrame:
    return stats.agg(
        F.lit(n_total).cast("bigint").alias("n_total"),
        count_ratings_where(F.lit(True)).alias("n_rows"),
        F.lit(n_cols).alias("n_cols"),
        F.lit(user_totals.count()).cast("bigint").alias("n_users"),
        F.count("*").alias("n_movies"),
        profile.n_distinct("genres").alias("n_genre_combinations"),
        (F.sum("total") / F.sum("n")).alias("avg_rating"),
        count_ratings_where(release_year().isNotNull()).alias("n_titles_with_year"),
    )
