"""Exact and approximate counts, summary statistics and aggregates of the ratings."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.functions.ratings import RATING_COLUMNS, RATING_TYPES
from halfstar.operators import holdouts, profile, sketches, totals
from halfstar.operators.distributions import MIN_USERS_TO_PLOT
from halfstar.operators.rankings import MOVIE_SUPPORT
from halfstar.plans import report
from halfstar.queries import inputs, sql
from halfstar.sources.scratch import materialize, scratch_path
from halfstar.sources.store import Store
from halfstar.sources.tables import read_table, read_valid_ratings


def exploration_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the exploratory report tables for the development set and return summary metrics.

    Validation rows are excluded to avoid leakage into model selection. Returns one row with
    ``n_total`` for all ratings and, for the development set, ``n_rows``, ``n_cols``, ``n_users``,
    ``n_movies``, ``n_genre_combinations``, ``avg_rating`` and ``n_titles_with_year``.
    """
    split = holdouts.validation_split(inputs.load_ratings_for_split(spark, data_dir))
    dev = materialize(split.holdout().train)
    movies = inputs.movies(spark, data_dir)
    report_dir = output_dir or scratch_path(spark)
    return report.write_report(dev, movies, split.ratings.count(), report_dir)


REPORT_HEADLINE_SQL = f"""
WITH {sql.VALID_CTE}, {sql.DEV_VALIDATION_CTE}
SELECT (SELECT count(*) FROM valid) AS n_total, count(*) AS n_rows, 6 AS n_cols,
       count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_movies,
       count(DISTINCT [genres]) AS n_genre_combinations, avg(rating) AS avg_rating,
       count({sql.RELEASE_YEAR}) AS n_titles_with_year
FROM dev LEFT JOIN movies USING (movie_id)
"""


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row and column counts of the ratings joined to the catalog.

    A sanity check that the load and join did not drop or duplicate rows. Returns one row with
    ``n_rows`` and ``n_cols``.
    """
    return profile.joined_shape(
        read_valid_ratings(spark, data_dir), inputs.movies(spark, data_dir)
    )


TABLE_SHAPE_SQL = (
    f"WITH {sql.RATED_CTE} SELECT count(*) AS n_rows, 6 AS n_cols FROM rated"
)


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first six ratings by user, movie, rating and timestamp, with title and genres.

    Sorting makes the preview deterministic regardless of file layout. Columns:
    ``position``, ``user_id``, ``movie_id``, ``rating``, ``ts_epoch``, ``title`` and ``genres``.
    """
    return profile.preview(
        read_valid_ratings(spark, data_dir), inputs.movies(spark, data_dir)
    )


PREVIEW_ROWS_SQL = f"""
WITH {sql.RATED_CTE}
SELECT (row_number() OVER (ORDER BY {sql.COLUMNS} NULLS FIRST))::INTEGER AS position,
       {sql.COLUMNS}, title, genres
FROM rated QUALIFY position <= 6
"""


def column_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics for each column of the ratings joined to the catalog.

    Invalid ratings are included to expose out-of-range values. One row per ``column_name`` with
    ``dtype``, row count ``n``, null count ``n_null`` and, for numeric columns, ``min``, ``q1``,
    ``median``, ``mean``, ``q3`` and ``max``.
    """
    ratings = read_table(spark, data_dir, "ratings")
    return profile.summarize_columns(ratings, inputs.movies(spark, data_dir))


COLUMN_SUMMARY_SQL = "WITH joined AS (FROM ratings LEFT JOIN movies USING (movie_id))" + (
    "UNION ALL".join(f"""
SELECT '{name}' AS column_name, '{dtype}' AS dtype, count(*) AS n,
       count(*) - count({name if dtype == "string" else "x"}) AS n_null, min(x) AS min,
       quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, avg(x) AS mean,
       quantile_cont(x, 0.75) AS q3, max(x) AS max
FROM (SELECT *, {"NULL" if dtype == "string" else name}::DOUBLE AS number,
             CASE WHEN NOT isnan(number) THEN number END AS x
      FROM joined)
""" for name, dtype in {**RATING_TYPES, "title": "string", "genres": "string"}.items())
)


def distinct_users_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact distinct counts of the users and movies in the ratings.

    These are the dimensions of the rating matrix. Returns one row with ``users`` and ``movies``.
    """
    return profile.count_distinct_ids(read_valid_ratings(spark, data_dir))


DISTINCT_USERS_MOVIES_SQL = f"""
WITH {sql.VALID_CTE}
SELECT count(DISTINCT user_id) AS users, count(DISTINCT movie_id) AS movies FROM valid
"""


def distinct_genre_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct ``genres`` values among rated movies, including null.

    This is the number of levels a genre-combination effect needs. Returns one row with ``genres``.
    """
    return inputs.load_movie_stats(spark, data_dir).agg(
        profile.n_distinct("genres").alias("genres")
    )


DISTINCT_GENRE_COMBINATIONS_SQL = f"""
WITH {sql.RATED_CTE} SELECT count(*) AS genres FROM (SELECT DISTINCT genres FROM rated)
"""


def genre_rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ratings for each of the six main genres as a measure of popularity.

    One row per ``genre``, where ``n`` counts ratings of movies whose ``genres`` string contains
    it. A rating can therefore count toward several genres.
    """
    return profile.count_by_genre(inputs.load_movie_stats(spark, data_dir))


GENRE_RATING_COUNTS_SQL = f"""
WITH {sql.RATED_CTE}
SELECT genre, (SELECT count(*) FROM rated WHERE contains(genres, genre)) AS n
FROM unnest(['Drama', 'Comedy', 'Thriller', 'Romance', 'Horror', 'Action']) AS main(genre)
"""


def ratings_per_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ratings for each rated movie.

    Used as the measure of movie popularity. Columns: ``movie_id`` and ``n``.
    """
    return totals.rating_totals(read_valid_ratings(spark, data_dir), "movie_id").drop(
        "total"
    )


RATINGS_PER_MOVIE_SQL = (
    f"WITH {sql.VALID_CTE} SELECT movie_id, count(*) AS n FROM valid GROUP BY ALL"
)


def ratings_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ratings for each user.

    Used as the measure of user activity. Columns: ``user_id`` and ``n``.
    """
    return totals.rating_totals(read_valid_ratings(spark, data_dir), "user_id").drop(
        "total"
    )


RATINGS_PER_USER_SQL = (
    f"WITH {sql.VALID_CTE} SELECT user_id, count(*) AS n FROM valid GROUP BY ALL"
)


def movie_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the title, rating count and mean rating of each rated movie.

    This is the input to the rankings. Columns: ``movie_id``, ``title`` (null for movies missing
    from the catalog), ``n`` and ``avg_rating``.
    """
    return inputs.load_movie_stats(spark, data_dir).select(
        "movie_id", "title", "n", totals.avg_rating()
    )


MOVIE_RATING_STATS_SQL = f"WITH {sql.MOVIE_STATS_CTE} SELECT * FROM stats"


def filter_group_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter ``movie_rating_stats`` to movies with more than 100 ratings.

    Means of smaller samples are too noisy to compare. Columns: ``movie_id``, ``title``, ``n`` and
    ``avg_rating``.
    """
    return totals.filter_min_support(movie_rating_stats(spark, data_dir), MOVIE_SUPPORT)


WELL_SUPPORTED_MOVIES_SQL = f"{MOVIE_RATING_STATS_SQL} WHERE n > 100"


def user_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating count, distinct movie count and mean rating of each user.

    Columns: ``user_id``, ``n``, ``n_movies`` and ``avg_rating``. A large difference between the
    two counts indicates a user who repeatedly rates the same movies.
    """
    return totals.user_stats(read_valid_ratings(spark, data_dir))


USER_RATING_STATS_SQL = f"""
WITH {sql.VALID_CTE}
SELECT user_id, count(*) AS n, count(DISTINCT movie_id) AS n_movies, avg(rating) AS avg_rating
FROM valid GROUP BY user_id
"""


def user_mean_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unregularized mean rating of each user.

    Differences between the means are a first indication of user bias. Columns: ``user_id`` and
    ``avg_rating``.
    """
    return totals.user_means(read_valid_ratings(spark, data_dir))


USER_MEAN_RATING_SQL = f"""
WITH {sql.VALID_CTE} SELECT user_id, avg(rating) AS avg_rating FROM valid GROUP BY user_id
"""


def filter_table_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's mean rating, or an empty DataFrame if there are fewer than 100 users.

    Smaller samples give no useful distribution plot. Columns: ``user_id`` and ``avg_rating``.
    """
    return totals.gate_on_row_count(
        user_mean_rating(spark, data_dir), MIN_USERS_TO_PLOT
    )


USER_MEANS_IF_ENOUGH_SQL = f"{USER_MEAN_RATING_SQL} QUALIFY count(*) OVER () >= 100"


def approx_distinct_users_movies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write yearly user and movie sketches and estimate distinct counts from them.

    Unlike distinct counts, the stored ``sketches`` can be merged across any years. Columns:
    ``period`` (UTC year, ``unknown`` or ``all``), exact ``n``, ``approx_users``, ``approx_movies``.
    """
    yearly_sketches = sketches.build_yearly_sketches(
        read_valid_ratings(spark, data_dir)
    )
    published = Store(spark, output_dir or scratch_path(spark)).publish(
        sketches=yearly_sketches
    )
    return sketches.estimate_distinct_counts(published["sketches"])


def approx_column_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles of each rating column in a single pass, including invalid ratings.

    Exact quartiles take about three passes. One row per ``column_name`` with the non-missing count
    ``n``, exact ``min`` and ``max``, and approximate ``q1``, ``median`` and ``q3``.
    """
    return sketches.estimate_quartiles(
        read_table(spark, data_dir, "ratings"), RATING_COLUMNS
    )


def approx_most_rated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter movies (at least 0.2% of all ratings) using bounded memory.

    These are the hot keys that cause join skew. One row per ``movie_id`` with its rating count
    ``approx_n`` and the overall rating count ``n_total``.
    """
    return sketches.find_heavy_hitter_movies(read_valid_ratings(spark, data_dir))


HEAVY_MOVIES_SQL = f"""
WITH {sql.VALID_CTE}
SELECT movie_id, count(*) AS approx_n, (SELECT count(*) FROM valid) AS n_total
FROM valid GROUP BY movie_id HAVING 500 * count(*) >= (SELECT count(*) FROM valid)
"""
