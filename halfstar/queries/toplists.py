"""Movie and genre rankings by rating count and average rating."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.operators import rankings
from halfstar.queries import inputs, sql
from halfstar.sources.tables import read_valid_ratings


def _top_six_sql(columns: str, order_column: str, condition: str = "true") -> str:
    return f"""
WITH {sql.MOVIE_STATS_CTE}
SELECT (row_number() OVER (ORDER BY {order_column} DESC, movie_id))::INTEGER AS position, {columns}
FROM stats WHERE {condition} QUALIFY position <= 6
"""


def most_rated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the six movies with the most ratings.

    These movies carry the most weight in global aggregates. Columns: ``position``, ``movie_id``,
    ``title`` and ``n``.
    """
    return rankings.most_rated(inputs.load_movie_stats(spark, data_dir))


MOST_RATED_MOVIES_SQL = _top_six_sql("movie_id, title, n", "n")


def top_rated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the six movies with the highest average rating, with no minimum rating count.

    Movies with one or two ratings usually rank first, which shows why a raw average is misleading.
    Columns: ``position``, ``movie_id``, ``title``, ``avg_rating`` and ``n``.
    """
    return rankings.best_rated(inputs.load_movie_stats(spark, data_dir))


TOP_RATED_MOVIES_SQL = _top_six_sql("movie_id, title, avg_rating, n", "avg_rating")


def top_rated_min_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top six movies by average rating among those with more than 100 ratings.

    The minimum support makes the ranking reliable. Columns: ``position``, ``movie_id``,
    ``title``, ``avg_rating`` and ``n``.
    """
    return rankings.best_rated(
        inputs.load_movie_stats(spark, data_dir), rankings.MOVIE_SUPPORT
    )


TOP_RATED_MIN_SUPPORT_SQL = _top_six_sql(
    "movie_id, title, avg_rating, n", "avg_rating", "n > 100"
)


def genre_average_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank genre combinations that meet the minimum support by average rating, ascending.

    The range of the averages is evidence of a genre effect. A combination needs at least 40,000
    ratings or 1/250 of all ratings. Columns: ``position``, ``genres``, ``n`` and ``avg_rating``.
    """
    return rankings.rank_genre_combinations(inputs.load_movie_stats(spark, data_dir))


GENRE_AVERAGE_RANKING_SQL = f"""
WITH {sql.RATED_CTE}
SELECT (row_number() OVER (ORDER BY avg(rating), genres NULLS FIRST))::INTEGER AS position,
       genres, count(*) AS n, avg(rating) AS avg_rating
FROM rated GROUP BY genres HAVING n >= 40000 OR 250 * n >= (SELECT count(*) FROM rated)
"""


def single_genre_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rating, movie and user counts, average rating and its standard error per genre.

    Compares individual genres regardless of the combinations they appear in. Columns: ``genre``,
    ``n``, ``n_movies``, ``n_users``, ``avg_rating`` and ``std_error``.
    """
    ratings = read_valid_ratings(spark, data_dir)
    return rankings.describe_single_genres(ratings, inputs.movies(spark, data_dir))


SINGLE_GENRE_STATS_SQL = f"""
WITH {sql.VALID_CTE}, {sql.SINGLE_GENRES_CTE}
SELECT genre, count(*) AS n, count(DISTINCT movie_id) AS n_movies,
       count(DISTINCT user_id) AS n_users, avg(rating) AS avg_rating,
       stddev_samp(rating) / sqrt(count(*)) AS std_error
FROM valid JOIN single_genres USING (movie_id) GROUP BY genre
"""
