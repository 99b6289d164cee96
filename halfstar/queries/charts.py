"""Distributions and trends, aggregated into small tables for plotting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.operators import density, distributions, trends
from halfstar.operators.totals import (
    avg_rating,
    counts_by_id,
    global_mean,
    rating_totals,
)
from halfstar.plans import report
from halfstar.queries import inputs, sql
from halfstar.queries.overview import USER_MEANS_IF_ENOUGH_SQL, filter_table_size
from halfstar.sources.scratch import materialize, scratch_path
from halfstar.sources.tables import read_valid_ratings


def _histogram_sql(
    values_sql: str, edge: str = "{}", tables: str = sql.VALID_CTE
) -> str:
    lower, upper = (edge.format(f"coalesce((k {sign} 0.5) * w, low)") for sign in "-+")
    return f"""
WITH {tables}, points(x) AS ({values_sql}),
axis AS (SELECT min(x) AS low, nullif(max(x) - min(x), 0) / 39 AS w FROM points),
placed AS (SELECT coalesce(ceil(x / w - 0.5 - 1e-8), 0)::BIGINT AS k FROM points, axis),
bins AS (SELECT min(k) AS first_k, unnest(generate_series(min(k), max(k))) AS k FROM placed)
SELECT (k - first_k)::INTEGER AS bin, {lower} AS lower, {upper} AS upper,
       (SELECT count(*) FROM placed WHERE placed.k = bins.k) AS n
FROM bins, axis
"""


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each rating value.

    Shows how the scale is used, such as a preference for whole stars. Returns one row per observed
    ``rating``, with its count ``n``.
    """
    return distributions.rating_frequencies(read_valid_ratings(spark, data_dir))


RATING_DISTRIBUTION_SQL = (
    f"WITH {sql.VALID_CTE} SELECT rating, count(*) AS n FROM valid GROUP BY ALL"
)


def movie_popularity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a 40-bin, log-scale histogram of rating counts per movie.

    The long tail is why movie effects need regularization. Each ``bin`` has the number of movies
    ``n`` with a rating count in ``(lower, upper]``.
    """
    return distributions.count_histogram(
        rating_totals(read_valid_ratings(spark, data_dir), "movie_id")
    )


MOVIE_POPULARITY_HISTOGRAM_SQL = _histogram_sql(
    "SELECT log10(count(*)) FROM valid GROUP BY movie_id", edge="pow(10, {})"
)


def user_activity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a 40-bin, log-scale histogram of rating counts per user.

    Shows how many users have too few ratings for a reliable effect estimate. Each ``bin`` has the
    number of users ``n`` with a rating count in ``(lower, upper]``.
    """
    return distributions.count_histogram(
        rating_totals(read_valid_ratings(spark, data_dir), "user_id")
    )


USER_ACTIVITY_HISTOGRAM_SQL = _histogram_sql(
    "SELECT log10(count(*)) FROM valid GROUP BY user_id", edge="pow(10, {})"
)


def movie_effect_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a 40-bin histogram of each movie's mean rating minus the global mean.

    The wider the spread, the more a movie effect can explain. Each ``bin`` has the number of
    movies ``n`` in ``(lower, upper]``.
    """
    movie_totals = materialize(
        rating_totals(read_valid_ratings(spark, data_dir), "movie_id")
    )
    return distributions.histogram(
        movie_totals, avg_rating() - global_mean(movie_totals)
    )


MOVIE_EFFECT_HISTOGRAM_SQL = _histogram_sql(
    "SELECT avg(rating) - (SELECT avg(rating) FROM valid) FROM valid GROUP BY movie_id"
)


def user_mean_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a 40-bin histogram of mean ratings per user, if there are at least 100 users.

    The wider the spread, the more a user effect can explain. Each ``bin`` has the number of users
    ``n`` in ``(lower, upper]``.
    """
    return distributions.histogram(
        filter_table_size(spark, data_dir), F.col("avg_rating")
    )


USER_MEAN_HISTOGRAM_SQL = _histogram_sql(
    f"SELECT avg_rating FROM ({USER_MEANS_IF_ENOUGH_SQL})"
)


def training_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a preview of the prepared development set and two histograms of the training set.

    The returned histograms motivate the models without using test rows. For each ``chart``
    (``movie_effect`` or ``user_mean``), each ``bin`` has the number of movies or users ``n`` in
    ``(lower, upper]``.
    """
    subsets = inputs.load_train_test_validation(spark, data_dir)
    movies = inputs.movies(spark, data_dir)
    report_dir = output_dir or scratch_path(spark)
    return report.write_training_report(subsets.dev, subsets.train, movies, report_dir)


_TRAINING_POINTS = {
    "movie_effect": "SELECT avg(rating) - (SELECT avg(rating) FROM train)"
    " FROM train GROUP BY movie_id",
    "user_mean": "SELECT avg(rating) FROM train GROUP BY user_id QUALIFY count(*) OVER () >= 100",
}
TRAINING_HISTOGRAMS_SQL = " UNION ALL ".join(
    f"SELECT '{chart}' AS chart, *"
    f" FROM ({_histogram_sql(values_sql, tables=f'{sql.VALID_CTE}, {sql.TRAIN_TEST_VALIDATION_CTE}')})"
    for chart, values_sql in _TRAINING_POINTS.items()
)


def movie_counts_with_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the release year and rating count of each rated movie released after 1970.

    Relates popularity to age. Columns: ``movie_id``, ``year`` and ``n``. Movies without a year in
    their title are excluded.
    """
    return distributions.counts_with_year(inputs.load_movie_stats(spark, data_dir))


MOVIE_COUNTS_WITH_YEAR_SQL = f"""
WITH {sql.MOVIE_STATS_CTE} SELECT movie_id, {sql.RELEASE_YEAR} AS year, n FROM stats WHERE year > 1970
"""


def yearly_count_boxplot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of rating counts per movie for each release year after 1970.

    Shows that recent movies have had less time to accumulate ratings. Returns one row per ``year``:
    ``n_movies``, the exact ``q1``, ``median`` and ``q3``, the most extreme counts within 1.5 IQR of
    the quartiles as ``whisker_low`` and ``whisker_high``, and the ``n_outliers`` beyond them.
    """
    return distributions.yearly_boxplot_stats(movie_counts_with_year(spark, data_dir))


YEARLY_COUNT_BOXPLOT_SQL = f"""
WITH counts AS ({MOVIE_COUNTS_WITH_YEAR_SQL}),
boxes AS (
    SELECT year, quantile_cont(n, 0.25) AS q1, quantile_cont(n, 0.5) AS median,
           quantile_cont(n, 0.75) AS q3
    FROM counts GROUP BY year)
SELECT year, count(*) AS n_movies, min(n) FILTER (inside) AS whisker_low, q1, median, q3,
       max(n) FILTER (inside) AS whisker_high, count(*) FILTER (NOT inside) AS n_outliers
FROM (SELECT *, n BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
      FROM counts JOIN boxes USING (year))
GROUP BY ALL
"""


def rating_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of ratings per percentile of movies and users, by descending rating count.

    Measures how much a few IDs dominate any average. Returns one row per ``side`` and
    ``percentile``: ``n_ids``, their rating count ``n`` and the ``cumulative_share``.
    """
    return distributions.concentration(
        counts_by_id(read_valid_ratings(spark, data_dir))
    )


RATING_CONCENTRATION_SQL = f"""
WITH {sql.VALID_CTE},
ids AS (
    SELECT 'movie' AS side, count(*) AS n FROM valid GROUP BY movie_id
    UNION ALL SELECT 'user', count(*) FROM valid GROUP BY user_id),
ranked AS (
    SELECT *, (row_number() OVER (PARTITION BY side ORDER BY n DESC) - 1) * 100
              // count(*) OVER (PARTITION BY side) + 1 AS part
    FROM ids)
SELECT side, part::INTEGER AS percentile, count(*) AS n_ids, sum(n)::BIGINT AS n,
       sum(sum(n)) OVER (PARTITION BY side ORDER BY part) / (SELECT count(*) FROM valid)
           AS cumulative_share
FROM ranked GROUP BY side, part
"""


def dense_rating_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 10-core: users and movies with at least ten pairs each after pruning the rest.

    This part of the matrix is dense enough to learn similarities and latent factors. Returns one
    row per ``side`` and ``id`` in the core, with its pair count ``n`` within the core.
    """
    return density.compute_k_core(read_valid_ratings(spark, data_dir))


def monthly_rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate rating counts, active users, new users and mean ratings by UTC month.

    Tracks service growth and user sentiment. Returns one row per ``month``: ``n``, ``n_users``,
    ``n_new_users`` (first-time raters), ``avg_rating``, and ``avg_rating_12m`` over the trailing
    twelve calendar months, including that month.
    """
    return trends.by_month(read_valid_ratings(spark, data_dir))


MONTHLY_RATING_TREND_SQL = f"""
WITH {sql.VALID_CTE},
used AS (
    SELECT *, date_trunc('month', {sql.RATED_AT})::DATE AS month,
           month = min(month) OVER (PARTITION BY user_id) AS is_first
    FROM valid WHERE {sql.HAS_VALID_TIMESTAMP})
SELECT month, count(*) AS n, count(DISTINCT user_id) AS n_users,
       count(DISTINCT user_id) FILTER (is_first) AS n_new_users, avg(rating) AS avg_rating,
       sum(sum(rating)) OVER twelve / sum(count(*)) OVER twelve AS avg_rating_12m
FROM used GROUP BY month
WINDOW twelve AS (ORDER BY month RANGE BETWEEN INTERVAL 11 MONTHS PRECEDING AND CURRENT ROW)
"""


def rating_by_movie_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ratings by the movie's age in years at the time of rating.

    Shows whether older movies are rated differently. Returns one row per ``age_years``: ``n``,
    ``n_movies`` and ``avg_rating``. Negative ages are kept because they reveal data quality issues.
    """
    return trends.ratings_by_movie_age(
        read_valid_ratings(spark, data_dir), inputs.movies(spark, data_dir)
    )


RATING_BY_MOVIE_AGE_SQL = f"""
WITH {sql.RATED_CTE}
SELECT (year({sql.RATED_AT}) - {sql.RELEASE_YEAR})::INTEGER AS age_years, count(*) AS n,
       count(DISTINCT movie_id) AS n_movies, avg(rating) AS avg_rating
FROM rated WHERE age_years IS NOT NULL GROUP BY age_years
"""
