"""Table joins, data preparation and data quality checks."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.functions.times import rated_at
from halfstar.functions.titles import strip_year_suffix, release_year
from halfstar.operators import cleaning, profile
from halfstar.plans import ingest, upkeep
from halfstar.queries import inputs, sql
from halfstar.sources import text
from halfstar.sources.scratch import scratch_path
from halfstar.sources.tables import read_table, read_valid_ratings


def cast_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse ``movie_lines`` into typed columns; non-numeric ids become null.

    Previews how a dataset release will be parsed before it is merged. Columns: ``line``,
    ``movie_id``, ``title`` and ``genres``.
    """
    return text.parse_movie_lines(
        read_table(spark, data_dir, "movie_lines").select("line")
    )


TYPED_MOVIE_LINES_SQL = """
SELECT line, CASE WHEN has_id THEN trim(fields[1])::BIGINT END AS movie_id,
       coalesce(fields[2], '') AS title, coalesce(array_to_string(fields[3:], '::'), '') AS genres
FROM (SELECT line, string_split(line, '::') AS fields,
             regexp_full_match(trim(fields[1], ' '), '[0-9]{1,18}') AS has_id
      FROM movie_lines)
"""


def join_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join the ratings to the movie catalog to add title and genres.

    Unmatched ratings are kept with null title and genres. Columns: ``user_id``, ``movie_id``,
    ``rating``, ``ts_epoch``, ``title`` and ``genres``.
    """
    ratings = read_valid_ratings(spark, data_dir)
    return cleaning.with_catalog(ratings, inputs.movies(spark, data_dir))


JOIN_CATALOG_SQL = (
    f"WITH {sql.RATED_CTE} SELECT {sql.COLUMNS}, title, genres FROM rated"
)


def extract_release_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the release year from the end of each movie title, if present.

    The catalog has no separate release date column. Columns: ``movie_id``, ``title``
    and ``year``.
    """
    return inputs.movies(spark, data_dir).select(
        "movie_id", "title", release_year().alias("year")
    )


RELEASE_YEARS_SQL = f"SELECT movie_id, title, {sql.RELEASE_YEAR} AS year FROM movies"


def strip_title_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove the year suffix from each movie title.

    The title is not trimmed, so the space before the parenthesis remains. Columns: ``movie_id``
    and ``title``.
    """
    return inputs.movies(spark, data_dir).select(
        "movie_id", strip_year_suffix().alias("title")
    )


TITLES_WITHOUT_YEAR_SQL = (
    f"SELECT movie_id, {sql.TITLE_WITHOUT_YEAR} AS title FROM movies"
)


def epoch_to_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a UTC timestamp to each rating, null if ``ts_epoch`` is missing or out of range.

    The result is independent of the session time zone. Columns: ``user_id``, ``movie_id``,
    ``rating``, ``ts_epoch`` and ``rated_at``.
    """
    return read_valid_ratings(spark, data_dir).withColumn("rated_at", rated_at())


RATING_TIMESTAMPS_SQL = (
    f"WITH {sql.VALID_CTE} SELECT *, {sql.RATED_AT} AS rated_at FROM valid"
)


def prepare_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the ratings enriched with UTC timestamp, genres, release year and year-stripped title.

    The denormalized ``prepared`` table needs no further joins or parsing. Columns: ``user_id``,
    ``movie_id``, ``rating``, ``rated_at``, ``genres``, ``year`` and ``title``. Invalid rows go to
    ``rejected_ratings``, and ``title_check`` counts the titles without a year.
    """
    ratings = read_table(spark, data_dir, "ratings")
    movies = inputs.movies(spark, data_dir)
    return ingest.build_prepared_ratings(
        ratings, movies, output_dir or scratch_path(spark)
    )


PREPARED_RATINGS_SQL = f"""
WITH {sql.RATED_CTE}
SELECT user_id, movie_id, rating, {sql.RATED_AT} AS rated_at, genres, {sql.RELEASE_YEAR} AS year,
       {sql.TITLE_WITHOUT_YEAR} AS title
FROM rated
"""


def filter_release_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prepared ratings of movies released after 1970.

    Earlier years have too few movies to compare. Columns: ``user_id``, ``movie_id``, ``rating``,
    ``rated_at``, ``genres``, ``year`` and ``title``.
    """
    catalog = cleaning.prepare_catalog(inputs.movies(spark, data_dir))
    return cleaning.filter_released_after(
        cleaning.prepare(read_valid_ratings(spark, data_dir), catalog)
    )


RATINGS_AFTER_1970_SQL = f"SELECT * FROM ({PREPARED_RATINGS_SQL}) WHERE year > 1970"


def title_format_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the movie title of every rating ends with a year in parentheses.

    Non-matching titles get a null release year. Returns one row with the rating counts ``n`` and
    ``n_matching``, the distinct movie count ``n_failing_movies``, and ``all_match``.
    """
    return profile.check_title_format(inputs.load_movie_stats(spark, data_dir))


TITLE_FORMAT_CHECK_SQL = f"""
WITH {sql.RATED_CTE}
SELECT count(*) AS n, count(year) AS n_matching,
       count(DISTINCT movie_id) FILTER (year IS NULL) AS n_failing_movies,
       count(year) = count(*) AS all_match
FROM (SELECT movie_id, {sql.RELEASE_YEAR} AS year FROM rated)
"""


def ratings_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicates and rows with an invalid rating, invalid timestamp or unknown movie.

    Run this on a new dataset before relying on a model trained on it. One row per ``check_name``
    with ``n_failed`` and the total ``n_rows``. An input row can fail several checks.
    """
    return cleaning.audit_data_quality(
        read_table(spark, data_dir, "ratings"), inputs.movies(spark, data_dir)
    )


QUALITY_AUDIT_SQL = f"""
SELECT check_name, n_failed, n_rows FROM (UNPIVOT (
    SELECT count(*) AS n_rows,
           count(*) FILTER (rating IS NULL OR isnan(rating)) AS missing_rating,
           count(*) FILTER (NOT isnan(rating) AND NOT {sql.IS_VALID}) AS rating_out_of_range,
           count(*) FILTER (ts_epoch IS NULL) AS missing_time,
           count(*) FILTER (NOT {sql.HAS_VALID_TIMESTAMP}) AS time_out_of_range,
           count(*) FILTER (movies.movie_id IS NULL) AS unknown_movie,
           count(*) FILTER (year({sql.RATED_AT}) < {sql.RELEASE_YEAR}) AS before_release,
           count(*) - count(DISTINCT ({sql.COLUMNS})) AS repeated_row,
           count(*) - count(DISTINCT (user_id, movie_id)) AS repeated_pair
    FROM ratings LEFT JOIN movies USING (movie_id)
) ON COLUMNS(* EXCLUDE n_rows) INTO NAME check_name VALUE n_failed)
"""


def latest_rating_per_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate to the latest rating per user-movie pair, breaking ties by highest rating.

    Users can re-rate a movie, but the rating matrix holds one value per pair.
    Columns: ``user_id``, ``movie_id``, ``rating``, ``ts_epoch`` and ``n_versions``.
    """
    return cleaning.get_latest_ratings(read_valid_ratings(spark, data_dir))


LATEST_RATINGS_SQL = f"""
WITH {sql.VALID_CTE}
SELECT *, count(*) OVER (PARTITION BY user_id, movie_id) AS n_versions FROM valid
QUALIFY row_number() OVER (
    PARTITION BY user_id, movie_id ORDER BY ts_epoch DESC NULLS LAST, rating DESC) = 1
"""


def merge_rating_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Initialize the ``current`` table from historical ratings, then upsert ``rating_feed``.

    A late-arriving event never overwrites a newer rating. Columns: ``user_id``, ``movie_id``,
    ``rating``, ``ts_epoch`` and the source ``event_id`` (null for historical rows).
    """
    table_dir = output_dir or scratch_path(spark)
    upkeep.init_current_ratings(read_table(spark, data_dir, "ratings"), table_dir)
    return upkeep.merge_feed(read_table(spark, data_dir, "rating_feed"), table_dir)


MERGED_RATINGS_SQL = f"""
WITH {sql.VALID_CTE}, {sql.EVENTS_CTE}
SELECT {sql.COLUMNS}, event_id FROM (FROM valid UNION ALL BY NAME FROM events)
QUALIFY row_number() OVER (
    PARTITION BY user_id, movie_id
    ORDER BY ts_epoch DESC NULLS LAST, event_id DESC NULLS LAST, rating DESC) = 1
"""
