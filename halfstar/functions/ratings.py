"""Column expressions for rating data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RATING_KEY = ("user_id", "movie_id")
RATING_TYPES = {
    "user_id": "bigint",
    "movie_id": "bigint",
    "rating": "double",
    "ts_epoch": "bigint",
}
RATING_COLUMNS = tuple(RATING_TYPES)

# The rating scale, in stars.
MIN_RATING = 0.0
MAX_RATING = 5.0
RATING_SCALE = tuple(
    step / 2 for step in range(int(2 * MIN_RATING), int(2 * MAX_RATING) + 1)
)


def drop_timestamps(ratings: DataFrame) -> DataFrame:
    """Select only the key and rating, for jobs that split ratings and do not need timestamps.

    Timestamps account for much of a split's storage. They only break ties between otherwise
    identical rows, so dropping them does not change the users, movies or ratings in any subset.
    """
    return ratings.select(*RATING_KEY, "rating")


def get_rating_columns(df: DataFrame) -> tuple[str, ...]:
    """Return the rating column names, including ``ts_epoch`` only if ``df`` has it."""
    return (
        RATING_COLUMNS
        if "ts_epoch" in map(str.lower, df.columns)
        else (*RATING_KEY, "rating")
    )


def has_valid_rating() -> Column:
    """Check that ``rating`` is in range. Never null; NaN fails because Spark sorts it highest."""
    rating = F.col("rating")
    return rating.isNotNull() & rating.between(MIN_RATING, MAX_RATING)


def is_missing(column: str) -> Column:
    """Check whether a numeric column is null or NaN."""
    return F.col(column).isNull() | F.isnan(column)


def to_half_stars(value: Column) -> Column:
    """Convert a value to the nearest integer number of half stars, rounding ties up."""
    return F.floor(value * 2 + 0.5)


def explode_movie_and_user_ids() -> Column:
    """Unpivot the ids into two ``(side, id)`` rows, to group by movie and by user in one pass."""
    return F.expr("stack(2, 'movie', movie_id, 'user', user_id) AS (side, id)")


def hash_rating_key(seed: int, tag: str, repetition: Column | int = 1) -> Column:
    """Return the hex MD5 of ``seed:tag:repetition:user:movie``, a reproducible random sort key."""
    prefix = F.concat_ws(":", F.lit(f"{seed}:{tag}"), F.lit(repetition))
    return F.md5(F.concat_ws(":", prefix, F.concat_ws(":", *RATING_KEY)))


def hex_prefix_to_int(digest: Column, n_digits: int) -> Column:
    """Parse the first ``n_digits`` hex digits of a digest as an integer."""
    return F.conv(F.substring(digest, 1, n_digits), 16, 10).cast("bigint")


def root_mean_squared_error(prediction: Column | str) -> Column:
    """Aggregate function: compute the RMSE of a prediction against ``rating``, ignoring nulls."""
    error = F.col("rating") - (
        F.col(prediction) if isinstance(prediction, str) else prediction
    )
    return F.sqrt(F.avg(error * error))


def order_by_score_desc(score_col: str) -> list[Column]:
    """Order by score descending, then by movie id, ignoring floating-point noise in the score."""
    return [round_score(score_col).desc(), F.col("movie_id").asc()]


def round_score(score_col: str) -> Column:
    """Round a score to nine decimals so that equal scores tie regardless of summation order."""
    return F.round(score_col, 9)
