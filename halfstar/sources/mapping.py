"""Map any table of users, items and scores to the ratings schema."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, IntegralType, TimestampNTZType

from halfstar.functions.ratings import MAX_RATING, MIN_RATING, RATING_KEY


@dataclass(frozen=True)
class ColumnMapping:
    """Source columns for the integer ids, score and optional timestamp, plus the score range."""

    user: str = "user_id"
    item: str = "movie_id"
    score: str = "rating"
    time: str | None = None
    low: float = MIN_RATING
    high: float = MAX_RATING

    def ratings(self, df: DataFrame) -> DataFrame:
        """Map rows with both ids and an in-range score to the ratings schema, without rescaling."""
        if not self.low <= self.high:
            raise ValueError("The lowest score must not lie above the highest")
        ratings = df.select(
            _cast_id(df, self.user).alias("user_id"),
            _cast_id(df, self.item).alias("movie_id"),
            _quoted_column(self.score).cast("double").alias("rating"),
            _to_epoch_seconds(df, self.time).cast("bigint").alias("ts_epoch"),
        )
        return ratings.dropna(subset=RATING_KEY).filter(
            F.col("rating").between(self.low, self.high)
        )


def _quoted_column(name: str) -> Column:
    return F.col(f"`{name.replace('`', '``')}`")


def _get_column_type(df: DataFrame, name: str) -> DataType:
    return df.select(_quoted_column(name)).schema[0].dataType


def _cast_id(df: DataFrame, name: str) -> Column:
    if not isinstance(_get_column_type(df, name), IntegralType):
        raise TypeError(f"The ids in {name!r} must be whole numbers")
    return _quoted_column(name).cast("bigint")


def _to_epoch_seconds(df: DataFrame, name: str | None) -> Column:
    """Return a column that yields epoch seconds when cast to bigint.

    Numeric values are assumed to be epoch seconds. Dates and naive timestamps are treated as UTC.
    """
    if name is None:
        return F.lit(None)
    if isinstance(_get_column_type(df, name), (DateType, TimestampNTZType)):
        epoch = F.lit("1970-01-01").cast("timestamp_ntz")
        return (_quoted_column(name).cast("timestamp_ntz") - epoch).cast(
            "interval second"
        )
    return _quoted_column(name)
