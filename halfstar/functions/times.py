"""Convert epoch seconds to UTC dates and timestamps, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400
MAX_EPOCH_SECONDS = 253_402_300_799  # 9999-12-31 23:59:59 UTC


def has_valid_timestamp() -> Column:
    """Check that ``ts_epoch`` is in the years 1970-9999, which rejects -1 and millisecond values."""
    return F.col("ts_epoch").between(0, MAX_EPOCH_SECONDS)


def to_utc_date(epoch_seconds: Column) -> Column:
    """Convert epoch seconds to a UTC date."""
    return F.date_from_unix_date(F.floor(epoch_seconds / SECONDS_PER_DAY).cast("int"))


def rating_date() -> Column:
    """Return ``ts_epoch`` as a UTC date, or null if it is invalid."""
    return to_utc_date(_valid_epoch_or_null())


def rated_at() -> Column:
    """Return ``ts_epoch`` as a ``TIMESTAMP_NTZ`` in UTC, or null if it is invalid."""
    return F.timestamp_add(
        "SECOND", _valid_epoch_or_null(), F.expr("TIMESTAMP_NTZ '1970-01-01'")
    )


def _valid_epoch_or_null() -> Column:
    return F.when(has_valid_timestamp(), F.col("ts_epoch"))
