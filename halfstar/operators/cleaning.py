"""Join, prepare, validate, deduplicate and upsert ratings and the movie catalog."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.genres import single_genres
from halfstar.functions.ratings import (
    RATING_KEY,
    RATING_COLUMNS,
    has_valid_rating,
    is_missing,
)
from halfstar.functions.times import has_valid_timestamp, rated_at, rating_date
from halfstar.functions.titles import strip_year_suffix, release_year
from halfstar.operators.joins import Lookup, attach, union_by_name
from halfstar.operators.totals import count_ratings_where

PREPARED_COLUMNS = (
    "user_id",
    "movie_id",
    "rating",
    "rated_at",
    "genres",
    "year",
    "title",
)

# The popularity-by-release-year analysis only covers years after this one.
RELEASE_YEAR_CUTOFF = 1970


def with_catalog(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Add each rating's title and genres; they are null if the movie is not in the catalog."""
    return attach(ratings, Lookup.of_stored(movies, "movie_id"))


def prepare_catalog(movies: DataFrame) -> Lookup:
    """Build a catalog lookup, splitting the year from the title per movie instead of per rating."""
    return Lookup.of_stored(movies, "movie_id").select(
        "genres", release_year().alias("year"), strip_year_suffix().alias("title")
    )


def build_genre_lookup(movies: DataFrame) -> Lookup:
    """Build a lookup of genres as the array ``names``, split per movie instead of per rating."""
    return Lookup.build(
        movies.select("movie_id", single_genres().alias("names")), "movie_id"
    )


def prepare(ratings: DataFrame, catalog: Lookup) -> DataFrame:
    """Add a UTC timestamp and the ``prepare_catalog`` columns, placing any extra columns first."""
    extra_columns = [name for name in ratings.columns if name not in RATING_COLUMNS]
    joined = attach(ratings, catalog).withColumn("rated_at", rated_at())
    return joined.select(*extra_columns, *PREPARED_COLUMNS)


def filter_released_after(df: DataFrame, year: int = RELEASE_YEAR_CUTOFF) -> DataFrame:
    """Keep rows whose ``year`` is non-null and strictly later than the given year."""
    return df.filter(F.col("year") > year)


def rejected_ratings(df: DataFrame) -> DataFrame:
    """Return the rows without a valid rating, each with its rejection ``reason``."""
    reason = F.when(is_missing("rating"), "missing_rating").otherwise(
        "rating_out_of_range"
    )
    return df.filter(~has_valid_rating()).withColumn("reason", reason)


def audit_data_quality(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return the failed and total row counts for each data quality check."""
    # Reducing rows to distinct rows, pairs and (movie, year) keeps every step pre-aggregated
    # and leaves a hot movie with one row per year before the catalog join.
    row_checks = {
        "missing_rating": is_missing("rating"),
        "rating_out_of_range": ~is_missing("rating") & ~has_valid_rating(),
        "missing_time": F.col("ts_epoch").isNull(),
        "time_out_of_range": ~has_valid_timestamp(),
    }
    catalog = movies.select(
        "movie_id", release_year().alias("year"), F.lit(True).alias("listed")
    )
    failure_counts = (
        ratings.groupBy("movie_id", F.year(rating_date()).alias("rated_in"))
        .agg(
            F.count("*").alias("n"),
            *(F.count_if(c).alias(k) for k, c in row_checks.items()),
        )
        .join(catalog, "movie_id", "left")
        .agg(
            *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in row_checks),
            count_ratings_where(F.col("listed").isNull()).alias("unknown_movie"),
            count_ratings_where(F.col("rated_in") < F.col("year")).alias(
                "before_release"
            ),
            count_ratings_where(F.lit(True)).alias("n_rows"),
        )
    )
    duplicate_counts = {
        name: F.col("n_rows")
        - ratings.select(*columns).distinct().agg(F.count("*")).scalar()
        for name, columns in {
            "repeated_row": RATING_COLUMNS,
            "repeated_pair": RATING_KEY,
        }.items()
    }
    checks = failure_counts.withColumns(duplicate_counts).unpivot(
        "n_rows", None, "check_name", "n_failed"
    )
    return checks.select("check_name", "n_failed", "n_rows")


def get_latest_ratings(ratings: DataFrame) -> DataFrame:
    """Return the latest rating per (user, movie) pair, breaking ties by the highest rating."""
    latest = F.max(F.struct("ts_epoch", "rating")).alias("newest")
    return (
        ratings.groupBy(*RATING_KEY)
        .agg(latest, F.count("*").alias("n_versions"))
        .select(*RATING_KEY, "newest.rating", "newest.ts_epoch", "n_versions")
    )


def deduplicate_events(events: DataFrame, seen_events: DataFrame) -> DataFrame:
    """Deduplicate events and drop those whose ``event_id`` is already in ``seen_events``.

    Assumes redelivered events are identical rows and ids in ``seen_events`` are unique. That table
    can be far larger than a batch, so it is scanned for the batch's ids instead of being shuffled.
    """
    if seen_events.isEmpty():
        return events.distinct()
    batch_ids = Lookup.build(events.select("event_id").distinct(), "event_id")
    duplicate_ids = attach(seen_events.select("event_id"), batch_ids, how="semi")
    return events.distinct().join(duplicate_ids, "event_id", "anti")


def upsert_ratings(current: DataFrame, events: DataFrame) -> DataFrame:
    """Upsert events into the current ratings, where historical rows have a null ``event_id``.

    Keeps the latest rating per (user, movie) pair. Timestamp ties are broken by the greater event
    id, and any event takes precedence over a historical row. Because this is a max aggregation,
    the upsert is idempotent and independent of event order and batching.
    """
    event_keys = Lookup.build(events.select(*RATING_KEY).distinct(), *RATING_KEY)
    unmatched, matched = (
        attach(current, event_keys, how=how) for how in ("anti", "semi")
    )
    return union_by_name(
        unmatched,
        get_latest_events(union_by_name(matched, events.select(*current.columns))),
    )


def get_latest_events(events: DataFrame) -> DataFrame:
    """Return the latest event per (user, movie) pair, breaking ties as in ``upsert_ratings``."""
    latest = F.max(F.struct("ts_epoch", "event_id", "rating")).alias("winner")
    latest_df = events.groupBy(*RATING_KEY).agg(latest)
    return latest_df.select(
        *RATING_KEY, "winner.rating", "winner.ts_epoch", "winner.event_id"
    )


def upsert_catalog(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert a release into the catalog, adding a ``status`` per movie. No movie is deleted."""
    text_columns = ("title", "genres")
    old = existing.select("movie_id", F.struct(*text_columns).alias("old"))
    new = updates.select("movie_id", F.struct(*text_columns).alias("new"))
    # A text file cannot distinguish null from an empty string.
    old_normalized = F.struct(
        *(F.coalesce(f"old.{name}", F.lit("")).alias(name) for name in text_columns)
    )
    status = (
        F.when(F.col("old").isNull(), "inserted")
        .when(F.col("new").isNull(), "absent")
        .when(old_normalized == F.col("new"), "unchanged")
        .otherwise("updated")
    )
    is_changed = F.col("status").isin("inserted", "updated")
    return (
        old.join(new, "movie_id", "full")
        .withColumn("status", status)
        .withColumn("kept", F.when(is_changed, F.col("new")).otherwise(F.col("old")))
        .select("movie_id", "kept.*", "status")
    )
