"""Streaming ingestion of ratings from text files or the event feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from halfstar.functions.ratings import RATING_COLUMNS, has_valid_rating
from halfstar.operators import cleaning
from halfstar.operators.joins import union_by_name
from halfstar.sources import text
from halfstar.sources.store import Commit, Table
from halfstar.sources.tables import RATING_SCHEMA
from halfstar.streaming.batches import start_batches
from halfstar.streaming.feed import EVENT_SCHEMA, new_events

RATINGS = Table("ratings", RATING_SCHEMA, appended=True)
REJECTED_LINES = Table(
    "rejected_lines", "file_name string, line string, reason string", appended=True
)
LEDGER = Table(
    "ledger",
    "file_name string, n_lines bigint, n_loaded bigint, n_rejected bigint, total double,"
    " avg_rating double",
)

PREPARED = Table(
    "prepared",
    "event_id bigint, user_id bigint, movie_id bigint, rating double, rated_at timestamp_ntz,"
    " genres string, year int, title string",
    appended=True,
)
REJECTED_EVENTS = Table(
    "rejected_events", f"{EVENT_SCHEMA}, reason string", appended=True
)


def load_rating_files(
    lines: DataFrame, output_dir: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Route streamed lines to ``RATINGS`` or ``REJECTED_LINES``, with file stats in ``LEDGER``."""

    def process_batch(batch_df: DataFrame, commit: Commit) -> None:
        line_stats = text.parse_rating_lines(batch_df).selectExpr(
            "file_name",
            "1L AS n_lines",
            "bigint(status = 'ok') AS n_loaded",
            "rating AS total",
        )
        file_stats = (
            union_by_name(
                line_stats, commit.store.read(LEDGER).select(*line_stats.columns)
            )
            .groupBy("file_name")
            .agg(
                *(F.sum(name).alias(name) for name in ("n_lines", "n_loaded", "total"))
            )
            .withColumn("n_rejected", F.col("n_lines") - F.col("n_loaded"))
            .withColumn("avg_rating", F.try_divide("total", "n_loaded"))
        )
        commit.write_all(
            {
                RATINGS: text.parse_valid_ratings(batch_df),
                REJECTED_LINES: text.rejected_rating_lines(batch_df),
                LEDGER: file_stats,
            }
        )

    return start_batches(
        "load_rating_files", lines, output_dir, process_batch, trigger_interval
    )


def prepare_events(
    feed: DataFrame,
    movies: DataFrame,
    output_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append each event exactly once to ``PREPARED`` or ``REJECTED_EVENTS``, even if it is late."""
    catalog = cleaning.prepare_catalog(movies)

    def process_batch(batch_df: DataFrame, commit: Commit) -> None:
        events = new_events(batch_df, commit)
        valid_events = events.filter(has_valid_rating()).select(
            "event_id", *RATING_COLUMNS
        )
        commit.write_all(
            {
                PREPARED: cleaning.prepare(valid_events, catalog),
                REJECTED_EVENTS: cleaning.rejected_ratings(events),
            }
        )

    return start_batches(
        "prepare_events", feed, output_dir, process_batch, trigger_interval
    )
