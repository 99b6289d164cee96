"""Incremental sessionization of user rating events that may arrive out of order."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from halfstar.functions.times import to_utc_date
from halfstar.operators.joins import Lookup, attach, union_by_name
from halfstar.operators.totals import avg_rating
from halfstar.sources.store import Commit, Table
from halfstar.streaming.batches import start_batches
from halfstar.streaming.feed import new_timely_events

# Session changelog: ``change`` is 1 for an insert and -1 for a retraction, written when the session
# is merged into a longer one. Both rows are partitioned by the session's end date.
SESSION_LOG = Table(
    "sessions",
    "user_id bigint, start_epoch bigint, end_epoch bigint, n bigint, total double,"
    " change bigint, day date",
    appended=True,
    by_day=True,
)
_SESSION_COLUMNS = ("user_id", "start_epoch", "end_epoch", "n", "total")

MAX_GAP_SECONDS = 1800


def track_sessions(
    feed: DataFrame,
    output_dir: str,
    max_gap: int = MAX_GAP_SECONDS,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Sessionize on-time events into ``SESSION_LOG``, splitting on gaps over ``max_gap`` seconds.

    Open sessions are included. An event can only extend or merge sessions that end at most
    ``max_gap`` before it, so earlier partitions are skipped. Each batch recomputes only its own
    users' sessions and writes only the changes. Read the log with ``get_current_sessions``.
    """

    def process_batch(batch_df: DataFrame, commit: Commit) -> None:
        intervals = new_timely_events(batch_df, commit).selectExpr(
            "user_id",
            "ts_epoch AS start_epoch",
            "ts_epoch AS end_epoch",
            "1L AS n",
            "rating AS total",
        )
        (first_day,) = intervals.agg(
            to_utc_date(F.min("start_epoch") - max_gap)
        ).first()
        if first_day is None:
            return
        affected_days = [
            day for day in commit.store.days(SESSION_LOG) if day >= first_day
        ]
        changelog = commit.store.read(SESSION_LOG, affected_days)
        users = Lookup.build(intervals.select("user_id").distinct(), "user_id")
        existing = _aggregate_net_changes(attach(changelog, users, how="semi")).drop(
            "change"
        )
        merged = merge_intervals(union_by_name(intervals, existing), max_gap)
        inserts = merged.selectExpr("*", "1 change")
        retractions = existing.selectExpr("*", "-1 change")
        changes = _aggregate_net_changes(union_by_name(inserts, retractions))
        commit.write(
            SESSION_LOG, changes.withColumn("day", to_utc_date(F.col("end_epoch")))
        )

    return start_batches(
        "track_sessions", feed, output_dir, process_batch, trigger_interval
    )


def get_current_sessions(changelog: DataFrame) -> DataFrame:
    """Return the unretracted sessions in ``SESSION_LOG``, each with its ``avg_rating``."""
    return (
        _aggregate_net_changes(changelog)
        .select(*_SESSION_COLUMNS, avg_rating())
        .drop("total")
    )


def _aggregate_net_changes(changelog: DataFrame) -> DataFrame:
    return (
        changelog.groupBy(*_SESSION_COLUMNS)
        .agg(F.sum("change").alias("change"))
        .filter("change != 0")
    )


def merge_intervals(intervals: DataFrame, max_gap: int = MAX_GAP_SECONDS) -> DataFrame:
    """Merge each user's time intervals that overlap or are at most ``max_gap`` seconds apart.

    Intervals that start in the same ``max_gap``-second slot always merge. Pre-aggregating them
    limits the window input to one row per slot, regardless of how many events a user sends.
    """

    def aggregate_intervals(df: DataFrame, group_col: str) -> DataFrame:
        return df.groupBy("user_id", group_col).agg(
            F.min("start_epoch").alias("start_epoch"),
            F.max("end_epoch").alias("end_epoch"),
            F.sum("n").alias("n"),
            F.sum("total").alias("total"),
        )

    slots = aggregate_intervals(
        intervals.withColumn("slot", F.floor(F.col("start_epoch") / max_gap)), "slot"
    )
    user_window = Window.partitionBy("user_id").orderBy("slot")
    prev_max_end = F.max("end_epoch").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    sessionized = slots.withColumn(
        "opens", F.col("start_epoch") - prev_max_end > max_gap
    ).withColumn("session", F.count_if("opens").over(user_window))
    return aggregate_intervals(sessionized, "session").drop("session")
