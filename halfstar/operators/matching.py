"""Forward as-of join that matches each request to the next event for the same user and movie.

A range join would match every request with every event of a hot (user, movie) pair. Instead,
requests and events are unioned into one timeline per pair and the next event is backfilled: first
within each minute, then across minutes, so no window partition holds all of a pair's timestamps.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from halfstar.functions.ratings import RATING_KEY
from halfstar.operators.joins import Lookup, attach
from halfstar.sources.scratch import materialize

MICROS_PER_SECOND = 1_000_000


def match_requests_to_events(
    requests: DataFrame, events: DataFrame, tolerance_seconds: int
) -> DataFrame:
    """Match each request to its pair's earliest event within the next ``tolerance_seconds``.

    Adds ``event_id``, ``rating`` and ``answered_at`` (the event's receive time in epoch
    microseconds). Both bounds are inclusive, and ties go to the lowest event ID.
    ``requests`` must be materialized.
    """
    timed_requests = requests.withColumn("at", F.unix_micros("requested_at"))
    matches = (
        _backfill_next_event(
            _build_timeline(timed_requests.select(*RATING_KEY, "at").dropna(), events)
        )
        .filter(
            F.col("answer.at") - F.col("at") <= tolerance_seconds * MICROS_PER_SECOND
        )
        .selectExpr(
            *RATING_KEY,
            "at",
            "answer.at AS answered_at",
            "answer.event_id",
            "answer.rating",
        )
    )
    return attach(timed_requests, Lookup.build(matches, *RATING_KEY, "at")).drop("at")


def _build_timeline(requests: DataFrame, events: DataFrame) -> DataFrame:
    """Return one row per requested pair and timestamp ``at``.

    ``answer`` is the first event at that timestamp, and ``is_asked`` marks request timestamps.
    """
    requested_pairs = Lookup.build(requests.select(*RATING_KEY).distinct(), *RATING_KEY)
    candidate_events = (
        attach(events, requested_pairs, how="semi")
        .withColumn("at", F.unix_micros("received_at"))
        .select(*RATING_KEY, "at", F.struct("at", "event_id", "rating").alias("answer"))
    )
    timeline = (
        candidate_events.unionByName(requests, allowMissingColumns=True)
        .groupBy(*RATING_KEY, "at")
        .agg(
            F.min("answer").alias("answer"),
            F.bool_or(F.col("answer").isNull()).alias("is_asked"),
        )
    )
    minute = F.floor(F.col("at") / (60 * MICROS_PER_SECOND))
    return materialize(timeline).withColumn("minute", minute)


def _backfill_next_event(timeline: DataFrame) -> DataFrame:
    """Return each request timestamp with the first event at or after it in ``answer``."""
    within_minute_window = Window.partitionBy(*RATING_KEY, "minute").orderBy(
        F.desc("at")
    )
    pair_window = Window.partitionBy(*RATING_KEY).orderBy(F.desc("minute"))
    later_minutes_window = pair_window.rowsBetween(Window.unboundedPreceding, -1)
    next_events = (
        timeline.groupBy(*RATING_KEY, "minute")
        .agg(F.min("answer").alias("first"))
        .select(
            *RATING_KEY,
            "minute",
            F.min("first").over(later_minutes_window).alias("later"),
        )
    )
    return (
        timeline.withColumn("answer", F.min("answer").over(within_minute_window))
        .filter("is_asked")
        .join(next_events, [*RATING_KEY, "minute"])
        .withColumn("answer", F.coalesce("answer", "later"))
    )
