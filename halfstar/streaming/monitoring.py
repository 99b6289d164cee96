"""Monitor a deployed model by evaluating it against incoming ratings."""

from collections.abc import Callable
from datetime import date, timedelta
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from halfstar.functions.ratings import RATING_KEY, has_valid_rating
from halfstar.functions.times import SECONDS_PER_DAY, to_utc_date
from halfstar.models.effects import EffectsModel
from halfstar.operators.joins import Lookup, attach, union_by_name
from halfstar.operators.matching import match_requests_to_events
from halfstar.sources.scratch import materialize
from halfstar.sources.store import Commit, Table
from halfstar.sources.tables import SCHEMAS
from halfstar.streaming.batches import days_in, start_batches
from halfstar.streaming.feed import EVENTS, new_valid_events

DAILY_ERRORS = Table(
    "daily_errors",
    "day date, n bigint, n_cold bigint, mae double, rmse double, absolute double, squares double",
)

# One row per request, plus one whenever an earlier rating matches. Partitioned by request date.
OUTCOME_LOG = Table(
    "outcomes",
    f"{SCHEMAS['score_requests']}, day date, answered_at bigint, event_id bigint, rating double",
    appended=True,
    by_day=True,
)
_LABEL_COLUMNS = ("answered_at", "event_id", "rating")


def track_daily_errors(
    feed: DataFrame,
    get_model: Callable[[], EffectsModel],
    output_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain ``DAILY_ERRORS`` by UTC arrival date. Effects for unseen ids default to 0.

    The model is loaded on the first run and snapshotted to ``output_dir``, so the same model is
    evaluated after a restart.
    """
    sum_columns = ("n", "n_cold", "absolute", "squares")

    def initialize(commit: Commit) -> None:
        commit.write_all(get_model().tables())

    @cache
    def load_model_snapshot() -> EffectsModel:
        return EffectsModel.load(feed.sparkSession, output_dir)

    def process_batch(batch_df: DataFrame, commit: Commit) -> None:
        errors = (
            load_model_snapshot()
            .residuals(new_valid_events(batch_df, commit))
            .selectExpr(
                "day",
                "1L AS n",
                "bigint(pred IS NULL) AS n_cold",
                "abs(residual) AS absolute",
                "residual * residual AS squares",
            )
        )
        daily_errors = (
            union_by_name(
                errors, commit.store.read(DAILY_ERRORS).select(*errors.columns)
            )
            .groupBy("day")
            .agg(*(F.sum(name).alias(name) for name in sum_columns))
            .selectExpr("*", "absolute / n AS mae", "sqrt(squares / n) AS rmse")
        )
        commit.write(DAILY_ERRORS, daily_errors)

    return start_batches(
        "track_daily_errors",
        feed,
        output_dir,
        process_batch,
        trigger_interval,
        initialize,
    )


def track_request_outcomes(
    requests: DataFrame,
    feed: DataFrame,
    output_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Label each request with the first valid rating for its user and movie within one day.

    Requests are appended to ``OUTCOME_LOG`` immediately and updated whenever an earlier matching
    rating arrives, so either stream may lag the other. A micro-batch reprocesses only requests for
    the user-movie pairs it has ratings for, and writes only changes. Read the log with
    ``get_current_outcomes``.
    """

    def process_batch(batch_df: DataFrame, commit: Commit) -> None:
        store = commit.store
        is_request = F.col("request_id").isNotNull()
        events = new_valid_events(
            batch_df.filter(~is_request).select(*feed.columns), commit
        )
        new_requests = batch_df.filter(is_request).select(*requests.columns)
        new_requests = materialize(
            new_requests.withColumn("day", to_utc_date(F.unix_seconds("requested_at")))
        )
        stored_events = store.read(
            EVENTS, _add_shifted_days(days_in(new_requests), 1)
        ).filter(has_valid_rating())
        outcomes = match_requests_to_events(
            new_requests, union_by_name(events, stored_events), SECONDS_PER_DAY
        )
        outcome_log = store.read(OUTCOME_LOG, _add_shifted_days(days_in(events), -1))
        if not outcome_log.isEmpty():
            outcomes = union_by_name(
                outcomes, _get_outcome_updates(outcome_log, events)
            )
        commit.write(OUTCOME_LOG, outcomes)

    combined_stream = requests.unionByName(feed, allowMissingColumns=True)
    return start_batches(
        "track_request_outcomes",
        combined_stream,
        output_dir,
        process_batch,
        trigger_interval,
    )


def get_current_outcomes(outcome_log: DataFrame) -> DataFrame:
    """Deduplicate ``OUTCOME_LOG`` to one row per request, keeping the earliest label."""
    request_columns = outcome_log.drop(*_LABEL_COLUMNS).columns
    return (
        outcome_log.groupBy(*request_columns)
        .agg(F.min(_build_label_struct()).alias("answer"))
        .select(*request_columns, "answer.*")
    )


def _get_outcome_updates(outcome_log: DataFrame, events: DataFrame) -> DataFrame:
    """Return logged requests for which the new events provide a first or an earlier label."""
    rated_pairs = Lookup.build(events.select(*RATING_KEY).distinct(), *RATING_KEY)
    affected_requests = get_current_outcomes(
        attach(outcome_log, rated_pairs, how="semi")
    ).withColumn("so_far", _build_label_struct())
    matched_requests = match_requests_to_events(
        materialize(affected_requests.drop(*_LABEL_COLUMNS)), events, SECONDS_PER_DAY
    )
    is_earlier = F.coalesce(
        _build_label_struct() < F.col("so_far"), _build_label_struct().isNotNull()
    )
    return matched_requests.filter(is_earlier).drop("so_far")


def _build_label_struct() -> Column:
    return F.when(F.isnotnull("event_id"), F.struct(*_LABEL_COLUMNS))


def _add_shifted_days(days: set[date], offset_days: int) -> set[date]:
    return days | {day + timedelta(offset_days) for day in days}
