"""Streaming movie aggregates: all-time movie effects and the most-rated movies per day."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from halfstar.functions.times import to_utc_date
from halfstar.models.effects import DEFAULT_PENALTY, with_movie_effect
from halfstar.operators.joins import Lookup, attach, union_by_name
from halfstar.operators.ordering import top_rows_per_group
from halfstar.operators.rankings import LIST_LENGTH
from halfstar.operators.totals import avg_rating, roll_up_totals, rating_totals
from halfstar.sources.scratch import materialize
from halfstar.sources.store import Commit, Table
from halfstar.streaming.batches import days_in, start_batches
from halfstar.streaming.feed import new_timely_events, new_valid_events

MOVIE_EFFECTS = Table(
    "movie_effects",
    "movie_id bigint, n bigint, n_new bigint, total double, avg_rating double, b_i double",
)
DAILY_TOTALS = Table(
    "daily_totals", "day date, movie_id bigint, n bigint, total double", by_day=True
)
DAILY_LEADERS = Table(
    "daily_leaders",
    "day date, position int, movie_id bigint, n bigint, avg_rating double",
    by_day=True,
)


def track_movie_effects(
    feed: DataFrame,
    history: DataFrame,
    output_dir: str,
    lam: float = DEFAULT_PENALTY,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Update ``MOVIE_EFFECTS`` to match a fit on the valid ratings in ``history`` and ``feed``.

    ``history`` is read only on the first run. Each micro-batch changes the global mean and thus
    every effect, so the whole table (one row per movie) is rewritten. Only movies rated in the
    batch are shuffled.
    """

    def write_effects(commit: Commit, movie_totals: DataFrame) -> None:
        effects = with_movie_effect(movie_totals, lam).withColumn(
            "avg_rating", avg_rating()
        )
        commit.write(MOVIE_EFFECTS, effects.drop("mu"))

    def initialize(commit: Commit) -> None:
        write_effects(
            commit,
            rating_totals(history, "movie_id").withColumn(
                "n_new", F.lit(0).cast("bigint")
            ),
        )

    def process_batch(batch_df: DataFrame, commit: Commit) -> None:
        batch_totals = rating_totals(
            new_valid_events(batch_df, commit), "movie_id"
        ).withColumn("n_new", F.col("n"))
        batch_totals, stored_totals = Lookup.build(
            batch_totals, "movie_id"
        ), commit.store.read(MOVIE_EFFECTS)
        stored_totals = stored_totals.select(*batch_totals.rows.columns)
        affected_totals, unchanged_totals = (
            attach(stored_totals, batch_totals.select(), how=how)
            for how in ("semi", "anti")
        )
        sum_exprs = (F.sum(name).alias(name) for name in ("n", "n_new", "total"))
        write_effects(
            commit,
            union_by_name(
                unchanged_totals,
                union_by_name(affected_totals, batch_totals.rows)
                .groupBy("movie_id")
                .agg(*sum_exprs),
            ),
        )

    return start_batches(
        "track_movie_effects",
        feed,
        output_dir,
        process_batch,
        trigger_interval,
        initialize,
    )


def track_daily_leaders(
    feed: DataFrame,
    output_dir: str,
    k: int = LIST_LENGTH,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain ``DAILY_LEADERS``: top ``k`` movies by on-time event count per UTC rating date."""

    def process_batch(batch_df: DataFrame, commit: Commit) -> None:
        events = new_timely_events(batch_df, commit).withColumn(
            "day", to_utc_date(F.col("ts_epoch"))
        )
        stored_totals = commit.store.read(DAILY_TOTALS, days_in(events))
        keys = ("day", "movie_id")
        daily_totals = materialize(
            roll_up_totals(
                union_by_name(stored_totals, rating_totals(events, *keys)), *keys
            )
        )
        top_movies = top_rows_per_group(
            daily_totals, ["day"], [F.desc("n"), "movie_id"], k
        )
        commit.write_all(
            {
                DAILY_TOTALS: daily_totals,
                DAILY_LEADERS: top_movies.select(
                    "day", "position", "movie_id", "n", avg_rating()
                ),
            }
        )

    return start_batches(
        "track_daily_leaders", feed, output_dir, process_batch, trigger_interval
    )
