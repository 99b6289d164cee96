"""Incremental updates to the stored ratings, the movie catalog and a saved model.

Each update is a single commit and is idempotent: reapplying the same input changes nothing.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions.ratings import RATING_KEY, has_valid_rating
from halfstar.models.effects import (
    DEFAULT_PENALTY,
    EffectsModel,
    fit_user_effects,
    movie_effects,
)
from halfstar.operators import cleaning
from halfstar.operators.joins import Lookup, union_by_name
from halfstar.operators.totals import roll_up_totals, rating_totals
from halfstar.sources import text
from halfstar.sources.layers import MergeOnReadTable
from halfstar.sources.scratch import scratch_scope
from halfstar.sources.store import Commit, Store, Table
from halfstar.sources.tables import SCHEMAS

CURRENT_RATINGS = MergeOnReadTable("current", cleaning.upsert_ratings)
REJECTED_EVENTS = Table(
    "rejected_events", f"{SCHEMAS['rating_feed']}, reason string", appended=True
)

# State saved alongside the effects so that the model can be refitted without the raw ratings.
PAIR_TOTALS = Table(
    "pair_totals",
    "user_id bigint, movie_id bigint, n bigint, total double",
    appended=True,
)
MOVIE_TOTALS = Table("movie_totals", "movie_id bigint, n bigint, total double")
APPLIED_EVENTS = Table("applied_events", "event_id bigint", appended=True)


def init_current_ratings(history: DataFrame, table_dir: str) -> DataFrame:
    """Initialize ``CURRENT_RATINGS`` with the latest valid rating for each user-movie pair."""
    latest = cleaning.get_latest_ratings(history.filter(has_valid_rating())).drop(
        "n_versions"
    )
    current = latest.withColumn("event_id", F.lit(None).cast("bigint"))
    return Store(history.sparkSession, table_dir).publish(current=current)["current"]


def merge_feed(events: DataFrame, table_dir: str) -> DataFrame:
    """Upsert valid events into ``CURRENT_RATINGS`` and return the updated table.

    Invalid events are appended to ``REJECTED_EVENTS``. Selecting the latest rating is a max
    aggregation, so the upsert itself does not need to read the stored ratings.
    """
    store = Store(events.sparkSession, table_dir)
    with scratch_scope(store.spark), store.commit() as commit:
        rejected = cleaning.rejected_ratings(events)
        already_rejected = store.read(REJECTED_EVENTS)
        commit.write(
            REJECTED_EVENTS, cleaning.deduplicate_events(rejected, already_rejected)
        )
        CURRENT_RATINGS.update(
            commit, cleaning.get_latest_events(events.filter(has_valid_rating()))
        )
    return CURRENT_RATINGS.read(store)


def store_catalog(movies: DataFrame, catalog_dir: str) -> DataFrame:
    """Initialize the ``movies`` table."""
    return Store(movies.sparkSession, catalog_dir).publish(movies=movies)["movies"]


def refresh_catalog(
    spark: SparkSession, release_path: str, catalog_dir: str
) -> DataFrame:
    """Upsert a text release into ``movies`` and return the table with each movie's ``status``."""
    store = Store(spark, catalog_dir)
    lines = text.read_lines(spark, release_path)
    return store.publish(
        movies=cleaning.upsert_catalog(
            store.read("movies"), text.parse_valid_movies(lines)
        ),
        rejected_lines=text.rejected_movie_lines(lines),
    )["movies"]


def start_model(
    ratings: DataFrame, model_dir: str, lam: float = DEFAULT_PENALTY
) -> EffectsModel:
    """Fit a model on valid ratings and save it with the state that ``refresh_model`` needs."""
    store = Store(ratings.sparkSession, model_dir)
    if store.last_commit() is not None:
        raise FileExistsError(f"{model_dir} already holds a model")
    with scratch_scope(store.spark), store.commit() as commit:
        _update_model_incrementally(commit, ratings, lam)
    return EffectsModel.load(store.spark, model_dir)


def refresh_model(events: DataFrame, model_dir: str) -> EffectsModel:
    """Update the saved model with valid, unprocessed events and save it as a new version.

    The result equals a full refit. New ratings change the global mean and thus every effect, so
    user effects need one pass over the stored pair totals; movie effects need only the new events.
    """
    store = Store(events.sparkSession, model_dir)
    lam = store.read("parameters").first().lam
    if not store.has(MOVIE_TOTALS):
        raise ValueError(f"The model in {model_dir} was not saved by start_model")
    with scratch_scope(store.spark), store.commit() as commit:
        valid_events = events.filter(has_valid_rating())
        new_events = cleaning.deduplicate_events(
            valid_events, store.read(APPLIED_EVENTS)
        )
        _update_model_incrementally(
            commit, commit.write(APPLIED_EVENTS, new_events), lam
        )
    return EffectsModel.load(store.spark, model_dir)


def diff_effects(old_model: EffectsModel, new_model: EffectsModel) -> DataFrame:
    """Return each effect in the new model with its previous value, which is null for new IDs."""
    old_effects = old_model.effects().select(
        "side", "id", F.col("effect").alias("old_effect")
    )
    changes = new_model.effects().join(old_effects, ["side", "id"], "left")
    return changes.select(
        "side", "id", "n", "old_effect", F.col("effect").alias("new_effect")
    )


def _update_model_incrementally(commit: Commit, ratings: DataFrame, lam: float) -> None:
    store = commit.store
    new_totals = commit.write(PAIR_TOTALS, rating_totals(ratings, *RATING_KEY))
    movie_totals = roll_up_totals(
        union_by_name(store.read(MOVIE_TOTALS), new_totals.drop("user_id")), "movie_id"
    )
    mu, movie_lookup = movie_effects(commit.write(MOVIE_TOTALS, movie_totals), lam)
    user_effects = fit_user_effects(
        union_by_name(store.read(PAIR_TOTALS), new_totals), mu, movie_lookup, lam
    )
    commit.write_all(
        EffectsModel(
            mu, lam, movie_lookup, Lookup.build(user_effects, "user_id")
        ).tables()
    )
