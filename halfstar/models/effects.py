"""Effects model that predicts a rating as the global mean plus movie and user effects.

::

    mu   = mean(rating)
    b_i  = sum(rating - mu)       / (n + lam)    per movie
    b_u  = sum(rating - mu - b_i) / (n + lam)    per user
    pred = mu + b_i + b_u

Movie effects are fitted first, then user effects, without iterating. The regularization penalty
``lam`` shrinks effects based on few ratings towards zero; with ``lam=0`` they are plain means.
Predictions are not clipped to the rating scale.
"""

from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from halfstar.functions.ratings import RATING_KEY
from halfstar.operators.gathering import (
    UserGroups,
    attach_by_user,
    should_group_by_user,
)
from halfstar.operators.joins import Lookup, attach, union_by_name, upsert_rows
from halfstar.operators.totals import roll_up_totals, global_mean
from halfstar.sources.layers import MergeOnReadTable
from halfstar.sources.scratch import materialize
from halfstar.sources.store import Store
from halfstar.sources.tables import create_single_row_df

# Midpoint of the tuning range, used by jobs that skip tuning.
DEFAULT_PENALTY = 5.0


@dataclass(frozen=True)
class EffectsModel:
    """A fitted effects model. ``mu`` is None if there were no ratings."""

    mu: float | None
    lam: float
    movies: Lookup  # movie_id, n, b_i
    users: Lookup  # user_id, n, b_u

    @classmethod
    def fit(cls, ratings: DataFrame, lam: float = DEFAULT_PENALTY) -> "EffectsModel":
        return cls.fit_totals(ratings_to_totals(ratings), lam)

    @classmethod
    def fit_totals(
        cls, pair_totals: DataFrame, lam: float = DEFAULT_PENALTY
    ) -> "EffectsModel":
        """Fit on ``n`` and ``total`` by user and movie; a pair may have any number of rows."""
        mu, movies = fit_movie_effects(pair_totals, lam)
        users = Lookup.build(fit_user_effects(pair_totals, mu, movies, lam), "user_id")
        return cls(mu, float(lam), movies, users)

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "EffectsModel":
        """Load the latest fully committed version of the model."""
        store = Store(spark, model_dir)
        parameters = store.read("parameters").first()
        movies = Lookup.of_stored(saved_effects_table("movie").read(store), "movie_id")
        users = Lookup.of_stored(saved_effects_table("user").read(store), "user_id")
        return cls(parameters.mu, parameters.lam, movies, users)

    def save(self, model_dir: str) -> None:
        """Save the model as a new version, retaining earlier versions."""
        Store(self.spark, model_dir).publish(**self.tables())

    def tables(self) -> dict[str, DataFrame]:
        """Return the tables that ``load`` expects, for jobs that commit them with other tables."""
        parameters = create_single_row_df(self.spark, mu=self.mean, lam=float(self.lam))
        return {
            "parameters": parameters,
            "movies": self.movies.rows,
            "users": self.users.rows,
        }

    @property
    def spark(self) -> SparkSession:
        return self.movies.rows.sparkSession

    @property
    def mean(self) -> Column:
        return F.lit(self.mu).cast("double")

    def side(self, side: str) -> Lookup:
        return {"movie": self.movies, "user": self.users}[side]

    def predict(
        self, rows: DataFrame, *extra_lookups: Lookup, by_user: bool = False
    ) -> DataFrame:
        """Join the effects and any ``extra_lookups`` to user-movie rows and add two predictions.

        ``b_i``, ``b_u`` and ``pred`` are null when they depend on an unseen id; ``pred_fallback``
        treats missing effects as 0. Use ``by_user`` for large inputs with few columns: it joins all
        effects that are too large to broadcast in a single packed shuffle.
        """
        b_i = F.col("b_i")
        b_u = F.col("b_u")
        zero = F.lit(0.0)
        effects = self.movies.select("b_i"), self.users.select("b_u")
        if by_user and should_group_by_user(rows, *effects):
            rows = attach(rows, *extra_lookups)
            joined = attach_by_user(rows, *effects).select(*rows.columns, b_i, b_u)
        else:
            joined = attach(rows, *extra_lookups, *effects)
        return joined.withColumns(
            {
                "pred": self.mean + b_i + b_u,
                "pred_fallback": self.mean
                + F.coalesce(b_i, zero)
                + F.coalesce(b_u, zero),
            }
        )

    def predict_corrected(self, rows: DataFrame, corrections: DataFrame) -> DataFrame:
        """Add the prediction before (``pred_base``) and after (``pred``) each pair's correction."""
        return self.predict(rows, Lookup.build(corrections, *RATING_KEY)).selectExpr(
            *rows.columns, "pred AS pred_base", "pred + coalesce(correction, 0) AS pred"
        )

    def residuals(self, ratings: DataFrame, *extra_lookups: Lookup) -> DataFrame:
        """Return the output of ``predict`` with ``residual``, the rating minus ``pred_fallback``."""
        residual = F.col("rating") - F.col("pred_fallback")
        return self.predict(ratings, *extra_lookups).withColumn("residual", residual)

    def pair_residuals(self, ratings: DataFrame) -> DataFrame:
        """Return the residual matrix, with the mean residual per user and movie as ``value``."""
        mu = self.mu
        lookups = [self.movies.select("b_i"), self.users.select("b_u")]

        def compute_with_joins(rows: DataFrame) -> DataFrame:
            return (
                self.residuals(rows)
                .groupBy(*RATING_KEY)
                .agg(F.avg("residual").alias("value"))
            )

        def compute_for_group(rows: pa.Table, *effect_tables: pa.Table) -> pa.Table:
            pred = pa.scalar(mu, pa.float64())
            for table in effect_tables:
                key_col, effect_col = table.column_names
                indices = pc.index_in(rows[key_col], table[key_col], skip_nulls=True)
                pred = pc.add(pred, table[effect_col].take(indices).fill_null(0))
            rows = rows.append_column("value", pc.subtract(rows["rating"], pred))
            means = rows.group_by(RATING_KEY, use_threads=False).aggregate(
                [("value", "mean")]
            )
            return means.select([*RATING_KEY, "value_mean"]).rename_columns(
                [*RATING_KEY, "value"]
            )

        if not should_group_by_user(ratings, *lookups):
            return compute_with_joins(ratings)
        rows = ratings.select(*RATING_KEY, F.col("rating").cast("double"))
        schema = ", ".join([*map(" ".join, rows.dtypes[:2]), "value double"])
        return UserGroups(rows).map(
            lookups, compute_for_group, schema, compute_with_joins
        )

    def effects(self) -> DataFrame:
        """Return movie and user effects as one table of ``side``, ``id``, ``n`` and ``effect``."""
        return union_by_name(
            self.movies.rows.selectExpr(
                "'movie' AS side", "movie_id AS id", "n", "b_i AS effect"
            ),
            self.users.rows.selectExpr(
                "'user' AS side", "user_id AS id", "n", "b_u AS effect"
            ),
        )


def saved_effects_table(side: str) -> MergeOnReadTable:
    """Return a saved model's movie or user effects table, which supports upserts by id."""

    def upsert_by_id(existing: DataFrame, updates: DataFrame) -> DataFrame:
        return upsert_rows(existing, Lookup.of_stored(updates, f"{side}_id"))

    return MergeOnReadTable(f"{side}s", upsert_by_id)


def ratings_to_totals(ratings: DataFrame) -> DataFrame:
    """Convert ratings to the totals schema, with ``n = 1`` for each row."""
    return ratings.selectExpr("user_id", "movie_id", "1L AS n", "rating AS total")


def shrunken_effect(mu: Column, lam: Column | float) -> Column:
    """Return a group's regularized effect from its ``n`` and ``total`` columns."""
    return (F.col("total") - F.col("n") * mu) / (F.col("n") + lam)


def with_movie_effect(
    movie_totals: DataFrame, lam: float = DEFAULT_PENALTY
) -> DataFrame:
    """Add ``mu`` and ``b_i`` to the totals of all movies without triggering a Spark job."""
    with_mean = movie_totals.withColumn("mu", global_mean(movie_totals))
    return with_mean.withColumn("b_i", shrunken_effect(F.col("mu"), lam))


def fit_movie_effects(
    pair_totals: DataFrame, lam: float
) -> tuple[float | None, Lookup]:
    """Compute the global mean and movie effects in a single pass over the ratings."""
    observation = Observation()
    by_movie = materialize(
        roll_up_totals(pair_totals, "movie_id").observe(
            observation, *_global_aggregates()
        )
    )
    return _build_movie_effects(by_movie, lam, **observation.get)


def movie_effects(by_movie: DataFrame, lam: float) -> tuple[float | None, Lookup]:
    """Compute the global mean and movie effects from the materialized totals of all movies."""
    return _build_movie_effects(
        by_movie, lam, *by_movie.agg(*_global_aggregates()).first()
    )


def _global_aggregates() -> list[Column]:
    return [F.count("*").alias("n_movies"), (F.sum("total") / F.sum("n")).alias("mu")]


def _build_movie_effects(
    by_movie: DataFrame, lam: float, n_movies: int, mu: float | None
) -> tuple[float | None, Lookup]:
    if not lam >= 0:
        raise ValueError("The penalty must not be negative")
    b_i = shrunken_effect(F.lit(mu).cast("double"), lam).alias("b_i")
    return mu, Lookup(by_movie.select("movie_id", "n", b_i), ("movie_id",), n_movies)


def fit_user_effects(
    pair_totals: DataFrame, mu: float | None, movies: Lookup, lam: float
) -> DataFrame:
    """Fit user effects on the residuals after subtracting the global mean and movie effects."""
    effects = movies.demanded(F.col("n")).select("b_i")
    if should_group_by_user(pair_totals, effects):
        # A shuffle join would spread each user's rows over partitions, defeating partial aggregation.
        joined = attach_by_user(pair_totals.select(*RATING_KEY, "n", "total"), effects)
    else:
        joined = attach(pair_totals, effects)
    residual_totals = joined.withColumn(
        "total", F.col("total") - F.col("n") * F.col("b_i")
    )
    b_u = shrunken_effect(F.lit(mu).cast("double"), lam).alias("b_u")
    return roll_up_totals(residual_totals, "user_id").select("user_id", "n", b_u)
