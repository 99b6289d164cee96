"""Fit movie and user effects jointly rather than sequentially.

The fit minimizes ``sum((rating - mu - b_i - b_u)^2) + lam * (sum(b_i^2) + sum(b_u^2))``.
Eliminating the user effects leaves one linear equation per movie. The system is solved by
preconditioned conjugate gradients, because alternating least squares converges slowly when small
clusters of users and movies are only weakly connected to the rest.
"""

import logging
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.ratings import RATING_KEY
from halfstar.models.effects import (
    DEFAULT_PENALTY,
    EffectsModel,
    ratings_to_totals,
    fit_user_effects,
)
from halfstar.operators.gathering import UserGroups
from halfstar.operators.joins import Lookup, attach
from halfstar.sources.scratch import materialize, release

log = logging.getLogger(__name__)


class JointFit(NamedTuple):
    model: EffectsModel
    iterations: int
    last_change: (
        float  # largest absolute update to a movie effect in the last iteration
    )
    error_bound: float  # upper bound on any effect's distance from the optimum


def fit_jointly(
    ratings: DataFrame,
    lam: float = DEFAULT_PENALTY,
    tolerance: float = 4e-4,
    max_iterations: int = 200,
) -> JointFit:
    """Iterate until every effect is provably within ``tolerance`` stars of the optimum.

    The system is diagonally dominant by a margin of at least ``lam``, so the largest absolute
    residual divided by ``lam`` bounds the error of every effect.
    """
    if not lam > 0:
        raise ValueError("The joint fit is unique only with a positive penalty")
    initial_model = EffectsModel.fit(ratings, lam)
    with UserGroups(ratings.select(*RATING_KEY)) as user_groups:
        movies, *diagnostics = _run_iterations(
            user_groups, initial_model, tolerance, max_iterations
        )
    users = initial_model.users.with_rows(
        materialize(
            fit_user_effects(ratings_to_totals(ratings), initial_model.mu, movies, lam)
        )
    )
    return JointFit(EffectsModel(initial_model.mu, lam, movies, users), *diagnostics)


def _run_iterations(
    user_groups: UserGroups,
    initial_model: EffectsModel,
    tolerance: float,
    max_iterations: int,
) -> tuple[Lookup, int, float, float]:
    lam = initial_model.lam
    state = _initial_state(user_groups, initial_model)
    rho, error_bound = _convergence_metrics(state, lam)
    iterations = 0
    last_change = 0.0
    checkpoint = state
    while error_bound > tolerance:
        if iterations == max_iterations:
            raise RuntimeError(
                f"Effects may still be {error_bound} off after {iterations} steps"
            )
        state = _with_matvec_product(user_groups, state, initial_model)
        release(checkpoint)
        checkpoint = state
        curvature, max_direction = state.selectExpr(
            "sum(move * response)", "max(abs(move))"
        ).first()
        alpha = rho / curvature
        state = state.withColumns(
            {
                "b_i": F.col("b_i") + alpha * F.col("move"),
                "gap": F.col("gap") - alpha * F.col("response"),
            }
        ).drop("response")
        prev_rho, (rho, error_bound) = rho, _convergence_metrics(state, lam)
        beta = rho / prev_rho
        state = state.withColumn(
            "move", F.expr("gap / diagonal") + beta * F.col("move")
        )
        iterations = iterations + 1
        last_change = alpha * max_direction
        log.info(
            "After step %d the effects are at most %.2g stars off",
            iterations,
            error_bound,
        )

    movies = initial_model.movies.with_rows(state.select("movie_id", "n", "b_i"))
    return movies, iterations, last_change, error_bound


def _initial_state(user_groups: UserGroups, initial_model: EffectsModel) -> DataFrame:
    """Return each movie's effect, ``diagonal``, residual ``gap`` and search direction ``move``."""
    users = initial_model.users.select(
        "b_u", (F.col("n") + initial_model.lam).alias("user_weight")
    )

    # With the one-pass movie effects, only the user effects contribute to the initial residual.
    def aggregate_group(rows: pa.Table, group_users: pa.Table) -> pa.Table:
        pair_counts = rows.group_by(rows.column_names, use_threads=False).aggregate(
            [([], "count_all")]
        )
        group_users = group_users.take(
            pc.index_in(pair_counts["user_id"], group_users["user_id"])
        )
        n = pair_counts["count_all"].to_numpy()
        b_u = group_users["b_u"].to_numpy()
        terms = {
            "gap": -n * b_u,
            "diagonal": n * (1 - n / group_users["user_weight"].to_numpy()),
        }
        movie_ids = pair_counts["movie_id"].combine_chunks().dictionary_encode("encode")
        sums = {
            name: np.bincount(movie_ids.indices, term) for name, term in terms.items()
        }
        return pa.table({"movie_id": movie_ids.dictionary, **sums})

    def aggregate_hot_users(rows: DataFrame) -> DataFrame:
        return attach(
            rows.groupBy(*RATING_KEY).agg(F.count("*").alias("n")), users
        ).selectExpr(
            "movie_id", "-n * b_u AS gap", "n * (1 - n / user_weight) AS diagonal"
        )

    schema = "gap double, diagonal double"
    sums = user_groups.add_up(
        [initial_model.movies], [users], aggregate_group, schema, aggregate_hot_users
    )
    state = materialize(
        sums.withColumn("diagonal", F.col("diagonal") + initial_model.lam), compact=True
    )
    return state.withColumn("move", F.expr("gap / diagonal"))


def _with_matvec_product(
    user_groups: UserGroups, state: DataFrame, initial_model: EffectsModel
) -> DataFrame:
    """Add ``response``, the product of the system matrix and the search direction ``move``."""
    directions = initial_model.movies.with_rows(state.select("movie_id", "move"))
    lam = initial_model.lam

    def aggregate_group(rows: pa.Table, group_movies: pa.Table) -> pa.Table:
        user_idx = pc.index_in(rows["user_id"], rows["user_id"].unique()).to_numpy()
        movie_idx = (
            pc.index_in(rows["movie_id"], group_movies["movie_id"])
            .fill_null(len(group_movies))
            .to_numpy()
        )
        user_delta = np.bincount(
            user_idx, np.r_[group_movies["move"], 0][movie_idx]
        ) / (np.bincount(user_idx) + lam)
        delta_sums = np.bincount(movie_idx, user_delta[user_idx], len(group_movies))[
            : len(group_movies)
        ]
        return pa.table({"movie_id": group_movies["movie_id"], "absorbed": delta_sums})

    def aggregate_hot_users(rows: DataFrame) -> DataFrame:
        user_delta = (F.sum("move") / (F.count("*") + lam)).alias("absorbed")
        users = Lookup.build(
            attach(rows, directions).groupBy("user_id").agg(user_delta), "user_id"
        )
        return (
            attach(rows, users)
            .groupBy("movie_id")
            .agg(F.sum("absorbed").alias("absorbed"))
        )

    movies = initial_model.movies.with_rows(state)
    sums = user_groups.add_up(
        [movies], [directions], aggregate_group, "absorbed double", aggregate_hot_users
    )
    matvec = (F.col("n") + initial_model.lam) * F.col("move") - F.col("absorbed")
    return materialize(
        sums.withColumn("response", matvec).drop("absorbed"), compact=True
    )


def _convergence_metrics(state: DataFrame, lam: float) -> tuple[float, float]:
    rho, max_residual = state.selectExpr(
        "sum(gap * gap / diagonal)", "max(abs(gap))"
    ).first()
    return rho or 0.0, (max_residual or 0.0) / lam
