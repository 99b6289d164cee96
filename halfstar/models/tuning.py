"""Tune the regularization penalty of the effects model, scoring all candidates in two passes.

The first pass aggregates each movie's training ratings per split, which determines its effect for
any penalty. The second groups by user. With ``e = rating - mu - b_i``, a user's effect is the sum
of ``e`` over their training rows divided by ``n + lam``, and their squared test error is::

    sum((e - b_u)^2) = sum(e^2) - 2 * b_u * sum(e) + n_test * b_u^2

User effects are therefore never materialized or joined back, and each additional candidate adds
aggregates rather than passes over the data.
"""

from collections.abc import Callable, Sequence
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from halfstar.operators.gathering import (
    TASK_MASK_COLUMN,
    UserGroups,
    has_integer_ids,
    task_masks,
)
from halfstar.operators.holdouts import Splits
from halfstar.operators.joins import Lookup, attach, hot_keys, union_by_name
from halfstar.operators.sampling import in_sample
from halfstar.session import BYTES_PER_TASK, estimate_num_tasks
from halfstar.sources.scratch import materialize

# Candidate penalties: 2 to 8 in steps of 0.25, and a coarser set for the 2D grid search.
PENALTIES = tuple(2 + step / 4 for step in range(25))
GRID_PENALTIES = (0, 2, 3, 4, 5, 6, 7, 8)

SELECTION_RULES = ("best_split", "mean")

MAX_SHUFFLED_SUMS = 16

SplitMeans = list[float | None]
PenaltyPairs = Sequence[tuple[float, float]]


def score_penalties(splits: Splits, penalties: PenaltyPairs) -> DataFrame:
    """Fit and evaluate every (movie penalty, user penalty) pair on every split.

    Returns the 1-based split index ``rep`` and pair index ``candidate``, ``lam_movie``,
    ``lam_user``, the test row count ``n`` and ``rmse``, which is null if the test or training set
    is empty. Effects of unseen ids default to 0, and an infinite penalty disables an effect.
    """
    if not penalties or not all(lam >= 0 for pair in penalties for lam in pair):
        raise ValueError("Give at least one pair of penalties, none of them negative")
    errors_sql = ", ".join(f"sum(errors[{i}])" for i in range(len(penalties)))
    by_split = (
        _squared_errors(splits, penalties)
        .groupBy("split")
        .agg(
            F.sum("n").cast("bigint").alias("n"),
            F.expr(f"array({errors_sql})").alias("errors"),
        )
    )
    pairs_sql = ", ".join(
        f"({i}, {_sql_double_literal(a)}, {_sql_double_literal(b)})"
        for i, (a, b) in enumerate(penalties, 1)
    )
    grid = splits.rows.sparkSession.range(splits.n_splits, numPartitions=1).selectExpr(
        "int(id) AS split",
        f"inline(array({pairs_sql})) AS (candidate, lam_movie, lam_user)",
    )
    # Floating-point rounding can make the squared error of a perfect fit slightly negative.
    rmse = F.sqrt(F.try_divide(F.abs(F.element_at("errors", F.col("candidate"))), "n"))
    return (
        grid.join(by_split, "split", "left")
        .withColumns({"rep": F.col("split") + 1, "rmse": rmse})
        .select("rep", "candidate", "lam_movie", "lam_user", "n", "rmse")
        .fillna({"n": 0})
        # The result is small, and a single partition avoids a shuffle when comparing scores.
        .coalesce(1)
    )


def sweep_penalties(
    splits: Splits, penalties: Sequence[float] = PENALTIES
) -> DataFrame:
    """Return ``rep``, ``lam``, ``n`` and ``rmse`` using the same penalty for movies and users."""
    scores = score_penalties(splits, [(lam, lam) for lam in penalties])
    return scores.select("rep", F.col("lam_movie").alias("lam"), "n", "rmse")


def grid_search_penalties(
    splits: Splits, penalties: Sequence[float] = GRID_PENALTIES
) -> DataFrame:
    """Score every combination of a movie penalty and a user penalty."""
    return score_penalties(splits, list(product(penalties, repeat=2)))


def average_scores(scores: DataFrame) -> DataFrame:
    """Return the scored split count and the RMSE mean and standard deviation per penalty."""
    return scores.groupBy("lam").agg(
        F.count("rmse").cast("int").alias("n_folds"),
        F.avg("rmse").alias("mean_rmse"),
        F.stddev_samp("rmse").alias("sd_rmse"),
    )


def best_penalty_per_split(scores: DataFrame) -> DataFrame:
    """Return each split's lowest RMSE and its penalty, breaking ties by the smaller penalty."""
    best = (
        scores.dropna().groupBy("rep").agg(F.min(F.struct("rmse", "lam")).alias("best"))
    )
    return best.select("rep", "best.lam", "best.rmse")


def choices(scores: DataFrame) -> DataFrame:
    """Select a penalty under each rule: lowest single-split RMSE and lowest mean RMSE.

    Ties are broken by the earlier split, then the smaller penalty. If nothing was scored, the
    smallest penalty is selected.
    """
    best_split = F.min(F.when(F.col("rmse").isNotNull(), F.struct("rmse", "rep")))
    per_penalty = scores.groupBy("lam").agg(
        best_split.alias("single"), F.avg("rmse").alias("mean")
    )
    candidates = per_penalty.selectExpr(
        "lam",
        "stack(2, 'best_split', single.rep, single.rmse, 'mean', NULL, mean) AS (rule, rep, rmse)",
    )
    best = F.min(F.struct(F.col("rmse").isNull(), "rmse", "rep", "lam")).alias("best")
    return (
        candidates.groupBy("rule")
        .agg(best)
        .select("rule", "best.rep", "best.lam", "best.rmse")
    )


def get_chosen_penalty(choices_df: DataFrame, rule: str = "best_split") -> float:
    """Return the penalty selected by ``rule`` from the output of ``choices``."""
    if rule not in SELECTION_RULES:
        raise ValueError(f"rule must be one of {SELECTION_RULES}")
    return choices_df.filter(F.col("rule") == rule).first().lam


def _squared_errors(splits: Splits, penalties: PenaltyPairs) -> DataFrame:
    """Return test row count ``n`` and each candidate's ``errors`` per ``split`` and user group."""
    rows = splits.rows.select("user_id", "movie_id", "rating", "held_out")
    n_rows = splits.ratings.count()
    means, movies_with_masks = _training_totals(
        rows, splits.n_splits, *task_masks(rows, n_rows)
    )
    movies = movies_with_masks.with_rows(movies_with_masks.rows.drop(TASK_MASK_COLUMN))

    def aggregate_errors(df: DataFrame) -> DataFrame:
        return _errors_by_user(attach(df, movies), means, penalties)

    n_sums = (2 + 3 * len(dict(penalties))) * splits.n_splits
    is_wide = n_sums > MAX_SHUFFLED_SUMS
    n_bytes = n_rows * n_sums * 8
    # A shuffle join would copy a movie's totals onto each of its ratings, and wide aggregates over
    # many users would spill. Scoring by user group avoids both: it holds one sum per user at once.
    if not movies.is_small or (
        is_wide and n_bytes > BYTES_PER_TASK and has_integer_ids(rows)
    ):
        scorer = _make_group_scorer(means, penalties)
        schema = "split int, n double, errors array<double>"
        return UserGroups(rows, n_rows).map(
            [movies_with_masks], scorer, schema, aggregate_errors
        )
    if not is_wide:
        return aggregate_errors(rows)
    # The partial aggregates are much wider than the ratings, so repartition by user first.
    # Hot users skip the repartition to avoid skew and are pre-aggregated in place.
    n_tasks = estimate_num_tasks(rows.sparkSession, n_bytes)
    if (hot_users := hot_keys(splits.ratings, ["user_id"])) is None:
        return aggregate_errors(rows.repartition(n_tasks, "user_id"))
    regular_rows, hot_rows = (
        rows.join(F.broadcast(hot_users), "user_id", how) for how in ("anti", "semi")
    )
    return union_by_name(
        aggregate_errors(regular_rows.repartition(n_tasks, "user_id")),
        aggregate_errors(hot_rows),
    )


def _errors_by_user(
    joined: DataFrame, means: SplitMeans, penalties: PenaltyPairs
) -> DataFrame:
    """Compute each user's squared errors from sums that support partial aggregation."""
    movie_penalties = sorted(dict(penalties))
    sums = ["sum(1 - tested) AS n_train", "sum(tested) AS n"]
    for i in range(len(movie_penalties)):
        sums += [
            f"sum((1 - tested) * e_{i}) AS train_{i}",
            f"sum(tested * e_{i}) AS test_{i}",
            f"sum(tested * e_{i} * e_{i}) AS square_{i}",
        ]

    def split_value_sql(prefix: str) -> str:
        return f"array({', '.join(f'{prefix}_{i}' for i in range(len(means)))})[split]"

    def squared_error_sql(lam_movie: float, lam_user: float) -> str:
        i = movie_penalties.index(lam_movie)
        b_u = f"(train_{i} / (greatest(n_train, 1) + {_sql_double_literal(lam_user)}))"
        return f"square_{i} - {b_u} * (2 * test_{i} - n * {b_u})"

    exploded_means = F.posexplode(F.lit(means).cast("array<double>")).alias(
        "split", "mu"
    )
    per_split = joined.select("*", exploded_means).selectExpr(
        "split",
        "user_id",
        "double(bit_get(held_out, split)) AS tested",
        "rating - mu AS gap",
        f"{split_value_sql('total')} - {split_value_sql('count')} * mu AS excess",
        f"greatest({split_value_sql('count')}, 1) AS support",
    )
    residuals = (
        f"gap - excess / (support + {_sql_double_literal(lam)}) AS e_{i}"
        for i, lam in enumerate(movie_penalties)
    )
    by_user = (
        per_split.selectExpr("*", *residuals)
        .groupBy("split", "user_id")
        .agg(*map(F.expr, sums))
    )
    errors_sql = ", ".join(squared_error_sql(*pair) for pair in penalties)
    return by_user.selectExpr("split", "n", f"array({errors_sql}) AS errors")


def _make_group_scorer(
    means: SplitMeans, penalties: PenaltyPairs
) -> Callable[..., pa.Table]:
    """Build a function that sums squared errors for a group holding all rows of its users.

    The closure is self-contained so that it can be serialized and sent to executors.
    """
    schema = pa.schema(
        {"split": pa.int32(), "n": pa.float64(), "errors": pa.list_(pa.float64())}
    )

    def sum_squared_errors(
        user_idx, movie_idx, residual, is_test, residual_sum, support
    ):
        # Only users with test rows need an effect.
        has_test_rows = np.bincount(user_idx, is_test) > 0
        train, n_users = ~is_test & has_test_rows[user_idx], len(has_test_rows)
        n_train = np.maximum(np.bincount(user_idx[train], minlength=n_users), 1)
        train, test = (
            np.flatnonzero(mask & ~np.isnan(residual)) for mask in (train, is_test)
        )
        train_user = user_idx[train]
        train_movie = movie_idx[train]
        train_residual = residual[train]
        user_idx, movie_idx, residual, fitted_lam = (
            user_idx[test],
            movie_idx[test],
            residual[test],
            None,
        )
        for lam_movie, lam_user in penalties:
            if lam_movie != fitted_lam:
                b_i = residual_sum / (support + lam_movie)
                fitted_lam = lam_movie
                user_sums = np.bincount(
                    train_user, train_residual - b_i[train_movie], n_users
                )
            yield np.square(
                residual - b_i[movie_idx] - (user_sums / (n_train + lam_user))[user_idx]
            ).sum()

    def score_group(rows: pa.Table, movies: pa.Table) -> pa.Table:
        user_idx = (
            pc.index_in(rows["user_id"], rows["user_id"].unique())
            .to_numpy()
            .astype(np.intp)
        )
        movie_idx = pc.index_in(rows["movie_id"], movies["movie_id"])
        rating = np.where(
            movie_idx.is_valid(), rows["rating"].cast(pa.float64()), np.nan
        )
        # Rows with no matching movie add no error; they index a padding entry after the totals.
        movie_idx = movie_idx.fill_null(-1).to_numpy().astype(np.intp)
        held_out, scores = rows["held_out"].to_numpy(), []
        for split, mu in enumerate(means):
            is_test = (held_out >> split) & 1 == 1
            errors = None
            if mu is not None:
                count, total = (
                    np.r_[movies[f"{x}_{split}"], 0.0] for x in ("count", "total")
                )
                totals = total - count * mu, np.maximum(count, 1)
                errors = list(
                    sum_squared_errors(
                        user_idx, movie_idx, rating - mu, is_test, *totals
                    )
                )
            scores.append({"split": split, "n": float(is_test.sum()), "errors": errors})
        return pa.Table.from_pylist(scores, schema)

    return score_group


def _training_totals(
    rows: DataFrame, n_splits: int, *extra_aggs: Column
) -> tuple[SplitMeans, Lookup]:
    """Return each split's training mean and a movie lookup of per-split counts and totals.

    ``extra_aggs`` are additional per-movie aggregates to include in the lookup.
    """
    totals = []
    for i in range(n_splits):
        is_train = ~in_sample("held_out", i)
        total = F.sum(F.when(is_train, F.col("rating")).otherwise(0)).cast("double")
        totals += [F.count_if(is_train).alias(f"count_{i}"), total.alias(f"total_{i}")]
    by_movie = rows.groupBy("movie_id").agg(*totals, *extra_aggs)
    metrics = (
        "count(*) AS n_movies",
        *(
            f"try_divide(sum(total_{i}), sum(count_{i})) AS mean_{i}"
            for i in range(n_splits)
        ),
    )
    observation = Observation()
    by_movie = materialize(by_movie.observe(observation, *map(F.expr, metrics)))
    n_movies, *means = observation.get.values()
    return means, Lookup(by_movie, ("movie_id",), n_movies)


def _sql_double_literal(value: float) -> str:
    """Format a number, possibly infinite, as a SQL double literal."""
    return f"double('{float(value)!r}')"
