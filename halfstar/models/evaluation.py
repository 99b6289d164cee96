"""Evaluate and compare the effects models on held-out ratings."""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.ratings import RATING_KEY, root_mean_squared_error
from halfstar.models.effects import (
    DEFAULT_PENALTY,
    ratings_to_totals,
    fit_movie_effects,
)
from halfstar.models.tuning import score_penalties
from halfstar.operators.gathering import attach_by_user
from halfstar.operators.holdouts import Holdout, Splits, Subsets
from halfstar.operators.joins import Lookup, attach, union_by_name
from halfstar.operators.sampling import SEED
from halfstar.operators.totals import summary_rows
from halfstar.session import run_concurrently

MODELS = ("mean", "movie", "movie_user", "regularized")

# Leaderboard row labels, with the training set and the evaluation set in parentheses.
LEADERBOARD_LABELS = (
    "basic model (train/test)",
    "movie effect (train/test)",
    "movie-user effect (train/test)",
    "regularization (train/test)",
    "regularization (dev/validation)",
)

BOOTSTRAP_RESAMPLES = 400


def score(predictions: DataFrame, columns: Sequence[str] = ("pred",)) -> DataFrame:
    """Return ``model``, ``n``, ``n_scored``, ``rmse_scored`` and ``rmse`` per prediction column.

    Averages ignore null predictions, which favours a model that cannot score the hard cases.
    ``rmse`` is therefore null unless every row was scored.
    """
    scores = (
        F.struct(
            F.lit(name).alias("model"),
            F.count("*").alias("n"),
            F.count(name).alias("n_scored"),
            root_mean_squared_error(name).alias("rmse_scored"),
        )
        for name in columns
    )
    rmse_if_complete = F.when(F.col("n_scored") == F.col("n"), F.col("rmse_scored"))
    return summary_rows(predictions, scores).withColumn("rmse", rmse_if_complete)


def evaluate_mean_baseline(holdout: Holdout) -> DataFrame:
    """Evaluate the training-mean baseline, returning ``n_train``, ``mu``, ``n`` and ``rmse``."""
    is_test = F.col("held_out") == 1
    train, test = (
        F.when(condition, F.col("rating")) for condition in (~is_test, is_test)
    )
    # The MSE around mu is the test variance plus the squared difference between the means.
    return Splits.of(holdout).rows.agg(
        F.count(train).alias("n_train"),
        F.avg(train).alias("mu"),
        F.count(test).alias("n"),
        F.sqrt(F.var_pop(test) + (F.avg(test) - F.avg(train)) ** 2).alias("rmse"),
    )


def predict_with_each_model(
    holdout: Holdout, lam: float = DEFAULT_PENALTY
) -> DataFrame:
    """Return the test rows with one prediction column per model in ``MODELS``, from a shared fit.

    ``n_movie`` and ``n_user`` count the training rows used to estimate each effect.
    """
    mu, movies = fit_movie_effects(ratings_to_totals(holdout.train), 0)
    mean = F.lit(mu).cast("double")
    n = F.col("n_movie")
    # Compute predictions after the join to keep the movie lookup table narrow.
    movies = movies.select(F.col("n").alias("n_movie"), "b_i")
    movie_preds = {
        "movie": mean + F.col("b_i"),
        "shrunken_movie": mean + F.col("b_i") * n / (n + lam),
    }
    users = (
        attach_by_user(holdout.train.select(*RATING_KEY, "rating"), movies)
        .withColumns(movie_preds)
        .groupBy("user_id")
        .agg(
            F.count("*").alias("n_user"),
            F.expr("avg(rating - movie)").alias("b_u"),
            (F.expr("sum(rating - shrunken_movie)") / (F.count("*") + lam)).alias(
                "shrunken_b_u"
            ),
        )
    )
    joined = attach(holdout.test, movies, Lookup.build(users, "user_id"))
    return joined.withColumns(movie_preds).select(
        *holdout.test.columns,
        "n_movie",
        "n_user",
        mean.alias("mean"),
        "movie",
        F.expr("movie + b_u").alias("movie_user"),
        F.expr("shrunken_movie + shrunken_b_u").alias("regularized"),
    )


def errors_by_support(predictions: DataFrame) -> DataFrame:
    """Compute the RMSE of ``predict_with_each_model`` output by movie and user support.

    ``support`` is the movie's or user's training row count, rounded down to a power of two.
    """
    sides = F.expr("stack(2, 'movie', n_movie, 'user', n_user) AS (side, n_train)")
    support = F.expr("shiftleft(1L, length(bin(n_train)) - 1) AS support")
    return (
        predictions.select("*", sides)
        .groupBy("side", support)
        .agg(
            F.count("*").alias("n"),
            root_mean_squared_error("movie_user").alias("rmse_plain"),
            root_mean_squared_error("regularized").alias("rmse_regularized"),
        )
    )


def bootstrap_intervals(
    predictions: DataFrame,
    columns: Sequence[str] = MODELS,
    resamples: int = BOOTSTRAP_RESAMPLES,
    seed: int = SEED,
) -> DataFrame:
    """Return the exact ``rmse`` and its 95% CI (``ci_low``, ``ci_high``) per prediction column.

    The Poisson bootstrap gives each row an independent Poisson(1) weight in each resample, so
    partitions are resampled independently and all resamples are computed in a single pass.
    """
    n_columns = len(columns)

    def sum_weighted_errors(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng([seed, TaskContext.get().partitionId()])
        sums = np.zeros((resamples + 1, n_columns + 1))
        for batch in batches:
            errors = np.column_stack([np.ones(batch.num_rows), *batch.columns])
            sums[0] += errors.sum(axis=0)
            sums[1:] += rng.poisson(1.0, (resamples, batch.num_rows)) @ errors
        resample, column = np.indices((resamples + 1, n_columns)).reshape(2, -1)
        yield pa.record_batch(
            [resample, column, sums[resample, 0], sums[resample, column + 1]],
            names=["resample", "column", "n", "squares"],
        )

    # Resample 0 is the original data. The zero rows keep every model listed for empty input.
    zeros = predictions.sparkSession.range(n_columns, numPartitions=1).selectExpr(
        "0L AS resample", "id AS column", "0D AS n", "0D AS squares"
    )
    partial = predictions.select(
        *(((F.col("rating") - F.col(c)) ** 2).alias(c) for c in columns)
    )
    partial = partial.mapInArrow(sum_weighted_errors, zeros.schema)
    return (
        union_by_name(partial, zeros)
        .groupBy("column", "resample")
        .agg(
            F.sum("n").alias("n"),
            F.expr("sqrt(try_divide(sum(squares), sum(n))) AS rmse"),
        )
        .groupBy(
            F.get(F.lit(list(columns)), F.col("column").cast("int")).alias("model")
        )
        .agg(
            F.expr("bigint(max(n) FILTER (WHERE resample = 0)) AS n"),
            F.expr("max(rmse) FILTER (WHERE resample = 0) AS rmse"),
            F.expr("percentile(rmse, 0.025) FILTER (WHERE resample > 0) AS ci_low"),
            F.expr("percentile(rmse, 0.975) FILTER (WHERE resample > 0) AS ci_high"),
        )
    )


def leaderboard(subsets: Subsets, lam: float) -> DataFrame:
    """Return ``step``, ``lam``, scored row count and ``rmse`` per ``LEADERBOARD_LABELS`` model."""
    disabled = math.inf
    test_scores, validation_scores = run_concurrently(
        subsets.dev.sparkSession,
        lambda: score_penalties(
            subsets.development,
            [(disabled, disabled), (0, disabled), (0, 0), (lam, lam)],
        ),
        lambda: score_penalties(subsets.final, [(lam, lam)]),
    )
    step = F.col("step")
    return union_by_name(
        test_scores.withColumn("step", F.col("candidate")),
        validation_scores.withColumn("step", F.lit(len(LEADERBOARD_LABELS))),
    ).select(
        step,
        F.element_at(F.lit(list(LEADERBOARD_LABELS)), step).alias("model"),
        F.element_at(F.lit([0.0, 0.0, 0.0, float(lam), float(lam)]), step).alias("lam"),
        "n",
        "rmse",
    )
