"""Diagnostics for the effects model, its regularization penalty and its evaluation metrics."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from halfstar.functions.ratings import (
    MAX_RATING,
    MIN_RATING,
    to_half_stars,
    root_mean_squared_error,
    round_score,
)
from halfstar.functions.times import rating_date
from halfstar.models.effects import DEFAULT_PENALTY, EffectsModel, movie_effects
from halfstar.models.evaluation import MODELS
from halfstar.operators.joins import attach, union_by_name
from halfstar.sources.scratch import materialize

# Minimum rating count and absolute z-score for a week to be flagged as anomalous.
ANOMALY_MIN_RATINGS = 10
ANOMALY_MIN_Z_SCORE = 3.0


def compute_calibration(predictions: DataFrame) -> DataFrame:
    """Return the mean prediction, mean rating and RMSE for each half-star bucket of ``pred``.

    ``rmse_clipped`` is the RMSE after clipping predictions to the rating scale.
    """
    clipped = F.least(F.greatest("pred", F.lit(MIN_RATING)), F.lit(MAX_RATING))
    return (
        predictions.dropna(subset="pred")
        .groupBy((to_half_stars(round_score("pred")) / 2).alias("predicted"))
        .agg(
            F.count("*").alias("n"),
            F.avg("pred").alias("avg_pred"),
            F.avg("rating").alias("avg_rating"),
            root_mean_squared_error("pred").alias("rmse"),
            root_mean_squared_error(clipped).alias("rmse_clipped"),
        )
    )


def compute_paired_mse_gains(
    predictions: DataFrame, columns: Sequence[str] = MODELS
) -> DataFrame:
    """Return the MSE reduction of each prediction column relative to the previous one.

    Errors are correlated within a user, so ``std_error`` is clustered by user.
    """

    def compare_models(baseline: str, model: str) -> Column:
        baseline_loss, model_loss = (
            (F.col("rating") - F.col(name)) ** 2 for name in (baseline, model)
        )
        return F.struct(
            F.lit(model).alias("model"),
            F.lit(baseline).alias("baseline"),
            F.sum(baseline_loss - model_loss).alias("gain"),
        )

    comparisons = F.array(*(compare_models(*pair) for pair in pairwise(columns))).alias(
        "steps"
    )
    by_user = predictions.groupBy("user_id").agg(F.count("*").alias("n"), comparisons)
    gain = F.col("gain")
    n = F.col("n")
    n_users = F.count("*")
    mean = F.sum(gain) / F.sum(n)
    # Sum of (gain - n * mean)^2, expanded to avoid a second pass.
    sum_of_squares = F.abs(
        F.sum(gain**2) - 2 * mean * F.sum(gain * n) + mean**2 * F.sum(n**2)
    )
    return (
        by_user.select(n, F.inline("steps"))
        .groupBy("model", "baseline")
        .agg(
            F.sum(n).alias("n"),
            n_users.alias("n_users"),
            mean.alias("mse_gain"),
            (
                F.sqrt(sum_of_squares * F.try_divide(n_users, n_users - 1)) / F.sum(n)
            ).alias("std_error"),
        )
    )


def estimate_penalties_from_variance(
    ratings: DataFrame, lam: float = DEFAULT_PENALTY
) -> DataFrame:
    """Estimate the movie and user penalties from the variance components of the ratings.

    The optimal penalty is ``noise_variance / effect_variance``: the variance of ratings around the
    true effects divided by the variance of those effects. It is null if there is no between-group
    variance. The user estimate uses the residuals after removing movie effects shrunk by ``lam``.
    """
    by_movie = materialize(_aggregate_moments(ratings, F.col("rating"), "movie_id"))
    _, movies = movie_effects(by_movie, lam)
    by_user = _aggregate_moments(
        attach(ratings, movies.select("b_i")), F.expr("rating - b_i"), "user_id"
    )
    return union_by_name(
        _one_way_anova(by_movie, "movie"), _one_way_anova(by_user, "user")
    )


def detect_anomalous_weeks(
    model: EffectsModel,
    ratings: DataFrame,
    min_ratings: int = ANOMALY_MIN_RATINGS,
    min_z: float = ANOMALY_MIN_Z_SCORE,
) -> DataFrame:
    """Return the UTC weeks in which a movie was rated far above or below its other ratings.

    Comparing residuals controls for user bias, so a week of generous raters is not flagged.
    ``shift`` is the difference between the two means in stars, and ``z`` is its z-score.
    """
    week = F.trunc(rating_date(), "week").alias("week")
    weekly_moments = materialize(
        _aggregate_moments(
            model.residuals(ratings), F.col("residual"), "movie_id", week
        )
    )
    variance = weekly_moments.selectExpr("sum(squares) / sum(n)").scalar()
    movie_window = Window.partitionBy("movie_id")
    other_week_totals = {
        f"other_{name}": F.sum(name).over(movie_window) - F.col(name)
        for name in ("n", "total")
    }
    return (
        weekly_moments.withColumns(other_week_totals)
        .filter(F.col("week").isNotNull() & (F.col("n") >= min_ratings))
        .withColumn("shift", F.expr("total / n - try_divide(other_total, other_n)"))
        .withColumn(
            "std_error", F.sqrt(variance * F.expr("1 / n + try_divide(1, other_n)"))
        )
        .select(
            "movie_id",
            "week",
            "n",
            "shift",
            F.try_divide("shift", "std_error").alias("z"),
        )
        .filter(F.abs(round_score("z")) >= min_z)
    )


def _aggregate_moments(
    rows: DataFrame, value: Column, *keys: Column | str
) -> DataFrame:
    return rows.groupBy(*keys).agg(
        F.count("*").alias("n"),
        F.sum(value).alias("total"),
        F.sum(value * value).alias("squares"),
    )


def _one_way_anova(moments: DataFrame, side: str) -> DataFrame:
    """Run a one-way analysis of variance for groups of unequal size."""
    sums = moments.selectExpr(
        "count(*) AS n_ids",
        "try_divide(sum(squares - total * total / n), sum(n - 1)) AS noise_variance",
        "sum(total * total / n) - pow(sum(total), 2) / sum(n) AS between_groups",
        "sum(n) - sum(pow(n, 2)) / sum(n) AS weight",
    )
    effect_variance = F.expr(
        "try_divide(between_groups - (n_ids - 1) * noise_variance, weight)"
    )
    lam = F.when(
        round_score("effect_variance") > 0, F.expr("noise_variance / effect_variance")
    )
    return sums.withColumn("effect_variance", effect_variance).select(
        F.lit(side).alias("side"),
        "n_ids",
        "noise_variance",
        "effect_variance",
        lam.alias("lam"),
    )
