"""Diagnostic queries for the model and its input data."""

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from halfstar.functions.ratings import has_valid_rating
from halfstar.models import diagnostics, evaluation
from halfstar.models.effects import EffectsModel
from halfstar.operators import holdouts, trends
from halfstar.queries import inputs, sql
from halfstar.queries.predictions import (
    REGULARIZED_PREDICTIONS_SQL,
    predict_regularized,
)
from halfstar.sources.tables import read_table, read_valid_ratings

# Continues a WITH clause that defines ``train`` and ``test``.
_ALL_MODELS_CTE = f"""{sql.fit("train", 0, "test", "plain")},
unshrunken AS (
    SELECT user_id, movie_id, rating, mu AS mean, mu + b_i AS movie, mu + b_i + b_u AS movie_user
    FROM plain),
{sql.fit("train", 5, "unshrunken")},
predicted AS (SELECT *, mu + b_i + b_u AS regularized FROM fit)
"""


def prediction_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predictions with the reserved ratings, bucketed by predicted half star.

    A model can rank well yet make predictions that are too extreme or too close to the mean.
    Returns one row per ``predicted`` half star: the test row count ``n``, ``avg_pred``,
    ``avg_rating``, ``rmse``, and ``rmse_clipped`` with predictions clipped to the rating scale.
    """
    return diagnostics.compute_calibration(predict_regularized(spark, data_dir))


CALIBRATION_SQL = f"""
SELECT floor(round(pred, 9) * 2 + 0.5) / 2 AS predicted, count(*) AS n, avg(pred) AS avg_pred,
       avg(rating) AS avg_rating, {sql.rmse("pred")} AS rmse,
       {sql.rmse("least(greatest(pred, 0), 5)")} AS rmse_clipped
FROM ({REGULARIZED_PREDICTIONS_SQL}) GROUP BY predicted
"""


def model_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's MSE improvement over the next simpler one on the reserved ratings.

    Uses a paired comparison because confidence intervals can overlap even when one model is better
    on nearly every row. Returns one row per ``model`` and its ``baseline``: the test row count
    ``n``, ``n_users``, the reduction in mean squared error ``mse_gain`` and its ``std_error``.
    """
    predictions = evaluation.predict_with_each_model(inputs.reserved(spark, data_dir))
    return diagnostics.compute_paired_mse_gains(predictions)


_ROW_GAINS_SQL = " UNION ALL ".join(f"""
    SELECT '{model}' AS model, '{baseline}' AS baseline, user_id,
           pow(rating - {baseline}, 2) - pow(rating - {model}, 2) AS gain
    FROM predicted""" for baseline, model in pairwise(evaluation.MODELS))
MODEL_GAINS_SQL = f"""
WITH {sql.VALID_CTE}, {sql.RESERVED_CTE}, {_ALL_MODELS_CTE},
gains AS (SELECT *, avg(gain) OVER (PARTITION BY model) AS mse_gain FROM ({_ROW_GAINS_SQL})),
by_user AS (
    SELECT model, baseline, user_id, any_value(mse_gain) AS mse_gain, count(*) AS n,
           sum(gain - mse_gain) AS excess
    FROM gains GROUP BY ALL)
SELECT model, baseline, sum(n)::BIGINT AS n, count(*) AS n_users, any_value(mse_gain) AS mse_gain,
       sqrt(count(*) * var_samp(excess)) / sum(n) AS std_error
FROM by_user GROUP BY ALL
"""


def rmse_on_latest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the four effects models on each user's latest ratings (leave-last-out).

    The most active users dominate a random holdout; this split weights returning users about
    equally. Returns one row per ``model``: the test row count ``n`` and the ``rmse``.
    """
    holdout = holdouts.leave_last_out_split(
        read_valid_ratings(spark, data_dir)
    ).holdout()
    predictions = evaluation.predict_with_each_model(holdout)
    return evaluation.score(predictions, evaluation.MODELS).select("model", "n", "rmse")


LATEST_RATINGS_RMSE_SQL = f"""
WITH {sql.VALID_CTE},
marked AS (
    SELECT *, coalesce(ts_epoch = max(ts_epoch) FILTER {sql.HAS_VALID_TIMESTAMP} OVER (PARTITION BY user_id),
                       false) AS listed
    FROM valid),
{sql.REPAIRED_CTE}, {_ALL_MODELS_CTE}
""" + " UNION ALL ".join(
    f"SELECT '{model}' AS model, count(*) AS n, {sql.rmse(model)} AS rmse FROM predicted"
    for model in evaluation.MODELS
)


def implied_penalties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the movie and user penalties from the variance components of the ratings.

    Takes two passes, needs no holdout, and serves as a check on the tuning range. Returns one row
    per ``side``: ``n_ids``, ``noise_variance``, ``effect_variance`` and their ratio ``lam``.
    """
    return diagnostics.estimate_penalties_from_variance(
        read_valid_ratings(spark, data_dir)
    )


IMPLIED_PENALTIES_SQL = f"""
WITH {sql.VALID_CTE}, {sql.fit("valid", 5)},
observed AS (
    SELECT *, avg(x) OVER own AS own_mean, count(*) OVER own AS n,
           avg(x) OVER (PARTITION BY side) AS mean
    FROM (SELECT 'movie' AS side, movie_id AS id, rating AS x FROM fit
          UNION ALL SELECT 'user', user_id, rating - b_i FROM fit)
    WINDOW own AS (PARTITION BY side, id))
SELECT side, count(DISTINCT id) AS n_ids,
       sum(pow(x - own_mean, 2)) / nullif(count(x) - n_ids, 0) AS noise_variance,
       (sum(pow(own_mean - mean, 2)) - (n_ids - 1) * noise_variance) / nullif(count(x) - avg(n), 0)
           AS effect_variance,
       CASE WHEN round(effect_variance, 9) > 0 THEN noise_variance / effect_variance END AS lam
FROM (VALUES ('movie'), ('user')) AS sides(side) LEFT JOIN observed USING (side) GROUP BY side
"""


def unusual_movie_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect weeks in which a movie was rated far above or below its other ratings.

    Surfaces voting campaigns and mismatched IDs, which bias a movie's effect. Returns one row per
    ``movie_id`` and ``week`` with ``n >= 10`` and ``abs(z) >= 3``, giving the deviation in stars
    (``shift``) and in standard errors (``z``). About 1 in 370 eligible weeks is flagged by chance.
    """
    ratings = read_valid_ratings(spark, data_dir)
    return diagnostics.detect_anomalous_weeks(EffectsModel.fit(ratings), ratings)


UNUSUAL_MOVIE_WEEKS_SQL = f"""
WITH {sql.VALID_CTE}, {sql.fit("valid", 5)},
residuals AS MATERIALIZED (
    SELECT movie_id, date_trunc('week', {sql.RATED_AT})::DATE AS week, rating - mu - b_i - b_u AS e
    FROM fit),
weeks AS (SELECT movie_id, week, count(*) AS n, avg(e) AS mean FROM residuals GROUP BY ALL),
compared AS (
    SELECT w.movie_id, w.week, w.n, w.mean - weighted_avg(other.mean, other.n) AS shift,
           1 / w.n + 1 / sum(other.n) AS spread
    FROM weeks AS w
    JOIN weeks AS other ON other.movie_id = w.movie_id AND other.week IS DISTINCT FROM w.week
    WHERE w.week IS NOT NULL AND w.n >= 10 GROUP BY w.movie_id, w.week, w.n, w.mean)
SELECT * EXCLUDE spread, shift / nullif(sqrt(spread * (SELECT avg(e * e) FROM residuals)), 0) AS z
FROM compared WHERE abs(round(z, 9)) >= 3
"""


def feed_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the daily drift of ``rating_feed`` from the historical rating distribution.

    Sustained drift means that models fitted on the history need refitting. Returns one row per UTC
    ``day`` of receipt: the distinct valid event count ``n``, ``avg_rating``, its ``mean_shift``
    from the historical mean, and the total variation ``distance``, from 0 to 1.
    """
    events = read_table(spark, data_dir, "rating_feed").filter(has_valid_rating())
    distinct_events = events.select("event_id", "rating", "received_at").distinct()
    return trends.daily_drift(distinct_events, read_valid_ratings(spark, data_dir))


FEED_DRIFT_SQL = f"""
WITH {sql.VALID_CTE}, {sql.EVENTS_CTE},
dated AS (SELECT make_timestamp(epoch_us(received_at))::DATE AS day, rating FROM events),
usual AS (
    SELECT floor(rating * 2 + 0.5) AS step, count(*) / sum(count(*)) OVER () AS usual_share
    FROM valid GROUP BY step),
daily AS (
    SELECT day, floor(rating * 2 + 0.5) AS step,
           count(*) / sum(count(*)) OVER (PARTITION BY day) AS share
    FROM dated GROUP BY day, step),
surplus AS (
    SELECT day, sum(greatest(share - coalesce(usual_share, 0), 0)) AS moved
    FROM daily LEFT JOIN usual USING (step) GROUP BY day)
SELECT day, count(*) AS n, avg(rating) AS avg_rating,
       avg(rating) - (SELECT avg(rating) FROM valid) AS mean_shift,
       CASE WHEN EXISTS (FROM valid) THEN any_value(moved) END AS distance
FROM dated JOIN surplus USING (day) GROUP BY day
"""
