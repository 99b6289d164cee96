"""Accuracy metrics for the effects models, mostly on the repaired ``probe_pairs`` holdout."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.models import backtests, evaluation, extensions
from halfstar.models.effects import EffectsModel
from halfstar.queries import inputs, sql
from halfstar.queries.predictions import (
    REGULARIZED_PREDICTIONS_SQL,
    predict_regularized,
)
from halfstar.sources.tables import read_valid_ratings


def global_mean_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the baseline model, which always predicts the training mean.

    Returns one row: the training row count ``n_train``, the training mean ``mu``, the test row
    count ``n`` and the test ``rmse``.
    """
    return evaluation.evaluate_mean_baseline(inputs.reserved(spark, data_dir))


GLOBAL_MEAN_MODEL_SQL = f"""
WITH {sql.VALID_CTE}, {sql.RESERVED_CTE}, mean AS (SELECT count(*) AS n_train, avg(rating) AS mu FROM train)
SELECT * FROM mean, (SELECT count(*) AS n, {sql.rmse("mu")} AS rmse FROM test, mean)
"""


def regularized_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the RMSE of the regularized model, with test and scored row counts.

    This is the main metric to monitor when the data changes. Returns one row with ``n``,
    ``n_scored`` and ``rmse``, which is null unless every test row has a prediction.
    """
    return evaluation.score(predict_regularized(spark, data_dir)).select(
        "n", "n_scored", "rmse"
    )


REGULARIZED_RMSE_SQL = f"""
SELECT count(*) AS n, count(pred) AS n_scored, {sql.rmse("pred")} AS rmse
FROM ({REGULARIZED_PREDICTIONS_SQL})
"""


def rmse_without_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the unregularized models on all ``probe_pairs`` ratings, including cold starts.

    This reflects production, where a model receives unseen users and movies. Returns one row per
    ``model``: the test row count ``n``, the number of rows with a prediction ``n_scored`` and their
    ``rmse_scored``. ``rmse`` is null unless every row was scored.
    """
    predictions = evaluation.predict_with_each_model(
        inputs.load_unrepaired_holdout(spark, data_dir)
    )
    return evaluation.score(predictions, ["mean", "movie", "movie_user"])


RMSE_WITHOUT_REPAIR_SQL = f"""
WITH {sql.VALID_CTE}, {sql.RESERVED_CTE},
unlisted AS (FROM marked WHERE NOT listed), listed AS (FROM marked WHERE listed),
{sql.fit("unlisted", 0, "listed")}
""" + "UNION ALL".join(
    f"""
SELECT '{model}' AS model, count(*) AS n, count({pred}) AS n_scored,
       {sql.rmse(pred)} AS rmse_scored, CASE WHEN n_scored = n THEN rmse_scored END AS rmse
FROM fit
"""
    for model, pred in {
        "mean": "mu",
        "movie": "mu + b_i",
        "movie_user": "mu + b_i + b_u",
    }.items()
)


def rmse_by_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare RMSE with and without regularization, by training ratings per movie or user.

    Regularization should help IDs with few ratings without affecting the rest. Returns one row per
    ``side`` and ``support`` (the training rating count rounded down to a power of two): the test
    row count ``n``, ``rmse_plain`` and ``rmse_regularized``.
    """
    predictions = evaluation.predict_with_each_model(inputs.reserved(spark, data_dir))
    return evaluation.errors_by_support(predictions)


RMSE_BY_SUPPORT_SQL = f"""
WITH {sql.VALID_CTE}, {sql.RESERVED_CTE}, {sql.fit("train", 0, "test", "plain")},
predicted AS (SELECT user_id, movie_id, rating, mu + b_i + b_u AS pred_plain FROM plain),
{sql.fit("train", 5, "predicted")}
SELECT side, (2 ** floor(log2(n_train + 0.5)))::BIGINT AS support, count(*) AS n,
       {sql.rmse("pred_plain")} AS rmse_plain, {sql.rmse("mu + b_i + b_u")} AS rmse_regularized
FROM (SELECT *, 'movie' AS side, n_movie AS n_train FROM fit
      UNION ALL SELECT *, 'user', n_user FROM fit)
GROUP BY side, support
"""


def rmse_bootstrap_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's RMSE with a 95% bootstrap confidence interval.

    The interval measures sampling variability in the test set. Returns one row per ``model``: the
    test row count ``n``, the exact ``rmse``, and the bounds ``ci_low`` and ``ci_high``.
    """
    predictions = evaluation.predict_with_each_model(inputs.reserved(spark, data_dir))
    return evaluation.bootstrap_intervals(predictions)


def extended_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the RMSE as movie, user, genres, release-year and month effects are added in turn.

    Shows whether a more complex model justifies its maintenance cost. Returns one row per ``step``
    and its ``effect``: the ``n_groups`` fitted, the test row count ``n`` and the ``rmse`` using all
    effects up to that step.
    """
    holdout = inputs.reserved(spark, data_dir)
    model = EffectsModel.fit(holdout.train)
    return extensions.compare_added_effects(
        model, holdout, inputs.movies(spark, data_dir)
    )


_ADDED_EFFECTS = ("movie", "user", "genres", "release_year", "month")
EXTENDED_MODEL_COMPARISON_SQL = (
    f"""
WITH {sql.VALID_CTE}, {sql.RESERVED_CTE},
step_0 AS (
    SELECT movie_id AS by_movie, user_id AS by_user, genres AS by_genres,
           {sql.RELEASE_YEAR} AS by_release_year, date_trunc('month', {sql.RATED_AT}) AS by_month,
           held_out, rating, (SELECT avg(rating) FROM train) AS pred
    FROM reserved LEFT JOIN movies USING (movie_id))"""
    + "".join(
        f""",
effects_{step} AS (
    SELECT by_{name}, sum(rating - pred) / (count(*) + 5) AS b FROM step_{step - 1}
    WHERE NOT held_out AND by_{name} IS NOT NULL GROUP BY by_{name}),
step_{step} AS MATERIALIZED (
    SELECT * EXCLUDE b REPLACE (pred + coalesce(b, 0) AS pred)
    FROM step_{step - 1} LEFT JOIN effects_{step} USING (by_{name}))"""
        for step, name in enumerate(_ADDED_EFFECTS, 1)
    )
    + "UNION ALL".join(f"""
SELECT {step} AS step, '{name}' AS effect, (SELECT count(*) FROM effects_{step}) AS n_groups,
       count(*) AS n, {sql.rmse("pred")} AS rmse
FROM step_{step} WHERE held_out
""" for step, name in enumerate(_ADDED_EFFECTS, 1))
)


def rolling_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each year's RMSE using a model fitted on all earlier years.

    Unlike a random holdout, this avoids temporal leakage. Returns one row per UTC ``year``: the
    training and test row counts ``n_train`` and ``n``, the ``n_cold`` rows with an unseen user or
    movie, the mean baseline's ``rmse_mean`` and the model's ``rmse``.
    """
    return backtests.backtest_by_year(read_valid_ratings(spark, data_dir))


ROLLING_BACKTEST_SQL = f"""
WITH {sql.VALID_CTE},
used AS (SELECT *, year({sql.RATED_AT})::INTEGER AS year FROM valid WHERE {sql.HAS_VALID_TIMESTAMP}),
past AS (
    SELECT years.year, user_id, movie_id, rating
    FROM (SELECT DISTINCT year FROM used) AS years JOIN used ON used.year < years.year),
means AS (SELECT year, count(*) AS n_train, avg(rating) AS mu FROM past GROUP BY year),
by_movie AS (
    SELECT year, movie_id, sum(rating - mu) / (count(*) + 5) AS b_i
    FROM past JOIN means USING (year) GROUP BY ALL),
by_user AS (
    SELECT year, user_id, sum(rating - mu - b_i) / (count(*) + 5) AS b_u
    FROM past JOIN means USING (year) JOIN by_movie USING (year, movie_id) GROUP BY ALL)
SELECT year, n_train, count(*) AS n, count(*) FILTER (b_i IS NULL OR b_u IS NULL) AS n_cold,
       {sql.rmse("mu")} AS rmse_mean,
       {sql.rmse("mu + coalesce(b_i, 0) + coalesce(b_u, 0)")} AS rmse
FROM used JOIN means USING (year)
LEFT JOIN by_movie USING (year, movie_id) LEFT JOIN by_user USING (year, user_id)
GROUP BY ALL
"""
