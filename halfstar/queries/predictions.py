"""Effects model predictions. The probe set is the ``probe_pairs`` holdout minus cold-start rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions.ratings import RATING_KEY
from halfstar.models import backtests, effects, extensions
from halfstar.models.effects import EffectsModel
from halfstar.operators.joins import attach
from halfstar.plans import serving
from halfstar.queries import inputs, sql
from halfstar.sources.scratch import scratch_path
from halfstar.sources.tables import read_table, read_valid_ratings


def predict_movie_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the three-way split's test set with the global mean and unregularized movie effects.

    These predictions correspond to leaderboard step 2. Columns: ``user_id``, ``movie_id``,
    ``rating`` and ``pred``.
    """
    train, test = inputs.load_train_test_validation(
        spark, data_dir
    ).development.holdout()
    mu, movie_effects = effects.fit_movie_effects(
        effects.ratings_to_totals(train), lam=0
    )
    return attach(test, movie_effects).select(
        *RATING_KEY, "rating", (F.lit(mu) + F.col("b_i")).alias("pred")
    )


MOVIE_EFFECT_PREDICTIONS_SQL = f"""
WITH {sql.VALID_CTE}, {sql.TRAIN_TEST_VALIDATION_CTE}, {sql.fit("train", 0, "test")}
SELECT user_id, movie_id, rating, mu + b_i AS pred FROM fit
"""


def predict_movie_user_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the three-way split's test set with unregularized movie and user effects.

    These predictions correspond to leaderboard step 3. Columns: ``user_id``, ``movie_id``,
    ``rating`` and ``pred``.
    """
    train, test = inputs.load_train_test_validation(
        spark, data_dir
    ).development.holdout()
    return (
        EffectsModel.fit(train, lam=0)
        .predict(test)
        .select(*RATING_KEY, "rating", "pred")
    )


MOVIE_USER_EFFECT_PREDICTIONS_SQL = f"""
WITH {sql.VALID_CTE}, {sql.TRAIN_TEST_VALIDATION_CTE}, {sql.fit("train", 0, "test")}
SELECT user_id, movie_id, rating, mu + b_i + b_u AS pred FROM fit
"""


def predict_plain_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the probe set with the unregularized movie-only and movie-user models.

    Comparing the two shows the contribution of the user effect. Columns: ``user_id``,
    ``movie_id``, ``rating``, ``pred_movie`` and ``pred_movie_user``.
    """
    train, test = inputs.reserved(spark, data_dir)
    model = EffectsModel.fit(train, lam=0)
    return model.predict(test).select(
        *RATING_KEY,
        "rating",
        (model.mean + F.col("b_i")).alias("pred_movie"),
        F.col("pred").alias("pred_movie_user"),
    )


PLAIN_PREDICTIONS_SQL = f"""
WITH {sql.VALID_CTE}, {sql.RESERVED_CTE}, {sql.fit("train", 0, "test")}
SELECT user_id, movie_id, rating, mu + b_i AS pred_movie, mu + b_i + b_u AS pred_movie_user FROM fit
"""


def predict_regularized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the probe set with regularized movie and user effects.

    This is the baseline for more complex models. Columns: ``user_id``, ``movie_id``,
    ``rating`` and ``pred``.
    """
    train, test = inputs.reserved(spark, data_dir)
    return EffectsModel.fit(train).predict(test).select(*RATING_KEY, "rating", "pred")


REGULARIZED_PREDICTIONS_SQL = f"""
WITH {sql.VALID_CTE}, {sql.RESERVED_CTE}, {sql.fit("train", 5, "test")}
SELECT user_id, movie_id, rating, mu + b_i + b_u AS pred FROM fit
"""


def genre_taste_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the probe set with the effects model adjusted for each user's genre preferences.

    This is the simplest model that gives personalized rankings. Columns: ``user_id``,
    ``movie_id``, ``rating``, ``pred_base`` (without the genre adjustment) and ``pred``.
    """
    holdout = inputs.reserved(spark, data_dir)
    genre_lookup = inputs.load_genre_lookup(spark, data_dir)
    return extensions.predict_with_tastes(
        EffectsModel.fit(holdout.train), holdout, genre_lookup
    )


GENRE_TASTE_PREDICTIONS_SQL = f"""
WITH {sql.VALID_CTE}, {sql.RESERVED_CTE}, {sql.SINGLE_GENRES_CTE}, {sql.fit("train", 5, "reserved")},
tastes AS (
    SELECT user_id, genre, sum(rating - mu - b_i - b_u) / (count(*) + 5) AS b_ug
    FROM fit JOIN single_genres USING (movie_id) WHERE NOT held_out GROUP BY ALL),
corrections AS (
    SELECT user_id, movie_id, avg(coalesce(b_ug, 0)) AS correction
    FROM (SELECT DISTINCT user_id, movie_id FROM test)
    JOIN single_genres USING (movie_id) LEFT JOIN tastes USING (user_id, genre) GROUP BY ALL)
SELECT user_id, movie_id, rating, mu + b_i + b_u AS pred_base,
       pred_base + coalesce(correction, 0) AS pred
FROM fit LEFT JOIN corrections USING (user_id, movie_id) WHERE held_out
"""


def score_requested_pairs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train on all ratings, save the model and score ``score_requests`` with the saved copy.

    One row per ``request_id`` with ``user_id``, ``movie_id``, ``user_known``, ``movie_known``,
    ``pred`` (null unless both ids are known) and ``pred_fallback`` (uses the available effects).
    """
    base_dir = output_dir or scratch_path(spark)
    EffectsModel.fit(read_valid_ratings(spark, data_dir)).save(f"{base_dir}/model")
    requests = read_table(spark, data_dir, "score_requests")
    return serving.score_requests(requests, f"{base_dir}/model", f"{base_dir}/scores")


REQUEST_SCORES_SQL = f"""
WITH {sql.VALID_CTE}, {sql.fit("valid", 5, "score_requests")}
SELECT request_id, user_id, movie_id, b_u IS NOT NULL AS user_known, b_i IS NOT NULL AS movie_known,
       mu + b_i + b_u AS pred, mu + coalesce(b_i, 0) + coalesce(b_u, 0) AS pred_fallback
FROM fit
"""


def replay_movie_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each rating from the point-in-time regularized movie effect.

    Simulates an online model that updates after every rating. Columns: ``user_id``,
    ``movie_id``, ``rating``, ``ts_epoch``, ``mu_before`` (global mean of earlier ratings),
    ``n_before`` (count of the movie's earlier ratings) and ``pred``.
    """
    return backtests.predict_point_in_time(read_valid_ratings(spark, data_dir))


REPLAYED_PREDICTIONS_SQL = f"""
WITH {sql.VALID_CTE}
SELECT *, avg(rating) OVER earlier AS mu_before, count(*) OVER same_movie AS n_before,
       (coalesce(sum(rating) OVER same_movie, 0) + 5 * mu_before) / (n_before + 5) AS pred
FROM valid WHERE {sql.HAS_VALID_TIMESTAMP}
WINDOW earlier AS (ORDER BY ts_epoch RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
       same_movie AS (PARTITION BY movie_id ORDER BY ts_epoch
                      RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""
