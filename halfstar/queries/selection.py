"""Regularization tuning and model selection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions.ratings import drop_timestamps
from halfstar.models import tuning
from halfstar.models.effects import EffectsModel
from halfstar.operators import holdouts
from halfstar.plans import promotion, training
from halfstar.queries import inputs, sql
from halfstar.sources.mapping import ColumnMapping
from halfstar.sources.scratch import scratch_path
from halfstar.sources.tables import (
    repartition_small_scan,
    read_table,
    read_valid_ratings,
)

SUPPLIER_QUANTITY_MAPPING = ColumnMapping(
    "l_suppkey", "l_partkey", "l_quantity", low=1, high=50
)


def lambda_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate 25 regularization penalties on each of the training set's five tuning holdouts.

    Test and validation rows are excluded to avoid data leakage. One row per holdout ``rep`` and
    penalty ``lam`` with the scored row count ``n`` and ``rmse``.
    """
    ratings = drop_timestamps(inputs.load_ratings_for_split(spark, data_dir))
    return training.compute_tuning_scores(
        holdouts.split_train_test_validation(ratings).train
    )


PENALTY_SCORES_SQL = (
    f"WITH {sql.VALID_CTE}, {sql.TUNING_CTE} SELECT rep, lam, n, rmse FROM scores"
)


def best_lambda_per_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best penalty for each tuning holdout, to show how stable the selection is.

    One row per ``rep`` with the ``lam`` that minimizes ``rmse``. Ties go to the smaller ``lam``.
    """
    return tuning.best_penalty_per_split(lambda_sweep(spark, data_dir))


BEST_PENALTY_PER_SPLIT_SQL = f"""
WITH {sql.VALID_CTE}, {sql.TUNING_CTE}
SELECT rep, lam, rmse FROM scores WHERE rmse IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY rep ORDER BY rmse, lam) = 1
"""


def select_lambda(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the penalties with the lowest single-split RMSE and the lowest mean RMSE.

    One row per selection ``rule`` with ``lam`` and ``rmse``. The final model uses ``best_split``,
    whose row also includes the selected ``rep``.
    """
    return tuning.choices(lambda_sweep(spark, data_dir))


PENALTY_CHOICES_SQL = f"""
WITH {sql.VALID_CTE}, {sql.TUNING_CTE}
(SELECT 'best_split' AS rule, CASE WHEN rmse IS NOT NULL THEN rep END AS rep, lam, rmse
 FROM scores ORDER BY rmse NULLS LAST, rep, lam LIMIT 1)
UNION ALL
(SELECT 'mean', NULL, lam, avg(rmse) AS mean
 FROM scores GROUP BY lam ORDER BY mean NULLS LAST, lam LIMIT 1)
"""


def kfold_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the 25 penalties with five-fold cross-validation on all ratings.

    Unlike repeated holdouts, this tests every rating, including those of rare users and movies.
    One row per ``lam`` with ``mean_rmse`` and ``sd_rmse`` over ``n_folds`` folds.
    """
    folds = holdouts.folds(
        drop_timestamps(inputs.load_ratings_for_split(spark, data_dir))
    )
    return tuning.average_scores(tuning.sweep_penalties(folds))


CROSS_VALIDATION_SQL = f"""
WITH {sql.VALID_CTE},
folds AS (
    SELECT *, ('0x' || md5(concat_ws(':', '1:fold:1', user_id, movie_id))[:8])::BIGINT % 5 = rep - 1
              AS held_out
    FROM valid, generate_series(1, 5) AS reps(rep)),
{sql.scores("folds", sql.PENALTY_GRID)}
SELECT lam, count(rmse)::INTEGER AS n_folds, avg(rmse) AS mean_rmse, stddev_samp(rmse) AS sd_rmse
FROM scores GROUP BY lam
"""


def separate_penalty_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid search 64 combinations of movie and user penalties on the probe set.

    A minimum far from the diagonal means that a shared penalty reduces accuracy. One row per
    ``lam_movie`` and ``lam_user`` with the test row count ``n`` and ``rmse``.
    """
    scores = tuning.grid_search_penalties(
        holdouts.Splits.of(inputs.reserved(spark, data_dir))
    )
    return scores.select("lam_movie", "lam_user", "n", "rmse")


_PENALTY_PAIR_GRID_SQL = """
    SELECT 1 AS rep, a::DOUBLE AS lam_movie, b::DOUBLE AS lam_user
    FROM unnest([0, 2, 3, 4, 5, 6, 7, 8]) AS m(a), unnest([0, 2, 3, 4, 5, 6, 7, 8]) AS u(b)
"""
SEPARATE_PENALTY_GRID_SQL = f"""
WITH {sql.VALID_CTE}, {sql.RESERVED_CTE}, split AS (SELECT 1 AS rep, * FROM reserved),
{sql.scores("split", _PENALTY_PAIR_GRID_SQL)}
SELECT lam_movie, lam_user, n, rmse FROM scores
"""


def model_leaderboard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split the data, tune and compare the models, and score the final one on the validation set.

    Each ``step`` builds on the previous ``model`` and reports its penalty ``lam``, scored row
    count ``n`` and ``rmse``. The result is written to the ``leaderboard`` table.
    """
    ratings = inputs.load_ratings_for_split(spark, data_dir)
    return training.compare_models(ratings, output_dir or scratch_path(spark))


MODEL_LEADERBOARD_SQL = f"WITH {sql.VALID_CTE}, {sql.LEADERBOARD_QUERY}"


def analyze_mapped_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    table: str = "lineitem",
    mapping: ColumnMapping = SUPPLIER_QUANTITY_MAPPING,
) -> DataFrame:
    """Build the leaderboard for any user-item-score table, by default ``lineitem`` quantities.

    The models only require two id columns and a numeric score. One row per ``step`` with ``model``,
    penalty ``lam``, scored row count ``n`` and ``rmse`` in the units of the score.
    """
    ratings = mapping.ratings(spark.read.parquet(f"{data_dir}/{table}.parquet"))
    return training.compare_models(
        repartition_small_scan(ratings), output_dir or scratch_path(spark)
    )


QUANTITY_LEADERBOARD_SQL = f"""
WITH valid AS (
    SELECT l_suppkey AS user_id, l_partkey AS movie_id, l_quantity::DOUBLE AS rating,
           NULL::BIGINT AS ts_epoch
    FROM lineitem
    WHERE l_suppkey IS NOT NULL AND l_partkey IS NOT NULL AND l_quantity BETWEEN 1 AND 50),
{sql.LEADERBOARD_QUERY}
"""


def retrain_and_promote(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train on historical ratings, then promote a candidate retuned with the feed if it is better.

    Both are evaluated on the latest 20% of the feed. One row per ``model`` with ``lam``,
    ``n_train``, test row count ``n``, cold-start count ``n_cold``, ``rmse`` and a ``served`` flag.
    """
    history = read_valid_ratings(spark, data_dir)
    model_dir = output_dir or scratch_path(spark)
    EffectsModel.fit(history).save(model_dir)
    events = read_table(spark, data_dir, "rating_feed")
    return promotion.retrain_and_promote(
        repartition_small_scan(history), events, model_dir
    )


_TEST_METRICS_SQL = f"""
count(*) AS n, count(*) FILTER (b_i IS NULL OR b_u IS NULL) AS n_cold,
{sql.rmse("mu + coalesce(b_i, 0) + coalesce(b_u, 0)")} AS rmse
"""
PROMOTION_SQL = f"""
WITH {sql.EVENTS_CTE}, history AS (FROM ratings WHERE {sql.IS_VALID}),
aged AS (
    SELECT *, row_number() OVER (ORDER BY received_at DESC, event_id DESC)
              <= ceil(count(*) OVER () / 5) AS is_newest
    FROM events),
newest AS (FROM aged WHERE is_newest),
valid AS (FROM history UNION ALL SELECT {sql.COLUMNS} FROM aged WHERE NOT is_newest),
{sql.TUNING_CTE}, {sql.fit("history", 5, "newest", "serving")}, {sql.fit("valid", sql.CHOSEN_PENALTY, "newest")},
compared AS (
    SELECT 'current' AS model, 5::DOUBLE AS lam, (SELECT count(*) FROM history) AS n_train,
           {_TEST_METRICS_SQL} FROM serving
    UNION ALL
    SELECT 'candidate', {sql.CHOSEN_PENALTY}, (SELECT count(*) FROM valid), {_TEST_METRICS_SQL} FROM fit)
SELECT *, model = CASE WHEN count(rmse) OVER () < 2 THEN 'current'
                       ELSE first(model) OVER (ORDER BY round(rmse, 9), model DESC) END AS served
FROM compared
"""


def train_final_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train the tuned model on the development set, save it and return the reloaded effects.

    Scoring jobs only need the saved model directory. One row per ``side`` and ``id`` with the
    rating count ``n``, ``effect``, global mean ``mu`` and penalty ``lam``.
    """
    ratings = inputs.load_ratings_for_split(spark, data_dir)
    model = training.train_final_model(ratings, output_dir or scratch_path(spark))
    return model.effects().withColumns({"mu": model.mean, "lam": F.lit(model.lam)})


_FINAL_FIT_CTE = f"WITH {sql.VALID_CTE}, {sql.TUNING_CTE}, {sql.fit('dev', sql.CHOSEN_PENALTY, 'validation')}"
FINAL_MODEL_SQL = (
    f"{_FINAL_FIT_CTE} SELECT * FROM {sql.union_effects()}, fit_mean, chosen"
)


def score_validation_set(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the final model's prediction for each rating in the validation set.

    These rows are not used for training or model selection. Writes ``predictions`` (``user_id``,
    ``movie_id``, ``rating`` and ``pred``) and stores the RMSE in ``score``.
    """
    ratings = inputs.load_ratings_for_split(spark, data_dir)
    return training.score_validation_set(ratings, output_dir or scratch_path(spark))[
        "predictions"
    ]


VALIDATION_PREDICTIONS_SQL = f"""
{_FINAL_FIT_CTE} SELECT user_id, movie_id, rating, mu + b_i + b_u AS pred FROM fit
"""


def final_validation_rmse(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the tuned penalty, the validation row count and the final model's validation RMSE.

    This is the primary evaluation metric. Returns one row with ``lam``, ``n`` and ``rmse``.
    """
    ratings = inputs.load_ratings_for_split(spark, data_dir)
    return training.score_validation_set(ratings, output_dir or scratch_path(spark))[
        "score"
    ]


FINAL_VALIDATION_RMSE_SQL = f"""
{_FINAL_FIT_CTE} SELECT {sql.CHOSEN_PENALTY} AS lam, count(*) AS n, {sql.rmse("mu + b_i + b_u")} AS rmse
FROM fit
"""
