"""Rating samples, holdout splits and the steps that move cold-start rows back to training."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.functions.ratings import RATING_KEY
from halfstar.operators import holdouts, joins
from halfstar.operators.sampling import draw_stratified_samples, in_sample
from halfstar.queries import inputs, sql
from halfstar.sources.tables import read_table


def split_by_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each rating is listed in ``probe_pairs`` and whether it is held out.

    A fixed key list lets different models be tested on the same rows. A listed row is held out
    only if its user and movie both occur in unlisted rows. Columns: ``user_id``, ``movie_id``,
    ``rating``, ``ts_epoch``, ``listed`` and ``held_out``.
    """
    probe_pairs = read_table(spark, data_dir, "probe_pairs")
    split = holdouts.split_by_pairs(
        inputs.load_ratings_for_split(spark, data_dir), probe_pairs
    )
    return split.rows.withColumn("held_out", in_sample("held_out"))


SPLIT_BY_KEYS_SQL = f"WITH {sql.VALID_CTE}, {sql.RESERVED_CTE} SELECT * FROM reserved"


def semi_join_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``probe_pairs`` ratings whose user and movie both occur in the other ratings.

    A model trained on the other ratings can score these rows. Columns: ``user_id``, ``movie_id``,
    ``rating`` and ``ts_epoch``.
    """
    train, test = inputs.load_unrepaired_holdout(spark, data_dir)
    return joins.filter_known_ids(test, train, RATING_KEY)


KNOWN_LISTED_RATINGS_SQL = (
    f"WITH {sql.VALID_CTE}, {sql.RESERVED_CTE} SELECT * FROM test"
)


def anti_join_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``probe_pairs`` ratings whose user or movie is absent from the other ratings.

    These cold-start rows cannot be scored and belong in the training set. Columns: ``user_id``,
    ``movie_id``, ``rating`` and ``ts_epoch``.
    """
    return _get_cold_start_ratings(inputs.load_unrepaired_holdout(spark, data_dir))


COLD_START_RATINGS_SQL = f"""
WITH {sql.VALID_CTE}, {sql.RESERVED_CTE} SELECT {sql.COLUMNS} FROM reserved WHERE listed AND NOT held_out
"""


def append_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training set with the cold-start ``probe_pairs`` ratings appended.

    This ensures every rating is in either the training or the test set. Columns: ``user_id``,
    ``movie_id``, ``rating`` and ``ts_epoch``.
    """
    holdout = inputs.load_unrepaired_holdout(spark, data_dir)
    return joins.union_by_name(holdout.train, _get_cold_start_ratings(holdout))


REPAIRED_TRAINING_SET_SQL = (
    f"WITH {sql.VALID_CTE}, {sql.RESERVED_CTE} SELECT * FROM train"
)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag an exact 10% stratified sample of the ratings, without excluding cold-start rows.

    The sample preserves the overall rating distribution. Columns: ``user_id``, ``movie_id``,
    ``rating``, ``ts_epoch``, ``stratum`` and ``held_out``.
    """
    ratings = inputs.load_ratings_for_split(spark, data_dir)
    flagged_ratings = draw_stratified_samples(
        ratings, holdouts.VALIDATION_FRACTION, "validation"
    )
    return flagged_ratings.withColumn("held_out", in_sample("drawn")).drop("drawn")


STRATIFIED_SPLIT_SQL = f"""
WITH {sql.VALID_CTE}, {sql.DEV_VALIDATION_CTE}
SELECT {sql.COLUMNS}, stratum, drawn AS held_out FROM outer_split
"""


def validation_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each rating as ``validation`` (a 10% sample minus cold-start rows) or ``dev``.

    The validation set is used only for final evaluation. Columns: ``user_id``, ``movie_id``,
    ``rating``, ``ts_epoch`` and ``subset``.
    """
    split = holdouts.validation_split(inputs.load_ratings_for_split(spark, data_dir))
    return split.labelled("dev", "validation")


VALIDATION_HOLDOUT_SQL = f"""
WITH {sql.VALID_CTE}, {sql.DEV_VALIDATION_CTE}
SELECT *, 'dev' AS subset FROM dev UNION ALL SELECT *, 'validation' FROM validation
"""


def train_test_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label the ``validation`` ratings, then split the rest into ``train`` and ``test``.

    Models are compared on the test set, so that the validation set stays unseen. Columns:
    ``user_id``, ``movie_id``, ``rating``, ``ts_epoch`` and ``subset``.
    """
    subsets = inputs.load_train_test_validation(spark, data_dir)
    validation = holdouts.labelled(validation=subsets.validation)
    return joins.union_by_name(
        subsets.development.labelled("train", "test"), validation
    )


TRAIN_TEST_HOLDOUT_SQL = f"""
WITH {sql.VALID_CTE}, {sql.TRAIN_TEST_VALIDATION_CTE}
SELECT *, 'train' AS subset FROM train
UNION ALL SELECT *, 'test' FROM test
UNION ALL SELECT *, 'validation' FROM validation
"""


def repeated_holdouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five splits of the training set, each holding out 20% minus cold-start rows.

    Used for hyperparameter tuning. The holdouts are sampled independently and may overlap.
    Columns: ``rep``, ``user_id``, ``movie_id``, ``rating``, ``ts_epoch`` and ``held_out``.
    """
    return holdouts.tuning_splits(
        inputs.load_train_test_validation(spark, data_dir).train
    ).listed()


REPEATED_HOLDOUTS_SQL = f"""
WITH {sql.VALID_CTE}, {sql.TUNING_SPLITS_CTE} SELECT rep, {sql.COLUMNS}, held_out FROM tuning
"""


def _get_cold_start_ratings(holdout: holdouts.Holdout) -> DataFrame:
    return joins.null_safe_anti_join(
        holdout.test, joins.filter_known_ids(holdout.test, holdout.train, RATING_KEY)
    )
