"""Batch scoring of prediction requests with a saved model."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.ratings import RATING_KEY
from halfstar.models.effects import EffectsModel
from halfstar.sources.store import Store


def score_requests(requests: DataFrame, model_dir: str, output_dir: str) -> DataFrame:
    """Write and return ``predictions``: one row per request, including unseen users and movies.

    ``pred`` is null if the user or movie is unseen; ``pred_fallback`` uses the available effects.
    """
    spark = requests.sparkSession
    predictions = (
        EffectsModel.load(spark, model_dir)
        .predict(requests)
        .select(
            "request_id",
            *RATING_KEY,
            F.col("b_u").isNotNull().alias("user_known"),
            F.col("b_i").isNotNull().alias("movie_known"),
            "pred",
            "pred_fallback",
        )
    )
    return Store(spark, output_dir).publish(predictions=predictions)["predictions"]
