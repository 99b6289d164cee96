"""Cold-start model that predicts a movie's mean rating from its genres and release year."""

from typing import NamedTuple

from pyspark.ml.feature import CountVectorizer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.genres import single_genres
from halfstar.functions.titles import release_year
from halfstar.models.effects import DEFAULT_PENALTY
from halfstar.operators.totals import avg_rating, rating_totals
from halfstar.sources.scratch import materialize
from halfstar.sources.tables import create_small_df

# Release years are encoded as decades since this year, which is also imputed for missing years.
BASE_YEAR = 2000

COEFFICIENT_SCHEMA = "kind string, feature string, coefficient double"


class ColdStartFit(NamedTuple):
    predictions: DataFrame  # movie_id, n, pred
    coefficients: DataFrame  # kind, feature, coefficient


def fit_cold_start(
    ratings: DataFrame, movies: DataFrame, lam: float = DEFAULT_PENALTY
) -> ColdStartFit:
    """Fit a ridge regression on release year and multi-hot genres, and score the full catalog.

    Each rated movie is one training example, regardless of its rating count. The objective is the
    sum of squared errors plus ``lam`` times the sum of squared coefficients, excluding the
    intercept. Genres with no rated movies get a coefficient of 0.
    """
    spark = movies.sparkSession
    catalog = materialize(
        movies.join(rating_totals(ratings, "movie_id"), "movie_id", "left").select(
            "movie_id",
            F.coalesce("n", F.lit(0)).alias("n"),
            avg_rating(),
            F.coalesce((release_year() - BASE_YEAR) / 10, F.lit(0)).alias("decades"),
            single_genres().alias("names"),
        )
    )
    examples = catalog.filter("n > 0")
    n_examples, label_stddev = examples.agg(
        F.count("*"), F.stddev_pop("avg_rating")
    ).first()
    if n_examples == 0:
        null_predictions = catalog.select(
            "movie_id", "n", F.lit(None).cast("double").alias("pred")
        )
        return ColdStartFit(
            null_predictions, create_small_df(spark, [], COEFFICIENT_SCHEMA)
        )

    vectorizer = CountVectorizer(
        inputCol="names", outputCol="flags", vocabSize=2**31 - 2
    ).fit(examples)
    assembler = VectorAssembler(inputCols=["decades", "flags"], outputCol="features")
    featurized = assembler.transform(vectorizer.transform(catalog))
    # Rescale lam: MLlib averages the loss and divides the penalty by the label standard deviation.
    model = LinearRegression(
        labelCol="avg_rating",
        predictionCol="pred",
        regParam=lam * label_stddev / n_examples,
        standardization=False,
        maxIter=1000,
        tol=1e-9,
    ).fit(featurized.filter("n > 0"))

    features = [("intercept", None), ("year", "decades")]
    features += [("genre", name) for name in vectorizer.vocabulary]
    values = [model.intercept, *model.coefficients.toArray().tolist()]
    coefficient_rows = [(*feature, value) for feature, value in zip(features, values)]
    catalog_genres = catalog.selectExpr(
        "'genre' AS kind", "explode(names) AS feature"
    ).distinct()
    coefficients = (
        create_small_df(spark, coefficient_rows, COEFFICIENT_SCHEMA)
        .join(catalog_genres, ["kind", "feature"], "full")
        .fillna({"coefficient": 0.0})
    )
    return ColdStartFit(
        model.transform(featurized).select("movie_id", "n", "pred"), coefficients
    )
