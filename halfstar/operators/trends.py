"""Rating trends over time. Trends based on rating time exclude rows without a valid timestamp."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from halfstar.functions.ratings import MAX_RATING, MIN_RATING, to_half_stars
from halfstar.functions.times import has_valid_timestamp, rating_date, to_utc_date
from halfstar.functions.titles import release_year
from halfstar.operators.totals import avg_rating, rating_totals


def by_month(ratings: DataFrame) -> DataFrame:
    """Return rating count, active and new users, mean and 12-month rolling mean per UTC month."""
    # In both windows, each partition has at most one row per calendar month.
    user_months = rating_totals(
        ratings.filter(has_valid_timestamp()),
        "user_id",
        F.trunc(rating_date(), "month").alias("month"),
    )
    first_month = F.min("month").over(Window.partitionBy("user_id"))
    window_12m = Window.orderBy(F.year("month") * 12 + F.month("month")).rangeBetween(
        -11, 0
    )
    rolling_mean = F.sum("total").over(window_12m) / F.sum("n").over(window_12m)
    return (
        user_months.withColumn("is_first", F.col("month") == first_month)
        .groupBy("month")
        .agg(
            F.sum("n").alias("n"),
            F.count("*").alias("n_users"),
            F.count_if("is_first").alias("n_new_users"),
            F.sum("total").alias("total"),
        )
        .withColumns({"avg_rating": avg_rating(), "avg_rating_12m": rolling_mean})
        .drop("total")
    )


def ratings_by_movie_age(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return rating count, movie count and mean rating by calendar years since release."""
    yearly_totals = rating_totals(
        ratings.filter(has_valid_timestamp()),
        "movie_id",
        F.year(rating_date()).alias("rated_in"),
    )
    release_years = movies.select("movie_id", release_year().alias("year")).dropna()
    return (
        yearly_totals.join(release_years, "movie_id")
        .groupBy((F.col("rated_in") - F.col("year")).alias("age_years"))
        .agg(
            F.sum("n").alias("n"),
            F.count("*").alias("n_movies"),
            F.sum("total").alias("total"),
        )
        .select("age_years", "n", "n_movies", avg_rating())
    )


def daily_drift(events: DataFrame, history: DataFrame) -> DataFrame:
    """Measure the drift of valid events from valid historical ratings, per UTC day received.

    ``distance`` is the total variation distance between the daily and historical half-star
    distributions. Both it and ``mean_shift`` are null if the history is empty.
    """
    buckets = range(int(2 * MIN_RATING), int(2 * MAX_RATING) + 1)
    proportions = (
        F.avg((to_half_stars(F.col("rating")) == bucket).cast("int"))
        for bucket in buckets
    )
    metrics = [
        F.avg("rating").alias("avg_rating"),
        F.array(*proportions).alias("shares"),
    ]
    baseline = history.agg(F.struct(*metrics)).scalar()
    l1_distance = sum(
        F.abs(F.col("shares")[i] - F.col("usual.shares")[i])
        for i in range(len(buckets))
    )
    return (
        events.groupBy(to_utc_date(F.unix_seconds("received_at")).alias("day"))
        .agg(F.count("*").alias("n"), *metrics)
        .withColumn("usual", baseline)
        .withColumn("mean_shift", F.col("avg_rating") - F.col("usual.avg_rating"))
        .select(
            "day", "n", "avg_rating", "mean_shift", (l1_distance / 2).alias("distance")
        )
    )
