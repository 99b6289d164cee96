"""Aggregations for bar charts, histograms and box plots of the ratings."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from halfstar.functions.titles import release_year
from halfstar.operators.cleaning import RELEASE_YEAR_CUTOFF, filter_released_after
from halfstar.operators.quantiles import QUARTILES

BINS = 40
MIN_USERS_TO_PLOT = 100

# Keeps a value that lies on a bin's upper edge in that bin despite floating-point error.
EDGE_TOLERANCE = 1e-8


def rating_frequencies(ratings: DataFrame) -> DataFrame:
    """Count the occurrences of each rating value."""
    return ratings.groupBy("rating").agg(F.count("*").alias("n"))


def histogram(
    df: DataFrame, value: Column, bins: int = BINS, logarithmic: bool = False
) -> DataFrame:
    """Count rows in equal-width bins, returning ``bin``, edges ``lower`` and ``upper``, and ``n``.

    Bins are right-closed and centred on multiples of their width, and empty bins are included.
    On a logarithmic scale values must be positive and the edges are given in the original units.
    If all values are equal there is a single zero-width bin.
    """
    if bins < 2:
        raise ValueError("A histogram needs at least two bins")
    width = F.col("width")

    def bin_index(column: str) -> Column:
        return F.coalesce(
            F.ceil(F.try_divide(column, width) - 0.5 - EDGE_TOLERANCE), F.lit(0)
        )

    def bin_edge(offset: float) -> Column:
        x = F.when(width > 0, (F.col("slot") + offset) * width).otherwise(F.col("low"))
        return F.pow(10.0, x) if logarithmic else x

    values = df.select((F.log10(value) if logarithmic else value).alias("x"))
    bounds = values.agg(F.min("x").alias("low"), F.max("x").alias("high")).dropna()
    bounds = bounds.withColumn("width", (F.col("high") - F.col("low")) / (bins - 1))
    all_bins = F.posexplode(F.sequence(bin_index("low"), bin_index("high"))).alias(
        "bin", "slot"
    )
    counts = (
        values.withColumn("width", bounds.select("width").scalar())
        .groupBy(bin_index("x").alias("slot"))
        .agg(F.count("*").alias("n"))
    )
    return (
        bounds.select("*", all_bins)
        .join(counts, "slot", "left")
        .select("bin", bin_edge(-0.5).alias("lower"), bin_edge(0.5).alias("upper"), "n")
        .fillna({"n": 0})
    )


def count_histogram(group_totals: DataFrame, bins: int = BINS) -> DataFrame:
    """Build a log-scale histogram of the rating count per movie or user."""
    return histogram(group_totals, F.col("n"), bins, logarithmic=True)


def counts_with_year(
    stats: DataFrame, cutoff_year: int = RELEASE_YEAR_CUTOFF
) -> DataFrame:
    """Return the release year and rating count of each movie released after ``cutoff_year``.

    ``stats`` is the output of ``totals.movie_stats``.
    """
    return filter_released_after(
        stats.select("movie_id", release_year().alias("year"), "n"), cutoff_year
    )


def yearly_boxplot_stats(counts: DataFrame, iqr_factor: float = 1.5) -> DataFrame:
    """Compute box-plot statistics of the movies' rating counts ``n`` per ``year``.

    Whiskers end at the furthest values within ``iqr_factor`` times the IQR of the box. This uses a
    frequency table, which stays small: N ratings yield fewer than sqrt(2N) distinct counts.
    """
    frequencies = counts.groupBy("year", "n").agg(F.count("*").alias("movies"))
    quartiles = F.percentile("n", list(QUARTILES), F.col("movies")).over(
        Window.partitionBy("year")
    )
    with_quartiles = frequencies.withColumn("box", quartiles).withColumns(
        {name: F.col("box")[index] for index, name in enumerate(("q1", "median", "q3"))}
    )
    n, q1, q3 = F.col("n"), F.col("q1"), F.col("q3")
    is_inlier = n.between(q1 - iqr_factor * (q3 - q1), q3 + iqr_factor * (q3 - q1))
    return (
        with_quartiles.groupBy("year", "q1", "median", "q3")
        .agg(
            F.sum("movies").alias("n_movies"),
            F.min(F.when(is_inlier, n)).alias("whisker_low"),
            F.max(F.when(is_inlier, n)).alias("whisker_high"),
            F.sum(F.when(is_inlier, 0).otherwise(F.col("movies"))).alias("n_outliers"),
        )
        .select(
            "year",
            "n_movies",
            "whisker_low",
            "q1",
            "median",
            "q3",
            "whisker_high",
            "n_outliers",
        )
    )


def concentration(id_totals: DataFrame, n_buckets: int = 100) -> DataFrame:
    """Compute the cumulative share of ratings per percentile of ids, by descending rating count.

    ``id_totals`` has ``side``, ``id`` and ``n``. Ids with equal counts occupy a run of consecutive
    ranks, so runs are ranked instead of ids; N ratings yield fewer than sqrt(2N) runs.
    """
    window = Window.partitionBy("side")
    runs = (
        id_totals.groupBy("side", "n")
        .agg(F.count("*").alias("length"))
        .withColumn("stop", F.sum("length").over(window.orderBy(F.desc("n"))))
        .withColumns(
            {"start": F.expr("stop - length"), "ids": F.sum("length").over(window)}
        )
    )
    # Zero-based bucket p covers the ranks from ceil(p * ids / n_buckets) up to bucket p + 1.
    run_buckets = F.expr(
        f"sequence(start * {n_buckets} div ids, (stop - 1) * {n_buckets} div ids)"
    )
    bucket_start = F.expr(f"(part * ids + {n_buckets - 1}) div {n_buckets}")
    bucket_stop = F.expr(f"((part + 1) * ids + {n_buckets - 1}) div {n_buckets}")
    overlap = F.least("stop", bucket_stop) - F.greatest("start", bucket_start)
    cumulative_share = F.sum("n").over(window.orderBy("percentile")) / F.sum("n").over(
        window
    )
    return (
        runs.withColumn("part", F.explode(run_buckets))
        .filter(overlap > 0)
        .groupBy("side", (F.col("part") + 1).cast("int").alias("percentile"))
        .agg(F.sum(overlap).alias("n_ids"), F.sum(overlap * F.col("n")).alias("n"))
        .withColumn("cumulative_share", cumulative_share)
    )
