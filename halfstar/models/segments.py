"""Segment active users by their genre distribution."""

from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.genres import MAIN_GENRES, mentions_genre
from halfstar.operators.joins import Lookup, attach
from halfstar.operators.sampling import SEED
from halfstar.operators.totals import filter_min_support
from halfstar.sources.scratch import materialize

NUM_SEGMENTS = 8
MIN_ACTIVE_USER_RATINGS = 20

GENRE_SHARE_COLUMNS = tuple(genre.lower() for genre in MAIN_GENRES)


class Segments(NamedTuple):
    members: DataFrame  # user_id, n, cluster and the squared distance to the centroid
    clusters: DataFrame  # cluster, n_users and the mean share of each genre


def build_genre_profiles(
    ratings: DataFrame, movies: DataFrame, min_ratings: int = MIN_ACTIVE_USER_RATINGS
) -> DataFrame:
    """Return each active user's rating count ``n`` and share of ratings in each main genre."""
    flags = (
        mentions_genre(genre).alias(name)
        for genre, name in zip(MAIN_GENRES, GENRE_SHARE_COLUMNS)
    )
    shares = (
        (F.count_if(name) / F.count("*")).alias(name) for name in GENRE_SHARE_COLUMNS
    )
    flagged = attach(
        ratings, Lookup.of_stored(movies.select("movie_id", *flags), "movie_id")
    )
    profiles = flagged.groupBy("user_id").agg(F.count("*").alias("n"), *shares)
    return filter_min_support(profiles, min_ratings)


def segment_users(
    profiles: DataFrame, k: int = NUM_SEGMENTS, seed: int = SEED
) -> Segments:
    """Cluster genre profiles with k-means; fewer than ``k`` distinct ones yield fewer clusters."""
    profiles = materialize(profiles).withColumn(
        "features", array_to_vector(F.array(*GENRE_SHARE_COLUMNS))
    )
    # MLlib cannot cluster fewer than two distinct points.
    if profiles.select(*GENRE_SHARE_COLUMNS).distinct().limit(2).count() < 2:
        labelled = profiles.withColumn("cluster", F.lit(0))
    else:
        kmeans = KMeans(k=k, seed=seed, maxIter=60, tol=2e-3, predictionCol="cluster")
        labelled = kmeans.fit(profiles).transform(profiles)
    means = (F.avg(name).alias(name) for name in GENRE_SHARE_COLUMNS)
    clusters = materialize(
        labelled.groupBy("cluster").agg(F.count("*").alias("n_users"), *means)
    )
    centroids = clusters.withColumnsRenamed(
        {name: f"mean_{name}" for name in GENRE_SHARE_COLUMNS}
    )
    distance_sql = " + ".join(
        f"pow({name} - mean_{name}, 2)" for name in GENRE_SHARE_COLUMNS
    )
    members = attach(labelled, Lookup(centroids, ("cluster",), k)).select(
        "user_id", "n", "cluster", F.expr(distance_sql).alias("distance")
    )
    return Segments(members, clusters)
