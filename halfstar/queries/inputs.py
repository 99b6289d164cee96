"""Input loaders shared by multiple queries."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.operators import cleaning, holdouts
from halfstar.operators.joins import Lookup
from halfstar.operators.totals import movie_stats
from halfstar.sources.tables import (
    repartition_small_scan,
    read_table,
    read_valid_ratings,
)


def movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the movie catalog."""
    return read_table(spark, data_dir, "movies")


def load_genre_lookup(spark: SparkSession, data_dir: str) -> Lookup:
    """Build a lookup of the individual genres of each movie in the catalog."""
    return cleaning.build_genre_lookup(movies(spark, data_dir))


def load_movie_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating totals, title and genres of each rated movie."""
    return movie_stats(read_valid_ratings(spark, data_dir), movies(spark, data_dir))


def load_ratings_for_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read valid ratings, repartitioning small scans to parallelize a split's hashing and writes."""
    return repartition_small_scan(read_valid_ratings(spark, data_dir))


def load_train_test_validation(spark: SparkSession, data_dir: str) -> holdouts.Subsets:
    """Split the ratings into training, test and validation sets."""
    return holdouts.split_train_test_validation(load_ratings_for_split(spark, data_dir))


def reserved(spark: SparkSession, data_dir: str) -> holdouts.Holdout:
    """Return the repaired ``probe_pairs`` holdout, which has no cold-start test rows."""
    pairs = read_table(spark, data_dir, "probe_pairs")
    return holdouts.split_by_pairs(
        load_ratings_for_split(spark, data_dir), pairs
    ).holdout()


def load_unrepaired_holdout(spark: SparkSession, data_dir: str) -> holdouts.Holdout:
    """Return a holdout whose test set contains all ratings of the pairs in ``probe_pairs``."""
    pairs = read_table(spark, data_dir, "probe_pairs")
    return holdouts.unrepaired_holdout(load_ratings_for_split(spark, data_dir), pairs)
