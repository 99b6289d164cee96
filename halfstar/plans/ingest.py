"""Ingest raw inputs into typed, joined and split tables. All rejected records are quarantined."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions.ratings import explode_movie_and_user_ids, has_valid_rating
from halfstar.operators import cleaning, holdouts, profile
from halfstar.operators.joins import Lookup, attach
from halfstar.operators.sampling import SEED
from halfstar.operators.totals import movie_stats
from halfstar.sources import text
from halfstar.sources.store import Commit, Store


def load_text_files(
    commit: Commit, ratings_path: str, movies_path: str
) -> tuple[DataFrame, DataFrame]:
    """Parse both inputs, writing ``movies`` and the two quarantine tables.

    Returns the valid ratings, which are parsed lazily, and the persisted catalog.
    """
    spark = commit.store.spark
    rating_lines = text.read_lines(spark, ratings_path)
    movie_lines = text.read_lines(spark, movies_path)
    tables = commit.write_all(
        {
            "movies": text.parse_valid_movies(movie_lines),
            "rejected_rating_lines": text.rejected_rating_lines(rating_lines),
            "rejected_movie_lines": text.rejected_movie_lines(movie_lines),
        }
    )
    return text.parse_valid_ratings(rating_lines), tables["movies"]


def load_enriched_ratings(
    spark: SparkSession, ratings_path: str, movies_path: str, output_dir: str
) -> DataFrame:
    """Write and return ``rated``: every valid rating line enriched with title and genres."""
    with Store(spark, output_dir).commit() as commit:
        ratings, movies = load_text_files(commit, ratings_path, movies_path)
        return commit.write("rated", cleaning.with_catalog(ratings, movies))


def build_dev_validation(
    spark: SparkSession,
    ratings_path: str,
    movies_path: str,
    output_dir: str,
    seed: int = SEED,
) -> DataFrame:
    """Write ``dev`` and ``validation`` from the text files and return their union with ``subset``.

    The written tables are validated before the commit makes them visible.
    """
    with Store(spark, output_dir).commit() as commit:
        ratings, movies = load_text_files(commit, ratings_path, movies_path)
        dev, validation = holdouts.validation_split(ratings, seed).holdout()
        catalog = Lookup.of_stored(movies, "movie_id")
        tables = commit.write_all(
            {"dev": attach(dev, catalog), "validation": attach(validation, catalog)}
        )
        require_known_ids(holdouts.Holdout(tables["dev"], tables["validation"]))
        return holdouts.labelled(**tables)


def require_known_ids(holdout: holdouts.Holdout) -> None:
    """Raise ``ValueError`` if any held-out user or movie is missing from the training rows."""
    n_unseen_ids = (
        holdouts.Splits.of(holdout)
        .rows.select(explode_movie_and_user_ids(), "held_out")
        .groupBy("side", "id")
        .agg(F.min("held_out").alias("only_held_out"))
        .filter("only_held_out = 1")
        .count()
    )
    if n_unseen_ids:
        raise ValueError(f"{n_unseen_ids} users and movies occur in held-out rows only")


def build_prepared_ratings(
    ratings: DataFrame, movies: DataFrame, output_dir: str
) -> DataFrame:
    """Write and return ``prepared``; also write ``rejected_ratings`` and ``title_check``."""
    valid_ratings = ratings.filter(has_valid_rating())
    return Store(ratings.sparkSession, output_dir).publish(
        prepared=cleaning.prepare(valid_ratings, cleaning.prepare_catalog(movies)),
        rejected_ratings=cleaning.rejected_ratings(ratings),
        title_check=profile.check_title_format(movie_stats(valid_ratings, movies)),
    )["prepared"]
