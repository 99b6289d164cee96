"""Materialize intermediate results so they survive executor loss and free their shuffle files."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.operators.joins import Lookup
from halfstar.sources.scratch import materialize, materialize_with_cleanup

_STEP_SPARK_CONF = {
    # Otherwise Spark keeps a write's shuffle files until the next garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Keep batches small: each is held off-heap and again in Python, and tasks slice it anyway.
    "spark.sql.execution.arrow.maxBytesPerBatch": "16m",
}


def store(df: DataFrame) -> DataFrame:
    """Write the DataFrame to the shared scratch directory and return a scan of the result."""
    with _override_spark_conf(df.sparkSession):
        return materialize(df)


def materialize_with_row_id(df: DataFrame, id_col: str) -> DataFrame:
    """Materialize the DataFrame with a non-negative row id that is unique even for duplicate rows."""
    return store(df.withColumn(id_col, F.monotonically_increasing_id()))


def materialize_lookup(df: DataFrame, *keys: str) -> Lookup:
    """Materialize a table with unique keys and measure its size, for use in skew-tolerant joins."""
    with _override_spark_conf(df.sparkSession):
        return Lookup.build(df, *keys)


def materialize_and_clean_up(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build_df`` and delete the intermediate tables it created."""
    with _override_spark_conf(spark):
        return materialize_with_cleanup(spark, build_df)


@contextmanager
def _override_spark_conf(spark: SparkSession) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key) for key in _STEP_SPARK_CONF}
    try:
        for key, value in _STEP_SPARK_CONF.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)
