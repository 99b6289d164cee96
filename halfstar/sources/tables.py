"""The Parquet tables of a rating service, each stored as ``<data_dir>/<name>.parquet``."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from halfstar.functions.ratings import RATING_TYPES, has_valid_rating
from halfstar.functions.spreading import round_robin_salt

RATING_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in RATING_TYPES.items())

SCHEMAS = {
    "ratings": RATING_SCHEMA,
    "movies": "movie_id bigint, title string, genres string",
    "rating_lines": "file_name string, line string",
    "movie_lines": "file_name string, line string",
    "rating_feed": f"event_id bigint, {RATING_SCHEMA}, received_at timestamp_ltz",
    "probe_pairs": "user_id bigint, movie_id bigint",
    "score_requests": (
        "request_id bigint, user_id bigint, movie_id bigint, requested_at timestamp_ltz"
    ),
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the named table from ``data_dir``."""
    return read_parquet(spark, f"{data_dir}/{table_name}.parquet", table_name)


def read_parquet(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read a Parquet file or folder using the named table's declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(path)


def read_valid_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the rows of ``ratings`` that have a valid rating, without deduplicating."""
    return read_table(spark, data_dir, "ratings").filter(has_valid_rating())


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a small file scan across all cores ahead of expensive per-row work."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    if 2 * df.rdd.getNumPartitions() > n_cores:
        return df
    return (
        df.withColumn("turn", round_robin_salt(n_cores))
        .repartitionById(n_cores, "turn")
        .drop("turn")
    )


def create_single_row_df(
    spark: SparkSession, **values: Column | float | str
) -> DataFrame:
    """Create a single-row DataFrame for storing parameters and metrics alongside the data."""
    columns = (F.lit(value).alias(name) for name, value in values.items())
    return spark.range(1, numPartitions=1).select(*columns)


def create_small_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow to avoid Python workers."""
    struct_type = StructType.fromDDL(schema)
    columns = {
        name: [row[index] for row in rows]
        for index, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(pa.table(columns), struct_type)


def stream_table(
    spark: SparkSession, data_dir: str, table_name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read a table's existing and newly arriving files as a stream."""
    reader = spark.readStream.schema(SCHEMAS[table_name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # The streaming file source accepts a single file only through a glob, hence the braces.
    return reader.parquet(f"{data_dir}/{{{table_name}.parquet}}")
