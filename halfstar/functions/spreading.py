"""Deterministic salts that distribute the rows of a skewed key across tasks.

Random salts are unsafe: when a failed task is retried, each row must go to the same partition as
on the first attempt, or rows are lost or duplicated.
"""

from contextlib import suppress

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

ROWS_PER_SALT = 256


def row_hash(df: DataFrame) -> Column:
    """Return a hash that distinguishes rows as far as possible without depending on row order.

    Only integral columns are hashed, because a recomputed floating-point sum can differ in its
    low-order bits. Identical rows are distinguished by partition id and, when read directly from
    Parquet, by their row index in the file.
    """
    hash_cols = [F.spark_partition_id()]
    hash_cols += [
        F.col(f.name) for f in df.schema if isinstance(f.dataType, IntegralType)
    ]
    with suppress(AnalysisException):
        metadata = df.metadataColumn("_metadata")
        if "row_index" in df.select(metadata).schema[0].dataType.names:
            hash_cols.append(metadata["row_index"])
    return F.hash(*hash_cols)


def round_robin_salt(n_salts: int) -> Column:
    """Return a salt in ``[0, n_salts)`` that advances every ``ROWS_PER_SALT`` consecutive rows.

    This distributes even identical rows from the same file. It is only safe before the first
    shuffle, while rows are still in storage order.
    """
    block_index_sql = f"monotonically_increasing_id() div {ROWS_PER_SALT}"
    return F.expr(f"int((spark_partition_id() + {block_index_sql}) % {n_salts})")
