"""Ranking and cumulative sums over datasets too large to sort in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from halfstar.session import get_shuffle_partitions
from halfstar.sources.scratch import materialize

# Maximum number of rows to sort in a single task.
ROWS_PER_TASK = 100_000

# Spark computes a global top-k by merging the top k rows of every partition in a single task.
MAX_TOP_K_ROWS = 10_000_000

# Fraction of the row count, set well above the rank error of Spark's approximate percentiles.
BOUNDARY_MARGIN = 0.002

SortOrder = Sequence[Column | str]


def top_rows(rows: DataFrame, order: SortOrder, k: int) -> DataFrame:
    """Return the top ``k`` rows of a total order, with a 1-based ``position`` column first."""
    if (
        k <= ROWS_PER_TASK
        and k * get_shuffle_partitions(rows.sparkSession) <= MAX_TOP_K_ROWS
    ):
        position = F.row_number().over(Window.orderBy(*order))
        return rows.orderBy(*order).limit(k).select(position.alias("position"), "*")
    ranked = weight_before(rows, order, F.lit(1)).filter(F.col("before") < k)
    return ranked.select(
        (F.col("before") + 1).cast("int").alias("position"), *rows.columns
    )


def split_top_k(
    rows: DataFrame, size: Column, order: SortOrder, k: int, n_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``n_rows`` materialized rows into the exact top ``k`` by ``size`` and the remainder.

    ``size`` must be numeric and non-null; ``order`` breaks ties. Approximate percentiles bound the
    cutoff, so only the rows within those bounds are shuffled and ranked.
    """
    if not n_rows:
        return rows, rows
    size = size.cast("double")
    percentiles = [
        min(max(1 - k / n_rows + sign * BOUNDARY_MARGIN, 0.0), 1.0) for sign in (-1, 1)
    ]
    low, high = rows.agg(F.percentile_approx(size, percentiles)).first()[0]
    in_bounds = size.between(low, high)
    n_above, n_boundary = rows.agg(
        F.count_if(size > high), F.count_if(in_bounds)
    ).first()
    boundary_rows = rows.filter(in_bounds)
    ranked = weight_before(
        boundary_rows, [size.desc(), *order], F.lit(1), largest_group=n_boundary
    )
    ranked = materialize(ranked)
    in_top_k = F.col("before") < k - n_above
    return (
        rows.filter(size > high).unionByName(ranked.filter(in_top_k).drop("before")),
        rows.filter(size < low).unionByName(ranked.filter(~in_top_k).drop("before")),
    )


def top_rows_per_group(
    rows: DataFrame, keys: Sequence[str], order: SortOrder, k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with a 1-based ``position`` column.

    Spark limits each group to ``k`` rows per task before the shuffle, so skewed groups are safe.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("position", position).filter(F.col("position") <= k)


def weight_before(
    rows: DataFrame,
    order: SortOrder,
    weight: Column,
    keys: Sequence[str] = (),
    largest_group: int | None = None,
) -> DataFrame:
    """Add ``before``, the exclusive cumulative sum of ``weight`` within each group.

    Intended for low-cardinality ``keys``. Unless ``largest_group`` shows that every group fits in
    one task, the rows are range-partitioned, summed within each partition and then offset by the
    totals of the preceding partitions.
    """

    def exclusive_cumsum(
        value: Column, group_keys: Sequence[str], sort_order: SortOrder
    ) -> Column:
        window = (
            Window.partitionBy(*group_keys)
            .orderBy(*sort_order)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum(value).over(window) - value

    if largest_group is not None and largest_group <= ROWS_PER_TASK:
        return rows.withColumn("before", exclusive_cumsum(weight, keys, order))
    # Range boundaries are sampled, so materialize the partitions before anything depends on them.
    partitioned = rows.repartitionByRange(*keys, *order).withColumn(
        "range", F.spark_partition_id()
    )
    partitioned = materialize(partitioned)
    offsets = (
        partitioned.groupBy(*keys, "range")
        .agg(F.sum(weight).alias("weight"))
        .select(
            *keys,
            "range",
            exclusive_cumsum(F.col("weight"), keys, ["range"]).alias("offset"),
        )
    )
    preceding_weight = F.col("offset") + exclusive_cumsum(
        weight, [*keys, "range"], order
    )
    return partitioned.join(offsets, [*keys, "range"]).select(
        *rows.columns, preceding_weight.alias("before")
    )
