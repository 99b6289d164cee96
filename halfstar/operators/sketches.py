"""Approximate aggregations using fixed-size sketches, for when exact results are too expensive.

Each task builds a sketch of its partition. A large table produces too many sketches for a single
task to merge, so they are merged within shards first.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from halfstar.functions.ratings import is_missing
from halfstar.functions.times import rating_date
from halfstar.operators.joins import union_by_name
from halfstar.operators.quantiles import QUARTILES
from halfstar.operators.totals import summary_rows

NUM_SHARDS = 512

# 2^15 registers take at most 32 KiB and give a standard error of 0.6%.
SKETCH_BITS = 15

# A KLL sketch of this size has a normalized rank error below 0.02% with 99% confidence.
QUANTILE_SKETCH_SIZE = 16_384

# With this many counters per potential heavy hitter, counts are overestimated by at most a third
# of the threshold and are never underestimated.
COUNTERS_PER_HEAVY_HITTER = 8


def build_yearly_sketches(ratings: DataFrame, bits: int = SKETCH_BITS) -> DataFrame:
    """Build rating counts and user and movie HyperLogLog sketches per UTC year (or ``unknown``)."""
    shard_sketches = ratings.groupBy(
        F.year(rating_date()).alias("year"), _shard_id()
    ).agg(
        F.count("*").alias("n"),
        F.hll_sketch_agg("user_id", bits).alias("users"),
        F.hll_sketch_agg("movie_id", bits).alias("movies"),
    )
    period = F.coalesce(F.col("year").cast("string"), F.lit("unknown")).alias("period")
    return _merge_sketches(shard_sketches, period)


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct users and movies per period, plus an ``all`` row from merged sketches."""
    return union_by_name(
        sketches, _merge_sketches(sketches).withColumn("period", F.lit("all"))
    ).select(
        "period",
        "n",
        F.hll_sketch_estimate("users").alias("approx_users"),
        F.hll_sketch_estimate("movies").alias("approx_movies"),
    )


def estimate_quartiles(
    df: DataFrame, columns: Sequence[str], sketch_size: int = QUANTILE_SKETCH_SIZE
) -> DataFrame:
    """Compute each column's exact min and max and approximate quartiles in a single pass."""

    def build_sketch(name: str) -> Column:
        value = F.when(~is_missing(name), F.col(name)).cast("double")
        return F.struct(
            F.count(value).alias("n"),
            F.min(value).alias("min"),
            F.max(value).alias("max"),
            F.kll_sketch_agg_double(value, sketch_size).alias("sketch"),
        ).alias(name)

    def merge_shards(name: str) -> Column:
        shard = F.col(name)
        n = F.sum(shard["n"])
        sketch = F.kll_merge_agg_double(shard["sketch"], sketch_size)
        quartiles = F.when(
            n > 0, F.kll_sketch_get_quantile_double(sketch, F.lit(list(QUARTILES)))
        )
        return F.struct(
            F.lit(name).alias("column_name"),
            F.zeroifnull(n).alias("n"),
            F.min(shard["min"]).alias("min"),
            *(
                quartiles[index].alias(q)
                for index, q in enumerate(("q1", "median", "q3"))
            ),
            F.max(shard["max"]).alias("max"),
        )

    return summary_rows(
        df.groupBy(_shard_id()).agg(*map(build_sketch, columns)),
        map(merge_shards, columns),
    )


def find_heavy_hitter_movies(
    ratings: DataFrame, inverse_support: int = 500
) -> DataFrame:
    """Find movies with at least ``1 / inverse_support`` of all ratings, avoiding a full group-by.

    A frequent-items sketch yields at most ``2 * inverse_support`` candidates with no false
    negatives. A second pass counts only those candidates, so the reported counts are in fact exact.
    """
    n_counters = COUNTERS_PER_HEAVY_HITTER * inverse_support
    candidates = (
        ratings.groupBy(_shard_id())
        .agg(F.expr(f"approx_top_k_accumulate(movie_id, {n_counters}) AS sketch"))
        # Spark cannot combine zero sketches; grouping by a constant avoids that on empty input.
        .groupBy(F.lit("all"))
        .agg(F.expr(f"approx_top_k_combine(sketch, {n_counters}) AS sketch"))
        .selectExpr(f"inline(approx_top_k_estimate(sketch, {2 * inverse_support}))")
        .collect()
    )
    candidate_ids = ", ".join(
        [*(f"{candidate.item}L" for candidate in candidates), "NULL"]
    )
    return (
        ratings.groupBy(
            F.expr(f"IF(movie_id IN ({candidate_ids}), movie_id, NULL) AS movie_id")
        )
        .agg(F.count("*").alias("approx_n"))
        .withColumn("n_total", F.sum("approx_n").over(Window.partitionBy()))
        .filter(F.col("approx_n") * inverse_support >= F.col("n_total"))
        .dropna()
    )


def _shard_id() -> Column:
    return (F.spark_partition_id() % NUM_SHARDS).alias("shard")


def _merge_sketches(sketches: DataFrame, *keys: Column) -> DataFrame:
    return sketches.groupBy(*keys).agg(
        F.zeroifnull(F.sum("n")).alias("n"),
        F.hll_union_agg("users").alias("users"),
        F.hll_union_agg("movies").alias("movies"),
    )
