"""Point-in-time counts and sums of the ratings that precede each rating.

A running sum over all ratings, or over a hot movie's ratings, would run as one window in a single
task. Instead, time is split into slices with roughly equal row counts. Each task sums its own
slice and adds the totals of earlier slices. Each boundary second gets a slice of its own. Ratings
with the same timestamp are excluded from each other's totals, so a boundary slice can be salted
across any number of tasks. Any second with enough rows to need salting will be a boundary.
"""

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from halfstar.functions.spreading import round_robin_salt
from halfstar.operators.joins import Lookup, attach
from halfstar.operators.totals import roll_up_totals, rating_totals
from halfstar.session import get_shuffle_partitions, run_concurrently
from halfstar.sources.scratch import materialize

# Fraction of rows sampled to pick slice boundaries. These affect load balancing, not results.
BORDER_SAMPLE = 0.02


def with_prior_totals(ratings: DataFrame, key: str) -> DataFrame:
    """Add the count and sum of the ratings with a strictly earlier ``ts_epoch``.

    ``n_before`` and ``total_before`` cover ratings with the same ``key``; ``n_all`` and
    ``total_all`` cover all keys. ``ratings`` must be materialized, with no null keys or timestamps.
    """
    spark = ratings.sparkSession
    n_tasks = get_shuffle_partitions(spark)
    sliced = _with_time_slices(ratings, n_tasks)
    slice_totals = materialize(rating_totals(sliced, key, "slice"))
    prior_totals = run_concurrently(
        spark,
        lambda: _prior_slice_totals(roll_up_totals(slice_totals, "slice"), "all"),
        lambda: _prior_slice_totals(slice_totals, "before", key),
    )
    salt = F.when(F.col("slice") % 2 == 1, round_robin_salt(n_tasks)).otherwise(0)
    task_id = (F.shiftright("slice", 1) + salt) % n_tasks
    return (
        attach(sliced.withColumn("task", task_id), *prior_totals)
        .repartitionById(n_tasks, "task")
        .withColumns(
            _add_within_slice_totals("all") | _add_within_slice_totals("before", key)
        )
        .drop("slice", "task")
    )


def _with_time_slices(ratings: DataFrame, n_partitions: int) -> DataFrame:
    """Add a time-ordered ``slice`` index: odd for boundary seconds, even for the ranges between."""
    probabilities = [i / n_partitions for i in range(1, n_partitions + 1)]
    sample = ratings.sample(BORDER_SAMPLE, seed=1)
    boundaries = sorted(
        {0, *sample.approxQuantile("ts_epoch", probabilities, 0.1 / n_partitions)}
    )
    splits = [
        -math.inf,
        *(boundary + offset for boundary in boundaries for offset in (-0.25, 0.25)),
        math.inf,
    ]
    bucketizer = Bucketizer(splits=splits, inputCol="ts_epoch", outputCol="slice")
    return bucketizer.transform(ratings).withColumn("slice", F.col("slice").cast("int"))


def _prior_slice_totals(slice_totals: DataFrame, scope: str, *keys: str) -> Lookup:
    """Return the cumulative totals of all earlier slices for each group and slice."""
    preceding = (
        Window.partitionBy(*keys)
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    sums = (
        F.zeroifnull(F.sum(c).over(preceding)).alias(f"{c}_{scope}")
        for c in ("n", "total")
    )
    return Lookup.build(slice_totals.select(*keys, "slice", *sums), *keys, "slice")


def _add_within_slice_totals(scope: str, *keys: str) -> dict[str, Column]:
    window = Window.partitionBy(*keys, "slice", "task").orderBy("ts_epoch")
    preceding = window.rangeBetween(Window.unboundedPreceding, -1)
    return {
        f"n_{scope}": F.col(f"n_{scope}") + F.count("*").over(preceding),
        f"total_{scope}": F.col(f"total_{scope}")
        + F.zeroifnull(F.sum("rating").over(preceding)),
    }
