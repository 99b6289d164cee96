"""Exact quantiles in bounded memory, without sorting the table.

Spark's ``percentile`` keeps every distinct value in one task. Here, each pass builds a histogram
with a bounded number of buckets, and the next pass refines only the buckets that contain a target
rank. A low-cardinality column needs one pass; IDs and timestamps need about three.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

QUARTILES = (0.25, 0.5, 0.75)

BUCKETS_PER_DOUBLING = 128
BUCKETS_PER_INTERVAL = 4096


class _Interval(NamedTuple):
    column: int
    low: float
    high: float


def exact_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[float]
) -> dict[str, list[float | None]]:
    """Compute exact quantiles per column, interpolating linearly at ``(count - 1) * p``.

    Nulls and NaNs are ignored. A column with no other values returns None for every quantile.
    """
    column_stats = counts_and_quantiles(df, columns, probabilities)
    return {name: quantiles for name, (_, quantiles) in column_stats.items()}


def counts_and_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[float]
) -> dict[str, tuple[int, list[float | None]]]:
    """Like ``exact_quantiles``, but also return each column's value count with no extra pass."""
    value_array = F.array(*(F.col(name).cast("double") for name in columns))
    values = df.select(F.posexplode(value_array).alias("column", "value")).dropna()
    histograms = _count_buckets(values, F.col("column"), _log_bucket(F.col("value")))
    counts = {
        column: int(histogram["n"].sum()) for column, histogram in histograms.items()
    }
    positions = {
        column: [(n - 1) * p for p in probabilities] for column, n in counts.items()
    }
    rank_locations = {
        (column, rank): _locate_rank(column, histograms[column], rank)
        for column, targets in positions.items()
        for rank in {
            round_fn(position)
            for position in targets
            for round_fn in (math.floor, math.ceil)
        }
    }
    while intervals := sorted(
        {
            interval
            for interval, _ in rank_locations.values()
            if interval.low < interval.high
        }
    ):
        histograms = _subdivide(values, intervals)
        for target, (interval, rank) in rank_locations.items():
            if interval.low < interval.high:
                rank_locations[target] = _locate_rank(
                    interval.column, histograms[intervals.index(interval)], rank
                )

    def interpolate(column: int, position: float) -> float:
        lower = rank_locations[column, math.floor(position)][0].low
        upper = rank_locations[column, math.ceil(position)][0].low
        return _interpolate(lower, upper, position % 1)

    return {
        name: (
            (
                counts[column],
                [interpolate(column, position) for position in positions[column]],
            )
            if column in counts
            else (0, [None] * len(probabilities))
        )
        for column, name in enumerate(columns)
    }


def quantiles_of_counts(
    values: Sequence[float], counts: Sequence[int], probabilities: Sequence[float]
) -> list[float]:
    """Compute linearly interpolated quantiles from ascending values and their frequencies."""
    cumulative_counts = np.cumsum(counts)

    def value_at(rank: int) -> float:
        return values[np.searchsorted(cumulative_counts, rank, side="right")]

    positions = ((sum(counts) - 1) * p for p in probabilities)
    return [
        _interpolate(value_at(math.floor(x)), value_at(math.ceil(x)), x % 1)
        for x in positions
    ]


def _interpolate(lower: float, upper: float, fraction: float) -> float:
    return lower if lower == upper else lower * (1 - fraction) + upper * fraction


def _log_bucket(value: Column) -> Column:
    """Return a monotonic log-scale bucket index that does not depend on the column's range."""
    # Doubles span the exponents -1074 to 1024; infinity is clamped to 1025.
    exponent = F.least(F.log2(F.abs(value)), F.lit(1025.0)) + 1075
    return F.signum(value) * F.floor(exponent * BUCKETS_PER_DOUBLING)


def _subdivide(
    values: DataFrame, intervals: list[_Interval]
) -> dict[int, pd.DataFrame]:
    value = F.col("value")
    interval_index = F.coalesce(
        *(
            F.when(
                (F.col("column") == interval.column)
                & value.between(interval.low, interval.high),
                index,
            )
            for index, interval in enumerate(intervals)
        )
    )
    values_in_range = values.select(interval_index.alias("interval"), "value").dropna()
    low = F.get(F.lit([interval.low for interval in intervals]), "interval")
    high = F.get(F.lit([interval.high for interval in intervals]), "interval")
    bucket = F.floor((value - low) / (high - low) * BUCKETS_PER_INTERVAL)
    return _count_buckets(values_in_range, F.col("interval"), bucket)


def _count_buckets(
    values: DataFrame, group: Column, bucket: Column
) -> dict[int, pd.DataFrame]:
    """Return the count, min and max of each non-empty bucket per group, in ascending order."""
    buckets = values.groupBy(group.alias("group"), bucket.alias("cell")).agg(
        F.count("*").alias("n"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )
    sorted_buckets = buckets.toArrow().to_pandas().sort_values("cell")
    return {
        int(group): histogram for group, histogram in sorted_buckets.groupby("group")
    }


def _locate_rank(
    column: int, histogram: pd.DataFrame, rank: int
) -> tuple[_Interval, int]:
    """Return the bounds of the bucket containing a 0-based rank, and the rank within it."""
    cumulative_counts = histogram["n"].to_numpy().cumsum()
    index = int(np.searchsorted(cumulative_counts, rank, side="right"))
    interval = _Interval(
        column, float(histogram["low"].iat[index]), float(histogram["high"].iat[index])
    )
    return interval, rank - (int(cumulative_counts[index - 1]) if index else 0)
