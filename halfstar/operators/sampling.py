"""Deterministic sampling with exact quotas, stratified by rating.

A sample takes the first rows of each stratum, ordered by a hash of the user-movie key. There are at
most four strata, so ranking within them would limit parallelism to four tasks. Instead, histograms
locate the cutoff hash for each quota, and rows are compared with that cutoff without a shuffle.
Rows are sorted only to break ties when a cutoff falls among rows with the same hash.

Multiple samples of a table are drawn together, with membership encoded in a bitmask.
"""

import math
from fractions import Fraction
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from halfstar.functions.ratings import (
    RATING_SCALE,
    hex_prefix_to_int,
    hash_rating_key,
    get_rating_columns,
)
from halfstar.operators.joins import union_by_name
from halfstar.operators.ordering import weight_before
from halfstar.operators.quantiles import (
    QUARTILES,
    counts_and_quantiles,
    quantiles_of_counts,
)
from halfstar.sources.scratch import materialize, release

SEED = 1
MAX_SAMPLES = 63
STRATA = (1, 2, 3, 4)

# A row's sort key is its digest prefix as an integer. Each pass bins the keys into CELLS buckets.
SORT_KEY_DIGITS = 10
CELLS = 1 << 20

# With n rows, a cutoff is almost always within REACH / sqrt(n) of its expected fraction of the key
# space. Keys beyond both that margin and MIN_REACH are stored only as below/above sentinels.
REACH = 32
MIN_REACH = 0.02


class _Cutoff(NamedTuple):
    """The sort key range in which a quota is reached; ``wanted`` of its ``n`` rows are sampled."""

    sample: int
    stratum: int
    low: int
    high: int
    n: int
    wanted: int

    def holds_row(self) -> Column:
        return (F.col("stratum") == self.stratum) & (
            _sort_key(self.sample) == self.high
        )


def in_sample(mask: str, index: Column | int = 0) -> Column:
    """Return whether a row belongs to the sample with the given 0-based index."""
    return F.bit_get(mask, F.lit(index)) == 1


def sample_bit(index: Column) -> Column:
    """Return a bitmask with only the given sample's bit set."""
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), index.cast("int"))


def draw_stratified_samples(
    ratings: DataFrame, fraction: float, tag: str, n_samples: int = 1, seed: int = SEED
) -> DataFrame:
    """Return the rating columns (timestamp optional) with ``stratum`` and the ``drawn`` bitmask.

    Strata are the right-closed intervals between the distinct quartiles of the rating. Each sample
    takes ``ceil(rows * fraction)`` rows from every stratum, ordered by digest and then by the
    rating columns. Samples with different tags or seeds are independent. The input is read once,
    and the result is a scan of materialized rows.
    """
    if not 0 < fraction <= 1:
        raise ValueError("share must be above 0 and at most 1")
    if not 1 <= n_samples <= MAX_SAMPLES:
        raise ValueError(f"n_samples must be from 1 to {MAX_SAMPLES}")
    sort_keys = {
        f"place_{sample}": hex_prefix_to_int(
            hash_rating_key(seed, tag, sample + 1), SORT_KEY_DIGITS
        )
        for sample in range(n_samples)
    }
    coarse_keys = {name: _coarse_sort_key(name, fraction) for name in sort_keys}
    keyed = (
        ratings.select(*get_rating_columns(ratings))
        .withColumns(sort_keys)
        .withColumns(coarse_keys)
    )
    materialized, n_rows, breaks = _materialize_with_breaks(keyed)
    rows = materialized.withColumn("stratum", _stratum(breaks))

    cutoffs = _find_cutoffs(rows, n_rows, n_samples, Fraction(str(fraction)))
    margin = max(REACH / math.sqrt(n_rows + 1), MIN_REACH) * 16**SORT_KEY_DIGITS
    if any(
        abs(cutoff.high - fraction * 16**SORT_KEY_DIGITS) + 1 >= margin
        for cutoff in cutoffs
    ):
        rows = materialize(rows.withColumns(sort_keys), compact=True)
        release(materialized)
        cutoffs = _find_cutoffs(rows, n_rows, n_samples, Fraction(str(fraction)))
    rows = rows.withColumn("drawn", _within_cutoff_mask(cutoffs, n_samples))
    if tied_cutoffs := [cutoff for cutoff in cutoffs if cutoff.wanted < cutoff.n]:
        is_tied = reduce(or_, (cutoff.holds_row() for cutoff in tied_cutoffs))
        digest = hash_rating_key(seed, tag, F.col("sample") + 1)
        rows = union_by_name(
            rows.filter(~is_tied),
            _break_ties(rows.filter(is_tied), tied_cutoffs, digest),
        )
    return rows.select(*get_rating_columns(rows), "stratum", "drawn")


def _coarse_sort_key(place: str, fraction: float) -> Column:
    """Return the sort key if it is near the expected cutoff, else -1 if below or null if above.

    The row count is not known yet, so the row number within the partition is used as a lower bound.
    """
    key_space = 16**SORT_KEY_DIGITS
    row_number = F.monotonically_increasing_id() % 2**33 + 1
    deviation = F.col(place) / key_space - float(fraction)
    is_near_cutoff = F.abs(deviation) <= F.greatest(
        REACH / F.sqrt(row_number), F.lit(MIN_REACH)
    )
    return F.when(is_near_cutoff, F.col(place)).when(deviation < 0, -1)


def _materialize_with_breaks(
    rows: DataFrame,
) -> tuple[DataFrame, int, list[float | None]]:
    """Return the materialized rows, their count, and the min, quartiles and max of the rating.

    Half-star ratings are counted during the write. Extra passes are needed only for other values.
    """
    probabilities = (0, *QUARTILES, 1)
    observation = Observation()
    counters = (
        F.expr(f"count_if(rating = {x}D) AS n_{i}") for i, x in enumerate(RATING_SCALE)
    )
    materialized = materialize(
        rows.observe(observation, F.count("*").alias("n"), *counters), compact=True
    )
    n_rows, *counts = observation.get.values()
    if 0 < n_rows == sum(counts):
        return (
            materialized,
            n_rows,
            quantiles_of_counts(RATING_SCALE, counts, probabilities),
        )
    return (
        materialized,
        *counts_and_quantiles(materialized, ["rating"], probabilities)["rating"],
    )


def _stratum(breaks: list[float | None]) -> Column:
    """Return the 1-based stratum: one plus the number of inner breaks below the rating."""
    inner_breaks = sorted(set(breaks))[1:-1]
    return sum(
        ((F.col("rating") > edge).cast("int") for edge in inner_breaks), F.lit(1)
    )


def _find_cutoffs(
    rows: DataFrame, n_rows: int, n_samples: int, fraction: Fraction
) -> list[_Cutoff]:
    """Find the exact cutoff sort key for each sample and non-empty stratum.

    Hashes are uniform, so the first pass buckets a narrow range around the expected cutoff. If the
    cutoff lies elsewhere, as with a heavily duplicated user-movie key, later passes converge on it.
    """
    margin = 4 / math.sqrt(n_rows + 1)
    expected_range = tuple(
        int((fraction + sign * margin) * 16**SORT_KEY_DIGITS) for sign in (-1, 1)
    )
    search_ranges = {
        (sample, stratum): expected_range
        for sample in range(n_samples)
        for stratum in STRATA
    }
    key_array = F.array(*map(_sort_key, range(n_samples)))
    sort_keys = rows.select("stratum", F.posexplode(key_array).alias("sample", "place"))
    while True:
        cutoffs = _find_quota_buckets(
            sort_keys.withColumn("cell", _bucket_index(list(search_ranges.values()))),
            fraction,
        )
        if all(cutoff.low == cutoff.high for cutoff in cutoffs):
            return cutoffs
        search_ranges |= {
            (cutoff.sample, cutoff.stratum): (cutoff.low, cutoff.high)
            for cutoff in cutoffs
        }


def _bucket_index(ranges: list[tuple[int, int]]) -> Column:
    """Bucket a sort key within its sample and stratum's range, with under- and overflow buckets."""
    index = F.col("sample") * len(STRATA) + F.col("stratum")
    low = _element_at([low for low, _ in ranges], index)
    width = _element_at([(high - low) // CELLS + 1 for low, high in ranges], index)
    return F.greatest(
        F.lit(-1), F.least(F.floor((F.col("place") - low) / width), F.lit(CELLS))
    )


def _find_quota_buckets(places: DataFrame, fraction: Fraction) -> list[_Cutoff]:
    """Find the bucket where the cumulative count reaches the quota, per sample and stratum."""
    window = Window.partitionBy("sample", "stratum")
    quota = F.expr(
        f"(size * {fraction.numerator} + {fraction.denominator - 1}) div {fraction.denominator}"
    )
    buckets = (
        places.groupBy("sample", "stratum", "cell")
        .agg(
            F.count("*").alias("n"),
            F.min("place").alias("low"),
            F.max("place").alias("high"),
        )
        .withColumn("size", F.sum("n").over(window).cast("decimal(19)"))
        .withColumn(
            "wanted", quota - F.sum("n").over(window.orderBy("cell")) + F.col("n")
        )
        .filter("wanted BETWEEN 1 AND n")
    )
    return [_Cutoff(*bucket) for bucket in buckets.select(*_Cutoff._fields).collect()]


def _within_cutoff_mask(cutoffs: list[_Cutoff], n_samples: int) -> Column:
    """Return a bitmask of the samples where a row's sort key is at most its stratum's cutoff."""
    cutoff_keys = {(cutoff.sample, cutoff.stratum): cutoff.high for cutoff in cutoffs}

    def membership_bit(sample: int) -> Column:
        cutoff_key = _element_at(
            [cutoff_keys.get((sample, stratum), -1) for stratum in STRATA],
            F.col("stratum"),
        )
        return F.shiftleft((_sort_key(sample) <= cutoff_key).cast("bigint"), sample)

    return sum(map(membership_bit, range(1, n_samples)), membership_bit(0))


def _break_ties(
    tied_rows: DataFrame, cutoffs: list[_Cutoff], digest: Column
) -> DataFrame:
    """Clear the sample's bit in ``drawn`` for rows tied at a cutoff that exceed the quota.

    A unique row ID distinguishes duplicates, so any number of them can be ranked in parallel. The
    IDs are materialized first because a retried task could assign them differently.
    """
    rows_with_id = materialize(
        tied_rows.withColumn("serial", F.monotonically_increasing_id())
    )
    matches = (
        F.when(cutoff.holds_row(), F.expr(f"({cutoff.sample}, {cutoff.wanted}L)"))
        for cutoff in cutoffs
    )
    exploded_matches = F.inline(F.array_compact(F.array(*matches))).alias(
        "sample", "wanted"
    )
    ranked = weight_before(
        rows_with_id.select("*", exploded_matches).withColumn("digest", digest),
        order=["digest", *get_rating_columns(tied_rows), "serial"],
        weight=F.lit(1),
        keys=["sample", "stratum"],
        largest_group=max(cutoff.n for cutoff in cutoffs),
    )
    surplus_bit = F.when(
        F.col("before") >= F.col("wanted"), sample_bit(F.col("sample"))
    ).otherwise(0)
    with_surplus = ranked.groupBy(*rows_with_id.columns).agg(
        F.sum(surplus_bit).alias("surplus")
    )
    return materialize(
        with_surplus.withColumn("drawn", F.expr("drawn - surplus")).select(
            *tied_rows.columns
        )
    )


def _sort_key(sample: int) -> Column:
    """Return a row's sort key for a sample, with nulls sorting last.

    Most keys are well above the cutoff and are stored as null, which takes a single bit.
    """
    return F.coalesce(f"place_{sample}", F.lit(16**SORT_KEY_DIGITS))


def _element_at(numbers: list[int], position: Column) -> Column:
    """Return the element of ``numbers`` at a 1-based position."""
    return F.element_at(
        F.expr(f"array({', '.join(f'{n}L' for n in numbers)})"), position
    )
