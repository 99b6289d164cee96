"""Skew-aware joins between a large DataFrame and lookup tables of any size.

User and movie tables both grow with the data, so lookup sizes are measured rather than assumed.
Small lookups are broadcast. Large ones use a shuffle join, with hot keys salted across tasks.
"""

from collections.abc import Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass, replace
from functools import reduce
from threading import Lock

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    NumericType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from halfstar.functions.spreading import row_hash
from halfstar.session import get_broadcast_threshold, get_shuffle_partitions
from halfstar.sources.scratch import materialize

HASH_JOIN_BYTES_PER_TASK = 64 << 20

# Hot keys are detected from a sample; keys below the minimum sample count are not worth salting.
HOT_KEY_SAMPLE_FRACTION = 0.02
MIN_HOT_KEY_SAMPLE_COUNT = 20

# Salted slices are hash-partitioned, so keep them small enough that collisions do not cause skew.
SLICES_PER_PARTITION = 16

# The Bloom filter is a table of 64-bit words. Above the maximum keys per word, most rows pass it.
KEYS_PER_WORD = 4
MAX_KEYS_PER_WORD = 32
BYTES_PER_WORD = 24

_FIXED_WIDTH_TYPES = (
    NumericType,
    BooleanType,
    DateType,
    TimestampType,
    TimestampNTZType,
)


@dataclass(frozen=True)
class Lookup:
    """A lookup table with join ``keys`` and a known size that is cheap to rescan.

    ``demand``, if known, holds the ``count`` of each key on the other side of the join.
    """

    rows: DataFrame
    keys: tuple[str, ...]
    n_rows: int
    variable_bytes: int = 0
    demand: DataFrame | None = None

    @classmethod
    def build(cls, rows: DataFrame, *keys: str) -> "Lookup":
        """Materialize the rows and collect size metrics in the same pass."""
        observation = Observation()
        materialized = materialize(rows.observe(observation, *_size_aggregates(rows)))
        return cls(materialized, keys, **observation.get)

    @classmethod
    def of_stored(cls, rows: DataFrame, *keys: str) -> "Lookup":
        """Build a lookup by measuring rows that are already a file scan."""
        return cls(rows, keys, *rows.agg(*_size_aggregates(rows)).first())

    def demanded(self, count: Column) -> "Lookup":
        """Record key frequencies to skip hot-key sampling when joining the counted rows."""
        return replace(self, demand=self.rows.select(*self.keys, count.alias("count")))

    def select(self, *columns: Column | str) -> "Lookup":
        """Select the join keys and ``columns``, which must not add string or array data."""
        return replace(self, rows=self.rows.select(*self.keys, *columns))

    def with_rows(self, rows: DataFrame) -> "Lookup":
        """Replace the values for the same keys. String and array data must not grow."""
        return replace(self, rows=rows)

    def with_arrays(self, *lengths: int) -> "Lookup":
        """Re-estimate the size, given that arrays of these lengths are the only variable data."""
        return replace(
            self, variable_bytes=self.n_rows * sum(map(_array_bytes, lengths))
        )

    def extended(self, rows: DataFrame, other: "Lookup") -> "Lookup":
        """Wrap rows taken from this lookup and ``other``, summing the two size estimates."""
        n_rows = self.n_rows + other.n_rows
        n_bytes = self.variable_bytes + other.variable_bytes
        return Lookup(rows, self.keys, n_rows, n_bytes)

    def keyed_by(self, *keys: str) -> "Lookup":
        return replace(self, keys=keys)

    def side(self, side: str) -> "Lookup":
        """Extract the movie or user lookup from a table keyed by ``side`` and ``id``."""
        rows = self.rows.filter(F.col("side") == side).drop("side")
        return replace(
            self, rows=rows.withColumnRenamed("id", f"{side}_id"), keys=(f"{side}_id",)
        )

    @property
    def n_bytes(self) -> int:
        return self.n_rows * 8 * (len(self.rows.columns) + 1) + self.variable_bytes

    @property
    def is_small(self) -> bool:
        """Whether the table fits within the broadcast threshold."""
        return self.n_bytes <= get_broadcast_threshold(self.rows.sparkSession)


def attach(rows: DataFrame, *lookups: Lookup, how: str = "left") -> DataFrame:
    """Join each lookup on its keys; ``how`` is ``left``, ``inner``, ``semi`` or ``anti``.

    The columns of ``rows`` come first. Each lookup too large to broadcast costs an extra scan of
    ``rows`` to detect hot keys, unless its ``demand`` is set.
    """
    joined = rows
    # A left join drops no rows, so broadcast columns are added last and stay out of the shuffles.
    for lookup in sorted(lookups, key=lambda lookup: how == "left" and lookup.is_small):
        if lookup.is_small:
            joined = joined.join(F.broadcast(lookup.rows), list(lookup.keys), how)
        else:
            salted_join = _SaltedJoin(rows, lookup)
            joined = salted_join.join(salted_join.salted(joined), lookup, how)
    lookup_columns = (
        [name for lookup in lookups for name in lookup.rows.columns]
        if how == "left"
        else []
    )
    return _reorder_columns(rows, joined, *lookup_columns)


def with_bloom_filter_flag(rows: DataFrame, *lookups: Lookup) -> DataFrame:
    """Add a ``may_match`` flag. Rows where it is false match no lookup and can skip the shuffle.

    Join keys must be IDs. Their Bloom filter can be broadcast even when the lookup is far too big.
    """
    flagged = rows.withColumn("may_match", F.lit(False))
    for lookup in lookups:
        max_words = get_broadcast_threshold(rows.sparkSession) // BYTES_PER_WORD
        n_words = min(lookup.n_rows // KEYS_PER_WORD + 1, max_words)
        if n_words * MAX_KEYS_PER_WORD <= lookup.n_rows:
            return rows.withColumn("may_match", F.lit(True))
        keys_sql = ", ".join(f"try_cast({key} AS bigint)" for key in lookup.keys)
        word_index = F.expr(f"pmod(xxhash64({keys_sql}) >> 18, {n_words})")
        bits_sql = " | ".join(
            f"shiftleft(1L, int((xxhash64({keys_sql}) >> {i}) & 63))"
            for i in (0, 6, 12)
        )
        bloom_filter = lookup.rows.groupBy(word_index.alias("word")).agg(
            F.expr(f"bit_or({bits_sql}) AS bits")
        )
        flagged = (
            flagged.join(
                F.broadcast(materialize(bloom_filter)),
                word_index == F.col("word"),
                "left",
            )
            .withColumn(
                "may_match",
                F.expr(f"may_match OR (({bits_sql}) & ~coalesce(bits, 0)) = 0"),
            )
            .drop("word", "bits")
        )
    return flagged


class IterativeJoiner(AbstractContextManager):
    """Repeatedly join materialized rows to lookups with the same keys and updated values.

    For lookups too large to broadcast, the rows are salted and shuffled once per set of join keys
    and cached until the ``with`` block exits, so each iteration shuffles only the lookup. If an
    executor is lost, its partitions are recomputed from the materialized rows.
    """

    def __init__(self, rows: DataFrame):
        self.rows = rows
        self._partitioned: dict[tuple[str, ...], tuple[_SaltedJoin, DataFrame]] = {}
        self._partitioning = Lock()

    def attach(self, lookup: Lookup, how: str = "left") -> DataFrame:
        """Join the lookup, with the same result as ``attach(rows, lookup, how=how)``."""
        if lookup.is_small:
            return attach(self.rows, lookup, how=how)
        with self._partitioning:
            if lookup.keys not in self._partitioned:
                salted_join = _SaltedJoin(self.rows, lookup)
                n_partitions = get_shuffle_partitions(self.rows.sparkSession)
                rows = salted_join.salted(self.rows).repartition(
                    n_partitions, *salted_join.join_keys
                )
                self._partitioned[lookup.keys] = salted_join, rows.persist()
                # Spark only uses a cached DataFrame's partitioning once the cache is populated.
                rows.count()
        salted_join, rows = self._partitioned[lookup.keys]
        return _reorder_columns(self.rows, salted_join.join(rows, lookup, how))

    def __exit__(self, *exc_info) -> None:
        while self._partitioned:
            _, (_, rows) = self._partitioned.popitem()
            rows.unpersist()


def hot_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return the keys that would fill over half a shuffle partition, or None if there are none.

    ``n_slices`` is the number of salt values for each key. Key fractions sum to one, so the
    result has at most two rows per shuffle partition and is safe to broadcast.
    """
    return _select_hot_keys(
        rows.select(*keys)
        .sample(HOT_KEY_SAMPLE_FRACTION, seed=1)
        .groupBy(*keys)
        .count(),
        keys,
    )


def _select_hot_keys(key_counts: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    n_slices = SLICES_PER_PARTITION * get_shuffle_partitions(key_counts.sparkSession)
    fraction = F.col("count") / key_counts.agg(F.sum("count")).scalar()
    hot_key_table = (
        key_counts.filter(F.col("count") >= MIN_HOT_KEY_SAMPLE_COUNT)
        .select(*keys, F.ceil(fraction * n_slices).cast("int").alias("n_slices"))
        .filter(F.col("n_slices") > SLICES_PER_PARTITION / 2)
        .toArrow()
    )
    return (
        key_counts.sparkSession.createDataFrame(hot_key_table)
        if hot_key_table.num_rows
        else None
    )


def filter_known_ids(
    rows: DataFrame, reference: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep rows whose key values all appear in ``reference``, checking each column separately."""
    lookups = [Lookup.build(reference.select(key).distinct(), key) for key in keys]
    return attach(rows, *lookups, how="semi")


def null_safe_anti_join(rows: DataFrame, other: DataFrame) -> DataFrame:
    """Anti join ``rows`` to ``other`` on all shared columns, treating nulls as equal."""
    join_key = F.struct(
        *(name for name in rows.columns if name in other.columns)
    ).alias("shared")
    lookup = Lookup.build(other.select(join_key).distinct(), "shared")
    return attach(rows.select("*", join_key), lookup, how="anti").drop("shared")


def upsert_rows(rows: DataFrame, updates: Lookup) -> DataFrame:
    """Upsert ``updates`` into a table with unique keys."""
    return union_by_name(attach(rows, updates.select(), how="anti"), updates.rows)


def union_by_name(*tables: DataFrame) -> DataFrame:
    """Union all tables, matching columns by name."""
    return reduce(DataFrame.unionByName, tables)


class _SaltedJoin:
    """A shuffle join that salts hot keys and replicates their lookup rows for every salt value."""

    def __init__(self, rows: DataFrame, lookup: Lookup):
        self._keys = keys = lookup.keys
        self._hot = (
            hot_keys(rows, keys)
            if lookup.demand is None
            else _select_hot_keys(lookup.demand, keys)
        )
        self.join_keys = list(keys) if self._hot is None else [*keys, "salt"]

    def salted(self, rows: DataFrame) -> DataFrame:
        if self._hot is None:
            return rows
        return self._with_salt(
            rows.withColumn("salt", row_hash(rows)), "pmod(salt, n_slices)"
        )

    def join(self, salted: DataFrame, lookup: Lookup, how: str) -> DataFrame:
        lookup_rows = lookup.rows
        if self._hot is not None:
            lookup_rows = self._with_salt(
                lookup_rows, "explode(sequence(0, n_slices - 1))"
            )
        # A shuffle hash join avoids sorting, but unlike a sort-merge join it cannot spill.
        fits_in_memory = (
            lookup.n_bytes
            <= HASH_JOIN_BYTES_PER_TASK * get_shuffle_partitions(salted.sparkSession)
        )
        joined = salted.join(
            lookup_rows.hint("shuffle_hash" if fits_in_memory else "merge"),
            self.join_keys,
            how,
        )
        return joined.drop("salt")

    def _with_salt(self, rows: DataFrame, salt_sql: str) -> DataFrame:
        # Compare keys as structs for null-safe equality, since a null key can also be hot.
        key = F.struct(*self._keys)
        slice_counts = F.broadcast(self._hot.select(key.alias("hot_key"), "n_slices"))
        joined = rows.join(slice_counts, key == F.col("hot_key"), "left").fillna(
            {"n_slices": 1}
        )
        return joined.withColumn("salt", F.expr(salt_sql)).drop("hot_key", "n_slices")


def _reorder_columns(
    rows: DataFrame, joined: DataFrame, *lookup_columns: str
) -> DataFrame:
    return joined.select(
        *dict.fromkeys([*rows.columns, *lookup_columns, *joined.columns])
    )


def _size_aggregates(rows: DataFrame) -> list[Column]:
    variable_bytes = sum((_variable_bytes(field) for field in rows.schema), F.lit(0))
    return [
        F.count("*").alias("n_rows"),
        F.zeroifnull(F.sum(variable_bytes)).alias("variable_bytes"),
    ]


def _variable_bytes(field: StructField) -> Column:
    """Estimate the bytes a value uses beyond its fixed eight-byte slot in a row."""
    dtype, value = field.dataType, F.col(field.name)
    if isinstance(dtype, _FIXED_WIDTH_TYPES):
        return F.lit(0)
    if isinstance(dtype, ArrayType) and isinstance(
        dtype.elementType, _FIXED_WIDTH_TYPES
    ):
        size = _array_bytes(F.array_size(value))
    else:
        n_slots = len(dtype) + 1 if isinstance(dtype, StructType) else 1
        size = F.octet_length(value.cast("string")) + 8 * n_slots
    return F.coalesce(size, F.lit(0)).cast("bigint")


def _array_bytes(length: Column | int) -> Column | int:
    return length * 8 + 16
