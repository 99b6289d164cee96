"""Find the few entries with duplicate keys among billions of small index entries.

A shingle or anchor index has roughly one entry per word in the corpus, and nearly all are unique.
As Spark rows they would be several times the size of the corpus. Entries are therefore shuffled as
one packed binary value per key range, and only colliding entries are expanded into rows.
"""

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.llm.common.tasks import ColumnBatch, map_partitions
from halfstar.llm.kernels.arrays import (
    get_bytes_and_offsets,
    hash_to_bucket,
    to_binary_array,
    runs,
    slice_by_weight,
)
from halfstar.session import get_shuffle_partitions

# Approximate number of entries sorted at a time, both before and after the shuffle.
MAX_BUFFERED_ENTRIES = 1 << 19

# Above this count per key, even passive entries collide, so a hot key cannot accumulate in a task.
HOT_KEY_THRESHOLD = 8

# Owner id of a sentinel entry, which represents all previously emitted entries with its key.
_SENTINEL_OWNER = -1

_SQL_TYPES = {1: "boolean", 4: "int", 8: "bigint"}


def find_colliding_entries(
    df: DataFrame, entry_dtype: np.dtype, passive: str | None = None
) -> DataFrame:
    """Return the entries that share a key with another, as rows of ``owner`` and the entry fields.

    ``df`` must be materialized and have a non-negative ``owner``, its packed ``entries`` and
    ``n_entries``. Each entry has a uniformly distributed 64-bit ``key``. ``passive`` names an
    optional boolean field: entries with it set do not collide with each other, unless more than
    ``HOT_KEY_THRESHOLD`` share a key.
    """
    record_dtype = np.dtype([("owner", "<i8"), *entry_dtype.descr])
    n_entries = df.agg(F.sum("n_entries")).first()[0] or 0
    n_buckets = max(
        n_entries // MAX_BUFFERED_ENTRIES, 8 * get_shuffle_partitions(df.sparkSession)
    )

    def pack_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        for batch in batches:
            for chunk in slice_by_weight(
                batch["n_entries"].to_numpy(), MAX_BUFFERED_ENTRIES
            ):
                colliding, pending = _split_collisions(
                    _unpack_entries(batch[chunk], entry_dtype, record_dtype), passive
                )
                buckets = hash_to_bucket(pending["key"], n_buckets)
                starts, sizes = runs(buckets)
                yield {
                    "bucket": buckets[starts],
                    "block": to_binary_array(pending, sizes),
                }
                # Collisions found map-side can go to any task, which avoids skew from hot keys.
                passthrough_bucket = -1 - batch["owner"][chunk.start].as_py()
                yield {"bucket": [passthrough_bucket], "block": [colliding.tobytes()]}

    def iter_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, np.ndarray]]:
        for batch in batches:
            buckets = batch["bucket"].to_numpy()
            for start, size in zip(*runs(buckets)):
                yield buckets[start], get_bytes_and_offsets(
                    batch["block"].slice(start, size)
                )[0].view(record_dtype)

    def emit_collisions(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        for bucket, group in groupby(iter_blocks(batches), key=lambda block: block[0]):
            pending = np.empty(0, record_dtype)
            for _, entries in group:
                if bucket >= 0:
                    entries, pending = _split_collisions(
                        _concat_entries(pending, entries), passive
                    )
                yield {name: entries[name].copy() for name in record_dtype.names}

    output_schema = ", ".join(
        f"{name} {_SQL_TYPES[record_dtype[name].itemsize]}"
        for name in record_dtype.names
    )
    packed_df = map_partitions(
        df.select("owner", "entries", "n_entries"),
        pack_buckets,
        "bucket bigint, block binary",
    )
    partitioned_df = packed_df.repartition("bucket").sortWithinPartitions("bucket")
    return map_partitions(partitioned_df, emit_collisions, output_schema)


def _unpack_entries(
    batch: pa.RecordBatch, entry_dtype: np.dtype, record_dtype: np.dtype
) -> np.ndarray:
    entries = get_bytes_and_offsets(batch["entries"])[0].view(entry_dtype)
    result = np.empty(len(entries), record_dtype)
    result["owner"] = np.repeat(
        batch["owner"].to_numpy(), batch["n_entries"].to_numpy()
    )
    for name in entry_dtype.names:
        result[name] = entries[name]
    return result


def _concat_entries(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return np.concatenate([first, second]) if len(first) else second


def _split_collisions(
    entries: np.ndarray, passive: str | None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the colliding entries, and the rest sorted by key with a sentinel per colliding key."""
    entries = entries.take(np.argsort(entries["key"].copy()))
    starts, sizes = runs(entries["key"])
    key_collides = sizes > 1
    if passive:
        key_collides &= (sizes > HOT_KEY_THRESHOLD) | ~np.logical_and.reduceat(
            entries[passive], starts
        )
    is_colliding = np.repeat(key_collides, sizes)
    sentinel_indices = starts[key_collides]
    colliding = entries.compress(is_colliding & (entries["owner"] != _SENTINEL_OWNER))
    entries["owner"][sentinel_indices], is_colliding[sentinel_indices] = (
        _SENTINEL_OWNER,
        False,
    )
    if passive:
        entries[passive][sentinel_indices] = False
    return colliding, entries.compress(~is_colliding)
