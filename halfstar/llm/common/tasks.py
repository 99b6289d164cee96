"""Helpers for running NumPy and Arrow code inside Spark tasks on size-bounded batches."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextvars import Context
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

import halfstar
from halfstar.llm.kernels.arrays import (
    counts_to_offsets,
    runs,
    slice_by_weight,
    sum_per_list,
)
from halfstar.sources.folders import Folder
from halfstar.sources.scratch import scratch_path

# Keep batches small: intermediate arrays use dozens of times the memory of the input batch.
BATCH_BYTES = 1 << 20

ColumnBatch = Mapping[str, np.ndarray | pa.Array | list]

_contexts_with_library: WeakSet[SparkContext] = WeakSet()


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[ColumnBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's record batches and cast its output to ``schema``."""
    ship_library(df.sparkSession)
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batch for batch in batches if len(batch)):
            arrays = [
                _to_arrow_array(columns[field.name], field.type)
                for field in arrow_schema
            ]
            yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)
        _release_unused_memory()

    return df.mapInArrow(process_partition, schema)


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Iterable[ColumnBatch]],
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``func`` to batches of about ``batch_bytes``. An oversized row gets its own batch."""

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        for batch in batches:
            for row_slice in slice_by_weight(
                _estimate_row_bytes(batch.columns), batch_bytes
            ):
                yield from func(batch[row_slice])

    return map_partitions(df, process_partition, schema)


def map_groups(
    df: DataFrame,
    key: str,
    func: Callable[[pa.RecordBatch], Iterable[ColumnBatch]],
    schema: str,
) -> DataFrame:
    """Repartition by a numeric key and apply ``func`` to batches of complete groups, sorted by key.

    Unlike ``applyInArrow``, this batches small groups into one call. The caller must bound the
    size of each group.
    """

    def process_groups(batch: pa.RecordBatch) -> Iterator[ColumnBatch]:
        _, group_sizes = runs(batch[key].to_numpy())
        offsets = counts_to_offsets(group_sizes)
        for group_slice in slice_by_weight(
            sum_per_list(_estimate_row_bytes(batch.columns), group_sizes), BATCH_BYTES
        ):
            yield from func(
                batch[offsets[group_slice.start] : offsets[group_slice.stop]]
            )

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        pending_batches, pending_key = [], None
        for batch in batches:
            keys = batch[key].to_numpy()
            last_group_start = np.searchsorted(keys, keys[-1])
            if keys[-1] != pending_key:
                yield from process_groups(
                    pa.concat_batches([*pending_batches, batch[:last_group_start]])
                )
                pending_batches, pending_key = [], keys[-1]
            pending_batches.append(batch[last_group_start:])
        if pending_batches:
            yield from process_groups(pa.concat_batches(pending_batches))

    return map_partitions(
        df.repartition(key).sortWithinPartitions(key), process_partition, schema
    )


def make_arrow_udf(
    spark: SparkSession,
    func: Callable[..., np.ndarray | pa.Array],
    return_type: str,
    batch_bytes: int = BATCH_BYTES,
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``func`` on input slices of about ``batch_bytes``."""
    ship_library(spark)
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def evaluate(*columns: pa.Array) -> pa.Array:
        row_slices = slice_by_weight(_estimate_row_bytes(columns), batch_bytes)
        results = [
            _to_arrow_array(func(*(c[row_slice] for c in columns)), arrow_type)
            for row_slice in row_slices
        ]
        _release_unused_memory()
        return pa.concat_arrays(results or [pa.array([], arrow_type)])

    return F.arrow_udf(evaluate, return_type)


def ship_library(spark: SparkSession) -> None:
    """Ship this library to the executors once per context, unless it was loaded from an archive."""
    sc = spark.sparkContext
    package_dir = Path(halfstar.__file__).parent
    if sc in _contexts_with_library or not package_dir.is_dir():
        return
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w") as zip_file:
        for source_path in package_dir.rglob("*.py"):
            zip_file.writestr(
                str(source_path.relative_to(package_dir.parent)),
                source_path.read_bytes(),
            )
    # Write the archive outside any scratch scope, because executors added later also need it.
    folder = Folder(spark, Context().run(scratch_path, spark))
    sc.addPyFile(
        folder.add_file(f"halfstar-{uuid.uuid4().hex}.zip", archive.getvalue())
    )
    _contexts_with_library.add(sc)


def _release_unused_memory() -> None:
    """Release unused Arrow memory, so workers reused across tasks don't retain their peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _to_arrow_array(
    values: np.ndarray | pa.Array | list, arrow_type: pa.DataType
) -> pa.Array:
    if isinstance(values, pa.Array):
        return values.cast(arrow_type)
    if isinstance(values, np.ndarray) and values.dtype == np.uint64:
        values = values.view(np.int64)
    return pa.array(values, arrow_type)


def _estimate_row_bytes(columns: Iterable[pa.Array]) -> np.ndarray:
    def estimate_value_bytes(column: pa.Array) -> np.ndarray:
        if pa.types.is_list(column.type):
            return 8 * pc.list_value_length(column).fill_null(0).to_numpy()
        if column.type in (
            pa.string(),
            pa.large_string(),
            pa.binary(),
            pa.large_binary(),
        ):
            return pc.binary_length(column).fill_null(0).to_numpy()
        return np.zeros(len(column), np.int64)

    return sum(estimate_value_bytes(column).astype(np.int64) + 8 for column in columns)
