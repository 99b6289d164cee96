"""Intermediate tables in the cluster's shared checkpoint folder.

A table materialized here is computed once, truncates lineage and survives executor loss.
Each application creates its own folder, which is deleted on exit.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from threading import Lock
from weakref import WeakKeyDictionary

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from halfstar.sources.folders import TemporaryFolder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_PARQUET_DICTIONARY_KEY = "parquet.enable.dictionary"
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_application_folders: WeakKeyDictionary[SparkContext, dict[str, str]] = (
    WeakKeyDictionary()
)
_table_folders: WeakKeyDictionary[DataFrame, TemporaryFolder] = WeakKeyDictionary()
_pending_cleanup: WeakKeyDictionary[SparkSession, list[str]] = WeakKeyDictionary()
_folder_lock = Lock()
_config_lock = Lock()
_scope_folder: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def materialize(rows: DataFrame, compact: bool = False) -> DataFrame:
    """Eagerly write ``rows`` to scratch storage and return a DataFrame that reads them back.

    ``compact`` enables zstd compression, which is worthwhile for full copies of the ratings.
    """
    options = (
        {"compression": "zstd", "parquet.compression.codec.zstd.level": 1}
        if compact
        else {}
    )
    return _write(rows, _create_table_folder(rows.sparkSession), **options)


def materialize_with_cleanup(
    spark: SparkSession, steps: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``steps`` and delete its intermediate scratch tables."""
    folder = _create_table_folder(spark)
    with scratch_scope(spark):
        return _write(steps(), folder)


def release(*tables: DataFrame) -> None:
    """Delete the files of materialized tables that will not be read again.

    Other DataFrames are ignored, so a loop can release its state without knowing its origin.
    """
    for df in tables:
        if folder := _table_folders.pop(df, None):
            folder.remove()


def scratch_path(spark: SparkSession) -> str:
    """Return a new, unique path in scratch storage."""
    return f"{_scope_folder.get() or _get_application_folder(spark)}/{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created inside the block on exit.

    Use when results are persisted elsewhere before the block ends, as in a streaming micro-batch.
    """
    folder = TemporaryFolder(spark, _get_application_folder(spark))
    token = _scope_folder.set(folder.path)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        folder.remove()


@contextmanager
def discarding_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each action inside the block.

    Otherwise shuffle files remain until garbage collection runs, and accumulate on disk during
    long jobs. The session's original setting is restored when the last active block exits.
    """
    with _config_lock:
        _pending_cleanup.setdefault(spark, []).append(
            spark.conf.get(_SHUFFLE_CLEANUP_KEY)
        )
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        with _config_lock:
            spark.conf.set(_SHUFFLE_CLEANUP_KEY, _pending_cleanup[spark].pop())


def _create_table_folder(spark: SparkSession) -> TemporaryFolder:
    return TemporaryFolder(spark, _scope_folder.get() or _get_application_folder(spark))


def _write(rows: DataFrame, folder: TemporaryFolder, **options: str | int) -> DataFrame:
    # Numeric columns are mostly ids, hashes and sums, where dictionary encoding slows the write.
    dict_columns = (
        name for name, dtype in rows.dtypes if dtype == "string" or name == "rating"
    )
    dict_options = {f"{_PARQUET_DICTIONARY_KEY}#{name}": True for name in dict_columns}
    rows.write.option(_PARQUET_DICTIONARY_KEY, False).options(
        **dict_options, **options
    ).parquet(folder.path, "append")
    materialized_df = rows.sparkSession.read.schema(rows.schema).parquet(folder.path)
    _table_folders[materialized_df] = folder
    return materialized_df


def _get_application_folder(spark: SparkSession) -> str:
    with _folder_lock:
        shared_path = _get_shared_folder(spark)
        folders = _application_folders.setdefault(spark.sparkContext, {})
        if shared_path not in folders:
            folder = TemporaryFolder(spark, shared_path)
            folder.remove_on_exit()
            folders[shared_path] = folder.path
        return folders[shared_path]


def _get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder, falling back to a temporary one only in local mode."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="halfstar-"))
    return configured_dir or sc.getCheckpointDir()
