"""Tests for versioned table storage and scratch tables."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from halfstar.sources.folders import Folder
from halfstar.sources.layers import MergeOnReadTable
from halfstar.sources.scratch import (
    CHECKPOINT_DIR_KEY,
    materialize,
    materialize_with_cleanup,
    release,
    scratch_path,
    scratch_scope,
)
from halfstar.sources.store import Store, Table
from tests.comparison import collect_sorted_rows

LOG_TABLE = Table("log", "id bigint", appended=True)
DAILY_TABLE = Table("daily", "id bigint, day date", by_day=True)


def make_daily_df(spark, ids_by_day):
    rows = [(row_id, date(2025, 1, day)) for day, row_id in ids_by_day.items()]
    return spark.createDataFrame(rows, DAILY_TABLE.schema)


def get_first_input_file(df):
    return Path(urlparse(df.inputFiles()[0]).path)


def test_republish_replaces_table_and_preserves_previous_files(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    previous_df = store.publish(numbers=spark.range(3))["numbers"]
    store.publish(numbers=spark.range(5, 7))
    assert collect_sorted_rows(store.read("numbers")) == [(5,), (6,)]
    assert previous_df.count() == 3


def test_aborted_commit_is_not_visible_to_readers(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    store.publish(numbers=spark.range(1))
    with pytest.raises(KeyboardInterrupt), store.commit() as commit:
        commit.write_all(
            {
                "numbers": spark.range(9),
                "other": spark.range(9),
                LOG_TABLE: spark.range(9),
            }
        )
        raise KeyboardInterrupt
    for start in (10, 20):
        with store.commit() as commit:
            commit.write(LOG_TABLE, spark.range(start, start + 1))

    assert collect_sorted_rows(store.read("numbers")) == [(0,)]
    assert collect_sorted_rows(store.read(LOG_TABLE)) == [(10,), (20,)]
    assert not store.has("other")
    with pytest.raises(FileNotFoundError):
        store.read("other")


def test_write_overwrites_only_written_or_cleared_partitions(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    assert store.read(DAILY_TABLE).count() == 0
    with store.commit() as commit:
        commit.write(DAILY_TABLE, make_daily_df(spark, {1: 10, 2: 20, 3: 30}))
    with store.commit() as commit:
        commit.write(
            DAILY_TABLE, make_daily_df(spark, {2: 21, 4: 40}), clear=[date(2025, 1, 3)]
        )
    assert collect_sorted_rows(store.read(DAILY_TABLE), "id") == [(10,), (21,), (40,)]
    assert collect_sorted_rows(
        store.read(DAILY_TABLE, [date(2025, 1, 2), date(2025, 1, 9)]), "id"
    ) == [(21,)]


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    unscoped_df = materialize(spark.range(2))
    with scratch_scope(spark):
        scoped_file = get_first_input_file(materialize(spark.range(2)))
        assert scoped_file.exists()
    assert not scoped_file.exists()
    assert unscoped_df.count() == 2
    assert get_first_input_file(unscoped_df).is_relative_to(
        spark.conf.get(CHECKPOINT_DIR_KEY)
    )


def test_release_deletes_only_scratch_tables(spark, tmp_path):
    published_df = Store(spark, str(tmp_path)).publish(numbers=spark.range(2))[
        "numbers"
    ]
    intermediate_files = []

    def build_intermediate():
        intermediate_files.append(
            get_first_input_file(intermediate_df := materialize(published_df))
        )
        return intermediate_df

    result_df = materialize_with_cleanup(spark, build_intermediate)
    assert result_df.count() == 2 and not intermediate_files[0].exists()
    result_file = get_first_input_file(result_df)
    release(result_df, published_df)
    assert published_df.count() == 2 and not result_file.exists()


def test_read_lists_only_recent_versions(spark, tmp_path, monkeypatch):
    store = Store(spark, str(tmp_path))
    listed_entries = []
    original_names = Folder.names
    for version in range(1005):
        commit_marker = f"_commits/era={version // 100:010d}/version={version:012d}-x"
        (tmp_path / commit_marker).mkdir(parents=True)
    store.publish(numbers=spark.range(1))
    monkeypatch.setattr(
        Folder,
        "names",
        lambda *args: listed_entries.extend(original_names(*args))
        or original_names(*args),
    )
    assert (store.last_commit(), store.read("numbers").count()) == (1005, 1)
    assert len(listed_entries) < 40


def test_deltas_are_compacted_when_their_cost_reaches_base_table_size(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    table = MergeOnReadTable("numbers", lambda a, b: a.union(b))
    store.publish(numbers=spark.range(6))
    row_counts = []
    for start in (6, 9, 12):
        with store.commit() as commit:
            table.update(commit, spark.range(start, start + 3))
        row_counts.append((store.read("numbers").count(), table.read(store).count()))
    assert row_counts == [(6, 9), (12, 12), (12, 15)]


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        scratch_path(SimpleNamespace(sparkContext=spark_context, conf={}))
