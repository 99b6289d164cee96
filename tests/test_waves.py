"""Tests for shuffle file cleanup when large intermediate results are processed in batches."""

from pathlib import Path
from halfstar.operators.joins import union_by_name
from halfstar.sources.scratch import discarding_shuffles, materialize

ENTRY_SCHEMA = "user_id bigint, movie_id bigint, value double"
DENSE_ENTRIES = [
    (user_id, movie_id, float(movie_id))
    for user_id in range(6)
    for movie_id in range(40)
]


def test_shuffle_files_are_deleted_after_materialization(spark):
    def run_shuffle():
        existing_files = list_shuffle_files()
        materialize(spark.range(1000, numPartitions=2).repartition(3, "id"))
        return list_shuffle_files() - existing_files

    def list_shuffle_files():
        return {
            file
            for local_dir in disk_block_manager.localDirsString()
            for file in Path(local_dir).glob("*/*.data")
        }

    disk_block_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    with discarding_shuffles(spark):
        with discarding_shuffles(spark):
            pass
        scoped_files = run_shuffle()
    assert run_shuffle()
    assert not scoped_files & list_shuffle_files()
