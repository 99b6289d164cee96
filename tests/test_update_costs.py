"""Tests that incremental update cost scales with the number of new events, not the table size."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from halfstar.plans import upkeep
from halfstar.sources.tables import SCHEMAS
from tests.data import add_file, make_event, make_df, make_ratings_df

USER_IDS = range(2000)
HISTORICAL_RATINGS = [
    (user_id, user_id % 500, 1.0 + user_id % 4) for user_id in USER_IDS
]
EARLIER_EVENTS = [
    make_event(user_id, user_id, user_id % 500, 3.0, second=600) for user_id in USER_IDS
]
INCREMENTAL_EVENTS = [
    make_event(-user_id, user_id, user_id % 500, 4.0, second=60)
    for user_id in range(1, 11)
]


def count_stored_rows(directory: Path) -> int:
    return sum(pq.read_metadata(file).num_rows for file in directory.rglob("*.parquet"))


def test_merge_feed_writes_only_changed_rows(spark, tmp_path):
    upkeep.init_current_ratings(
        make_ratings_df(spark, HISTORICAL_RATINGS), str(tmp_path)
    )
    initial_row_count = count_stored_rows(tmp_path)
    merged_df = upkeep.merge_feed(
        make_df(spark, INCREMENTAL_EVENTS, SCHEMAS["rating_feed"]), str(tmp_path)
    )
    assert count_stored_rows(tmp_path) - initial_row_count == 10
    assert (merged_df.count(), merged_df.dropna().count()) == (len(USER_IDS), 10)
