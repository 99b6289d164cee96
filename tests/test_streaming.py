"""Tests for streaming jobs across micro-batches, redeliveries, stops and restarts."""

import numpy as np
import pytest
from halfstar.sources import text
from halfstar.sources.store import Store, Table
from halfstar.sources.tables import read_table
from halfstar.streaming import ingest
from tests.comparison import assert_same_rows, collect_sorted_rows, run_sql
from tests.data import add_file, make_edge_case_tables, write_lines
from tests.statements import QUERIES, SQL_STATEMENTS

SECONDS_PER_DAY = 86_400
LINES_TABLE = Table("lines", "file_name string, line string", appended=True)


@pytest.mark.parametrize(
    "name", [name for name in SQL_STATEMENTS if name.startswith("stream_")]
)
def test_results_match_sql_after_each_restart(spark, tmp_path, name):
    tables = make_edge_case_tables()
    data_dir = tmp_path / "data"
    add_file(data_dir, "ratings", tables["ratings"])
    add_file(data_dir, "movies", tables["movies"])
    for batch_slice in (slice(None, 200), slice(200, None)):
        add_file(data_dir, "rating_feed", tables["rating_feed"][batch_slice])
        add_file(data_dir, "score_requests", tables["score_requests"][batch_slice])
        result_df = QUERIES[name](spark, str(data_dir), str(tmp_path / "out"))
        assert_same_rows(result_df, run_sql(SQL_STATEMENTS[name], str(data_dir)))


def test_stream_rejects_output_dir_with_commits_from_another_job(spark, tmp_path):
    write_lines(tmp_path / "in" / "a", ["a"])
    store = Store(spark, str(tmp_path / "out"))
    store.publish(numbers=spark.range(1))
    with pytest.raises(ValueError, match="another job"):
        ingest.load_rating_files(
            text.stream_lines(spark, str(tmp_path / "in")), store.path
        )


def test_landing_files_are_ingested_exactly_once_and_recorded_in_ledger(
    spark, tmp_path
):
    # The input lines are synthetic; some are intentionally malformed.
    landing_dir = tmp_path / "in"
    store = Store(spark, str(tmp_path / "out"))
    write_lines(landing_dir / "a.txt", ["1::1::4::1", "1::1::4::1", "1::2::1::2", ""])
    query = ingest.load_rating_files(
        text.stream_lines(spark, str(landing_dir)), store.path, "1 second"
    )
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    write_lines(landing_dir / "b.txt", ["1::1::NA::1"])
    ingest.load_rating_files(
        text.stream_lines(spark, str(landing_dir)), store.path
    ).awaitTermination()

    ledger_df = store.read(ingest.LEDGER).drop("total")
    assert collect_sorted_rows(ledger_df) == [
        ("a.txt", 4, 3, 1, 3.0),
        ("b.txt", 1, 0, 1, None),
    ]
    assert store.read(ingest.RATINGS).count() == 3
    rejected_rows = collect_sorted_rows(
        store.read(ingest.REJECTED_LINES), "file_name", "reason"
    )
    assert rejected_rows == [("a.txt", "bad_field_count"), ("b.txt", "bad_rating")]
