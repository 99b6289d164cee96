"""Tests for text file parsing. Input lines are synthetic, and many are intentionally malformed."""

from datetime import datetime
from halfstar.functions.times import rated_at
from halfstar.functions.titles import strip_year_suffix, release_year
from halfstar.sources import text
from tests.comparison import collect_sorted_rows, collect_sorted_values
from tests.data import make_df, write_lines

VALID_LINES = {
    "1::10::3.5::100": (1, 10, 3.5, 100),
    " 2 :: 0020 :: 4.00 :: 200 ": (2, 20, 4.0, 200),
    "999999999999999999::1::05.0::0": (999_999_999_999_999_999, 1, 5.0, 0),
    "3::30::0::1600000000000": (3, 30, 0.0, 1_600_000_000_000),
}
INVALID_LINES = {
    "": "bad_field_count",
    "1,10,3,100": "bad_field_count",
    "1::10::3": "bad_field_count",
    "1::10::3::100::": "bad_field_count",
    "user::movie::rating::time": "bad_id",
    '"1::10::3::100': "bad_id",
    "::10::3::100": "bad_id",
    "1:::10::3::100": "bad_id",
    "1::１０::3::100": "bad_id",
    "\t1::10::3::100": "bad_id",
    "1000000000000000000::10::3::100": "bad_id",
    "1::10::NA::x": "bad_rating",
    "1::10::3,5::100": "bad_rating",
    "1::10::-1::100": "bad_rating",
    "1::10::5.01::100": "bad_rating",
    "1::10::10::100": "bad_rating",
    "1::10::3.::100": "bad_rating",
    "1::10::.5::100": "bad_rating",
    "1::10::3::": "bad_time",
    "1::10::3::2020-02-24T17:20:34": "bad_time",
}


def test_rating_lines_are_parsed_or_rejected_with_reason(spark, tmp_path):
    write_lines(tmp_path / "good.txt", list(VALID_LINES) * 2)
    write_lines(tmp_path / "bad lines+1.txt", list(INVALID_LINES))
    lines_df = text.read_lines(spark, str(tmp_path))

    valid_rows = [
        ("good.txt", line, "ok", *fields) for line, fields in VALID_LINES.items()
    ] * 2
    rejected_rows = [
        ("bad lines+1.txt", line, reason) for line, reason in INVALID_LINES.items()
    ]
    assert collect_sorted_rows(text.parse_rating_lines(lines_df)) == sorted(
        valid_rows + [row + (None,) * 4 for row in rejected_rows]
    )
    assert collect_sorted_rows(text.parse_valid_ratings(lines_df)) == sorted(
        list(VALID_LINES.values()) * 2
    )
    assert collect_sorted_rows(text.rejected_rating_lines(lines_df)) == sorted(
        rejected_rows
    )


def test_read_lines_handles_part_files_and_crlf_line_endings(spark, tmp_path):
    write_lines(tmp_path / "file_name=001" / "part-0", ["1::1::1::1\r"])
    write_lines(tmp_path / "file_name=001" / "part-1", ["2::2::2::2"])
    lines_df = text.read_lines(spark, str(tmp_path))
    assert collect_sorted_rows(lines_df) == [
        ("001", "1::1::1::1"),
        ("001", "2::2::2::2"),
    ]


def test_movie_lines_are_split_on_first_two_delimiters(spark, tmp_path):
    expected = {
        "1::Harbor (1995)::Drama": (1, "Harbor (1995)", "Drama"),
        '3::"Quoted Café\\ (1990)::Comedy': (3, '"Quoted Café\\ (1990)', "Comedy"),
        "4::No Year": (4, "No Year", ""),
        "5::A::B (1991)::Horror": (5, "A", "B (1991)::Horror"),
        " 06 :::: Drama ": (6, "", " Drama "),
        "7": (7, "", ""),
        "x::Bad Id (1970)::Drama": (None, "Bad Id (1970)", "Drama"),
        "": (None, "", ""),
    }
    lines_df = text.read_lines(
        spark, write_lines(tmp_path / "movies.txt", list(expected))
    )
    assert {
        row.line: row[2:] for row in text.parse_movie_lines(lines_df).collect()
    } == expected
    assert collect_sorted_values(text.rejected_movie_lines(lines_df), "line") == [
        "",
        "x::Bad Id (1970)::Drama",
    ]


def test_movie_deduplication_keeps_first_record_in_sort_order(spark):
    lines_df = make_df(
        spark, [("1::b::A",), ("01::B::Z",), ("1::B::Y",), ("x::A::A",)], "line string"
    )
    assert collect_sorted_rows(text.parse_valid_movies(lines_df)) == [(1, "B", "Y")]


def test_release_year_is_extracted_only_from_title_suffix(spark):
    expected = {
        "Harbor (1995)": ("Harbor ", 1995),
        "Orbit (2001) Again (1968)": ("Orbit (2001) Again ", 1968),
        "Spaced (1999) ": ("Spaced (1999) ", None),
        "Line Break (1999)\n": ("Line Break (1999)\n", None),
        "Wide (１９９９)": ("Wide (１９９９)", None),
        None: (None, None),
    }
    titles_df = make_df(spark, [(title,) for title in expected], "title string")
    parsed_rows = titles_df.select(
        "title", strip_year_suffix(), release_year()
    ).collect()
    assert {row[0]: row[1:] for row in parsed_rows} == expected


def test_timestamps_are_utc_regardless_of_session_time_zone(spark):
    expected = {
        900_000_000: datetime(1998, 7, 9, 16),
        253_402_300_799: datetime(9999, 12, 31, 23, 59, 59),
        253_402_300_800: None,
        -1: None,
        None: None,
    }
    timestamps_df = make_df(
        spark, [(ts_epoch,) for ts_epoch in expected], "ts_epoch bigint"
    )
    assert dict(timestamps_df.select("ts_epoch", rated_at()).collect()) == expected
