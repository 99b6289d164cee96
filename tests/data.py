"""Builders for small test tables. All titles, ids and malformed lines are synthetic."""

import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from halfstar.sources.tables import RATING_SCHEMA, SCHEMAS

BASE_TIME = datetime(2025, 1, 1, tzinfo=UTC)
BASE_EPOCH = int(BASE_TIME.timestamp())

ALL_SCHEMAS = SCHEMAS | {
    "lineitem": "l_partkey bigint, l_suppkey int, l_quantity double"
}

ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ltz": pa.timestamp("us", "UTC"),
}

EDGE_CASE_TITLES = [
    None,
    "",
    "No Year",
    "Orbit (2001) Again (1968)",
    "Spaced (1999) ",
    "Line Break (1999)\n",
    "Wide Digits (１９９９)",
    "Long Run (1980-1981)",
    '"Quoted" Café (1990)',
    "A::B (1991)",
    "Edge (1970)",
    "Edge (1971)",
    "(2030)",
]
EDGE_CASE_GENRES = [
    None,
    "",
    "|",
    "drama",
    " War | Music ",
    "Drama|Drama|",
    "Live Action",
    "Docudrama",
]
EDGE_CASE_RATINGS = [None, math.nan, -1.0, 5.5, 0.0, 3.25, 0.125]
EDGE_CASE_TIMESTAMPS = [
    None,
    0,
    -1,
    1_600_000_000_000,
    253_402_300_799,
    253_402_300_800,
    2**63 - 1,
    -(2**63),
]


def make_arrow_table(rows: list[tuple], schema: str) -> pa.Table:
    fields = [field.split() for field in schema.split(",")]
    columns = [
        pa.array([row[i] for row in rows], ARROW_TYPES[f[1]])
        for i, f in enumerate(fields)
    ]
    return pa.table(columns, [name for name, _ in fields])


def make_df(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema))


def make_ratings_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build ratings from ``(user, movie, rating)`` with an optional timestamp (default 0)."""
    return make_df(spark, [(*row, 0)[:4] for row in rows], RATING_SCHEMA)


def make_event(
    event_id: int,
    user_id: int,
    movie_id: int,
    rating: float,
    second: float,
    delay: int = 0,
):
    """Build a feed row arriving ``second`` seconds into 2025, ``delay`` seconds past event time."""
    ts_epoch = BASE_EPOCH + math.floor(second) - delay
    return (
        event_id,
        user_id,
        movie_id,
        rating,
        ts_epoch,
        BASE_TIME + timedelta(seconds=second),
    )


def add_file(data_dir: Path, table_name: str, rows: list[tuple]) -> None:
    """Append a Parquet part file to a table's directory."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_index = len(list(table_dir.iterdir()))
    pq.write_table(
        make_arrow_table(rows, ALL_SCHEMAS[table_name]),
        table_dir / f"part-{part_index}.parquet",
    )


def write_lines(path: Path, lines: list[str]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path)


def write_edge_case_tables(data_dir: Path) -> None:
    for table_name, rows in make_edge_case_tables().items():
        add_file(data_dir, table_name, rows[::2])
        add_file(data_dir, table_name, rows[1::2])


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Generate tables with extreme ids, invalid values, duplicates, user skew and one hot key."""
    rng = random.Random(7)
    user_ids = [-(2**63), -5, 0, 2**63 - 1, *range(5_000_000_001, 5_000_000_131)]
    movie_ids = [-3, 2**63 - 1, *range(100, 146)]

    def maybe_edge_case(edge_cases: list, default):
        return rng.choice(edge_cases) if rng.random() < 0.06 else default

    def sample_pair() -> tuple[int, int]:
        return tuple(
            ids[int(len(ids) * rng.random() ** 2)] for ids in (user_ids, movie_ids)
        )

    def sample_rating(user_id: int, movie_id: int) -> float:
        half_stars = (
            4
            + user_id % 3
            + movie_id % 3
            + 2 * (user_id % 2 == movie_id % 2)
            + rng.randint(-2, 2)
        )
        return maybe_edge_case(EDGE_CASE_RATINGS, min(half_stars, 10) / 2)

    def make_rating_row(user_id: int, movie_id: int) -> tuple:
        ts_epoch = 1_500_000_000 + 3600 * rng.randrange(30_000)
        return (
            user_id,
            movie_id,
            sample_rating(user_id, movie_id),
            maybe_edge_case(EDGE_CASE_TIMESTAMPS, ts_epoch),
        )

    def make_feed_row(event_id: int) -> tuple:
        user_id, movie_id = rng.choice(
            [
                sample_pair(),
                sample_pair(),
                (0, 100),
                (event_id % 7 + 1, event_id % 5 + 1),
            ]
        )
        arrival_offset = 900 * rng.randrange(500) + rng.choice([0, 0, 0.25])
        delay = maybe_edge_case(
            [86_400, 86_401, -86_400, -86_401, 10**8], rng.choice([0, 0, 1, 900])
        )
        row = make_event(
            event_id,
            user_id,
            movie_id,
            sample_rating(user_id, movie_id),
            arrival_offset,
            delay,
        )
        return *row[:4], maybe_edge_case(EDGE_CASE_TIMESTAMPS, row[4]), row[5]

    ratings = [make_rating_row(*sample_pair()) for _ in range(2200)]
    ratings += [make_rating_row(-5, movie_id) for movie_id in movie_ids]
    ratings += [make_rating_row(900 + i, rng.choice([100, 900 + i])) for i in range(30)]
    ratings += rng.sample(ratings, 60) + [(0, 100, 4.0, None)] * 1100
    rng.shuffle(ratings)

    genres = ["Drama", "Comedy", "Thriller", "Romance", "Horror", "Action"]
    titles = EDGE_CASE_TITLES + [f"Film {i} ({1995 + i % 3})" for i in range(36)]
    genre_strings = [
        "|".join(rng.sample(genres, rng.randint(1, 2)))
        for _ in titles[len(EDGE_CASE_GENRES) :]
    ]
    catalog_ids = [*movie_ids[:20], *movie_ids[22:], 500, 501, 502]
    movies = list(
        zip(catalog_ids, titles, genre_strings + EDGE_CASE_GENRES, strict=True)
    )

    feed = [make_feed_row(event_id) for event_id in range(-20, 600)]
    lead_times = [0, 1, 30, 3600, 86_400, 86_400.000001, -0.000001]
    requests = [
        (
            request_id,
            maybe_edge_case([None], row[1]),
            row[2],
            row[5] - timedelta(seconds=rng.choice(lead_times)),
        )
        for request_id, row in enumerate(rng.choices(feed, k=300))
    ]
    feed += rng.choices(feed, k=80)
    rng.shuffle(feed)

    probe_pairs = [row[:2] for row in ratings[::7] if row[:2] != (0, 100)] + [
        (1, 1),
        (900, 900),
    ] * 2
    lines = [
        "",
        "4::No Year",
        "5::A::B (1991)::Horror",
        " 007 ::Padded::",
        "x::Bad Id::Drama",
    ]
    review_bomb_ratings = [
        (user_id, 101, 0.0, 1_550_000_000 + i)
        for i, user_id in enumerate(user_ids[4:29])
    ]
    line_items = [
        (
            maybe_edge_case([None], i),
            maybe_edge_case([None], i * j % 17),
            maybe_edge_case([None, 0, 51], i + j),
        )
        for i in range(1, 26)
        for j in range(26)
    ]
    return {
        "lineitem": line_items + [(1, 1, math.nan)],
        "ratings": ratings + review_bomb_ratings,
        "movies": movies,
        "movie_lines": [("movies.txt", line) for line in lines],
        "rating_feed": feed,
        "probe_pairs": probe_pairs,
        "score_requests": requests,
    }
