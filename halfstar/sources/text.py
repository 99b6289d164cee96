"""Readers and parsers for headerless UTF-8 text files of ratings and movies.

Fields are delimited by ``::`` and quotes are literal, so lines are split manually rather than
by the CSV reader. Malformed lines never fail a job; they are returned with a rejection reason.
"""

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from halfstar.functions.ratings import RATING_TYPES
from halfstar.sources.folders import Folder

SEPARATOR = "::"

# Valid field values, optionally space-padded: an integer that fits 64 bits, or a 0 to 5 rating.
INTEGER_PATTERN = r" *[0-9]{1,18} *"
RATING_VALUE_PATTERN = r" *0*(?:[0-4](?:\.[0-9]+)?|5(?:\.0+)?) *"
RATING_LINE_PATTERN = SEPARATOR.join(
    [INTEGER_PATTERN, INTEGER_PATTERN, RATING_VALUE_PATTERN, INTEGER_PATTERN]
)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file or folder into ``file_name`` and ``line`` columns.

    A file may also arrive as part files in a partition folder named ``file_name=<name>``.
    """
    return _load_lines(spark, spark.read, path)


def stream_lines(
    spark: SparkSession, path: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream lines as files arrive in the folder, in the same format as ``read_lines``."""
    return _load_lines(
        spark, spark.readStream.option("maxFilesPerTrigger", files_per_batch), path
    )


def parse_rating_lines(lines: DataFrame) -> DataFrame:
    """Add ``status`` and, where that is ``ok``, the fields of ``user::movie::rating::time``."""
    return (
        lines.withColumn(
            "status",
            F.when(_is_valid_rating_line(), "ok").otherwise(_get_rejection_reason()),
        )
        .withColumn("good_line", F.when(F.col("status") == "ok", F.col("line")))
        .select(*lines.columns, "status", *_parse_rating_fields("good_line"))
    )


def parse_valid_ratings(lines: DataFrame) -> DataFrame:
    """Parse valid lines into typed rating columns."""
    return lines.filter(_is_valid_rating_line()).select(*_parse_rating_fields("line"))


def rejected_rating_lines(lines: DataFrame) -> DataFrame:
    """Return invalid rating lines with their rejection ``reason``."""
    return lines.filter(~_is_valid_rating_line()).withColumn(
        "reason", _get_rejection_reason()
    )


def parse_movie_lines(lines: DataFrame) -> DataFrame:
    """Add the parsed ``id::title::genres`` fields; ``movie_id`` is null for a non-numeric id.

    Extra separators remain in ``genres``, and a missing field becomes an empty string.
    """
    fields = F.split("line", SEPARATOR, 3)
    title, genres = (F.coalesce(F.get(fields, index), F.lit("")) for index in (1, 2))
    return lines.withColumns(
        {"movie_id": _parse_movie_id(), "title": title, "genres": genres}
    )


def parse_valid_movies(lines: DataFrame) -> DataFrame:
    """Parse movies with a numeric id and deduplicate by id, keeping the minimum (title, genres)."""
    return (
        parse_movie_lines(lines)
        .filter(F.col("movie_id").isNotNull())
        .groupBy("movie_id")
        .agg(F.min(F.struct("title", "genres")).alias("winner"))
        .select("movie_id", "winner.*")
    )


def rejected_movie_lines(lines: DataFrame) -> DataFrame:
    """Return lines without a valid movie id, with their rejection ``reason``."""
    return lines.filter(_parse_movie_id().isNull()).withColumn(
        "reason", F.lit("bad_id")
    )


def _load_lines(
    spark: SparkSession, reader: DataFrameReader | DataStreamReader, path: str
) -> DataFrame:
    if Folder(spark, path).names("file_name="):
        return (
            reader.schema("line string, file_name string")
            .text(path)
            .select("file_name", "line")
        )
    # The file name is URI-encoded. Escape literal plus signs so they are not decoded as spaces.
    encoded_name = F.col("_metadata.file_name")
    decoded_name = F.url_decode(F.replace(encoded_name, F.lit("+"), F.lit("%2B")))
    file_name = (
        F.when(encoded_name.contains("%"), decoded_name)
        .otherwise(encoded_name)
        .alias("file_name")
    )
    return reader.schema("line string").text(path).select(file_name, "line")


def _is_valid_rating_line() -> Column:
    return _matches_fully(F.col("line"), RATING_LINE_PATTERN)


def _get_rejection_reason() -> Column:
    """Return the first validation failure for a line already known to be invalid."""
    fields = F.split("line", SEPARATOR)
    user_id, movie_id, rating = (F.get(fields, index) for index in range(3))
    return (
        F.when(F.size(fields) != len(RATING_TYPES), "bad_field_count")
        .when(
            ~(
                _matches_fully(user_id, INTEGER_PATTERN)
                & _matches_fully(movie_id, INTEGER_PATTERN)
            ),
            "bad_id",
        )
        .when(~_matches_fully(rating, RATING_VALUE_PATTERN), "bad_rating")
        .otherwise("bad_time")
    )


def _parse_rating_fields(line_column: str) -> list[Column]:
    return [
        _extract_field(line_column, position).cast(dtype).alias(name)
        for position, (name, dtype) in enumerate(RATING_TYPES.items(), 1)
    ]


def _parse_movie_id() -> Column:
    return F.when(
        _matches_fully(_extract_field("line", 1), INTEGER_PATTERN),
        _extract_field("line", 1),
    ).cast("bigint")


def _extract_field(line_column: str, position: int) -> Column:
    """Extract the field at a 1-based position. The field must exist.

    This is much cheaper than ``split``, which compiles a regex.
    """
    return F.substring_index(
        F.substring_index(line_column, SEPARATOR, position), SEPARATOR, -1
    )


def _matches_fully(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")
