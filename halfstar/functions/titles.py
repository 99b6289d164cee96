"""Splitting a catalogue title such as ``Harbor (1995)`` into name and release year."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Four ASCII digits in parentheses at the very end of the title.
YEAR_SUFFIX_PATTERN = r"\(([0-9]{4})\)\z"


def release_year(title: Column | str = "title") -> Column:
    """Extract the release year from the title, or return null if it has no year suffix."""
    return F.regexp_extract(title, YEAR_SUFFIX_PATTERN, 1).try_cast("int")


def strip_year_suffix(title: Column | str = "title") -> Column:
    """Remove the year suffix from the title without trimming the whitespace before it."""
    return F.regexp_replace(title, YEAR_SUFFIX_PATTERN, "")
