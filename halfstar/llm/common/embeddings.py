"""Validation of embedding vectors for similarity comparisons."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_valid_embedding(embedding_col: str) -> Column:
    """Check that a vector is non-null, non-zero and has no null or non-finite elements."""
    # Spark sorts NaN above infinity. With no match, array_contains is null if any element is null.
    max_abs = F.greatest(F.array_max(embedding_col), -F.array_min(embedding_col))
    has_no_nulls = F.array_contains(embedding_col, math.nan).isNotNull()
    return F.coalesce((max_abs > 0) & (max_abs < math.inf) & has_no_nulls, F.lit(False))
