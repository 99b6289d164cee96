"""Helpers for keying input rows and passing their extra columns through an operator."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DOCUMENT_KEY = ("doc_order", "variant")

_MAX_DOC_ID = 2**63 - 1


def with_document_key(documents: DataFrame) -> DataFrame:
    """Add a non-null composite key shared only by rows with the same ``doc_id`` and ``text``.

    The key sorts documents by ``doc_id`` (nulls last), breaking ties by a hash of the text.
    """
    doc_id = F.col("doc_id").cast("bigint")
    return documents.withColumns(
        {
            "doc_order": F.coalesce(doc_id, F.lit(_MAX_DOC_ID)),
            "variant": F.xxhash64(doc_id, "text"),
        }
    )


class PassthroughColumns:
    """Temporarily rename all columns except ``used_cols`` to avoid name collisions in an operator."""

    def __init__(self, rows: DataFrame, *used_cols: str):
        self._names = {
            name if name in used_cols else f"carried_{index}": name
            for index, name in enumerate(rows.columns)
        }
        self.rows = rows.toDF(*self._names)

    def restore(self, df: DataFrame) -> DataFrame:
        """Select the original columns from ``df``, restoring their names and order."""
        return df.select(
            *(F.col(temp_name).alias(name) for temp_name, name in self._names.items())
        )
