"""Builders for small test corpora. All texts are synthetic."""

import random

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

DOCUMENT_SCHEMA = "doc_id bigint, text string"

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "a.b carried_0 component_id copies count cut digest host key label n_tokens n_words node owner "
    "part piece row salt score size start target variant"
).split()


def table(spark, rows, schema=DOCUMENT_SCHEMA):
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))
    columns = [[row[i] for row in rows] for i in range(len(arrow_schema))]
    return spark.createDataFrame(pa.table(columns, schema=arrow_schema)).coalesce(2)


def add_conflicting_columns(df):
    return df.select(
        "*", *(F.lit(f"my {name}").alias(name) for name in CONFLICTING_COLUMNS)
    )


def preserves_conflicting_columns(rows):
    return all(
        row[name] == f"my {name}" for row in rows for name in CONFLICTING_COLUMNS
    )


def generate_text(seed, n_words, vocabulary=5000):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def apply_random_edits(text, n_edits, seed):
    """Apply ``n_edits`` random word substitutions, deletions or insertions to ``text``."""
    rng, words = random.Random(seed), text.split()
    for _ in range(n_edits):
        position = rng.randrange(len(words))
        n_deleted, n_inserted = rng.choice([(1, 1), (1, 0), (0, 1)])
        words[position : position + n_deleted] = [f"x{rng.randrange(50)}"] * n_inserted
    return " ".join(words)
