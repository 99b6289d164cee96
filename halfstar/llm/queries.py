"""Queries that run each operator with production settings on a full table in ``data_dir``."""

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.llm import forest, jaccard, mixing, packing, pages, substrings, tokens
from halfstar.llm.common.tables import read_corpus_table
from halfstar.llm.neighbors import NeighborIndex
from halfstar.llm.quality import QualityModel

QUERY_SAMPLE_INTERVAL = 20
N_FOLDS, HELD_OUT_FOLD = 4, 2
MIX_CONFIG = mixing.MixConfig(mixing.cyclic_weights(1, 2, 3))


def nearest_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate top 20 neighbors by inner product for every 20th id, excluding itself."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    queries = embeddings.filter(F.col("vec_id") % QUERY_SAMPLE_INTERVAL == 0)
    return NeighborIndex.build(embeddings).search(queries)


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's edges, component and keep flag at a cosine similarity of 0.9."""
    return forest.find_near_duplicate_vectors(
        read_corpus_table(spark, data_dir, "embeddings")
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component at Jaccard similarity >= 0.8 on 5-word shingles."""
    return jaccard.find_similar_components(
        read_corpus_table(spark, data_dir, "documents")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in duplicate 20-word passages and hash the remaining text."""
    deduplicated = substrings.remove_repeats(
        read_corpus_table(spark, data_dir, "documents")
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256")
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds 512 tokens."""
    return tokens.count_tokens(read_corpus_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words each document contributes to a mix with source weights 1, 2, 3, 1, ..."""
    return mixing.allocate_copies(
        read_corpus_table(spark, data_dir, "documents"), MIX_CONFIG
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the placement and checksum of each document chunk in 2,048-token sequences."""
    chunks = packing.pack_documents(
        read_corpus_table(spark, data_dir, "documents"), ids_as=F.crc32
    )
    return chunks.withColumnRenamed("ids", "ids_crc32")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return pages.extract_main_text(read_corpus_table(spark, data_dir, "pages"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality using a model trained with a quarter of the labels held out."""
    documents = read_corpus_table(spark, data_dir, "documents")
    scores = QualityModel.fit(documents, training_labels(spark, data_dir)).score(
        documents
    )
    return scores.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training labels, excluding the held-out fold."""
    return read_corpus_table(spark, data_dir, "labels").filter(~_is_held_out())


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % N_FOLDS).eqNullSafe(HELD_OUT_FOLD)


# DuckDB reference SQL for the two queries whose results can be reproduced exactly in SQL.
_WORDS_SQL = r"regexp_extract_all(coalesce({}, ''), '[^\x20\x09-\x0D]+')"
_LOWER_CASE_SQL = (
    f"translate(text, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
)

SIMILAR_DOCUMENTS_SQL = f"""
WITH RECURSIVE split AS (SELECT doc_id, {_WORDS_SQL.format(_LOWER_CASE_SQL)} AS words FROM documents),
sets AS (
    SELECT doc_id, list_distinct([
        array_to_string(words[i:i + 4], ' ')
        FOR i IN generate_series(1, greatest(len(words) - 4, least(len(words), 1)))]) AS shingles
    FROM split),
elements AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS (
    SELECT a.doc_id, b.doc_id AS other FROM elements AS a JOIN elements AS b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT r.doc_id, l.other FROM reached AS r JOIN links AS l ON l.doc_id = r.other)
SELECT doc_id, len(shingles) AS n_shingles, component_id
FROM sets JOIN (SELECT doc_id, min(other) AS component_id FROM reached GROUP BY ALL) USING (doc_id)
"""

REPEATED_PASSAGES_SQL = f"""
WITH split AS (SELECT doc_id, {_WORDS_SQL.format("text")} AS words FROM documents),
places AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place,
           unnest([array_to_string(words[i:i + 19], ' ')
                   FOR i IN generate_series(1, len(words) - 19)]) AS passage
    FROM split),
judged AS (
    SELECT *, passage IS NOT NULL
              AND row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1 AS repeats
    FROM places),
covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS goes
    FROM judged)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (goes) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT goes), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id) GROUP BY doc_id
"""
