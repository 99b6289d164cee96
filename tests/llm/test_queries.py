"""Tests for the built-in queries and the corpus pipeline on sample and empty tables."""

import html
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from halfstar.llm import queries
from halfstar.sources.store import Store
from tests.comparison import assert_same_rows, collect_sorted_rows, run_sql
from tests.llm import brute_force
from tests.llm.test_packing import assemble_sequences
from tests.llm.test_tokens import library_encoder


def read_columns(data_dir, table_name, *columns):
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return list(zip(*table.to_pydict().values()))


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.similar_documents, queries.SIMILAR_DOCUMENTS_SQL),
        (queries.repeated_passages, queries.REPEATED_PASSAGES_SQL),
    ],
    ids=["similar documents", "repeated passages"],
)
def test_query_matches_reference_sql(spark, medium_dir, query, statement):
    assert_same_rows(query(spark, medium_dir), run_sql(statement, medium_dir))


def test_nearest_neighbor_recall(spark, small_dir):
    rows = sorted(read_columns(small_dir, "embeddings", "vec_id", "embedding"))
    vectors = np.array([vector for _, vector in rows])
    expected = {
        (q, n)
        for q in range(0, len(vectors), 20)
        for n in brute_force.find_nearest_neighbors(vectors, q, 20)
    }
    actual = set(
        collect_sorted_rows(
            queries.nearest_neighbors(spark, small_dir), "query_id", "vec_id"
        )
    )
    assert len(actual) == len(expected) and len(actual & expected) >= 0.98 * len(
        expected
    )


def test_accuracy_on_held_out_labels(spark, medium_dir):
    scores = queries.quality_scores(spark, medium_dir).collect()
    labels = dict(read_columns(medium_dir, "labels", "doc_id", "quality"))
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in scores
    )
    held_out_rows = [row for row in scores if row.held_out and row.doc_id in labels]
    assert (
        np.mean([row.predicted == labels[row.doc_id] for row in held_out_rows]) >= 0.98
    )


def test_packed_piece_checksums_match_token_ids(spark, small_dir):
    texts = dict(read_columns(small_dir, "documents", "doc_id", "text"))
    for piece in queries.packed_pieces(spark, small_dir).collect():
        ids = np.array([*library_encoder()(texts[piece.doc_id]), 1], "<u4")
        assert piece.ids_crc32 == zlib.crc32(ids[piece.start :][: piece.length])


def test_page_texts_match_article_content(spark, medium_dir):
    def extract_article_text(page):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n".join(
            " ".join(html.unescape(text).split()) for text in blocks if text.strip()
        )

    pages = sorted(read_columns(medium_dir, "pages", "page_id", "html"))
    actual = collect_sorted_rows(
        queries.page_texts(spark, medium_dir), "page_id", "text"
    )
    assert actual == [(page_id, extract_article_text(page)) for page_id, page in pages]


def test_pipeline_applies_every_stage(spark, small_dir, monkeypatch):
    stage_inputs = []

    def capture_input(stage):
        def wrapper(spark, docs, data_dir):
            stage_inputs.append(docs.collect())
            return stage(spark, docs, data_dir)

        return wrapper

    stages = [(name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    pieces = corpus_pipeline.run(spark, small_dir).collect()
    raw, filtered, deduplicated, stripped, mixed = (
        {row.doc_id: row.text for row in rows} for rows in stage_inputs
    )

    assert len({tuple(rows[0].asDict()) for rows in stage_inputs}) == 1
    labels = read_columns(small_dir, "labels", "doc_id", "quality")
    assert filtered.items() < raw.items()
    assert (
        np.mean([(doc_id in filtered) == quality for doc_id, quality in labels]) >= 0.97
    )
    assert set(deduplicated) == {
        canonical_id
        for *_, canonical_id in brute_force.find_jaccard_components(filtered.items())
    }
    expected_stripped = {
        row[0]: row[-1]
        for row in brute_force.remove_duplicate_substrings(deduplicated.items())
        if row[-1]
    }
    assert {
        doc_id: " ".join(text.split()) for doc_id, text in stripped.items()
    } == expected_stripped
    assert all(row.n_chars == len(row.text) for row in stage_inputs[3])
    assert mixed.items() < stripped.items() and len(stage_inputs[4]) > len(mixed)
    packed_counts = Counter(
        token_id
        for ids in assemble_sequences(pieces, 2048).values()
        for token_id in ids
    )
    assert packed_counts == Counter(
        token_id
        for row in stage_inputs[4]
        for token_id in [*library_encoder()(row.text), 1]
    )


def test_main_writes_sequences_and_pieces_that_reconstruct_documents(
    spark, small_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[-1:])
    monkeypatch.setattr(corpus_pipeline, "start_session", lambda: spark)
    monkeypatch.setattr("sys.argv", ["corpus_pipeline.py", small_dir, str(tmp_path)])
    corpus_pipeline.main()
    store = Store(spark, str(tmp_path))
    ids_by_doc = {}
    sequences = dict(store.read("sequences").select("sequence_id", "ids").collect())
    for piece in store.read("pieces").orderBy("start").collect():
        ids = np.frombuffer(sequences[piece.sequence_id], "<u2")[piece.offset :][
            : piece.length
        ]
        ids_by_doc.setdefault(piece.doc_id, []).extend(ids.tolist())
    texts = read_columns(small_dir, "documents", "doc_id", "text")
    assert ids_by_doc == {
        doc_id: [*library_encoder()(text), 1] for doc_id, text in texts
    }


@pytest.mark.parametrize(
    "query",
    [
        queries.nearest_neighbors,
        queries.embedding_duplicates,
        queries.similar_documents,
        queries.repeated_passages,
        queries.token_counts,
        queries.source_mix,
        queries.packed_pieces,
        queries.page_texts,
        queries.quality_scores,
        corpus_pipeline.run,
    ],
)
def test_empty_tables_give_empty_results(spark, small_dir, tmp_path, query):
    for table_name in ("documents", "labels", "embeddings", "pages"):
        empty_table = pq.read_schema(f"{small_dir}/{table_name}.parquet").empty_table()
        pq.write_table(empty_table, tmp_path / f"{table_name}.parquet")
    assert query(spark, str(tmp_path)).collect() == []
