"""Tests for the quality classifier, using a reference formula and synthetic low-quality text."""

import numpy as np
import pyarrow as pa
import pytest

from halfstar.llm.kernels.text_statistics import compute_text_statistics
from halfstar.llm.quality import QualityModel
from tests.comparison import collect_sorted_rows
from tests.llm.data import (
    preserves_conflicting_columns,
    generate_text,
    table,
    add_conflicting_columns,
)

LABEL_SCHEMA = "doc_id bigint, quality int"


def generate_low_quality_text(seed):
    text = generate_text(seed, 50 + seed % 40)
    variants = [
        text.upper().replace(" ", "!! "),
        text.replace(" ", " | "),
        "buy " * (50 + seed),
    ]
    return variants[seed % 3]


TEXTS = [
    generate_text(seed, 40 + seed) if seed % 4 else generate_low_quality_text(seed)
    for seed in range(200)
]
QUALITY_LABELS = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(200)]


@pytest.fixture(scope="module")
def model(spark):
    documents = [
        *enumerate(TEXTS),
        (200, generate_low_quality_text(1)),
        (201, generate_low_quality_text(2)),
        (None, generate_low_quality_text(3)),
    ]
    invalid_labels = [(200, 1), (200, 0), (201, None), (201, 7), (None, 1), (999, 1)]
    labels_df = add_conflicting_columns(
        table(spark, QUALITY_LABELS + QUALITY_LABELS[:9] + invalid_labels, LABEL_SCHEMA)
    )
    return QualityModel.fit(
        add_conflicting_columns(table(spark, documents)), labels_df, 0.5, 0.1
    )


def test_discriminant_matches_shrunk_covariance_formula(model):
    features = compute_text_statistics(pa.array(TEXTS))
    labels = np.array(QUALITY_LABELS)[:, 1]
    groups = [features[labels == label] for label in (0, 1)]
    pooled_cov = sum(np.cov(group.T, bias=True) * len(group) for group in groups) / len(
        labels
    )
    for label, group in enumerate(groups):
        blended_cov = (np.cov(group.T, bias=True) + pooled_cov) / 2
        shrunk_cov = 0.9 * blended_cov + 0.1 * np.trace(blended_cov) / len(
            blended_cov
        ) * np.eye(len(blended_cov))
        centered = features - group.mean(axis=0)
        squared_distances = (centered @ np.linalg.inv(shrunk_cov) * centered).sum(
            axis=1
        )
        expected = (
            np.log(len(group))
            - (np.linalg.slogdet(shrunk_cov)[1] + squared_distances) / 2
        )
        np.testing.assert_allclose(
            model.classes[label].log_density(features), expected, 1e-6
        )


def test_handles_edge_case_rows(spark, model):
    spam_text = f"{generate_text(1, 2000)} {'buy ' * 400_000}"
    rows = [
        (None, generate_text(1, 80)),
        (1, None),
        (2, ""),
        (3, generate_low_quality_text(5)),
        (3, generate_low_quality_text(5)),
        (4, spam_text),
    ]
    documents_df = add_conflicting_columns(table(spark, rows))
    null_id_row, null_text_row, empty_row, low_quality_row, duplicate_row, spam_row = (
        collect_sorted_rows(model.score(documents_df))
    )
    assert (
        null_text_row[1:] == empty_row[1:]
        and 0 <= empty_row[1] <= 1
        and low_quality_row == duplicate_row
    )
    assert (null_id_row[2], low_quality_row[2], spam_row[2]) == (1, 0, 0)
    filtered_rows = model.keep_good(documents_df).filter("text != ''").collect()
    assert [row.doc_id for row in filtered_rows] == [
        None
    ] and preserves_conflicting_columns(filtered_rows)


@pytest.mark.parametrize(
    ("labels", "scores"),
    [([], [1, 1]), ([(0, 0)], [0, 0]), ([(0, 0), (1, 1)], [0, 1])],
    ids=["no example", "only a bad one", "one of each"],
)
def test_fits_with_few_or_no_labels(spark, labels, scores):
    documents_df = table(spark, list(enumerate(TEXTS[:2])))
    scored_df = QualityModel.fit(
        documents_df, table(spark, labels, LABEL_SCHEMA)
    ).score(documents_df)
    assert [score for _, score, _ in collect_sorted_rows(scored_df)] == pytest.approx(
        scores
    )
