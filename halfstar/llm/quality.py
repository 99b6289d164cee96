"""Score document quality with regularized quadratic discriminant analysis (Friedman, 1989).

Good and bad documents are each modelled as a multivariate Gaussian over text features. Fitting
needs only sums and sums of products, which Spark aggregates over all labelled rows.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from halfstar.functions.vectors import outer_product_sum, weighted_sum
from halfstar.llm.common.steps import materialize_lookup
from halfstar.llm.common.tasks import make_arrow_udf
from halfstar.llm.kernels.arrays import to_list_array
from halfstar.llm.kernels.text_statistics import FEATURE_NAMES, compute_text_statistics
from halfstar.operators.joins import attach
from halfstar.sources.scratch import release

THRESHOLD = 0.7

# Shrinkage of each class covariance, first towards the pooled covariance, then a scaled identity.
POOLING = 0.05
SPHERING = 0.02

_MIN_VARIANCE = 1e-4


@dataclass(frozen=True)
class Gaussian:
    """A class-conditional Gaussian with a precomputed inverse Cholesky factor of its covariance."""

    mean: np.ndarray
    whitening: np.ndarray
    log_weight: float

    @classmethod
    def of(cls, n_rows: int, mean: np.ndarray, covariance: np.ndarray) -> "Gaussian":
        factor = np.linalg.cholesky(covariance)
        return cls(
            mean,
            np.linalg.inv(factor),
            np.log(n_rows) - np.log(factor.diagonal()).sum(),
        )

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return log(prior * density), up to a constant shared by all classes."""
        whitened = np.einsum("rj,ij->ri", features - self.mean, self.whitening)
        return self.log_weight - np.square(whitened).sum(axis=1) / 2


@dataclass(frozen=True)
class QualityModel:
    """A quality classifier with one Gaussian per label seen in training (1 is good, 0 is bad).

    With no bad examples every score is 1, and with only bad examples every score is 0.
    """

    classes: dict[int, Gaussian]

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        pooling: float = POOLING,
        sphering: float = SPHERING,
    ) -> "QualityModel":
        """Fit the model on all documents whose ``doc_id`` has a ``quality`` in ``labels``.

        Labels that are null, conflicting, or not 0 or 1 are ignored, and duplicate labels count
        once. Duplicate documents count once per occurrence.
        """
        valid_labels = labels.filter(F.col("quality").isin(0, 1))
        label_lookup = materialize_lookup(
            valid_labels.groupBy("doc_id")
            .agg(F.min("quality").alias("label"), F.max("quality").alias("highest"))
            .filter(F.col("label") == F.col("highest")),
            "doc_id",
        )
        features_udf = make_arrow_udf(
            documents.sparkSession, _compute_feature_arrays, "array<double>"
        )
        texts = documents.select("doc_id", "text")
        features = features_udf("text").alias("x")
        if label_lookup.is_small:
            examples = attach(texts, label_lookup, how="inner").select(
                "label", features
            )
        else:
            # Compute features before the join to shuffle small vectors instead of the full text.
            examples = texts.select("doc_id", features).join(
                label_lookup.rows, "doc_id"
            )
        moments = examples.groupBy("label").agg(
            F.count("*").alias("n"),
            weighted_sum("x", "1", len(FEATURE_NAMES)).alias("sums"),
            outer_product_sum("x", len(FEATURE_NAMES)).alias("products"),
        )
        classes = _fit_regularized_gaussians(moments.collect(), pooling, sphering)
        release(label_lookup.rows)
        return cls(classes)

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the good class for each feature row."""
        if len(self.classes) < 2:
            return np.full(len(features), float(0 not in self.classes))
        log_good, log_bad = (
            self.classes[label].log_density(features) for label in (1, 0)
        )
        return np.exp(log_good - np.logaddexp(log_good, log_bad))

    def score(self, documents: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return ``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 if score >= threshold) per row.

        The score depends only on the full text, so identical texts get the same score. Null text is
        treated as empty. Duplicate rows and rows with a null ``doc_id`` are scored normally. Empty
        input gives an empty result, and other columns are ignored.
        """
        scored = documents.select(
            "doc_id", self._score(documents.sparkSession).alias("score")
        )
        return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))

    def keep_good(
        self, documents: DataFrame, threshold: float = THRESHOLD
    ) -> DataFrame:
        """Filter to the rows that ``score`` predicts to be good, leaving all columns unchanged."""
        return documents.filter(self._score(documents.sparkSession) >= threshold)

    def _score(self, spark: SparkSession) -> Column:
        def score(texts: pa.Array) -> np.ndarray:
            return self.probabilities(compute_text_statistics(texts))

        return make_arrow_udf(spark, score, "double")("text")


def _compute_feature_arrays(texts: pa.Array) -> pa.Array:
    return to_list_array(
        compute_text_statistics(texts).ravel(), np.full(len(texts), len(FEATURE_NAMES))
    )


def _fit_regularized_gaussians(
    moments: list[Row], pooling: float, sphering: float
) -> dict[int, Gaussian]:
    n_features, (rows, columns) = len(FEATURE_NAMES), np.tril_indices(
        len(FEATURE_NAMES)
    )
    means, scatters = {}, {}
    for label, n, sums, products in moments:
        gram = np.empty((n_features, n_features))
        gram[rows, columns] = gram[columns, rows] = products
        means[label] = np.array(sums) / n
        scatters[label] = gram - n * np.outer(means[label], means[label])
    classes = {}
    for label, n, _, _ in moments:
        pooled_cov = sum(scatters.values()) / sum(row.n for row in moments)
        # Small classes give unreliable covariance estimates, so shrink them more towards the pooled one.
        shrinkage = max(pooling, n_features / (n_features + n))
        shrunk_cov = (1 - shrinkage) * scatters[label] / n + shrinkage * pooled_cov
        ridge = max(sphering * shrunk_cov.trace() / n_features, _MIN_VARIANCE) * np.eye(
            n_features
        )
        classes[label] = Gaussian.of(
            n, means[label], (1 - sphering) * shrunk_cov + ridge
        )
    return classes
