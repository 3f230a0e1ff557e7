"""A quality classifier: regularised quadratic discriminant analysis of document statistics.

Each class is modelled as a Gaussian over transformed text metrics (Friedman, "Regularized
Discriminant Analysis", 1989). Fitting needs only per-class sums and sums of products, so it takes
a single aggregation over all labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.errors import InvalidInputError
from txrisk.llm.frames import save
from txrisk.llm.measurements import compute_text_metrics
from txrisk.llm.tasks import Batches, map_batches, map_partitions


def _arcsine_sqrt_sql(numerator: str, denominator: str) -> str:
    """Return SQL for the variance-stabilising arcsine square root transform of a proportion."""
    return f"asin(sqrt({numerator} / greatest({denominator}, 1)))"


FEATURES = {
    "brevity": "1 / sqrt(n_words + 1)",
    "word_length": "ln((word_chars + 1) / (n_words + 1))",
    "variety": "ln(n_distinct_words + 2) / ln(n_words + 2)",
    "short_words": _arcsine_sqrt_sql("n_short_words", "n_words"),
    "top_word": _arcsine_sqrt_sql("n_top_word", "n_words"),
    "stutters": _arcsine_sqrt_sql("n_stutters", "n_words"),
    "repeats": _arcsine_sqrt_sql("n_repeat_words", "n_words"),
    "symbols": _arcsine_sqrt_sql("n_symbols", "word_chars"),
    "capitals": _arcsine_sqrt_sql("n_capitals", "word_chars"),
    "exclamations": _arcsine_sqrt_sql("n_exclamations", "word_chars"),
}
MIN_VARIANCE = 1e-4


@dataclass(frozen=True)
class Gaussian:
    """Parameters of one class: mean, Cholesky factor of the covariance, and log prior."""

    mean: np.ndarray
    factor: np.ndarray
    log_prior: float

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return log(prior * density) for each row, up to a constant shared by all classes."""
        whitened = np.linalg.solve(self.factor, (features - self.mean).T)
        mahalanobis_sq = np.square(whitened).sum(axis=0)
        return (
            self.log_prior - np.log(self.factor.diagonal()).sum() - mahalanobis_sq / 2
        )


def _feature_matrix(batch: pa.RecordBatch) -> np.ndarray:
    return np.column_stack([batch[name].to_numpy() for name in FEATURES])


@dataclass(frozen=True)
class QualityModel:
    """A fitted binary quality classifier. Class covariances are factored once, at fit time."""

    poor: Gaussian
    good: Gaussian

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the ``good`` class for each feature row."""
        log_odds = self.good.log_density(features) - self.poor.log_density(features)
        return np.exp(-np.logaddexp(0, -log_odds))

    def score(self, features: DataFrame) -> DataFrame:
        """Return ``doc_id`` and a ``score`` in [0, 1]. Documents with no words score 0."""

        def score_batch(batch: pa.RecordBatch) -> Sequence:
            has_words = batch["n_words"].to_numpy() > 0
            return [
                batch["doc_id"],
                self.probability(_feature_matrix(batch)) * has_words,
            ]

        return map_batches(features, score_batch, "doc_id long, score double")


def extract_document_features(docs: DataFrame) -> DataFrame:
    """Materialise ``doc_id``, ``n_words`` and ``FEATURES``, using only each document's full text.

    Null text is treated as empty. Rows with a null id are dropped, duplicate ids keep the
    lexicographically greatest text, and other columns are ignored. Empty input returns no rows.
    """
    feature_exprs = [f"{formula} AS {name}" for name, formula in FEATURES.items()]
    return save(
        compute_text_metrics(docs).selectExpr("doc_id", "n_words", *feature_exprs)
    )


def _class_moments(examples: DataFrame) -> np.ndarray:
    """Return the sum of ``z z'`` per label, where ``z`` is the feature vector with a leading 1."""
    shape = (2, len(FEATURES) + 1, len(FEATURES) + 1)

    def accumulate_moments(batches: Batches) -> Iterable[Sequence]:
        sums = np.zeros(shape)
        for batch in batches:
            design_matrix = np.insert(_feature_matrix(batch), 0, 1, axis=1)
            for label in (0, 1):
                class_rows = design_matrix[batch["label"].to_numpy() == label]
                sums[label] += class_rows.T @ class_rows
        yield [np.arange(sums.size), sums.ravel()]

    partial_sums = map_partitions(
        examples, accumulate_moments, "cell long, total double"
    )
    moments = np.zeros(shape)
    for cell, total in partial_sums.groupBy("cell").sum("total").collect():
        moments.flat[cell] = total
    return moments


def _mean_and_scatter(moments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    mean = moments[0, 1:] / max(moments[0, 0], 1)
    return mean, moments[1:, 1:] - moments[0, 0] * np.outer(mean, mean)


def fit(
    features: DataFrame,
    labels: DataFrame,
    pooling: float = 0.05,
    shrinkage: float = 0.1,
) -> QualityModel:
    """Fit the model on all non-blank documents with a ``quality`` of 0 or 1 in ``labels``.

    Each class covariance is shrunk towards the pooled covariance by ``pooling``, then towards the
    diagonal of feature variances by ``shrinkage``, which keeps it positive definite for any sample
    size. Duplicate labels count once and conflicting labels are ignored. If either class has no
    examples, the model predicts the smoothed proportion of good ones, which is 0.5 without labels.
    """
    if not (0 <= pooling <= 1 and 0 < shrinkage <= 1):
        raise InvalidInputError("pooling must lie in [0, 1] and shrinkage in (0, 1].")
    valid = labels.select("doc_id", F.col("quality").try_cast("int")).filter(
        "quality IN (0, 1)"
    )
    deduped = (
        valid.groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
        .filter("label IN (0, 1)")
    )
    moments = _class_moments(features.filter("n_words > 0").join(deduped, "doc_id"))
    counts = moments[:, 0, 0]
    log_priors = np.log((counts + 1) / (counts.sum() + 2))
    if not counts.all():
        mean = np.zeros(len(FEATURES))
        factor = np.eye(len(FEATURES))
        return QualityModel(
            *(Gaussian(mean, factor, log_prior) for log_prior in log_priors)
        )
    means, scatters = zip(*map(_mean_and_scatter, moments))
    variances = _mean_and_scatter(moments.sum(axis=0))[1].diagonal() / counts.sum()
    shrinkage_target = np.diag(np.maximum(variances, MIN_VARIANCE))

    def fit_gaussian(label: int) -> Gaussian:
        scatter = (1 - pooling) * scatters[label] + pooling * sum(scatters)
        weight = (1 - pooling) * counts[label] + pooling * counts.sum()
        covariance = (1 - shrinkage) * scatter / weight + shrinkage * shrinkage_target
        return Gaussian(means[label], np.linalg.cholesky(covariance), log_priors[label])

    return QualityModel(fit_gaussian(0), fit_gaussian(1))
