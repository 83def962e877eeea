"""Quality classifier: kernel ridge regression on document statistics, with isotonic calibration.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel, so the model is
solved from normal equations aggregated across partitions. Training uses all labelled rows without
collecting any of them to the driver.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.llm.columns import make_arrow_udf, list_array_to_matrix
from millwright.llm.moments import gram_matrix
from millwright.llm.statistics import STATISTICS, document_statistics
from millwright.operators.skew import shuffle_lookup_join
from millwright.sources.scratch import materialize, scratch_scope

MIN_QUALITY = 0.7
# Bins per unit of ridge score. Scores are clipped to [-1, 2] and binned before calibration.
_CALIBRATION_STEPS = 512


@dataclass(frozen=True)
class KernelSettings:
    """Kernel ridge hyperparameters. ``bandwidth`` is in standard deviations of the statistics."""

    features: int = 384
    bandwidth: float = 4.0
    ridge: float = 0.01
    seed: int = 42


@dataclass(frozen=True)
class FourierFeatures:
    """A feature map whose dot products approximate a Gaussian kernel on standardized statistics."""

    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(cls, stddevs: np.ndarray, settings: KernelSettings) -> "FourierFeatures":
        """Sample a random feature map for statistics with the given standard deviations."""
        rng = np.random.default_rng(settings.seed)
        scales = settings.bandwidth * np.where(stddevs > 1e-9, stddevs, 1.0)
        frequencies = (
            rng.normal(size=(len(scales), settings.features)) / scales[:, None]
        )
        return cls(frequencies, rng.uniform(0, 2 * np.pi, settings.features))

    def __call__(self, statistics: pa.Array) -> np.ndarray:
        angles = (
            list_array_to_matrix(statistics, len(self.frequencies)) @ self.frequencies
            + self.phases
        )
        return np.sqrt(2 / len(self.phases)) * np.cos(angles)


def measure(documents: DataFrame) -> DataFrame:
    """Materialize ``doc_id`` and ``statistics`` per document, so texts are read only once."""
    return materialize(
        documents.select("doc_id", document_statistics("text").alias("statistics"))
    )


@dataclass(frozen=True)
class QualityModel:
    """Ridge weights and a monotonic calibration curve that maps ridge scores to probabilities."""

    features: FourierFeatures
    weights: np.ndarray
    knots: np.ndarray
    probabilities: np.ndarray

    @classmethod
    def fit(
        cls,
        stats_df: DataFrame,
        labels: DataFrame,
        settings: KernelSettings = KernelSettings(),
    ) -> "QualityModel":
        """Train on the rows from ``measure`` that have a binary ``quality`` in ``labels``.

        Null ids and labels are ignored, and multiple labels for an id are averaged. With no
        training examples, every score is 0.5. To avoid in-sample bias, calibration uses
        leave-one-out scores, which ridge regression provides exactly in closed form.
        """
        valid_labels_df = labels.select("doc_id", "quality").dropna()
        targets_df = valid_labels_df.groupBy("doc_id").agg(
            F.avg("quality").alias("label")
        )
        inputs_df = stats_df.select("doc_id", "statistics")
        joined_df = shuffle_lookup_join(inputs_df, targets_df, ["doc_id"], "inner")
        with scratch_scope():
            train_df = materialize(joined_df.select("statistics", "label"))
            stddev_exprs = [
                F.stddev_pop(F.col("statistics")[i]) for i in range(len(STATISTICS))
            ]
            stddevs = np.array(train_df.agg(*stddev_exprs).first(), float)
            features = FourierFeatures.draw(stddevs, settings)
            gram = gram_matrix(
                train_df,
                lambda batch: np.column_stack(
                    [features(batch["statistics"]), batch["label"]]
                ),
                settings.features + 1,
            )
            gram_inv = np.linalg.inv(
                gram[:-1, :-1] + settings.ridge * np.eye(settings.features)
            )
            weights = gram_inv @ gram[:-1, -1]
            knots, means, counts = _compute_calibration_bins(
                train_df, features, weights, gram_inv
            )
        return cls(features, weights, knots, isotonic_fit(means, counts))

    def score(self, stats_df: DataFrame, threshold: float = MIN_QUALITY) -> DataFrame:
        """Add ``score`` (probability of label 1) and ``predicted`` (1 if ``score >= threshold``).

        Identical texts get identical scores, and null text is scored as an empty string.
        """

        def predict_proba(statistics: pa.Array) -> pa.Array:
            ridge_scores = self.features(statistics) @ self.weights
            return pa.array(
                np.interp(ridge_scores, self.knots, self.probabilities).clip(0, 1)
            )

        scored_df = stats_df.withColumn(
            "score", make_arrow_udf(predict_proba, "double")("statistics")
        )
        return scored_df.withColumn(
            "predicted", (F.col("score") >= threshold).cast("int")
        )


def isotonic_fit(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the non-decreasing sequence closest to ``values``, by pooling adjacent violators."""
    pools: list[tuple[float, float, int]] = []
    for value, weight in zip(values, weights, strict=True):
        count = 1
        while pools and pools[-1][0] > value:
            prev_value, prev_weight, prev_count = pools.pop()
            value = (value * weight + prev_value * prev_weight) / (weight + prev_weight)
            weight = weight + prev_weight
            count = count + prev_count
        pools.append((value, weight, count))
    return np.repeat([pool[0] for pool in pools], [pool[2] for pool in pools])


def _compute_calibration_bins(
    train_df: DataFrame,
    features: FourierFeatures,
    weights: np.ndarray,
    gram_inv: np.ndarray,
) -> np.ndarray:
    """Return the sorted leave-one-out score bins, with each bin's mean label and row count."""

    def compute_loo_scores(statistics: pa.Array, labels: pa.Array) -> pa.Array:
        design_matrix = features(statistics)
        leverage = np.einsum("ij,ij->i", design_matrix @ gram_inv, design_matrix)
        scores = (design_matrix @ weights - leverage * labels.to_numpy()) / (
            1 - leverage
        )
        return pa.array(
            np.round(scores.clip(-1, 2) * _CALIBRATION_STEPS) / _CALIBRATION_STEPS
        )

    knot = make_arrow_udf(compute_loo_scores, "double")("statistics", "label").alias(
        "knot"
    )
    bins_df = (
        train_df.select(knot, "label").groupBy("knot").agg(F.avg("label"), F.count("*"))
    )
    return np.array(sorted(bins_df.collect()) or [(0.0, 0.5, 1)], float).T
