"""Domain classifier that learns from a labelled table and predicts posterior probabilities.

The model is linear discriminant analysis (LDA) over hashed byte-bigram frequencies. Its parameters
are derived from one Gram matrix, so training takes a single pass.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.llm.columns import (
    list_array_to_matrix,
    matrix_to_list_array,
    make_text_udf,
)
from millwright.llm.moments import gram_matrix
from millwright.llm.text import mix64
from millwright.sources.scratch import materialize, scratch_scope

MAX_DOMAINS = 256
_NUM_BUCKETS = 256
_BIGRAM_TO_BUCKET = (mix64(np.arange(2**16, dtype=np.uint64)) % _NUM_BUCKETS).astype(
    np.uint8
)


@dataclass(frozen=True)
class DomainClassifier:
    """A fitted LDA model: domains sorted by name, with linear weights and an offset for each."""

    domains: tuple[str, ...]
    weights: np.ndarray
    offsets: np.ndarray

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        max_examples: int = 20_000,
        shrinkage: float = 1e-3,
    ) -> "DomainClassifier":
        """Fit on the documents of at most ``max_examples`` (``doc_id``, ``domain``) label rows.

        Labels are deduplicated and sampled by hash. Those with a null or no matching document are
        ignored, and a document with two labels is an example of both domains. ``shrinkage`` is
        added to each feature's variance; higher values give softer posteriors.
        """
        label_sample = labels.select("doc_id", "domain").dropna().distinct()
        label_sample = label_sample.orderBy(F.xxhash64("doc_id"), "domain").limit(
            max_examples
        )
        profile_udf = make_text_udf(
            lambda texts: matrix_to_list_array(_compute_bigram_profiles(texts)),
            "array<double>",
        )
        labelled_df = documents.select("doc_id", "text").join(
            F.broadcast(label_sample), "doc_id"
        )
        with scratch_scope():
            examples = materialize(
                labelled_df.select("domain", profile_udf("text").alias("profile"))
            )
            domains = sorted(
                row.domain for row in examples.select("domain").distinct().collect()
            )
            if len(domains) > MAX_DOMAINS:
                raise ValueError(f"The labels name more than {MAX_DOMAINS} domains.")

            def build_design_matrix(batch: pa.RecordBatch) -> np.ndarray:
                one_hot = np.asarray(batch["domain"])[:, None] == np.array(
                    domains, object
                )
                return np.hstack(
                    [list_array_to_matrix(batch["profile"], _NUM_BUCKETS), one_hot]
                )

            gram = gram_matrix(
                examples, build_design_matrix, _NUM_BUCKETS + len(domains)
            )
        class_counts = gram.diagonal()[_NUM_BUCKETS:]
        means = gram[:_NUM_BUCKETS, _NUM_BUCKETS:] / class_counts
        scatter = gram[:_NUM_BUCKETS, :_NUM_BUCKETS] - means * class_counts @ means.T
        covariance = scatter / max(class_counts.sum(), 1) + shrinkage * np.eye(
            _NUM_BUCKETS
        )
        weights = np.linalg.solve(covariance, means)
        return cls(
            tuple(domains),
            weights,
            np.log(class_counts) - (means * weights).sum(axis=0) / 2,
        )

    def posteriors(self, texts: list[bytes]) -> np.ndarray:
        """Return posterior probabilities with one row per text and one column per domain."""
        scores = _compute_bigram_profiles(texts) @ self.weights + self.offsets
        exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True, initial=-np.inf))
        return exp_scores / exp_scores.sum(axis=1, keepdims=True)


def _compute_bigram_profiles(texts: list[bytes]) -> np.ndarray:
    """Return hashed bigram frequencies per text, square-rooted to stabilize their variance."""
    joined = np.frombuffer(b"\n".join([b"", *texts, b""]), np.uint8)
    buckets = _BIGRAM_TO_BUCKET.take(joined[:-1].astype(np.intp) << 8 | joined[1:])
    num_bigrams = np.array([len(text) + 1 for text in texts])
    flat_indices = (
        np.repeat(np.arange(len(texts)) * _NUM_BUCKETS, num_bigrams) + buckets
    )
    counts = np.bincount(flat_indices, minlength=len(texts) * _NUM_BUCKETS).reshape(
        -1, _NUM_BUCKETS
    )
    return np.sqrt(counts / num_bigrams[:, None])
