"""Resample a corpus to target domain weights when domain membership is probabilistic.

A document with t tokens, posteriors p and sampling rate r adds r * t * p to the expected token
counts of the domains. Projected gradient descent finds rates between 0 and an upper bound that
minimize the squared error between those counts and their targets.

Each step is one Spark aggregation. A document's gradient is the dot product of its posteriors and
one small vector per step, so its rate can be recomputed from the list of those vectors. Rates are
therefore never stored between steps, and applying the fitted mixture needs no join or shuffle.
"""

import logging
from collections.abc import Mapping
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millwright.llm.columns import (
    Batches,
    list_array_to_matrix,
    map_batches,
    matrix_to_list_array,
    records,
    make_text_udf,
    deterministic_uniform,
    unique_column_name,
    expand_struct,
)
from millwright.llm.domains import DomainClassifier
from millwright.llm.moments import gram_matrix
from millwright.sources.scratch import materialize, scratch_scope

_MEMBERSHIP_SCHEMA = "n_tokens long, posteriors array<double>"
_ROWS_PER_TASK = 100_000
# Explode copies in chunks of this size, so that a high rate does not allocate one huge array.
_COPIES_PER_CHUNK = 4096

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class MixSettings:
    """Settings for fitting a mixture.

    ``budget`` is the mixture's token count as a multiple of the corpus's. Tokens are delimited by
    ASCII whitespace. ``max_rate`` caps the expected number of copies of a document; ``math.inf``
    disables the cap. Fitting stops after ``max_steps``, or once either every domain's error or
    every domain's change per step is within ``tolerance`` times the corpus's token count.
    """

    budget: float = 1.0
    max_rate: float = 4.0
    tolerance: float = 1e-5
    max_steps: int = 200
    seed: int = 42


@dataclass(frozen=True)
class Mixture:
    """Fitted sampling rates, with per-domain token counts in ``targets`` and ``expected``."""

    classifier: DomainClassifier
    settings: MixSettings
    targets: np.ndarray
    expected: np.ndarray
    steps: tuple[np.ndarray, ...] = ()

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        classifier: DomainClassifier,
        weights: Mapping[str, float],
        settings: MixSettings = MixSettings(),
    ) -> "Mixture":
        """Fit rates over all ``documents`` so domain token counts are proportional to ``weights``.

        Weights of domains unknown to the classifier are ignored, and missing weights default to 0.
        If no positive weight remains, every rate is the budget, capped at ``max_rate``. Infeasible
        targets are approximated and a warning is logged. Duplicate rows are counted separately.
        """
        if (
            min(weights.values(), default=0) < 0
            or min(settings.budget, settings.max_rate) < 0
        ):
            raise ValueError(
                "Weights, the budget and the highest rate cannot be negative."
            )
        shares = np.array(
            [weights.get(domain, 0.0) for domain in classifier.domains], float
        )
        mixture = cls(
            classifier, settings, np.zeros_like(shares), np.zeros_like(shares)
        )
        if not shares.any():
            return mixture
        with scratch_scope():
            scored_df = documents.select(mixture._assessment().alias("of"))
            membership_df = materialize(
                scored_df.select("of.n_tokens", "of.posteriors")
            )
            n_rows, n_tokens = membership_df.agg(
                F.count("*"), F.sum("n_tokens")
            ).first()
            if not n_tokens:
                return mixture
            mixture = replace(
                mixture, targets=settings.budget * n_tokens * shares / shares.sum()
            )
            return mixture._descend(
                membership_df.coalesce(n_rows // _ROWS_PER_TASK + 1), n_tokens
            )

    def assess(self, documents: DataFrame) -> DataFrame:
        """Add ``n_tokens``, ``posteriors``, the most likely ``domain``, ``rate`` and ``copies``.

        ``copies`` is the rate stochastically rounded using a hash of the id, so it is unbiased and
        deterministic. Ties go to the first domain; ``domain`` is null if there are no domains.
        """
        scored_df = expand_struct(documents, self._assessment())
        return scored_df.withColumn("copies", self._copies(F.col("rate")))

    def sample(self, documents: DataFrame) -> DataFrame:
        """Return the resampled corpus, with each row repeated ``copies`` times, unchanged."""
        total, offset, copy = (
            unique_column_name(documents, name) for name in ("total", "run", "copy")
        )
        counted_df = documents.withColumn(
            total, self._copies(self._assessment()["rate"])
        )
        offsets = F.sequence(F.lit(0), F.col(total), F.lit(_COPIES_PER_CHUNK))
        copies = F.array_repeat(
            F.lit(0), F.least(F.col(total) - F.col(offset), F.lit(_COPIES_PER_CHUNK))
        )
        exploded_df = counted_df.withColumn(offset, F.explode(offsets)).withColumn(
            copy, F.explode(copies)
        )
        return exploded_df.drop(total, offset, copy)

    def rates(self, posteriors: np.ndarray) -> np.ndarray:
        """Compute rates by replaying the projected gradient steps with Nesterov momentum."""
        max_rate = self.settings.max_rate
        rates = previous = np.full(
            len(posteriors), float(min(self.settings.budget, max_rate))
        )
        for i, step in enumerate(self.steps):
            lookahead = rates + _momentum(i) * (rates - previous)
            previous = rates
            rates = np.clip(lookahead - posteriors @ step, 0, max_rate)
        return rates

    def _descend(self, membership_df: DataFrame, n_tokens: int) -> "Mixture":
        """Run gradient descent, preconditioned by the domain overlap so the step size is 1."""
        n_domains = len(self.targets)

        def build_design_matrix(batch: pa.RecordBatch) -> np.ndarray:
            return (
                list_array_to_matrix(batch["posteriors"], n_domains)
                * np.sqrt(batch["n_tokens"])[:, None]
            )

        overlap = gram_matrix(membership_df, build_design_matrix, n_domains)
        # The ridge term keeps a very rare domain from dominating the preconditioned errors.
        whitening = np.linalg.inv(
            overlap + 1e-3 * n_tokens / n_domains * np.eye(n_domains)
        )
        abs_tolerance = self.settings.tolerance * n_tokens
        mixture = replace(self, expected=self._totals(membership_df))
        previous = mixture.expected
        for i in range(self.settings.max_steps):
            lookahead = mixture.expected + _momentum(i) * (mixture.expected - previous)
            previous = mixture.expected
            mixture = replace(
                mixture, steps=(*mixture.steps, whitening @ (lookahead - self.targets))
            )
            mixture = replace(mixture, expected=mixture._totals(membership_df))
            if np.abs(mixture.expected - self.targets).max() <= abs_tolerance:
                return mixture
            if np.abs(mixture.expected - [previous, lookahead]).max() <= abs_tolerance:
                break
        logger.warning(
            "Expected tokens %s miss the targets %s", mixture.expected, self.targets
        )
        return mixture

    def _totals(self, membership_df: DataFrame) -> np.ndarray:
        n_domains = len(self.targets)

        def sum_partition(batches: Batches) -> Batches:
            totals = np.zeros(n_domains)
            for batch in batches:
                posteriors = list_array_to_matrix(batch["posteriors"], n_domains)
                totals += (
                    self.rates(posteriors) * batch["n_tokens"].to_numpy() @ posteriors
                )
            yield pa.record_batch({"totals": matrix_to_list_array(totals[None])})

        partial_sums_df = map_batches(
            membership_df, sum_partition, "totals array<double>"
        )
        sum_exprs = [F.sum(F.col("totals")[domain]) for domain in range(n_domains)]
        return np.array(partial_sums_df.agg(*sum_exprs).first())

    def _assessment(self) -> Column:
        def score_texts(texts: list[bytes]) -> pa.Array:
            posteriors = self.classifier.posteriors(texts)
            top_domain = np.column_stack([posteriors, np.zeros(len(texts))]).argmax(
                axis=1
            )
            return records(
                n_tokens=np.array([len(text.split()) for text in texts]),
                posteriors=matrix_to_list_array(posteriors),
                domain=pa.array([*self.classifier.domains, None], pa.string()).take(
                    top_domain
                ),
                rate=self.rates(posteriors),
            )

        return make_text_udf(
            score_texts, f"{_MEMBERSHIP_SCHEMA}, domain string, rate double"
        )("text")

    def _copies(self, rate: Column) -> Column:
        doc_key = F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text"))
        return F.floor(
            rate + deterministic_uniform(F.lit(self.settings.seed), doc_key)
        ).cast("int")


def _momentum(step_number: int) -> float:
    return max(0, step_number - 1) / (step_number + 2)
