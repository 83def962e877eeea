"""Training setup and target weights shared by the predefined queries and the corpus pipeline."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millwright.llm.domains import DomainClassifier
from millwright.llm.language_id import LanguageModel
from millwright.llm.mixing import MixSettings, Mixture

LOW_QUALITY = "low_quality"
# Target token shares: half English, other languages upsampled, and a little low-quality text.
DOMAIN_WEIGHTS = {"en": 0.50, "de": 0.17, "fr": 0.17, "es": 0.14, LOW_QUALITY: 0.02}


def is_language_holdout() -> Column:
    """Return a predicate for the 20% of documents held out to evaluate the language ID model."""
    return _assign_fold(5).eqNullSafe(0)


def is_quality_holdout() -> Column:
    """Return a predicate for the 25% of documents held out to evaluate the quality model."""
    return _assign_fold(4).eqNullSafe(2)


def train_language_model(documents: DataFrame) -> LanguageModel:
    """Train the language ID model on the documents' language labels, excluding the holdout set."""
    return LanguageModel.fit(documents.filter(~is_language_holdout()))


def fit_domain_mixture(documents: DataFrame, labels: DataFrame) -> Mixture:
    """Fit sampling rates to ``DOMAIN_WEIGHTS``, with no cap on upsampling rare domains.

    A labelled document's domain is ``low_quality`` if its quality is 0, and otherwise its language.
    """
    languages_df = documents.select("doc_id", "lang").distinct()
    quality_df = labels.select("doc_id", "quality").dropna().distinct()
    domain = (
        F.when(F.col("quality") == 0, LOW_QUALITY)
        .otherwise(F.col("lang"))
        .alias("domain")
    )
    domains_df = languages_df.join(quality_df, "doc_id").select("doc_id", domain)
    classifier = DomainClassifier.fit(documents, domains_df)
    return Mixture.fit(
        documents, classifier, DOMAIN_WEIGHTS, MixSettings(max_rate=math.inf)
    )


def _assign_fold(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds
