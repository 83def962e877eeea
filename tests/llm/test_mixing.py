from collections import Counter
from random import Random

import numpy as np
import pytest

from millwright.llm import queries, recipe
from millwright.llm.domains import DomainClassifier
from millwright.llm.mixing import MixSettings, Mixture
from millwright.sources.literals import create_small_df
from tests.llm.made_up import (
    conflicting_columns_unchanged,
    documents,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)


def expected_tokens(rows: list) -> np.ndarray:
    return sum(row.rate * row.n_tokens * np.array(row.posteriors) for row in rows)


@pytest.fixture(scope="module")
def corpus(spark):
    """Return a corpus skewed toward English, with many mixed English-German documents."""
    rng = Random(1)
    languages = ["en"] * 240 + ["de", "ru"] * 80
    rows = [(n, generate_text(rng, 40, lang), lang) for n, lang in enumerate(languages)]
    rows += [
        (n, f"{generate_text(rng, 21)} {generate_text(rng, 19, 'de')}", None)
        for n in range(400, 600)
    ]
    return documents(spark, rows)


@pytest.fixture(scope="module")
def classifier(corpus) -> DomainClassifier:
    labels_df = corpus.selectExpr("doc_id", "lang AS domain")
    return DomainClassifier.fit(corpus, labels_df, max_examples=200, shrinkage=0.05)


def test_expected_token_counts_meet_targets_with_soft_membership(corpus, classifier):
    weights = {"de": 3, "en": 3, "ru": 2, "unknown": 5}
    mixture = Mixture.fit(corpus, classifier, weights, MixSettings(budget=1.5))
    rows = mixture.assess(corpus).collect()
    assert all(row.domain == row.lang for row in rows if row.lang)
    assert sum(max(row.posteriors) < 0.9 for row in rows) > 50
    assert expected_tokens(rows) == pytest.approx([13_500, 13_500, 9000], rel=1e-3)
    assert all(row.rate >= 0 and abs(row.copies - row.rate) < 1 for row in rows)
    sample_counts = Counter(
        row.doc_id for row in mixture.sample(corpus.repartition(5)).collect()
    )
    assert sample_counts == +Counter({row.doc_id: row.copies for row in rows})
    assert sample_counts.total() == pytest.approx(900, rel=0.05)


def test_rates_stay_within_bounds_when_targets_are_infeasible(corpus, classifier):
    settings = MixSettings(max_rate=2, tolerance=1e-3)
    rows = Mixture.fit(corpus, classifier, {"ru": 1}, settings).assess(corpus).collect()
    assert all(
        row.rate == pytest.approx(2 * (row.lang == "ru"), abs=0.02) for row in rows
    )


def test_underrepresented_domain_is_sampled_at_max_rate(corpus, classifier):
    mixture = Mixture.fit(
        corpus, classifier, {"de": 2, "en": 1, "ru": 1}, MixSettings(budget=1.5)
    )
    rows = mixture.assess(corpus).collect()
    assert (
        mixture.expected[0] < mixture.targets[0]
        and mixture.expected[1] > mixture.targets[1]
    )
    assert {row.rate for row in rows if row.lang == "de"} == {4}
    assert {row.rate for row in rows if row.lang == "en"} == {0}


def test_recipe_upsamples_rare_language_to_target_share(spark):
    rng = Random(2)
    languages = ["en"] * 396 + ["de"] * 4
    df = documents(
        spark,
        [(n, generate_text(rng, 40, lang), lang) for n, lang in enumerate(languages)],
    )
    labels_df = create_small_df(
        spark, [(n, 1) for n in range(400)], "doc_id long, quality long"
    )
    mixture = recipe.fit_domain_mixture(df, labels_df)
    rows = mixture.assess(df).collect()
    weights = np.array([recipe.DOMAIN_WEIGHTS[lang] for lang in ("de", "en")])
    assert expected_tokens(rows) == pytest.approx(
        16_000 * weights / weights.sum(), rel=1e-3
    )
    sample_counts = Counter(row.doc_id for row in mixture.sample(df).collect())
    assert sample_counts == +Counter({row.doc_id: row.copies for row in rows})


@pytest.mark.parametrize("rate", [0, 4096, 10_000])
def test_sample_emits_all_copies_at_any_rate(corpus, classifier, rate):
    mixture = Mixture.fit(
        corpus, classifier, {}, MixSettings(budget=rate, max_rate=np.inf)
    )
    assert mixture.sample(corpus.limit(2)).count() == 2 * rate


def test_edge_case_documents_and_classifier_without_domains(spark, corpus, classifier):
    df = with_conflicting_columns(documents(spark, make_edge_case_documents()))
    mixture = Mixture.fit(df, classifier, {"en": 1}, MixSettings(tolerance=1e-3))
    rows = mixture.assess(df).collect()
    assert [row.n_tokens for row in rows] == [
        0,
        0,
        0,
        3,
        3,
        160_000,
        40,
        40,
        30,
        25,
        0,
        20,
    ]
    assert conflicting_columns_unchanged(rows) and all(
        0 <= row.rate <= 4 for row in rows
    )
    empty_classifier = DomainClassifier.fit(
        corpus, corpus.selectExpr("doc_id", "string(NULL) AS domain")
    )
    noop_mixture = Mixture.fit(df, empty_classifier, {"en": 1})
    assert noop_mixture.sample(df).collect() == df.collect()
    assert (
        Mixture.fit(df.limit(0), classifier, {"en": 1}).assess(df.limit(0)).count() == 0
    )


def test_sample_corpus_mixture_matches_recipe_weights(spark, corpus_dir):
    rows = queries.domain_mixing(spark, corpus_dir).collect()
    shares = expected_tokens(rows) / sum(row.n_tokens for row in rows)
    assert shares == pytest.approx(
        [w for _, w in sorted(recipe.DOMAIN_WEIGHTS.items())], abs=1e-4
    )
