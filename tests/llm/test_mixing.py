"""Tests for mixing data to target weights: domain classification, rate fitting and sampling."""

import numpy as np
import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from gaugebook.llm import queries
from gaugebook.llm.mixing import (
    Mixture,
    assign_rates,
    sample_mixture,
    fit_domain_model,
    fit_rates,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    generate_text,
)
from tests.rows import make_df


@pytest.fixture(scope="module")
def model(spark):
    langs = ["en"] * 30 + ["de"] * 10
    texts = [generate_text(seed, 200, lang) for seed, lang in enumerate(langs)]
    return fit_domain_model(
        make_documents(spark, [*texts, "unlabelled"], lang=[*langs, None]),
        domain="lang",
    )


def write_skewed_corpus(spark, data_dir, n_duplicates):
    """Write 1,000 synthetic documents with a crawl-like domain mix, plus identical English ones, all of equal word count."""
    domain_counts = {"en": 560, "de": 130, "fr": 130, "es": 80, "low_quality": 100}
    domains = [
        domain for domain, count in domain_counts.items() for _ in range(count)
    ] + ["en"] * n_duplicates
    texts = [
        f"{domain} " * 20 + str(min(doc_id, 1000))
        for doc_id, domain in enumerate(domains)
    ]
    make_documents(spark, texts, lang=domains).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    labels = [
        (doc_id, int(domain != "low_quality"))
        for doc_id, domain in enumerate(domains[:1000])
    ]
    make_df(spark, "doc_id bigint, quality int", labels).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


@pytest.mark.parametrize("max_rate", [6.0, 1.1], ids=["within reach", "out of reach"])
def test_rates_converge_to_least_squares_optimum(spark, max_rate):
    rng = np.random.default_rng(0)
    posteriors = rng.dirichlet([0.9, 0.3, 0.2], 300)
    mass = rng.integers(1, 500, 300)
    weights = np.array([0.3, 0.3, 0.4])
    domain_tokens = posteriors * mass[:, None]

    def compute_residuals(rates):
        return rates @ domain_tokens - weights * mass.sum()

    optimal_rates = np.ones(300)
    for _ in range(20_000):
        optimal_rates = np.clip(
            optimal_rates
            - posteriors
            @ (compute_residuals(optimal_rates) / domain_tokens.sum(axis=0)),
            0,
            max_rate,
        )

    rows = zip(range(300), mass.tolist(), posteriors.tolist())
    posteriors_df = make_df(
        spark, "doc_id int, mass bigint, posteriors array<double>", rows
    )
    rates = np.array(
        [
            row["rate"]
            for row in collect_sorted_by_id(
                fit_rates(posteriors_df, weights.tolist(), Mixture({}, 1.0, max_rate))
            )
        ]
    )
    assert rates.min() >= 0
    assert rates.max() <= max_rate
    assert compute_residuals(rates) == pytest.approx(
        compute_residuals(optimal_rates), abs=0.01 * mass.sum()
    )


def test_keep_shares_reduces_budget_minimally_for_mixed_domain_documents(spark):
    rows = [(0, 900, [0.9, 0.1]), (1, 100, [0.1, 0.9])]
    posteriors_df = make_df(
        spark, "doc_id int, mass bigint, posteriors array<double>", rows
    )
    rates_df = fit_rates(
        posteriors_df, [1, 1], Mixture({}, max_rate=1.0, keep_shares=True)
    )
    assert [row["rate"] for row in collect_sorted_by_id(rates_df)] == pytest.approx(
        [1 / 9, 1], rel=0.01
    )


def test_upsamples_rare_domain_and_assigns_rates_to_edge_case_rows(spark, model):
    langs = ["en"] * 180 + ["de"] * 20
    texts = [
        generate_text(seed, 100, lang) for seed, lang in enumerate(langs, start=100)
    ]
    ids = [*range(200), 199, *[None] * 7]
    docs = make_documents(
        spark, [*texts, texts[-1], *EDGE_CASE_TEXTS[:7]], ids
    ).withColumns({"rate": lit("x"), "key": lit(1)})
    rates_df = assign_rates(
        docs, model, Mixture({"en": 1, "de": 1, "unheard of": 5}, budget=0.5)
    )
    rows = collect_sorted_by_id(rates_df)
    assert [row["doc_id"] for row in rows] == ids
    assert all(
        row["n_tokens"] == len((row["text"] or "").encode().split()) for row in rows
    )
    assert all(
        dict(row["posteriors"]) == pytest.approx({"en": 0.75, "de": 0.25})
        for row in rows
        if not row["text"]
    )
    for domain in ("en", "de"):
        expected_tokens = sum(
            row["rate"] * row["n_tokens"] * dict(row["posteriors"])[domain]
            for row in rows
        )
        assert expected_tokens == pytest.approx(
            sum(row["n_tokens"] for row in rows) / 4, rel=0.01
        )
    assert all(abs(row["copies"] - row["rate"]) < 1 for row in rows)
    assert rows[199] == rows[200]
    assert sample_mixture(rates_df).count() == sum(row["copies"] for row in rows)


def test_handles_empty_input_and_untrained_model(spark, model):
    empty_df = make_documents(spark, [])
    assert assign_rates(empty_df, model, Mixture({"en": 1})).isEmpty()
    untrained_model = fit_domain_model(empty_df, domain="lang")
    rows = collect_sorted_by_id(
        assign_rates(
            make_documents(spark, ["a b", None]),
            untrained_model,
            Mixture({"en": 1}, budget=2),
        )
    )
    assert [(row["n_tokens"], row["posteriors"], row["copies"]) for row in rows] == [
        (2, [], 2),
        (0, [], 2),
    ]


def test_negative_weights_are_rejected():
    with pytest.raises(ValueError, match="not negative"):
        Mixture({"en": -1})


def test_sample_data_meets_target_weights(spark, sample_dir):
    rows = collect_sorted_by_id(queries.mixing_rates(spark, sample_dir))
    budget = queries.MIXTURE.budget * sum(row["n_tokens"] for row in rows)
    for domain, weight in queries.MIXTURE.weights.items():
        expected_tokens = sum(
            row["rate"] * row["n_tokens"] * row[f"p_{domain}"] for row in rows
        )
        assert expected_tokens / budget == pytest.approx(weight, abs=0.005)


@pytest.mark.parametrize("copies", [500, 9000], ids=["a third", "nine tenths"])
def test_meets_target_weights_with_many_english_duplicates(spark, tmp_path, copies):
    rows = collect_sorted_by_id(
        queries.mixing_rates(spark, write_skewed_corpus(spark, tmp_path, copies))
    )
    budget = queries.MIXTURE.budget * sum(row["n_tokens"] for row in rows)
    for domain, weight in queries.MIXTURE.weights.items():
        expected_tokens = sum(
            row["rate"] * row["n_tokens"] * row[f"p_{domain}"] for row in rows
        )
        assert expected_tokens / budget == pytest.approx(weight, abs=0.001)


def test_pipeline_meets_target_weights_without_duplicating_documents(spark, tmp_path):
    data_dir = write_skewed_corpus(spark, tmp_path, 500)
    rows = collect_sorted_by_id(
        corpus_pipeline.mix(
            spark, queries.read_table(spark, data_dir, "documents"), data_dir
        )
    )
    assert (
        len({row["doc_id"] for row in rows})
        == len(rows)
        == pytest.approx(80 / 0.11, rel=0.05)
    )
    for domain, weight in queries.MIXTURE.weights.items():
        assert np.mean([row["lang"] == domain for row in rows]) == pytest.approx(
            weight, abs=0.025
        )
