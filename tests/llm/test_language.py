"""Tests for language identification on synthetic languages and held-out sample documents."""

import zlib

import numpy as np
import pytest
from pyspark.sql.functions import lit

from gaugebook.llm import queries
from gaugebook.llm.language import (
    fit_language_model,
    fit_mixture_weights,
    identify_languages,
    identify_texts,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_sorted_by_id,
    make_documents,
    generate_text,
)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (generate_text(seed, lang=lang), lang)
        for lang in SYLLABLES
        for seed in range(20)
    ]
    texts, langs = zip(*rows, (None, "en"), ("123", "none"), (generate_text(0), None))
    return fit_language_model(make_documents(spark, texts, lang=langs))


def identify(model, *texts):
    return identify_texts([text.encode() for text in texts], model, penalty=8.0)


def test_em_finds_maximum_likelihood_weights():
    likelihoods = np.random.default_rng(0).random((2, 200)) ** np.array([[3], [5]])
    weights, log_likelihood = fit_mixture_weights(
        likelihoods, np.array([200]), np.ones((2, 1), bool)
    )
    grid = np.linspace(0, 1, 1001)[:, None]
    grid_log_likelihoods = np.log(
        grid * likelihoods[0] + (1 - grid) * likelihoods[1]
    ).sum(axis=1)
    assert (weights[0, 0], log_likelihood[0]) == pytest.approx(
        (grid[grid_log_likelihoods.argmax(), 0], grid_log_likelihoods.max()), abs=0.01
    )


def test_estimates_mixed_language_shares_and_ignores_single_foreign_word(model):
    german = generate_text(90, 300, "de")
    russian = generate_text(90, 150, "ru")
    (lang, score, shares), foreign_word_result = identify(
        model,
        f"{german} {russian}",
        generate_text(91, 200) + " keitpf " + generate_text(92),
    )
    german_share = len(german) / len(german + russian)
    assert (lang, dict(shares)) == (
        "de",
        pytest.approx({"de": german_share, "ru": 1 - german_share}, abs=0.03),
    )
    assert score == pytest.approx(german_share, abs=0.03)
    assert foreign_word_result == ("en", pytest.approx(1), [("en", pytest.approx(1))])


def test_unknown_script_returns_known_language_with_low_score(model):
    ((lang, score, _),) = identify(model, "καλημέρα κόσμε " * 20)
    assert lang in model.languages == ("de", "en", "ru")
    assert score < 0.1


def test_predictions_are_independent_of_batching(model):
    texts = [
        generate_text(1, 2),
        "",
        generate_text(2, 60, "de") + " " + generate_text(3),
        "ß",
        "7",
        generate_text(4, 9, "ru").upper(),
    ]
    assert identify(model, *texts) == [identify(model, text)[0] for text in texts]


def test_texts_without_letters_are_undetermined(spark, model):
    texts = [*EDGE_CASE_TEXTS, "12 + ½ = ²", "x"]
    rows = collect_sorted_by_id(
        identify_languages(
            make_documents(spark, texts).withColumn("lang_pred", lit(0)), model
        )
    )
    for text, row in zip(texts, rows, strict=True):
        assert (row["lang_pred"] != "und") == any(map(str.isalpha, text or ""))
        assert 0 <= row["lang_score"] <= (row["lang_pred"] != "und")


def test_model_fitted_on_empty_input_returns_undetermined(spark):
    untrained_model = fit_language_model(make_documents(spark, []))
    assert identify(untrained_model, "words") == [("und", 0.0, [])]
    assert identify_languages(make_documents(spark, []), untrained_model).isEmpty()


def test_held_out_documents_are_excluded_from_training(spark):
    langs = [
        "secret" if zlib.crc32(str(doc_id).encode()) % 3 == 1 else "en"
        for doc_id in range(30)
    ]
    assert queries.train_language_model(
        make_documents(spark, [generate_text(0)] * 30, lang=langs)
    ).languages == ("en",)


def test_accuracy_on_held_out_sample_documents(spark, sample_dir):
    docs = collect_sorted_by_id(queries.read_table(spark, sample_dir, "documents"))
    pairs = zip(
        docs,
        collect_sorted_by_id(queries.document_languages(spark, sample_dir)),
        strict=True,
    )
    assert (
        np.mean(
            [doc["lang"] == row["lang_pred"] for doc, row in pairs if row["held_out"]]
        )
        > 0.98
    )
