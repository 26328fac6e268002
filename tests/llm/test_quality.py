"""Tests for the quality model and the document- and host-level quality rules. The low-quality text is synthetic."""

import re
import zlib
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from gaugebook.llm import queries
from gaugebook.llm.factorization import (
    FactorizationMachine,
    TrainingSettings,
    fit_factorization_machine,
)
from gaugebook.llm.quality_model import fit_quality_model, score_quality
from gaugebook.llm.quality_rules import (
    apply_quality_rules,
    fit_beta_prior,
    measure_text,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    generate_text,
)
from tests.rows import make_df

LABELS_SCHEMA = "doc_id bigint, quality int"


def test_linear_time_margin_matches_pairwise_sum():
    rng = np.random.default_rng(0)
    model = FactorizationMachine(0.3, rng.normal(size=50), rng.normal(size=(50, 4)))
    features = rng.permutation(50)[:12]
    values = rng.normal(size=12)
    pairwise_sum = sum(
        model.factors[i] @ model.factors[j] * x * y
        for (i, x), (j, y) in combinations(zip(features, values), 2)
    )
    assert model.margin(features, values) == pytest.approx(
        0.3 + model.weights[features] @ values + pairwise_sum
    )


def test_factorization_machine_learns_xor():
    examples = [(np.array([a, 2 + b]), np.ones(2)) for a in (0, 1) for b in (0, 1)]
    model = fit_factorization_machine(
        examples, np.array([0.0, 1, 1, 0]), 4, TrainingSettings(factor_rate=0.2)
    )
    assert [model.probability(*example) for example in examples] == pytest.approx(
        [0, 1, 1, 0], abs=0.1
    )


def test_per_class_recall_on_held_out_documents(spark, sample_dir):
    labels = {
        row["doc_id"]: row["quality"]
        for row in collect_sorted_by_id(queries.read_table(spark, sample_dir, "labels"))
    }
    rows = collect_sorted_by_id(queries.quality_scores(spark, sample_dir))
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0)
        for row in rows
    )
    for label in (0, 1):
        predictions = [
            row["predicted"]
            for row in rows
            if row["held_out"] and labels.get(row["doc_id"]) == label
        ]
        assert predictions.count(label) >= 0.9 * len(predictions) > 0


def test_held_out_labels_and_metadata_columns_do_not_leak_into_scores(spark, tmp_path):
    texts = [
        generate_text(seed).replace(" ", " | " if seed % 3 == 0 else " ")
        for seed in range(60)
    ] + EDGE_CASE_TEXTS

    def compute_scores(variant, flip):
        is_held_out = [
            zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in range(60)
        ]
        labels = [
            (n, int(n % 3 > 0) ^ (flip and is_held_out[n])) for n in range(60)
        ] + [(61, None), (None, 1), (999, 0)]
        make_df(spark, LABELS_SCHEMA, labels * (1 + flip)).write.parquet(
            f"{tmp_path}/{variant}/labels.parquet"
        )
        docs = make_documents(
            spark, texts, lang=[variant] * len(texts), source=[variant] * len(texts)
        )
        docs.withColumn("quality", lit(variant)).write.parquet(
            f"{tmp_path}/{variant}/documents.parquet"
        )
        return [
            row["score"]
            for row in collect_sorted_by_id(
                queries.quality_scores(spark, f"{tmp_path}/{variant}")
            )
        ]

    baseline_scores = compute_scores("plain", flip=False)
    assert baseline_scores == pytest.approx(compute_scores("flipped", flip=True))
    assert all(0 <= score <= 1 for score in baseline_scores)
    assert [score > 0.5 for score in baseline_scores[:60]] == [
        seed % 3 > 0 for seed in range(60)
    ]


def test_scores_default_to_one_half_without_labels(spark):
    docs = make_documents(spark, [None, "a", "a"], ids=[None, 1, 1]).withColumn(
        "quality_score", lit("old")
    )
    model = fit_quality_model(docs, make_df(spark, LABELS_SCHEMA, []))
    assert [
        row["quality_score"] for row in collect_sorted_by_id(score_quality(docs, model))
    ] == [0.5] * 3
    assert score_quality(make_documents(spark, []), model).isEmpty()


@given(
    st.lists(
        st.sampled_from(
            ["a ", "a ", "b ", "é#", "\n", "\n", "\r", "\x0b", "\xa0", "\x1c", "😀|"]
        )
    ).map("".join)
)
@settings(max_examples=400, deadline=None, database=None)
def test_text_metrics_match_reference_counts(text):
    pattern = r"[^\x20\x09-\x0D]+"
    words = re.findall(pattern, text)
    lines = [line for line in text.split("\n") if re.search(pattern, line)]
    trigrams = [words[i : i + 3] for i in range(len(words) - 2)]
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigrams.count(trigram) > 1
        for offset in range(3)
    }
    assert measure_text(text.encode()) == (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines),
        sum(line in lines[:i] for i, line in enumerate(lines)),
        len(repeated_positions),
    )


def test_rules_pass_at_exact_thresholds(spark, tmp_path):
    def make_text(n_words, n_repeats=0):
        return " ".join(
            ["same"] * n_repeats + [f"w{i}" for i in range(n_words - n_repeats)]
        )

    texts = [
        make_text(50),
        make_text(49),
        make_text(60, 30),
        make_text(60, 31),
        make_text(60).replace("w", "#"),
        None,
        "",
    ]
    make_documents(spark, texts).withColumn("kept", lit(1)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    rows = collect_sorted_by_id(queries.rule_verdicts(spark, str(tmp_path)))
    assert [(row["failed_rules"], row["base_failed"], row["kept"]) for row in rows] == [
        ("", False, True),
        ("too_short", True, False),
        ("", False, True),
        ("repeated_words", True, False),
        ("symbols", False, False),
        *[("too_short", True, False)] * 2,
    ]


def test_high_failure_rate_blocks_large_host_but_not_small_host(spark):
    counts_by_source = {f"site{n}.example": (n % 4, 30) for n in range(20)}
    counts_by_source |= {
        "https://WWW.Spam.example:8080/page": (90, 100),
        "unlucky.example": (2, 3),
        None: (90, 100),
    }
    rows = [
        (source, "" if n < failures else generate_text(n))
        for source, (failures, total) in counts_by_source.items()
        for n in range(total)
    ]
    sources, texts = zip(*rows)
    results = collect_sorted_by_id(
        apply_quality_rules(
            make_documents(spark, texts, ids=[None] * len(rows), source=sources)
        )
    )
    assert len(results) == len(rows)
    assert {
        row["host"] for row in results if not row["kept"] and not row["failed_rules"]
    } == {"spam.example"}
    assert apply_quality_rules(make_documents(spark, [])).isEmpty()


def test_beta_prior_is_recovered_from_noisy_counts(spark):
    rng = np.random.default_rng(0)
    sizes = rng.integers(1, 40, 20_000)
    counts = zip(
        sizes.tolist(), rng.binomial(sizes, rng.beta(2, 8, len(sizes))).tolist()
    )
    mean, strength = fit_beta_prior(
        make_df(spark, "documents bigint, failures bigint", counts)
    )
    assert (mean, strength) == pytest.approx((0.2, 10), rel=0.1)
