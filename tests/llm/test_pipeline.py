"""Tests for the corpus pipeline, from documents to packed token IDs. The email address is fictitious."""

import os

import numpy as np
import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

import corpus_pipeline
from gaugebook.llm import queries
from gaugebook.sources.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    generate_text,
)
from tests.rows import make_df


def write_corpus(spark, data_dir, texts, langs):
    make_documents(spark, texts, lang=langs).withColumn("rate", lit(0)).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    labels = [(doc_id, 1) for doc_id in range(0, len(texts), 2)]
    make_df(spark, "doc_id bigint, quality int", labels).write.parquet(
        f"{data_dir}/labels.parquet"
    )


def test_pipeline_applies_every_stage(spark, tmp_path, monkeypatch):
    langs = ["en"] * 60 + ["de"] * 60
    texts = [generate_text(seed, 400, lang) for seed, lang in enumerate(langs)]
    texts += [
        texts[0],
        texts[1].upper(),
        generate_text(200) + " ann@example.org",
        None,
        "12 34",
        "καλημέρα κόσμε",
    ]
    write_corpus(spark, tmp_path, texts, langs + [None] * 6)
    stage_outputs = {}

    def materialize_and_capture(df, name):
        materialized_df = materialize(df, name)
        stage_outputs[name] = {
            row["doc_id"]: row for row in collect_sorted_by_id(materialized_df)
        }
        return materialized_df

    monkeypatch.setattr(corpus_pipeline, "materialize", materialize_and_capture)
    pieces = sorted(
        collect_sorted_by_id(corpus_pipeline.run(spark, str(tmp_path))),
        key=lambda piece: piece["start"],
    )
    identified, deduplicated, redacted, mixed, _ = stage_outputs.values()

    assert list(identified) == list(range(123))
    assert identified[122]["lang"] == "en"
    assert list(deduplicated) == list(redacted) == [*range(120), 122]
    assert [
        doc_id for doc_id in deduplicated if redacted[doc_id] != deduplicated[doc_id]
    ] == [122]
    assert (redacted[122]["text"], redacted[122]["n_chars"]) == (
        generate_text(200) + " [EMAIL]",
        len(generate_text(200)) + 8,
    )
    assert all(row == redacted[doc_id] for doc_id, row in mixed.items())
    assert all(list(row) == corpus_pipeline.DOCUMENT_COLUMNS for row in mixed.values())
    assert np.mean([row["lang"] == "de" for row in mixed.values()]) == pytest.approx(
        0.16 / 0.68, abs=0.1
    )

    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
    )
    assert {piece["doc_id"] for piece in pieces} == set(mixed)
    for doc_id, row in mixed.items():
        token_ids = np.frombuffer(
            b"".join(
                piece["token_ids"] for piece in pieces if piece["doc_id"] == doc_id
            ),
            "<u4",
        )
        assert tokenizer.decode(token_ids[:-1].tolist()) == row["text"]


@pytest.mark.parametrize(
    ("name", "fewest", "most"),
    [
        ("language_id", 4, 4),
        ("simhash_dedup", 6, 6),
        ("pii_redaction", 16, 16),
        ("source_mixing", 0, 16),
    ],
)
def test_each_stage_handles_edge_case_and_duplicate_rows_in_isolation(
    spark, tmp_path, name, fewest, most
):
    write_corpus(spark, tmp_path, EDGE_CASE_TEXTS, ["en"] * len(EDGE_CASE_TEXTS))
    edge_case_df = make_documents(
        spark, EDGE_CASE_TEXTS, [None, *range(1, 8)], lang=["en"] * 8
    ).withColumn("lang_score", lit("own"))
    result = dict(corpus_pipeline.STAGES)[name](
        spark, edge_case_df.union(edge_case_df), str(tmp_path)
    )
    assert result.dtypes == make_documents(spark, []).dtypes
    assert fewest <= len(collect_sorted_by_id(result)) <= most


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    write_corpus(spark, tmp_path, [], [])
    corpus_pipeline.main(["--data", str(tmp_path), "--output", f"{tmp_path}/sequences"])
    assert spark.read.parquet(f"{tmp_path}/sequences").select("token_ids").isEmpty()
