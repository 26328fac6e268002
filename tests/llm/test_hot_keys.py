"""Data skew tests: a key holding a third of all rows is spread across partitions, even without AQE."""

import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from gaugebook.llm import queries
from gaugebook.llm.embedding_dedup import group_near_duplicates
from gaugebook.llm.hot_keys import MAX_HOT_KEYS, hot_key_threshold
from gaugebook.llm.mixing import Mixture, assign_rates, fit_domain_model
from gaugebook.llm.packing import PackingSettings, pack_documents
from gaugebook.llm.quality_rules import apply_quality_rules
from gaugebook.llm.simhash import simhash_groups
from tests.llm.corpus import make_documents, generate_text
from tests.rows import make_df
from tests.work import settings

ROW_COUNT = 900
HOT_IDS = range(0, ROW_COUNT, 3)
TEXTS = [generate_text(i if i % 3 else 0, 60) for i in range(ROW_COUNT)]


@pytest.fixture(autouse=True)
def unaided(spark):
    with settings(
        spark,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        yield


def collect_with_partition_ids(df):
    return df.withColumn("task", spark_partition_id()).toArrow().to_pylist()


def assert_spread_across_partitions(hot_rows):
    assert len(hot_rows) == len(HOT_IDS)
    assert max(Counter(row["task"] for row in hot_rows).values()) < len(hot_rows) / 2


@pytest.mark.parametrize("total", [0, 100, MAX_HOT_KEYS * 1000 - 1, 10**12])
def test_hot_key_count_is_bounded(total):
    assert total // (hot_key_threshold(total) + 1) < MAX_HOT_KEYS


def test_hot_and_null_hosts_are_spread_across_partitions(spark):
    sources = [
        ("big.example", None, f"small{i}.example")[i % 3] for i in range(ROW_COUNT)
    ]
    rows = collect_with_partition_ids(
        apply_quality_rules(make_documents(spark, TEXTS, source=sources))
    )
    assert sorted(row["doc_id"] for row in rows) == list(range(ROW_COUNT))
    assert all((row["host_rate"] is None) == (row["host"] is None) for row in rows)
    for host in ("big.example", None):
        assert_spread_across_partitions([row for row in rows if row["host"] == host])


def test_hot_fingerprint_is_spread_across_partitions(spark):
    rows = collect_with_partition_ids(simhash_groups(make_documents(spark, TEXTS)))
    assert sorted(row["doc_id"] for row in rows) == list(range(ROW_COUNT))
    assert_spread_across_partitions([row for row in rows if row["component_id"] == 0])


def test_hot_vector_is_spread_across_partitions(spark):
    vectors = np.random.default_rng(0).normal(size=(ROW_COUNT, 32))
    vectors[HOT_IDS] = vectors[0]
    embeddings_df = make_df(
        spark, "vec_id bigint, embedding array<double>", enumerate(vectors.tolist())
    )
    rows = collect_with_partition_ids(group_near_duplicates(embeddings_df))
    assert Counter(row["n_links"] for row in rows) == {
        0: ROW_COUNT - len(HOT_IDS),
        len(HOT_IDS) - 1: len(HOT_IDS),
    }
    assert_spread_across_partitions([row for row in rows if row["component_id"] == 0])


def test_mixing_spreads_duplicate_rows_across_partitions(spark):
    docs = make_documents(
        spark,
        TEXTS,
        [i if i % 3 else 0 for i in range(ROW_COUNT)],
        lang=["en"] * ROW_COUNT,
    )
    rows = collect_with_partition_ids(
        assign_rates(
            docs, fit_domain_model(docs, domain="lang"), Mixture({"en": 1}, budget=0.5)
        )
    )
    assert [row["rate"] for row in rows] == [0.5] * ROW_COUNT
    assert_spread_across_partitions([row for row in rows if row["doc_id"] == 0])


def test_hot_ids_are_packed_in_order_across_partitions(spark):
    ids = [(500, None, i)[i % 3] for i in range(ROW_COUNT)]
    docs = make_documents(
        spark, TEXTS, [1000 if i == 500 else doc_id for i, doc_id in enumerate(ids)]
    )
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)

    def pack_and_collect(df, docs_per_range):
        pieces = collect_with_partition_ids(
            pack_documents(
                df, tokenizer_file, PackingSettings(docs_per_range=docs_per_range)
            )
        )
        return sorted(pieces, key=lambda piece: (piece["sequence_id"], piece["offset"]))

    def reassemble_documents(pieces):
        reassembled = []
        for piece in pieces:
            token_prefix = reassembled.pop()[1] if piece["start"] else b""
            reassembled.append((piece["doc_id"], token_prefix + piece["token_ids"]))
        return reassembled

    multi_range_pieces = pack_and_collect(docs, 32)
    expected_docs = reassemble_documents(pack_and_collect(docs, ROW_COUNT))
    assert multi_range_pieces == pack_and_collect(docs.repartition(3), 32)
    assert [doc_id for doc_id, _ in reassemble_documents(multi_range_pieces)] == [
        doc_id for doc_id, _ in expected_docs
    ]
    assert Counter(reassemble_documents(multi_range_pieces)) == Counter(expected_docs)
    for doc_id in (500, None):
        assert_spread_across_partitions(
            [
                piece
                for piece in multi_range_pieces
                if piece["doc_id"] == doc_id and piece["start"] == 0
            ]
        )
