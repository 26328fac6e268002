"""Tests for SimHash fingerprints and exact Hamming-distance search, checked against brute force."""

import re

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import col, lit

from gaugebook.llm import queries
from gaugebook.llm.links import build_node
from gaugebook.llm.simhash import (
    SimHashSettings,
    drop_near_duplicates,
    link_fingerprints,
    simhash_groups,
)
from gaugebook.llm.vantage_tree import (
    HALF_MASKS,
    find_close_pairs,
    fit_upper_tree,
    route_to_shards,
)
from tests.compare import assert_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    reference_component_labels,
    generate_text,
)
from tests.rows import make_df
from tests.work import counted_work


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def brute_force_close_pairs(fingerprints, max_distance=3):
    return set(
        map(
            tuple,
            np.argwhere(
                np.triu(
                    np.bitwise_count(fingerprints[:, None] ^ fingerprints)
                    <= max_distance,
                    1,
                )
            ).tolist(),
        )
    )


def make_clustered_fingerprints(num_random):
    """Generate random fingerprints with neighbours 1 to 5 bits away, plus a dense cluster that varies in only 10 bits."""
    rng = np.random.default_rng(3)
    fingerprints = rng.integers(0, 2**64, num_random, np.uint64).tolist()
    neighbours = [
        value ^ sum(1 << int(bit) for bit in rng.permutation(64)[: rng.integers(1, 6)])
        for value in fingerprints
    ]
    dense_cluster = [
        fingerprints[0] ^ (int(bits) << 27) for bits in rng.integers(0, 1024, 600)
    ]
    return rng.permutation(
        np.unique(np.array(fingerprints + neighbours + dense_cluster, np.uint64))
    )


@pytest.mark.parametrize("max_distance", [1, 3, 4])
def test_combined_tree_search_matches_brute_force(max_distance):
    fingerprints = make_clustered_fingerprints(1500)
    batches = (
        batch
        for half_mask in HALF_MASKS
        for batch in find_close_pairs(fingerprints, half_mask, max_distance)
    )
    assert {
        pair for left, right in batches for pair in zip(left, right)
    } == brute_force_close_pairs(fingerprints, max_distance)


def test_shard_size_and_overlap_are_bounded():
    fingerprints = np.random.default_rng(0).integers(0, 2**64, 200_000, np.uint64)
    sizes = [
        len(members)
        for _, members in route_to_shards(
            fit_upper_tree(fingerprints[:2000], HALF_MASKS[0], 3, 64), fingerprints
        )
    ]
    assert max(sizes) < len(fingerprints) / 16
    assert sum(sizes) < 3 * len(fingerprints)


def test_sharding_and_tiling_preserve_connected_components(spark):
    fingerprints = make_clustered_fingerprints(1000)
    df = make_df(
        spark,
        "id bigint, fingerprint bigint",
        enumerate(fingerprints.view(np.int64).tolist()),
    )
    links = link_fingerprints(
        df.withColumn("node", build_node("id", "id")), SimHashSettings(shard_size=64)
    )
    edges = collect_rows(links.select("node.id", col("local_root.id").alias("root")))
    assert reference_component_labels(
        len(fingerprints), edges
    ) == reference_component_labels(
        len(fingerprints), brute_force_close_pairs(fingerprints)
    )


def test_near_duplicate_query_matches_brute_force(spark, tmp_path):
    texts = [
        generate_text(seed, 300) + " more" * extra_words
        for seed in range(12)
        for extra_words in (0, 0, 1, 3, 6)
    ]
    texts += [*EDGE_CASE_TEXTS, "A b", "a\tB ", "É b", "é b"]
    make_documents(spark, texts).withColumn("fingerprint", lit(1)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    fingerprints = [reference_simhash(text) for text in texts]
    roots = reference_component_labels(
        len(texts), brute_force_close_pairs(np.array(fingerprints, np.uint64))
    )
    assert len(set(roots)) < len(set(fingerprints))
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", root)
        for doc_id, root in enumerate(roots)
    ]
    assert_rows(queries.near_duplicate_texts(spark, str(tmp_path)), expected)


def test_deduplication_keeps_one_row_per_group_with_null_and_duplicate_ids(spark):
    text_a = generate_text(1)
    text_b = generate_text(2)
    text_c = generate_text(3)
    ids, texts = zip(
        (5, text_a),
        (5, text_a),
        (None, text_a),
        (5, text_b),
        (None, text_c),
        (None, text_c),
        (8, None),
        (7, " "),
    )
    docs = make_documents(spark, texts, ids).withColumn("node", lit("own"))
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_rows(
        deduplicated.select("doc_id", "text"),
        [(5, text_a), (5, text_b), (None, text_c), (7, " ")],
    )


def test_deduplication_shuffles_texts_once(spark, tmp_path):
    deduplicated = drop_near_duplicates(
        make_documents(spark, [generate_text(1), generate_text(2)] * 100)
    )
    with counted_work(spark, tmp_path) as metrics:
        assert deduplicated.toArrow().num_rows == 2
    # In addition to the texts, the two group keys are shuffled for each of the two joins.
    assert metrics["shuffled"] <= 200 + 2 * 2


def test_empty_input_returns_no_groups(spark):
    assert simhash_groups(make_documents(spark, [])).isEmpty()
