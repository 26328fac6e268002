"""Near-duplicate text detection using SimHash (Charikar, 2002) and exact vantage-point tree search.

Fingerprints are deduplicated first, so any number of copies enters the search as one row. The upper
levels of each tree route the distinct fingerprints to overlapping shards, and each shard builds its
subtree in its own task. The search only processes fingerprints and ids.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)
from xxhash import xxh64_intdigest

from gaugebook.llm.columns import hash_sample, map_texts, work_name
from gaugebook.llm.hot_keys import skew_aware_join
from gaugebook.llm.links import (
    NODE_TYPE,
    get_row_id,
    merge_groups,
    build_node,
    with_component_roots,
)
from gaugebook.llm.vantage_tree import (
    HALF_MASKS,
    find_close_pairs,
    fit_upper_tree,
    route_to_shards,
)
from gaugebook.sources.scratch import materialize

SAMPLE_PER_SHARD = 64

_SHINGLE_BATCH_SIZE = 1 << 15


@dataclass(frozen=True)
class SimHashSettings:
    """Settings for near-duplicate matching and for sharding the search.

    ``shard_size`` and ``max_sample`` never change the result. The upper trees are fitted to at most
    ``max_sample`` fingerprints; once that cap is reached, shards grow beyond ``shard_size``.
    """

    shingle_words: int = 3
    max_distance: int = 3
    seed: int = 42
    shard_size: int = 8192
    max_sample: int = 1_000_000


def fingerprint(raw: bytes, shingle_words: int = 3, seed: int = 42) -> int:
    """Return the SimHash of a UTF-8 text as a signed 64-bit integer, or 0 if the text has no words.

    A-Z are lowercased and words are split on ASCII whitespace. Every shingle, including duplicates, is hashed
    with XXH64, and a bit is set if more than half the hashes set it. A text shorter than a shingle is one shingle.
    """
    words = raw.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(seed)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )


def simhash_groups(
    docs: DataFrame,
    settings: SimHashSettings = SimHashSettings(),
    text: str = "text",
    doc_id: str = "doc_id",
) -> DataFrame:
    """Group near duplicates and return ``doc_id``, ``fingerprint`` and ``component_id`` for each document.

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits, and no link is
    missed. ``component_id`` is the minimum id in the connected component. Texts that are null or have no
    words get fingerprint 0 and are linked as usual. Rows with duplicate ids keep their own fingerprints
    and components. ``component_id`` is null only if every id in the component is null.
    """
    fingerprints = _compute_fingerprints(docs, settings, text, doc_id)
    roots = materialize(
        _cluster_fingerprints(fingerprints, settings).drop("node"), "roots"
    )
    return skew_aware_join(fingerprints, roots, "fingerprint", "copies").select(
        "doc_id",
        "fingerprint",
        coalesce(get_row_id(col("root")), "doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    settings: SimHashSettings = SimHashSettings(),
    text: str = "text",
    doc_id: str = "doc_id",
) -> DataFrame:
    """Deduplicate documents, keeping the one row with the minimum id in each :func:`simhash_groups` group.

    Ties on id are broken by a hash of the text. If rows are equal on both, an arbitrary one
    is kept.
    """
    clusters = _cluster_fingerprints(
        _compute_fingerprints(docs, settings, text, doc_id), settings
    )
    key_cols = {work_name(field): field for field in ("id", "content")}
    row_number_col = work_name("copy")
    representatives = (
        clusters.filter(col("node") == col("root")).select("node.*").toDF(*key_cols)
    )
    # Flat keys let the window and the join share one shuffle of the texts. A struct key would be cast between them.
    return (
        docs.withColumns(
            {name: build_node(doc_id, text)[field] for name, field in key_cols.items()}
        )
        .withColumn(
            row_number_col,
            row_number().over(Window.partitionBy(*key_cols).orderBy(doc_id)),
        )
        .filter(col(row_number_col) == 1)
        .join(representatives, list(key_cols))
        .drop(*key_cols, row_number_col)
    )


def link_fingerprints(
    distinct_fingerprints: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return edges (``node``, ``local_root``) connecting all near duplicates in distinct (``fingerprint``, ``node``) rows."""
    max_distance = settings.max_distance
    if not 0 <= max_distance <= 64:
        raise ValueError("max_distance must be between 0 and 64")

    def link_shard(shard: pa.Table) -> pa.Table:
        fingerprints = shard["fingerprint"].to_numpy().view(np.uint64)
        roots = np.arange(len(fingerprints))
        for left, right in find_close_pairs(
            fingerprints, HALF_MASKS[shard["tree"][0].as_py()], max_distance
        ):
            merge_groups(roots, left, right)
        non_roots = np.flatnonzero(roots != np.arange(len(fingerprints)))
        return pa.table(
            {
                "node": shard["node"].take(non_roots),
                "local_root": shard["node"].take(roots[non_roots]),
            }
        )

    row_part = pmod(xxhash64("fingerprint"), "parts")
    return (
        _assign_shards(distinct_fingerprints.select("fingerprint", "node"), settings)
        .withColumn("other_part", explode(sequence(lit(0), col("parts") - 1)))
        .filter((col("parts") == 1) | (row_part != col("other_part")))
        .withColumn(
            "tile",
            least(row_part, "other_part") * col("parts")
            + greatest(row_part, "other_part"),
        )
        .drop("parts", "other_part")
        .groupBy("tree", "shard", "tile")
        .applyInArrow(link_shard, f"node {NODE_TYPE}, local_root {NODE_TYPE}")
    )


def _compute_fingerprints(
    docs: DataFrame, settings: SimHashSettings, text: str, doc_id: str
) -> DataFrame:
    hashed = map_texts(
        lambda raw: (fingerprint(raw, settings.shingle_words, settings.seed),),
        "value bigint",
        text,
    )
    fingerprints = docs.select(
        col(doc_id).alias("doc_id"),
        build_node(doc_id, text).alias("node"),
        hashed["value"].alias("fingerprint"),
    )
    return materialize(fingerprints, "fingerprints")


def _cluster_fingerprints(
    fingerprints: DataFrame, settings: SimHashSettings
) -> DataFrame:
    """Return each distinct ``fingerprint`` with its minimum ``node``, row count (``copies``) and component ``root``."""
    counts = fingerprints.groupBy("fingerprint").agg(
        F.min("node").alias("node"), count("*").alias("copies")
    )
    distinct_fingerprints = materialize(counts, "distinct-fingerprints")
    return with_component_roots(
        distinct_fingerprints, link_fingerprints(distinct_fingerprints, settings)
    )


def _assign_shards(
    distinct_fingerprints: DataFrame, settings: SimHashSettings
) -> DataFrame:
    total = distinct_fingerprints.count()
    sample_size = min(
        total * SAMPLE_PER_SHARD // settings.shard_size, settings.max_sample
    )
    sample = (
        hash_sample(
            distinct_fingerprints.select("fingerprint"),
            sample_size,
            "fingerprint",
            total,
        )
        .toArrow()[0]
        .to_numpy()
    )
    trees = [
        fit_upper_tree(
            sample.view(np.uint64), mask, settings.max_distance, SAMPLE_PER_SHARD
        )
        for mask in HALF_MASKS
    ]

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            for tree_id, tree in enumerate(trees):
                shards, row_indices = zip(
                    *route_to_shards(
                        tree, batch["fingerprint"].to_numpy().view(np.uint64)
                    )
                )
                keys = [(tree_id, shard.number, shard.parts) for shard in shards]
                columns = np.repeat(
                    keys, [len(indices) for indices in row_indices], axis=0
                ).T
                routed = batch.take(np.concatenate(row_indices))
                yield pa.record_batch(
                    [*routed.columns, *columns],
                    [*routed.column_names, "tree", "shard", "parts"],
                )

    return distinct_fingerprints.mapInArrow(
        route_batches,
        f"fingerprint bigint, node {NODE_TYPE}, tree bigint, shard bigint, parts bigint",
    )
