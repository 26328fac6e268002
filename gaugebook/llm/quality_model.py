"""Quality scoring with a factorisation machine over hashed words, structural statistics and metadata.

Pairwise terms capture feature interactions: a small vocabulary is suspicious in a short text but
normal in a long one. The model has a fixed size and is trained on a bounded sample of the labelled
rows, with features computed on the executors. Scoring is a projection.
"""

import zlib
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, broadcast, col, expr, lit, pmod, xxhash64

from gaugebook.llm.columns import hash_sample, map_text_batches, with_struct_fields
from gaugebook.llm.factorization import (
    Example,
    FactorizationMachine,
    TrainingSettings,
    fit_factorization_machine,
)

WORD_BUCKETS = 1 << 15
METADATA_BUCKETS = 1 << 10

# Number of knots per structural statistic. Each value in [0, 1] is interpolated between its two nearest knots.
KNOTS = 9

# Hundreds of word features can overfit an example, so rare words are dropped and structure is upweighted.
MIN_WORD_EXAMPLES = 10
STRUCTURE_WEIGHT = 2.0

# Byte classes whose relative frequencies in a text are used as structural statistics.
BYTE_CLASSES = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b"#*$%&<>",
    b"|",
    b"!?",
    b".",
    b",;:",
    b"\n",
)

N_STATISTICS = len(BYTE_CLASSES) + 7
N_FEATURES = WORD_BUCKETS + METADATA_BUCKETS + N_STATISTICS * KNOTS

_CLASS_MEMBERS = np.array(
    [[byte in members for byte in range(256)] for members in BYTE_CLASSES], float
)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class QualityModel:
    """A fitted factorisation machine and the SQL expressions for its categorical metadata features."""

    machine: FactorizationMachine
    metadata: tuple[str, ...]


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = (),
    max_examples: int = 12_000,
    training: TrainingSettings = TrainingSettings(),
    text: str = "text",
    doc_id: str = "doc_id",
    label: str = "quality",
) -> QualityModel:
    """Fit the model on a hash sample of at most ``max_examples`` documents labelled 0 or 1 in ``labels``.

    Labels with a null value, a null id or no matching document are ignored. Multiple labels for
    one id are averaged. If there are no labels, every score is 0.5.
    """
    inputs = docs.select(doc_id, text, _hash_metadata(metadata)).toDF(
        "id", "text", "categories"
    )
    targets = (
        labels.filter(col(label).isin(0, 1))
        .groupBy(col(doc_id).alias("id"))
        .agg(avg(label).alias("label"))
    )
    sampled_targets = hash_sample(
        targets.join(inputs, "id", "left_semi"), max_examples, "id"
    )

    def extract_features(
        texts: list[bytes], categories: list[list[int]]
    ) -> list[tuple[bytes, bytes]]:
        return [
            (indices.tobytes(), values.tobytes())
            for indices, values in map(text_features, texts, categories)
        ]

    features = inputs.join(broadcast(sampled_targets), "id").select(
        xxhash64("text", "categories", "label").alias("key"),
        "label",
        map_text_batches(
            extract_features, "numbers binary, values binary", "text", col("categories")
        ).alias("features"),
    )
    # This second limit only takes effect when documents have duplicate ids.
    rows = features.orderBy("key").limit(max_examples).collect()
    examples = [
        (
            np.frombuffer(row.features[0], np.uint16),
            np.frombuffer(row.features[1], np.float32),
        )
        for row in rows
    ]
    machine = fit_factorization_machine(
        _drop_rare_words(examples),
        np.array([row.label for row in rows]),
        N_FEATURES,
        training,
    )
    return QualityModel(machine, tuple(metadata))


def score_quality(
    docs: DataFrame, model: QualityModel, text: str = "text"
) -> DataFrame:
    """Add ``quality_score``, the predicted probability that a document is labelled 1.

    Null and empty texts are scored as texts with no words. A null metadata value is treated as a
    separate category.
    """
    machine = model.machine

    def score_batch(
        texts: list[bytes], categories: list[list[int]]
    ) -> list[tuple[float]]:
        return [
            (float(machine.probability(*example)),)
            for example in map(text_features, texts, categories)
        ]

    return with_struct_fields(
        docs,
        map_text_batches(
            score_batch, "quality_score double", text, _hash_metadata(model.metadata)
        ),
    )


def text_features(raw: bytes, categories: Sequence[int] = ()) -> Example:
    """Return the sparse feature indices and values for a UTF-8 text and its hashed metadata."""
    word_hashes = np.fromiter(map(zlib.crc32, raw.lower().split()), np.uint64)
    buckets, counts = np.unique(
        word_hashes % np.uint64(WORD_BUCKETS), return_counts=True
    )
    positions = np.clip(_text_statistics(raw, word_hashes, counts), 0, 1) * (KNOTS - 1)
    lower_knots = np.minimum(positions.astype(int), KNOTS - 2)
    knot_indices = (
        WORD_BUCKETS + METADATA_BUCKETS + KNOTS * np.arange(N_STATISTICS) + lower_knots
    )
    category_indices = [WORD_BUCKETS + category for category in sorted(set(categories))]
    # Mild length normalisation: one informative word still counts in a long text, but length doesn't dominate.
    word_values = np.full(len(buckets), max(len(buckets), 1) ** -0.25)
    knot_values = STRUCTURE_WEIGHT * np.concatenate(
        [1 - positions + lower_knots, positions - lower_knots]
    )
    return (
        np.concatenate(
            [buckets, category_indices, knot_indices, knot_indices + 1]
        ).astype(np.uint16),
        np.concatenate(
            [word_values, np.ones(len(category_indices)), knot_values]
        ).astype(np.float32),
    )


def _drop_rare_words(examples: Sequence[Example]) -> list[Example]:
    doc_freq = np.zeros(N_FEATURES, int)
    for indices, _ in examples:
        doc_freq[indices] += 1
    keep_mask = (doc_freq >= MIN_WORD_EXAMPLES) | (
        np.arange(N_FEATURES) >= WORD_BUCKETS
    )
    return [
        (indices[keep_mask[indices]], values[keep_mask[indices]])
        for indices, values in examples
    ]


def _text_statistics(
    raw: bytes, word_hashes: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    n_bytes = max(len(raw), 1)
    n_words = max(len(word_hashes), 1)
    lines = [line for line in raw.split(b"\n") if line]
    trigrams = np.sort(
        (word_hashes[:-2] * _HASH_MULTIPLIER + word_hashes[1:-1]) * _HASH_MULTIPLIER
        + word_hashes[2:]
    )
    # The square root allocates more knots to small ratios, where most texts fall.
    ratios = [
        *(
            _CLASS_MEMBERS
            @ np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
            / n_bytes
        ),
        counts.max(initial=0) / n_words,
        np.count_nonzero(trigrams[1:] == trigrams[:-1]) / n_words,
        (len(lines) - len(set(lines))) / max(len(lines), 1),
        sum(line[-1] not in b".!?" for line in lines) / max(len(lines), 1),
    ]
    return np.append(
        np.sqrt(ratios),
        [
            len(counts) / n_words,
            np.log2(1 + len(word_hashes)) / 16,
            len(raw) / n_words / 16,
        ],
    )


def _hash_metadata(metadata: Sequence[str]) -> Column:
    hashes = (
        xxhash64(lit(expression), expr(expression).cast("string"))
        for expression in metadata
    )
    return array(*(pmod(hashed, lit(METADATA_BUCKETS)) for hashed in hashes)).cast(
        "array<int>"
    )
