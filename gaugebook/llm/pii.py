"""Detect and redact PII: high-recall patterns generate candidate spans and boosted trees classify them.

The detector has a fixed size and is trained on a bounded number of labelled candidates. Detection and
redaction are projections, so the corpus is never shuffled.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import batched

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, inline, struct, xxhash64

from gaugebook.llm.boosting import (
    BoostedTrees,
    find_best_threshold,
    fit_calibration,
    fit_trees,
)
from gaugebook.llm.columns import (
    hash_sample,
    map_text_batches,
    with_struct_fields,
    work_name,
)
from gaugebook.llm.pii_candidates import (
    KINDS,
    LEARNED_KINDS,
    Span,
    propose_spans,
    span_features,
)

SPANS_TYPE = "array<struct<kind: string, start: int, end: int, confidence: double>>"

# A candidate is positive if it covers an annotated span of the same kind with at most this many extra characters.
SPAN_TOLERANCE = 2

# One in this many annotated texts is held out from training for calibration and threshold tuning.
CALIBRATION_FOLD = 4

_N_FEATURES = len(span_features("0", Span("ssn", 0, 1)))
_CANDIDATE_BATCH_SIZE = 4096


@dataclass(frozen=True)
class Detector:
    """A PII classifier: boosted trees, a margin-to-probability calibration curve and per-kind thresholds."""

    trees: BoostedTrees
    calibration: tuple[np.ndarray, np.ndarray]
    thresholds: Mapping[str, float]

    def find(self, texts: Sequence[str]) -> list[list[tuple[str, int, int, float]]]:
        """Return each text's rule-based spans and its highest-scoring non-overlapping accepted candidates."""
        proposals = [propose_spans(text) for text in texts]
        accepted = [[] for _ in texts]
        candidates = (
            (row, span) for row, (_, spans) in enumerate(proposals) for span in spans
        )
        for batch in batched(candidates, _CANDIDATE_BATCH_SIZE):
            margins = self.trees.margins(
                np.array(
                    [span_features(texts[row], span) for row, span in batch], np.float32
                )
            )
            for (row, span), margin, probability in zip(
                batch, margins, np.interp(margins, *self.calibration).tolist()
            ):
                if probability >= self.thresholds[span.kind]:
                    accepted[row].append((margin, probability, span))

        detections = []
        for text, (rule_based_spans, _), scored_candidates in zip(
            texts, proposals, accepted
        ):
            spans = [(*span, 1.0) for span in rule_based_spans]
            covered_mask = bytearray(len(text) if scored_candidates else 0)
            for _, probability, span in sorted(scored_candidates, reverse=True):
                if covered_mask.find(1, span.start, span.end) < 0:
                    covered_mask[span.start : span.end] = b"\1" * (
                        span.end - span.start
                    )
                    spans.append((*span, probability))
            detections.append(
                sorted(spans, key=lambda span: (span[1], KINDS.index(span[0])))
            )
        return detections


def fit_detector(
    examples: DataFrame,
    max_texts: int = 5_000,
    max_candidates: int = 30_000,
    miss_cost: float = 2.0,
) -> Detector:
    """Train a detector on texts with annotated PII, such as the output of ``generate_synthetic_examples``.

    Args:
        examples: Rows of ``text`` and ``spans`` (structs of ``kind``, ``start`` and ``end``); null means no spans.
        max_texts, max_candidates: Maximum number of texts and candidates to train on, sampled by hash.
        miss_cost: Cost of a false negative relative to a false positive.

    A kind with no positive candidates is never predicted, for example when ``examples`` is empty.
    """

    def label_batch(
        texts: list[bytes], annotations: list[list[dict] | None]
    ) -> list[tuple]:
        return [
            (_label_candidates(raw.decode(), spans or []),)
            for raw, spans in zip(texts, annotations)
        ]

    schema = "candidates array<struct<kind: string, features: binary, label: double>>"
    sample = (
        hash_sample(
            examples.select("text", "spans"), max_texts, struct("text", "spans")
        )
        .withColumn(
            "labelled", map_text_batches(label_batch, schema, "text", col("spans"))
        )
        .select(xxhash64("text").alias("origin"), inline("labelled.candidates"))
        .orderBy(xxhash64("origin", "features", "label"))
        .limit(max_candidates)
        .toArrow()
    )

    features = np.frombuffer(
        b"".join(sample["features"].to_pylist()), np.float32
    ).reshape(-1, _N_FEATURES)
    kinds = sample["kind"].to_numpy()
    labels = sample["label"].to_numpy()
    holdout_mask = sample["origin"].to_numpy() % CALIBRATION_FOLD == 0
    trees = fit_trees(features[~holdout_mask], labels[~holdout_mask])
    margins = trees.margins(features)
    calibration = fit_calibration(margins[holdout_mask], labels[holdout_mask])
    probabilities = np.interp(margins, *calibration)

    def tune_threshold(kind_mask: np.ndarray) -> float:
        mask = holdout_mask & kind_mask
        return (
            find_best_threshold(probabilities[mask], labels[mask], miss_cost)
            if labels[kind_mask].any()
            else np.inf
        )

    return Detector(
        trees,
        calibration,
        {kind: tune_threshold(kinds == kind) for kind in LEARNED_KINDS},
    )


def detect_pii(docs: DataFrame, detector: Detector, text: str = "text") -> DataFrame:
    """Add ``pii_spans`` (``kind``, ``start``, ``end``, ``confidence``), sorted by start and then by ``KINDS`` order.

    Offsets are zero-based code points, and the end is exclusive. Well-formed email addresses, IPv4
    addresses, card numbers and international phone numbers are always reported with confidence 1, even
    if they overlap. The classifier detects the other kinds. A null or empty text has no spans.
    """

    def detect_batch(texts: list[bytes]) -> list[tuple]:
        return [(spans,) for spans in detector.find([raw.decode() for raw in texts])]

    return with_struct_fields(
        docs, map_text_batches(detect_batch, f"pii_spans {SPANS_TYPE}", text)
    )


def redact_pii(docs: DataFrame, detector: Detector, text: str = "text") -> DataFrame:
    """Replace each span that :func:`detect_pii` finds in ``text`` with a placeholder for its kind, e.g. ``[EMAIL]``.

    Overlapping spans are merged and use the first span's placeholder. Nulls and texts without spans are unchanged.
    """

    def redact_batch(texts: list[bytes]) -> list[tuple[str | None]]:
        decoded = [raw.decode() for raw in texts]
        return [
            (_redact_spans(doc, spans) if spans else None,)
            for doc, spans in zip(decoded, detector.find(decoded))
        ]

    redacted_col = work_name("redacted")
    redacted_df = docs.withColumn(
        redacted_col, map_text_batches(redact_batch, "text string", text)["text"]
    )
    return redacted_df.withColumn(text, coalesce(redacted_col, text)).drop(redacted_col)


def _label_candidates(
    text: str, annotations: Sequence[dict]
) -> list[tuple[str, bytes, float]]:
    positive_spans = {
        Span(span["kind"], span["start"] - left_pad, span["end"] + right_pad)
        for span in annotations
        if span and None not in span.values()
        for left_pad in range(SPAN_TOLERANCE + 1)
        for right_pad in range(SPAN_TOLERANCE + 1 - left_pad)
    }
    return [
        (
            span.kind,
            np.array(span_features(text, span), np.float32).tobytes(),
            float(span in positive_spans),
        )
        for span in propose_spans(text)[1]
    ]


def _redact_spans(text: str, spans: Sequence[tuple[str, int, int, float]]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
