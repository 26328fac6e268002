"""Language identification for multilingual documents, based on Lui, Lau and Baldwin (2014).

Each language is modelled as a distribution over hashed character n-grams, counted over all training
texts. A document is a sequence of short segments, each drawn from one language. Expectation-maximisation
(EM) estimates the mixture weights, and a language is selected only if it improves the log-likelihood by
more than a penalty. Training shuffles only n-gram counts, and prediction needs no shuffle.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from gaugebook.llm.columns import (
    slice_by_byte_size,
    map_text_batches,
    to_utf8_bytes,
    with_struct_fields,
)

UNDETERMINED = "und"

# The model has ORDERS x BUCKETS weights per language, regardless of corpus size.
ORDERS = 3
BUCKET_BITS = 15
BUCKETS = 1 << BUCKET_BITS
MAX_LANGUAGES = 256

# Interpolation weight of the background distribution, which is pooled over all languages.
SMOOTHING = 0.01

SEGMENT_CHARS = 32
TOLERANCE = 1e-3

_SPACE = np.uint32(32)
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_FIELDS = "lang_pred string, lang_score double, lang_shares array<struct<lang: string, share: double>>"


@dataclass(frozen=True)
class LanguageModel:
    """Log-probabilities by language, n-gram order and bucket, plus a mask of unigram buckets seen in training."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray
    known_letters: np.ndarray


def fit_language_model(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang"
) -> LanguageModel:
    """Fit a character n-gram model per language, ignoring rows with no language label or no letters.

    Raises:
        ValueError: If there are more than ``MAX_LANGUAGES`` languages.
    """
    labelled_df = docs.select(
        col(lang_col).cast("string").alias("lang"),
        to_utf8_bytes(text_col).alias("text"),
    ).dropna()
    count_table = (
        labelled_df.mapInArrow(_count_ngrams, "lang string, slot bigint, count bigint")
        .groupBy("lang", "slot")
        .agg(F.sum("count").alias("count"))
        .limit(MAX_LANGUAGES * ORDERS * BUCKETS + 1)
        .toArrow()
    )
    encoded_langs = count_table["lang"].combine_chunks().dictionary_encode()
    languages, lang_indices = np.unique(
        encoded_langs.dictionary.to_numpy(zero_copy_only=False), return_inverse=True
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"column {lang_col} holds more than {MAX_LANGUAGES} languages")

    counts = np.zeros((len(languages), ORDERS * BUCKETS), np.float32)
    counts[
        lang_indices[encoded_langs.indices.to_numpy()], count_table["slot"].to_numpy()
    ] = count_table["count"].to_numpy()
    counts = counts.reshape(-1, ORDERS, BUCKETS)
    probs = counts / counts.sum(axis=2, keepdims=True)
    # An unseen n-gram gets the same probability in every language, regardless of its training set size.
    background = (probs.sum(axis=0) + 1 / BUCKETS) / (len(languages) + 1)
    return LanguageModel(
        tuple(languages),
        np.log((1 - SMOOTHING) * probs + SMOOTHING * background),
        counts[:, 0].any(axis=0),
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, text_col: str = "text", penalty: float = 8.0
) -> DataFrame:
    """Add language predictions. ``penalty`` is the log-likelihood gain required to select another language.

    Adds:
        lang_shares: The selected languages and their shares of the text, in descending order of share.
        lang_pred: The language with the largest share. Ties go to the language that sorts first.
        lang_score: The product of its share, its probability against the unselected languages, and the
            fraction of letters seen in training. Low for mixed or ambiguous texts and unseen scripts.

    A null or empty text, or one with no letters, gets ``und``, a score of 0 and no shares. If the
    model has no languages, this applies to every text.
    """
    return with_struct_fields(
        docs,
        map_text_batches(
            lambda texts: identify_texts(texts, model, penalty), _FIELDS, text_col
        ),
    )


def identify_texts(
    texts: Sequence[bytes], model: LanguageModel, penalty: float
) -> list[tuple]:
    """Return the predicted language, score and language shares of each UTF-8 text."""
    results = [(UNDETERMINED, 0.0, [])] * len(texts)
    code_points, lengths = _to_code_points(texts)
    nonempty_indices = np.flatnonzero(lengths)
    if not len(nonempty_indices) or not model.languages:
        return results

    lengths = lengths[nonempty_indices]
    segment_counts = -(-lengths // SEGMENT_CHARS)
    doc_indices = np.repeat(np.arange(len(lengths)), segment_counts)
    segment_indices = (
        np.arange(len(doc_indices)) - _start_offsets(segment_counts)[doc_indices]
    )
    segment_starts = (
        _start_offsets(lengths)[doc_indices]
        + segment_indices * lengths[doc_indices] // segment_counts[doc_indices]
    )
    log_likelihoods = np.zeros((len(model.languages), len(segment_starts)))
    for order, buckets in enumerate(_ngram_buckets(code_points, lengths)):
        if order == 0:
            is_letter = code_points != _SPACE
            coverage = _segment_sums(
                model.known_letters.take(buckets) & is_letter, lengths
            ) / _segment_sums(is_letter, lengths)
        for lang_index, log_probs in enumerate(model.log_probabilities[:, order]):
            log_likelihoods[lang_index] += np.add.reduceat(
                log_probs.take(buckets), segment_starts
            )
    # Normalise, since each letter was counted once per n-gram order.
    log_likelihoods /= ORDERS

    shares = select_mixtures(log_likelihoods, segment_counts, penalty)
    top_langs = shares.argmax(axis=0)
    doc_log_likelihoods = _segment_sums(log_likelihoods, segment_counts)
    log_ratios = doc_log_likelihoods - np.take_along_axis(
        doc_log_likelihoods, top_langs[None], axis=0
    )
    unselected_odds = np.where(shares == 0, np.exp(np.minimum(log_ratios, 0)), 0).sum(
        axis=0
    )
    scores = np.minimum(shares.max(axis=0) * coverage / (1 + unselected_odds), 1.0)
    for index, doc_shares, score in zip(
        nonempty_indices, shares.T.tolist(), scores.tolist()
    ):
        mixture = sorted(
            (pair for pair in zip(model.languages, doc_shares) if pair[1]),
            key=lambda pair: -pair[1],
        )
        results[index] = (mixture[0][0], score, mixture)
    return results


def select_mixtures(
    log_likelihoods: np.ndarray, segment_counts: np.ndarray, penalty: float
) -> np.ndarray:
    """Return (language, document) mixture weights given (language, segment) log-likelihoods.

    Uses greedy forward selection, in descending order of weight in the full mixture. A language is added
    if the log-likelihood gain exceeds ``penalty`` plus half the log of the document's segment count.
    """
    likelihoods = np.exp(
        np.maximum(log_likelihoods - log_likelihoods.max(axis=0), -200)
    )
    full_weights, _ = fit_mixture_weights(
        likelihoods,
        segment_counts,
        np.ones((len(log_likelihoods), len(segment_counts)), bool),
    )
    ranks = np.argsort(np.argsort(-full_weights, axis=0, kind="stable"), axis=0)
    weights, best_loglik = fit_mixture_weights(likelihoods, segment_counts, ranks == 0)
    is_active = np.ones(len(segment_counts), bool)
    for n_langs in range(2, len(log_likelihoods) + 1):
        min_gain = penalty + 0.5 * np.log(segment_counts)
        # Likelihoods are scaled to at most 1, so the possible gain is bounded by -best_loglik.
        is_active &= -best_loglik > min_gain
        if not is_active.any():
            break
        active_docs = np.flatnonzero(is_active)
        new_weights, new_loglik = fit_mixture_weights(
            likelihoods[:, np.repeat(is_active, segment_counts)],
            segment_counts[active_docs],
            ranks[:, active_docs] < n_langs,
        )
        accepted = new_loglik - best_loglik[active_docs] > min_gain[active_docs]
        (
            weights[:, active_docs[accepted]],
            best_loglik[active_docs[accepted]],
            is_active[active_docs],
        ) = (new_weights[:, accepted], new_loglik[accepted], accepted)
    return weights


def fit_mixture_weights(
    likelihoods: np.ndarray, segment_counts: np.ndarray, lang_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run EM to convergence over each document's allowed languages; return its weights and log-likelihood."""
    weights = lang_mask / lang_mask.sum(axis=0)
    active_docs = np.arange(len(segment_counts))
    active_likelihoods = likelihoods
    while len(active_docs):
        weighted = active_likelihoods * np.repeat(
            weights[:, active_docs], segment_counts[active_docs], axis=1
        )
        new_weights = (
            _segment_sums(weighted / weighted.sum(axis=0), segment_counts[active_docs])
            / segment_counts[active_docs]
        )
        unconverged = (
            np.abs(new_weights - weights[:, active_docs]).max(axis=0) > TOLERANCE
        )
        weights[:, active_docs] = new_weights
        active_docs, active_likelihoods = (
            active_docs[unconverged],
            active_likelihoods[:, np.repeat(unconverged, segment_counts[active_docs])],
        )
    return weights, _segment_sums(
        np.log((likelihoods * np.repeat(weights, segment_counts, axis=1)).sum(axis=0)),
        segment_counts,
    )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = defaultdict(lambda: np.zeros((ORDERS, BUCKETS), np.int64))
    for batch in batches:
        for row_slice in slice_by_byte_size(batch["text"]):
            texts_by_lang = defaultdict(list)
            for language, text in zip(
                batch["lang"][row_slice].to_pylist(),
                batch["text"][row_slice].to_pylist(),
            ):
                texts_by_lang[language].append(text)
            if len(counts.keys() | texts_by_lang.keys()) > MAX_LANGUAGES:
                raise ValueError(f"there are more than {MAX_LANGUAGES} languages")
            for language, texts in texts_by_lang.items():
                code_points, lengths = _to_code_points(texts)
                for order, buckets in enumerate(
                    _ngram_buckets(code_points, lengths[lengths > 0])
                ):
                    counts[language][order] += np.bincount(buckets, minlength=BUCKETS)
    for language, lang_counts in counts.items():
        slots = np.flatnonzero(lang_counts)
        yield pa.record_batch(
            [pa.repeat(language, len(slots)), slots, lang_counts.flat[slots]],
            ["lang", "slot", "count"],
        )


def _to_code_points(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Normalise texts to lower-case, space-terminated words; return concatenated code points and per-text lengths."""
    lowercased = [text.decode().lower() + " " for text in texts]
    code_points = np.frombuffer("".join(lowercased).encode("utf-32-le"), "<u4")
    is_letter = (code_points - np.uint32(ord("a"))) < 26
    non_ascii = np.flatnonzero(code_points > 127)
    is_letter[non_ascii] = np.strings.isalpha(code_points[non_ascii].view("<U1"))
    keep_mask = is_letter | np.roll(is_letter, 1)
    return np.where(is_letter, code_points, _SPACE)[keep_mask], _segment_sums(
        keep_mask, np.array([len(text) for text in lowercased])
    )


def _ngram_buckets(
    code_points: np.ndarray, lengths: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield, per order, the hash bucket of the n-gram ending at each code point. Texts are left-padded with spaces."""
    hashes = np.zeros_like(code_points)
    shifted = code_points
    for _ in range(ORDERS):
        hashes = (hashes + shifted) * _HASH_MULTIPLIER
        yield (hashes >> np.uint32(32 - BUCKET_BITS)).astype(np.intp)
        shifted = np.roll(shifted, 1)
        shifted[_start_offsets(lengths)] = _SPACE


def _start_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.cumsum(lengths) - lengths


def _segment_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum consecutive segments along the last axis. Segments must be non-empty."""
    return np.add.reduceat(values, _start_offsets(lengths), axis=-1)
