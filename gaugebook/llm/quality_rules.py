"""Rule-based document quality checks, and blocking of hosts with high failure rates.

Text metrics are computed once, during the scan. Only the metrics are materialized and aggregated per
host, with map-side partial aggregation. Scores for the largest hosts are broadcast to avoid join skew,
so a host with a third of the corpus costs no more than any other.
"""

from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    coalesce,
    col,
    count_if,
    lit,
    lower,
    nullif,
    regexp_extract,
    size,
    trim,
    try_divide,
    when,
)

from gaugebook.llm.columns import map_texts
from gaugebook.llm.hot_keys import skew_aware_join
from gaugebook.sources.scratch import materialize

SYMBOLS = b"#*$%&|<>"

# Lower and upper bounds on the prior strength, as a pseudo-count of documents.
PRIOR_STRENGTH_RANGE = (2.0, 1000.0)

_METRICS_SCHEMA = "n_words bigint, word_chars bigint, n_symbols bigint, n_lines bigint, n_dup_lines bigint, n_repeat_words bigint"


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for documents and hosts. A value equal to its threshold passes.

    A host is blocked if its smoothed failure rate exceeds ``max_host_rate`` and is also more than
    ``host_margin`` above the prior mean, so that hosts are not penalised for corpus-wide problems.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbols_per_100_words: int = 25
    max_dup_line_percent: int = 50
    mean_word_length: tuple[float, float] = (2.0, 15.0)
    max_host_rate: float = 0.5
    host_margin: float = 0.15


def apply_quality_rules(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    text: str = "text",
    origin: str = "source",
    doc_id: str = "doc_id",
) -> DataFrame:
    """Check each document's text metrics and its host's failure rate against the rules.

    Words are split on ASCII whitespace. The ``origin`` column holds a URL or a plain host name.

    Returns one row per input row, with ``doc_id``, ``host`` and:
        n_words, word_chars, n_symbols: Counts of words, their code points, and characters in ``SYMBOLS``.
        n_lines, n_dup_lines: Counts of non-blank lines, and of those that duplicate an earlier line.
        n_repeat_words: Number of words covered by a trigram that occurs more than once in the text.
        failed_rules: The names of the rules that the text fails.
        host_rate, host_blocked: The host's results from :func:`score_hosts`.
        kept: Whether the document passes every rule and its host isn't blocked.

    A null or empty text has all-zero metrics and fails ``too_short``. A document without an origin has a
    null host and rate, and is checked on its text alone. Duplicate rows all count towards their host.
    """
    metrics = map_texts(measure_text, _METRICS_SCHEMA, text)
    doc_metrics = docs.select(
        col(doc_id).alias("doc_id"),
        extract_host(col(origin)).alias("host"),
        metrics.alias("m"),
    )
    checked_docs = materialize(
        doc_metrics.select("doc_id", "host", "m.*"), "measures"
    ).withColumn("failed_rules", _failed_rules(rules))
    joined = skew_aware_join(
        checked_docs.dropna(subset="host"),
        score_hosts(checked_docs, rules),
        "host",
        "documents",
    )
    is_blocked = coalesce("host_blocked", lit(False))
    return joined.unionByName(
        checked_docs.filter(col("host").isNull()), allowMissingColumns=True
    ).select(
        *checked_docs.columns,
        "host_rate",
        is_blocked.alias("host_blocked"),
        ((size("failed_rules") == 0) & ~is_blocked).alias("kept"),
    )


def score_hosts(
    checked_docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Aggregate ``failed_rules`` by ``host`` into ``documents``, ``failures``, ``host_rate`` and ``host_blocked``.

    The rate is the posterior mean under a beta prior fitted to all hosts. Small hosts are shrunk
    towards the corpus rate, while large hosts stay close to their observed rate.
    """
    by_host = checked_docs.filter(col("host").isNotNull()).groupBy("host")
    hosts = materialize(
        by_host.agg(
            F.count("*").alias("documents"),
            count_if(size("failed_rules") > 0).alias("failures"),
        ),
        "hosts",
    )
    mean, strength = fit_beta_prior(hosts)
    rate = (col("failures") + mean * strength) / (col("documents") + strength)
    threshold = max(rules.max_host_rate, mean + rules.host_margin)
    return hosts.withColumns({"host_rate": rate, "host_blocked": rate > threshold})


def fit_beta_prior(hosts: DataFrame) -> tuple[float, float]:
    """Estimate the prior mean and strength (alpha + beta) of true host failure rates by the method of moments.

    Hosts are weighted equally. The second moment is the probability that two different documents from
    one host both fail, which is not inflated by sampling noise. Single-document hosts don't contribute to it.
    """
    documents = col("documents").cast("double")
    failures = col("failures").cast("double")
    mean, multi_doc_mean, second_moment = hosts.agg(
        avg(failures / documents),
        avg(when(documents > 1, failures / documents)),
        avg(try_divide(failures * (failures - 1), documents * (documents - 1))),
    ).first()
    min_strength, max_strength = PRIOR_STRENGTH_RANGE
    variance = 0.0 if second_moment is None else second_moment - multi_doc_mean**2
    strength = (
        multi_doc_mean * (1 - multi_doc_mean) / variance - 1
        if variance > 0
        else max_strength
    )
    return mean or 0.0, min(max(strength, min_strength), max_strength)


def extract_host(origin: Column) -> Column:
    """Extract the lowercase host from a URL or host name, without ``www.``. Return null if there is none."""
    pattern = (
        r"^\s*(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@\s]*@)?(?:www\.)?(\[[^\]]*\]|[^/?#:]*)"
    )
    return nullif(trim(regexp_extract(lower(origin), pattern, 1)), lit(""))


def measure_text(raw: bytes) -> tuple[int, int, int, int, int, int]:
    """Count words, code points in words, symbols, non-blank lines, duplicate lines and words in repeated trigrams."""
    words = raw.split()
    lines = [line for line in raw.split(b"\n") if line.strip()]
    word_chars = len(b"".join(words).decode())
    n_symbols = len(raw) - len(raw.translate(None, SYMBOLS))
    return (
        len(words),
        word_chars,
        n_symbols,
        len(lines),
        len(lines) - len(set(lines)),
        _count_repeated_words(words),
    )


def _count_repeated_words(words: list[bytes]) -> int:
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    if len(counts) == len(trigrams):
        return 0
    starts = [
        start for start, count in enumerate(map(counts.get, trigrams)) if count > 1
    ]
    return 3 + sum(
        min(3, next_start - start) for start, next_start in zip(starts, starts[1:])
    )


def _failed_rules(rules: QualityRules) -> Column:
    n_words = col("n_words")
    min_length, max_length = rules.mean_word_length
    failure_conditions = {
        "too_short": n_words < rules.min_words,
        "repeated_words": 100 * col("n_repeat_words")
        > rules.max_repeat_percent * n_words,
        "symbols": 100 * col("n_symbols") > rules.max_symbols_per_100_words * n_words,
        "repeated_lines": 100 * col("n_dup_lines")
        > rules.max_dup_line_percent * col("n_lines"),
        "word_length": ~col("word_chars").between(
            min_length * n_words, max_length * n_words
        ),
    }
    return array_compact(
        array(
            *(when(condition, name) for name, condition in failure_conditions.items())
        )
    )
