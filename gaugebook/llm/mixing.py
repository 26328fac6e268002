"""Resample a corpus to match target domain weights, using soft domain assignments.

A naive Bayes classifier, trained on a labelled table, gives each document a posterior over the
domains. A document with ``n`` tokens, posterior ``p`` and sampling rate ``r`` contributes ``r * n * p[d]``
expected tokens to domain ``d``. Projected gradient descent finds the rates that bring these totals
closest to the targets.

All computation uses DataFrame expressions. The classifier has a fixed number of hash buckets, each
iteration is a single fixed-size aggregation, and the data is never grouped by source.
"""

import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count_if,
    exp,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    map_from_arrays,
    pmod,
    posexplode,
    sequence,
    split,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from gaugebook.llm.columns import uniform_hash, work_name
from gaugebook.llm.hot_keys import skew_aware_join
from gaugebook.llm.links import build_node
from gaugebook.sources.scratch import materialize

WORD_BUCKETS = 1 << 16
MAX_DOMAINS = 64

# Interpolation weight of the background word distribution, which is pooled over all domains.
SMOOTHING = 0.2

# Words are not independent, so cap a document's effective word count to avoid overconfident posteriors.
MAX_EVIDENCE_WORDS = 12

# Line search step sizes, evaluated in a single pass. A step of 1 never increases the error.
STEP_SIZES = (1.0, 4.0, 16.0, 64.0)

# Stop when the totals deviate from the targets by less than TOLERANCE of the budget, or when a step
# reduces the squared error by less than the fraction MIN_GAIN because the targets are infeasible.
TOLERANCE = 1e-3
MIN_GAIN = 1e-3

_CHECKPOINT_INTERVAL = 6

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class DomainModel:
    """Naive Bayes model: domains, their log-priors, and a table of ``log_odds`` per word ``bucket`` in domain order."""

    domains: tuple[str, ...]
    log_priors: tuple[float, ...]
    weights: DataFrame


@dataclass(frozen=True)
class Mixture:
    """Target composition and sampling settings for the mixed corpus.

    Attributes:
        weights: Relative token share per domain. Omitted domains get zero weight, and the share of a
            domain unknown to the classifier is redistributed to the others.
        budget: The token budget, as a multiple of the corpus's token count.
        max_rate: Maximum expected copies per document, or ``math.inf``. A value of 1 or less disables upsampling.
        seed: Seed that determines which documents are sampled at fractional rates.
        keep_shares: Whether to reduce the budget to preserve the shares when ``max_rate`` leaves a domain below target.
    """

    weights: Mapping[str, float]
    budget: float = 1.0
    max_rate: float = 4.0
    seed: int = 0
    keep_shares: bool = False

    def __post_init__(self) -> None:
        if not all(
            0 <= value < math.inf for value in (*self.weights.values(), self.budget)
        ):
            raise ValueError("weights and budget must be finite and not negative")
        if not self.max_rate >= 0:
            raise ValueError("max_rate must be a number and not negative")


def fit_domain_model(
    labelled_df: DataFrame, text_col: str = "text", domain: str = "domain"
) -> DomainModel:
    """Fit a naive Bayes domain classifier on hashed word counts. Rows with a null domain are ignored.

    Raises:
        ValueError: If there are more than ``MAX_DOMAINS`` domains.
    """
    words_df = labelled_df.filter(col(domain).isNotNull()).select(
        col(domain).cast("string").alias("domain"),
        posexplode(_split_on_whitespace(text_col)).alias("place", "word"),
    )
    aggregated_df = words_df.groupBy(
        "domain", _word_bucket(col("word")).alias("bucket")
    ).agg(
        count_if(col("word") != "").alias("words"),
        count_if(col("place") == 0).alias("texts"),
    )
    counts_df = materialize(aggregated_df, "domain-words")
    domain_totals = sorted(
        counts_df.groupBy("domain")
        .agg(F.sum("words"), F.sum("texts"))
        .take(MAX_DOMAINS + 1)
    )
    if len(domain_totals) > MAX_DOMAINS:
        raise ValueError(f"column {domain} holds more than {MAX_DOMAINS} domains")

    frequencies = [
        F.sum(when(col("domain") == name, col("words")).otherwise(0)) / max(n_words, 1)
        for name, n_words, _ in domain_totals
    ]
    background = (sum(frequencies, lit(0.0)) + 1 / WORD_BUCKETS) / (
        len(domain_totals) + 1
    )
    log_odds = array(
        *(
            log((1 - SMOOTHING) * frequency / background + SMOOTHING)
            for frequency in frequencies
        )
    )
    weights_df = (
        counts_df.dropna()
        .groupBy("bucket")
        .agg(log_odds.cast("array<double>").alias("log_odds"))
    )
    return DomainModel(
        tuple(row[0] for row in domain_totals),
        tuple(math.log(row[2]) for row in domain_totals),
        weights_df,
    )


def assign_rates(
    docs: DataFrame,
    model: DomainModel,
    mixture: Mixture,
    text_col: str = "text",
    id_col: str = "doc_id",
) -> DataFrame:
    """Add each document's sampling rate and copy count for the target mixture.

    Adds:
        n_tokens: The word count, splitting on ASCII whitespace.
        posteriors: A map from each domain to the probability that the document belongs to it.
        rate: The expected number of copies, from 0 to ``max_rate``.
        copies: The rate, stochastically rounded using a hash of the id and text.

    A null or blank text has the prior as its posterior and contributes no tokens. Rows with the same
    id and text are all counted and get the same result; a null id is treated like any other id.
    Infeasible targets are approximated by least squares. If no known domain has a weight, every rate
    equals the budget, capped at ``max_rate``.
    """
    memberships = materialize(
        _compute_posteriors(docs, model, text_col, id_col), "memberships"
    )
    rates_df = fit_rates(
        memberships, [mixture.weights.get(name, 0.0) for name in model.domains], mixture
    )
    uniform_draw = uniform_hash("key", lit(mixture.seed))
    output_cols = {
        "n_tokens": col("n_tokens"),
        "posteriors": map_from_arrays(
            lit(list(model.domains)).cast("array<string>"), "posteriors"
        ),
        "rate": col("rate"),
        "copies": floor(col("rate") + uniform_draw).cast("int"),
    }
    key_col, count_col, result_col = map(work_name, ("key", "repeats", "mix"))
    results_df = rates_df.select(
        "key",
        "repeats",
        struct(*(expr.alias(name) for name, expr in output_cols.items())),
    )
    joined_df = skew_aware_join(
        docs.withColumn(key_col, build_node(id_col, text_col)),
        results_df.toDF(key_col, count_col, result_col),
        key_col,
        count_col,
    )
    return joined_df.withColumns(
        {name: col(result_col)[name] for name in output_cols}
    ).drop(key_col, count_col, result_col)


def sample_mixture(rates_df: DataFrame) -> DataFrame:
    """Repeat each row of :func:`assign_rates` ``copies`` times, numbered from 0 in ``copy_no``."""
    return rates_df.filter(col("copies") > 0).withColumn(
        "copy_no", explode(sequence(lit(0), col("copies") - 1))
    )


def fit_rates(
    memberships: DataFrame, weights: Sequence[float], mixture: Mixture
) -> DataFrame:
    """Add a sampling ``rate`` to rows that have a token count (``mass``) and an array of ``posteriors``.

    Minimises the sum over domains of (total - target)² / (the domain's tokens in the corpus), with
    rates between 0 and ``max_rate``. Scaled by each row's mass, the gradient is the posterior-weighted
    mean of the domains' relative residuals. Gradient descent starts from uniform rates, so the result
    stays as close to uniform as the targets allow.

    With ``keep_shares``, the budget is reduced to what the scarcest domain can supply and a warning is logged.
    """
    if not sum(weights):
        return memberships.withColumn(
            "rate", lit(float(min(mixture.budget, mixture.max_rate)))
        )
    (available,) = _expected_domain_tokens(memberships, [lit(1.0)], len(weights))
    shares = [weight / sum(weights) for weight in weights]
    optimize = partial(_optimize_rates, memberships, available, shares)
    if not (mixture.keep_shares and sum(available)):
        return optimize(mixture.budget, mixture.max_rate)[0]

    min_supply_ratio = min(
        tokens / sum(available) / share
        for tokens, share in zip(available, shares)
        if share
    )
    budget = min(mixture.budget, mixture.max_rate * min_supply_ratio)
    rates_df, fill_ratio = optimize(budget, mixture.max_rate)
    # Some of a scarce domain's tokens are in documents dominated by other domains, which can't all be sampled.
    # Reducing the budget further only helps if the shares are feasible without the rate cap.
    if fill_ratio < 1 and optimize(budget, math.inf)[1] == 1:
        while fill_ratio < 1:
            budget *= fill_ratio
            rates_df, fill_ratio = optimize(budget, mixture.max_rate)
    if budget < mixture.budget:
        _log.warning(
            "a domain is scarce, so the mixture's budget falls from %.4g to %.4g",
            mixture.budget,
            budget,
        )
    return rates_df


def _optimize_rates(
    memberships: DataFrame,
    available: Sequence[float],
    shares: Sequence[float],
    budget: float,
    max_rate: float,
) -> tuple[DataFrame, float]:
    """Return rows with fitted rates and a fill ratio: 1 if targets are met, else roughly the minimum total / target."""
    rates_df = memberships.withColumn("rate", lit(float(min(budget, max_rate))))
    targets = [budget * sum(available) * share for share in shares]
    scales = [1 / max(tokens, 1.0) for tokens in available]

    def compute_loss(totals: Sequence[float]) -> float:
        return sum(
            (total - target) ** 2 * scale
            for total, target, scale in zip(totals, targets, scales)
        )

    totals = [tokens * min(budget, max_rate) for tokens in available]
    for iteration in count(1):
        residuals = [total - target for total, target in zip(totals, targets)]
        if sum(map(abs, residuals)) <= TOLERANCE * sum(targets):
            return rates_df, 1.0
        if iteration % _CHECKPOINT_INTERVAL == 0:
            rates_df = materialize(rates_df, "rates")
        gradient = sum(
            col("posteriors")[d] * (residual * scales[d])
            for d, residual in enumerate(residuals)
        )
        gradient_df = rates_df.withColumn("slope", gradient)
        candidates = [
            _clip(col("rate") - step * col("slope"), max_rate) for step in STEP_SIZES
        ]
        new_totals, best_rate = min(
            zip(
                _expected_domain_tokens(gradient_df, candidates, len(shares)),
                candidates,
            ),
            key=lambda pair: compute_loss(pair[0]),
        )
        rates_df = gradient_df.withColumn("rate", best_rate).drop("slope")
        if compute_loss(new_totals) >= (1 - MIN_GAIN) * compute_loss(totals):
            return rates_df, min(
                1 - TOLERANCE,
                *(
                    total / target
                    for total, target in zip(new_totals, targets)
                    if target
                ),
            )
        totals = new_totals


def _compute_posteriors(
    docs: DataFrame, model: DomainModel, text_col: str, id_col: str
) -> DataFrame:
    """Return ``key``, ``n_tokens``, ``repeats``, ``mass`` (total tokens) and ``posteriors`` per distinct id and text."""
    # Map-side aggregation sums each document's words, so only one row per document is shuffled.
    keyed_df = docs.select(
        build_node(id_col, text_col).alias("key"),
        _split_on_whitespace(text_col).alias("words"),
    )
    aggregated_df = (
        keyed_df.select("key.*", "words")
        .select("id", "content", posexplode("words").alias("place", "word"))
        .withColumn("bucket", _word_bucket(col("word")))
        .join(broadcast(model.weights), "bucket", "left")
        .groupBy("id", "content")
        .agg(
            F.count("bucket").alias("mass"),
            count_if(col("place") == 0).alias("repeats"),
            *(
                F.sum(col("log_odds")[d]).alias(f"evidence_{d}")
                for d in range(len(model.domains))
            ),
        )
    )
    n_tokens = F.expr("mass div repeats")
    damping = try_divide(least(n_tokens, lit(MAX_EVIDENCE_WORDS)), "mass")
    odds = [
        exp(zeroifnull(col(f"evidence_{d}") * damping) + log_prior)
        for d, log_prior in enumerate(model.log_priors)
    ]
    return aggregated_df.select(
        struct("id", "content").alias("key"),
        n_tokens.alias("n_tokens"),
        "repeats",
        "mass",
        array(*(domain_odds / sum(odds) for domain_odds in odds))
        .cast("array<double>")
        .alias("posteriors"),
    )


def _expected_domain_tokens(
    memberships: DataFrame, rates: Sequence[Column], n_domains: int
) -> list[list[float]]:
    """Compute the expected token count per domain for each rate expression, in a single pass."""

    def sum_by_domain(rate: Column) -> Column:
        return array(
            *(
                zeroifnull(F.sum(rate * col("mass") * col("posteriors")[d]))
                for d in range(n_domains)
            )
        )

    return list(memberships.agg(*map(sum_by_domain, rates)).first())


def _clip(rate: Column, max_rate: float) -> Column:
    return least(greatest(rate, lit(0.0)), lit(float(max_rate)))


def _split_on_whitespace(text_col: str) -> Column:
    """Split on each whitespace character, keeping empty strings. The result always has at least one element."""
    return split(coalesce(text_col, lit("")), r"[ \t-\r]")


def _word_bucket(token: Column) -> Column:
    return when(token != "", pmod(xxhash64(token), lit(WORD_BUCKETS)))
