"""Predefined corpus queries over a directory with ``documents``, ``labels``, ``embeddings`` and ``pages``.

Each query applies one operator to a whole table and flattens the output into columns that are easy to
store and compare.
"""

import math
import os
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    array_union,
    arrays_overlap,
    broadcast,
    col,
    concat_ws,
    crc32,
    format_string,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
    when,
    zeroifnull,
)

from gaugebook.llm.columns import hash_sample
from gaugebook.llm.embedding_dedup import group_near_duplicates
from gaugebook.llm.language import LanguageModel, fit_language_model, identify_languages
from gaugebook.llm.licenses import scan_licenses
from gaugebook.llm.main_text import extract_main_text
from gaugebook.llm.mixing import DomainModel, Mixture, assign_rates, fit_domain_model
from gaugebook.llm.packing import pack_documents
from gaugebook.llm.pii import detect_pii, fit_detector
from gaugebook.llm.pii_candidates import RULE_BASED_KINDS
from gaugebook.llm.pii_examples import generate_synthetic_examples
from gaugebook.llm.quality_model import fit_quality_model, score_quality
from gaugebook.llm.quality_rules import apply_quality_rules
from gaugebook.llm.simhash import simhash_groups
from gaugebook.sources.inputs import input_path

# Plain names of the three most common licences, which the licence report counts separately.
BASE_LICENSE_PHRASES = ("mit license", "apache license", "general public license")

# Holdout folds as (remainder, divisor) of the document id's checksum. These documents are excluded from training.
QUALITY_HOLDOUT = (0, 5)
LANGUAGE_HOLDOUT = (1, 3)

QUALITY_THRESHOLD = 0.3

# Metadata feature for the quality model: the recorded length, bucketed by powers of two.
QUALITY_METADATA = ("floor(log2(n_chars))",)

# Less English and far less low-quality text than a raw crawl. Scarce domains are upsampled to reach their target.
MIXTURE = Mixture(
    {"en": 0.52, "de": 0.16, "fr": 0.16, "es": 0.11, "low_quality": 0.05},
    budget=0.7,
    max_rate=math.inf,
)

# The same proportions without upsampling: a scarce domain shrinks the whole mixture instead.
NO_UPSAMPLING_MIXTURE = replace(MIXTURE, max_rate=1.0, keep_shares=True)

TOKENIZER_FILE = "byte_bpe_50k.json"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table with all its columns."""
    return spark.read.parquet(input_path(data_dir, name))


def is_held_out(remainder: int, divisor: int) -> Column:
    """Return whether a row's ``doc_id`` is in the given holdout fold. Null ids are never held out."""
    return (crc32(col("doc_id").cast("string")) % divisor).eqNullSafe(remainder)


def train_language_model(docs: DataFrame) -> LanguageModel:
    """Train the language identification model on the documents that are not held out."""
    return fit_language_model(docs.filter(~is_held_out(*LANGUAGE_HOLDOUT)))


def train_domain_model(
    docs: DataFrame, labels: DataFrame, max_labels: int = 20_000
) -> DomainModel:
    """Train the domain classifier. A labelled document's domain is its language if good, otherwise ``low_quality``.

    Uses a hash sample of at most ``max_labels`` labels, which is broadcast to avoid shuffling the texts.
    """
    sampled_labels = hash_sample(
        labels.groupBy("doc_id").agg(F.min("quality").alias("quality")),
        max_labels,
        "doc_id",
    )
    labelled = docs.select("doc_id", "text", "lang").join(
        broadcast(sampled_labels), "doc_id"
    )
    domain = when(col("quality") == 0, "low_quality").when(
        col("quality") == 1, col("lang")
    )
    return fit_domain_model(labelled.withColumn("domain", domain))


def pack_with_checksums(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents and add each piece's checksum as ``ids_crc32``. The directory defaults to ``$TOKENIZER_DIR``."""
    pieces = pack_documents(
        docs, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    checksum = crc32("token_ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "token_ids",
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the rule-based ones."""
    docs = read_table(spark, data_dir, "documents")
    rule_based_spans = F.filter(
        "pii_spans", lambda span: span["kind"].isin(*RULE_BASED_KINDS)
    )

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter("pii_spans", lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column | str) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    return detect_pii(docs, fit_detector(generate_synthetic_examples(docs))).select(
        "doc_id",
        *map(count_spans, RULE_BASED_KINDS),
        sha2(format_spans(rule_based_spans), 256).alias("base_sha256"),
        format_spans("pii_spans").alias("spans"),
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's detected licences, their terms, and where the most common licences are mentioned."""
    base_notices = F.filter(
        "notices", lambda notice: notice["phrase"].isin(*BASE_LICENSE_PHRASES)
    )
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        size(base_notices).cast("bigint").alias("n_base"),
        array_min(base_notices["word"]).alias("first_word"),
        array_max(base_notices["word"]).alias("last_word"),
        array_join(array_sort(array_distinct(base_notices["label"])), ",").alias(
            "base_labels"
        ),
        array_join(array_sort(array_union("labels", base_notices["label"])), ",").alias(
            "labels"
        ),
        "score",
        "expression",
        "terms",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the quality model and return each document's score, predicted label and holdout flag."""
    docs = read_table(spark, data_dir, "documents")
    held_out = is_held_out(*QUALITY_HOLDOUT)
    model = fit_quality_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out), QUALITY_METADATA
    )
    return score_quality(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        col("quality_score").alias("score"),
        (col("quality_score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text metrics, whether it is too short or repetitive, and the results of all rules."""
    return apply_quality_rules(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        arrays_overlap("failed_rules", lit(["too_short", "repeated_words"])).alias(
            "base_failed"
        ),
        "kept",
        array_join("failed_rules", ",").alias("failed_rules"),
        "host",
        "host_rate",
        "host_blocked",
    )


def near_duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the minimum id in its near-duplicate group."""
    groups = simhash_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's primary language and score, language proportions and holdout flag."""
    docs = read_table(spark, data_dir, "documents")
    shares = transform(
        "lang_shares",
        lambda entry: format_string("%s:%.3f", entry["lang"], entry["share"]),
    )
    return identify_languages(docs, train_language_model(docs)).select(
        "doc_id",
        is_held_out(*LANGUAGE_HOLDOUT).alias("held_out"),
        "lang_pred",
        col("lang_score").alias("score"),
        array_join(shares, ",").alias("shares"),
    )


def mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's posterior per target domain, sampling rate and number of sampled copies."""
    docs = read_table(spark, data_dir, "documents")
    with_rates = assign_rates(
        docs, train_domain_model(docs, read_table(spark, data_dir, "labels")), MIXTURE
    )
    posteriors = (
        zeroifnull(col("posteriors")[name]).alias(f"p_{name}")
        for name in MIXTURE.weights
    )
    return with_rates.select(
        "doc_id", "source", "n_tokens", *posteriors, "rate", "copies"
    )


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's neighbour count at a 0.95 cosine similarity threshold, group and representative flag."""
    return group_near_duplicates(read_table(spark, data_dir, "embeddings"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the 1,024-token sequences and a checksum of its token ids."""
    return pack_with_checksums(read_table(spark, data_dir, "documents")).drop(
        "token_ids"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and its length in code points."""
    pages = extract_main_text(read_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )
