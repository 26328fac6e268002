"""Pipeline that converts raw documents into packed training sequences.

Each stage reads the previous stage's output and is materialized to shared storage before the next
one starts, so losing an executor never triggers recomputation of an earlier stage.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length

from gaugebook import build_session
from gaugebook.llm import queries
from gaugebook.llm.language import identify_languages
from gaugebook.llm.mixing import assign_rates, sample_mixture
from gaugebook.llm.packing import assemble_sequences
from gaugebook.llm.pii import fit_detector, redact_pii
from gaugebook.llm.pii_examples import generate_synthetic_examples
from gaugebook.llm.simhash import drop_near_duplicates
from gaugebook.sources.scratch import materialize, scratch_scope

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]

# Low enough to keep a document that is evenly split between two languages.
MIN_LANGUAGE_SCORE = 0.45


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with no letters or no dominant language, and fill null ``lang`` with the prediction.

    The model is trained on the input documents, so the result is empty if none has a language label.
    """
    identified = identify_languages(
        docs.select(DOCUMENT_COLUMNS), queries.train_language_model(docs)
    )
    confident_docs = identified.filter(col("lang_score") >= MIN_LANGUAGE_SCORE)
    return confident_docs.withColumn("lang", coalesce("lang", "lang_pred")).select(
        DOCUMENT_COLUMNS
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest ID in each group."""
    return drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII and secrets with placeholders and recompute ``n_chars``. No documents are dropped."""
    redacted = redact_pii(
        docs.select(DOCUMENT_COLUMNS), fit_detector(generate_synthetic_examples(docs))
    )
    return redacted.withColumn("n_chars", length("text").cast("bigint"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to match the target language and quality mixture.

    There is no upsampling: if a domain is too small for its target share, the others are downsampled.
    """
    model = queries.train_domain_model(
        docs, queries.read_table(spark, sf_dir, "labels")
    )
    docs_with_rates = assign_rates(
        docs.select(DOCUMENT_COLUMNS), model, queries.NO_UPSAMPLING_MIXTURE
    )
    return sample_mixture(docs_with_rates).select(DOCUMENT_COLUMNS)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents into 1,024-token sequences, returning the segments with their IDs."""
    return queries.pack_with_checksums(docs)


STAGES = [
    ("language_id", keep_identified),
    ("simhash_dedup", deduplicate),
    ("pii_redaction", redact),
    ("source_mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. Input columns outside ``DOCUMENT_COLUMNS`` are dropped."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline, write the training sequences and clean up intermediate tables."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "--data", required=True, help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("--output", required=True, help="new folder for the sequences")
    parser.add_argument(
        "--local-cores", type=int, help="run on this machine with so many cores"
    )
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(args.local_cores)
    with scratch_scope(spark):
        assemble_sequences(run(spark, args.data)).write.parquet(args.output)


if __name__ == "__main__":
    main()
