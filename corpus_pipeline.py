"""Corpus pipeline: quality filtering, exact and near deduplication, secret redaction and sequence packing.

Every stage except the last preserves its input schema. The first stage drops null and empty texts; when run on its
own, each later stage handles edge cases as documented in ``tierline.llm``. Empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.llm.corpus import materialise
from tierline.llm.exact_copies import drop_exact_duplicates
from tierline.llm.packing import assemble_sequences, pack_documents
from tierline.llm.quality import drop_low_quality, plan_cascade
from tierline.llm.queries import read_documents, load_word_tokenizer
from tierline.llm.secret_ledger import SecretLedger, redact_secrets
from tierline.llm.simhash import drop_near_duplicates
from tierline.session import get_spark_session
from tierline.sources.storage import release_scratch_tables, write_table


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail any quality rule."""
    return drop_low_quality(docs, plan_cascade(docs))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalised text, keeping the document with the smallest id."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (SimHash of 4-word shingles, Hamming distance <= 4)."""
    return drop_near_duplicates(docs)


def secret_scan(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and update ``n_chars`` for the modified texts."""
    return redact_secrets(docs, SecretLedger.fresh(spark), length_column="n_chars")


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise documents and assign each piece, with its token ids, to a 4096-token sequence."""
    return pack_documents(docs, load_word_tokenizer(spark)).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("quality_rules", quality_rules),
    ("exact_dedup", exact_dedup),
    ("simhash_near_dedup", near_dedup),
    ("secret_scan", secret_scan),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materialising each stage's output as Parquet."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        previous_docs = docs
        docs = materialise(stage(spark, docs, sf_dir))
        release_scratch_tables(previous_docs)
    return docs


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Clean a corpus and pack it into training sequences."
    )
    parser.add_argument("tables", help="folder that holds documents.parquet")
    parser.add_argument(
        "output", help="new folder for the tables 'sequences' and 'pieces'"
    )
    args = parser.parse_args(argv)
    pieces_df = run(get_spark_session("corpus-pipeline"), args.tables)
    write_table(pieces_df.drop("ids"), f"{args.output}/pieces")
    sequences_df = write_table(
        assemble_sequences(pieces_df), f"{args.output}/sequences"
    )
    print(f"{sequences_df.count()} sequences in {args.output}")


if __name__ == "__main__":
    main()
