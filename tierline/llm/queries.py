"""Queries that run each operator on a directory's full ``documents`` table and return auditable metrics and digests."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.errors import SettingsError
from tierline.functions.sql import is_in
from tierline.llm.byte_bpe import Vocabulary, decode_ids, encode_texts
from tierline.llm.exact_copies import DeduplicationStream
from tierline.llm.language_id import fit_language_id, identify_languages
from tierline.llm.language_model import score_texts
from tierline.llm.packing import DocumentTokenizer, pack_documents
from tierline.llm.quality import evaluate_quality, plan_cascade
from tierline.llm.repeated_passages import remove_repeated_passages
from tierline.llm.secret_ledger import BASE_RULES, SecretLedger
from tierline.llm.simhash import find_near_duplicates
from tierline.llm.toxicity import fit_toxicity, score_toxicity
from tierline.sources import storage
from tierline.sources.tables import table_path


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the URI of a file in ``tokenizer_dir``, falling back to the TOKENIZER_DIR environment variable.

    A directory without a URI scheme is treated as local to the submitting machine.
    """
    base_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not base_dir:
        raise SettingsError("give a tokenizer folder, or set TOKENIZER_DIR")
    return (
        f"{base_dir}/{filename}"
        if "://" in base_dir
        else f"file://{Path(base_dir, filename).resolve()}"
    )


def load_word_tokenizer(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> DocumentTokenizer:
    """Load the tokenizer used to pack training sequences."""
    return DocumentTokenizer.load(
        spark,
        resolve_tokenizer_path("word_bpe_49k.json", tokenizer_dir),
        end_id=2,
        by_word=True,
    )


def _is_held_out(n_folds: int, fold: int) -> Column:
    """Flag rows whose ``doc_id`` hashes to the fold excluded from training. Null ids are never held out."""
    return F.expr(f"crc32(string(doc_id)) % {n_folds} <=> {fold}").alias("held_out")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under a Pitman-Yor model and a unigram baseline trained on a 90% split."""
    held_out = _is_held_out(10, 0)
    scores = score_texts(read_documents(spark, data_dir), learn=~held_out)
    return scores.select("doc_id", held_out, *scores.columns[1:])


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability from a model trained on 80% of the ``labels`` table."""
    docs = read_documents(spark, data_dir)
    held_out = _is_held_out(5, 0)
    model = fit_toxicity(
        docs, spark.read.parquet(table_path(data_dir, "labels")).filter(~held_out)
    )
    return score_toxicity(docs, model).select(
        "doc_id", held_out, "score", F.expr("int(toxic) AS predicted")
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics after removing every 200-byte substring that is repeated in the corpus."""
    return remove_repeated_passages(read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's group of exact duplicates, ignoring whitespace differences, and the id to keep."""
    stream = DeduplicationStream(
        spark,
        table_path(data_dir, "documents"),
        storage.create_temp_dir(spark, "copies"),
    )
    return (
        stream.catch_up()
        .groups()
        .selectExpr("doc_id", "keep_id", "group_size", "kept", "digest AS text_sha256")
    )


def near_copy_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest ``doc_id`` in its connected component.

    Documents are linked when their fingerprints are within a Hamming distance of 4.
    """
    return find_near_duplicates(read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
        "group_size",
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for secrets, returning counts and a digest for the base rules, and spans for all rules."""

    def filter_by_kind(*kinds: str) -> str:
        return f"filter(secrets, it -> {is_in('it.kind', kinds)})"

    def format_spans(secrets_expr: str) -> str:
        return f"array_join(transform({secrets_expr}, it -> concat_ws(':', it.kind, it.start, it.end)), ',')"

    kinds = [rule.kind for rule in BASE_RULES]
    findings = SecretLedger.fresh(spark).scan(read_documents(spark, data_dir))
    return findings.selectExpr(
        "doc_id",
        *(f"bigint(size({filter_by_kind(kind)})) AS n_{kind}" for kind in kinds),
        f"sha2({format_spans(filter_by_kind(*kinds))}, 256) AS base_sha256",
        f"{format_spans('secrets')} AS spans",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts, and whether it passes the quality rules."""
    docs = read_documents(spark, data_dir)
    metric_names = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return evaluate_quality(docs, plan_cascade(docs), metric_names).selectExpr(
        "doc_id",
        *metric_names,
        "n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed",
        "kept",
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece after packing into cost-balanced 4096-token sequences."""
    return pack_documents(
        read_documents(spark, data_dir), load_word_tokenizer(spark, tokenizer_dir)
    ).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "cost",
    )


def byte_bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte-level BPE token count, with digests of its token ids and decoded bytes."""
    vocabulary = Vocabulary.load(
        spark, resolve_tokenizer_path("byte_bpe_50k.tiktoken", tokenizer_dir)
    )
    return decode_ids(
        encode_texts(read_documents(spark, data_dir), vocabulary), vocabulary
    ).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(CAST(ids AS array<string>), ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on a 75% split, flagging low-margin predictions."""
    docs = read_documents(spark, data_dir)
    held_out = _is_held_out(4, 2)
    predictions = identify_languages(docs, fit_language_id(docs.filter(~held_out)))
    output_exprs = [
        "closest AS lang_pred",
        "confidence AS score",
        "margin",
        "lang != closest AS rejected",
    ]
    return predictions.select("doc_id", held_out, *map(F.expr, output_exprs))
