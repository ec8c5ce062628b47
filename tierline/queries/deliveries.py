"""Queries over the delivered CSV files in ``export_lines``."""

from pyspark.sql import DataFrame, SparkSession

from tierline.functions.sql import columns
from tierline.operators import csv_lines
from tierline.operators.deliveries import (
    explain_rejections,
    inspect_lines,
    validate_files,
)
from tierline.operators.rules import RAW_CONTRACT, enforce_contract, find_violations
from tierline.plans.diagnosis import diagnose_load
from tierline.plans.layers import build_layers, measure_layers, read_audit
from tierline.queries.inputs import load_export_source
from tierline.sources.deliveries import fingerprint_files
from tierline.sources.lake import Lake
from tierline.sources.storage import new_scratch_path, write_table
from tierline.sources.tables import from_records, read_table


def _stage_lines(lines: DataFrame) -> DataFrame:
    staged_df = csv_lines.prepare_for_staging(csv_lines.parse_files(lines))
    return csv_lines.typed_rows(
        write_table(
            staged_df,
            new_scratch_path(lines.sparkSession, "staged"),
            partition_by="status",
        )
    )


def csv_typed_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse well-formed data lines into typed listings. Malformed lines are written to a separate partition."""
    return _stage_lines(read_table(spark, data_dir, "export_lines"))


def csv_multiline_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like ``csv_typed_read``, but allow newlines in quoted fields. Each record uses the id of its first line."""
    return _stage_lines(
        csv_lines.merge_multiline_records(read_table(spark, data_dir, "export_lines"))
    )


def delivery_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and SHA-256 checksum of each delivered file's full content."""
    return fingerprint_files(read_table(spark, data_dir, "export_lines"))


def malformed_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full text of every data line that fails to parse, for reporting to the data provider."""
    return csv_lines.malformed_lines(
        csv_lines.parse_files(read_table(spark, data_dir, "export_lines"))
    )


def csv_dialect_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines each file would lose if parsed without quoting or with backslash escapes."""
    return csv_lines.audit_dialects(read_table(spark, data_dir, "export_lines"))


def raw_rule_violations(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return one row per raw contract violation in the typed lines. If ``strict``, raise on any violation."""
    typed_df = inspect_lines(read_table(spark, data_dir, "export_lines")).filter(
        "status = 'typed'"
    )
    if strict:
        enforce_contract(typed_df, RAW_CONTRACT)
    violations = find_violations(typed_df, RAW_CONTRACT, ["line_id", "file_name", "id"])
    return violations.select(
        "line_id", "column_name", "check_name", "file_name", "id", "failing_number"
    )


def load_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-file counts of lines, records, duplicates and rows that pass the price filter."""
    return diagnose_load(Lake.fresh(spark), read_table(spark, data_dir, "export_lines"))


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the bronze layer and return each file's validation result and ingested row count."""
    lake = build_layers(
        Lake.fresh(spark), load_export_source(spark, data_dir), ["ingest"]
    ).lake
    row_counts = (
        lake.bronze.read().groupBy("file_name").agg(*columns(bronze_rows="count(*)"))
    )
    return (
        read_audit(lake, "verdicts")
        .drop("csv_bytes")
        .join(row_counts, "file_name", "left")
        .fillna(0, ["bronze_rows"])
    )


def bronze_refusals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failed checks, with examples, for each file that ingestion would reject. No layers are built."""
    inspected_df = inspect_lines(read_table(spark, data_dir, "export_lines"))
    return explain_rejections(inspected_df, validate_files(inspected_df))


def run_data_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build bronze, silver and gold from the delivered files and return the run's lineage."""
    run = build_layers(Lake.fresh(spark), load_export_source(spark, data_dir))
    return from_records(
        spark,
        (
            {**record, "position": position}
            for position, record in enumerate(run.lineage.records, 1)
        ),
        "position int, stage string, rows_in bigint, rows_out bigint, rows_dropped bigint, pct_dropped double,"
        " whitelisted boolean",
    )


def layer_size_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the three layers and compare their sizes with the source CSV."""
    return measure_layers(
        build_layers(Lake.fresh(spark), load_export_source(spark, data_dir)).lake
    )
