"""Audit queries for previous runs, based on ``lineage_log`` and ``run_reports``."""

from pyspark.sql import DataFrame, SparkSession

from tierline.operators import lineage, reports
from tierline.sources.tables import read_table


def lineage_drop_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each stage record's percentage of dropped rows against the threshold."""
    return lineage.apply_drop_guard(read_table(spark, data_dir, "lineage_log"))


def lineage_chain_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stage records where a run's row counts do not reconcile."""
    return lineage.find_row_count_mismatches(read_table(spark, data_dir, "lineage_log"))


def report_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the differences between each rerun's metrics and those of the original run."""
    return reports.diff_reruns(read_table(spark, data_dir, "run_reports"))


def report_leaderboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the models within each training run."""
    return reports.rank_reported_models(read_table(spark, data_dir, "run_reports"))


def reported_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all metrics per model and training run in long format, for tracking over time."""
    return reports.list_reported_metrics(read_table(spark, data_dir, "run_reports"))
