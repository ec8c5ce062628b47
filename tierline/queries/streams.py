"""Queries that replay a table through a streaming job in chunks, restarting between chunks, and read its output."""

from pyspark.sql import DataFrame, SparkSession

from tierline.functions.sql import columns
from tierline.functions.tiers import TIERS
from tierline.models.store import Predictor
from tierline.operators.cleaning import get_cleaning_filters
from tierline.queries.requests import save_served_model
from tierline.sources.storage import new_scratch_path
from tierline.sources.tables import from_records, read_table
from tierline.streaming import jobs
from tierline.streaming.arrivals import StreamJob, replay
from tierline.streaming.outputs import StreamOutputs


def _replay(
    spark: SparkSession, data_dir: str, table: str, job: StreamJob
) -> StreamOutputs:
    return replay(
        read_table(spark, data_dir, table), job, new_scratch_path(spark, "stream")
    )


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return line counts by parse status and the maximum price for each file in the staged table."""
    staged = _replay(spark, data_dir, "export_lines", jobs.stage_lines).read("staged")
    return staged.groupBy("file_name").agg(
        *columns(
            typed_rows="count_if(status = 'typed')",
            malformed_lines="count_if(status = 'malformed')",
            skipped_lines="count_if(status = 'skipped')",
            price_max="max(price)",
        )
    )


def stream_raw_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw data statistics published after the last micro-batch."""
    stats = (
        _replay(spark, data_dir, "listings", jobs.track_facts).latest("facts")
        or jobs.EMPTY_RAW_STATS
    )
    records = ({"fact": name, "value": value} for name, value in stats.items())
    return from_records(spark, records, "fact string, value double")


def stream_silver_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listings by outcome: the cleaning filter that dropped them (from the lineage) or their gold tier."""
    outputs = _replay(spark, data_dir, "listings", jobs.extend_layers)
    lineage = outputs.published(
        "lineage", "array<struct<stage: string, rows_dropped: bigint>>"
    )
    zero_counts = (
        {"outcome": outcome, "n_rows": 0}
        for outcome in (*(rule.stage for rule in get_cleaning_filters()), *TIERS)
    )
    return (
        from_records(spark, zero_counts, "outcome string, n_rows bigint")
        .union(lineage.selectExpr("inline(lineage)"))
        .union(outputs.read("gold").selectExpr("price_tier", "1L"))
        .groupBy("outcome")
        .agg(*columns(n_rows="sum(n_rows)"))
    )


def stream_drop_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cleaning filter's drop rate and check result per posting day, as of the last micro-batch."""
    return _replay(spark, data_dir, "listings", jobs.guard_layers).read("days")


def stream_request_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accepted and rejected requests, grouping rejections by their failed fields."""
    requests = _replay(spark, data_dir, "score_requests", jobs.gate_requests).read(
        "requests"
    )
    aggs = columns(
        n_requests="count(*)",
        first_received_at="min(received_at)",
        last_received_at="max(received_at)",
    )
    return requests.groupBy(
        *columns(outcome="if(accepted, 'accepted', array_join(failed_fields, ','))")
    ).agg(*aggs)


def score_requests_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prediction for each accepted request, reloading the saved model on every restart."""
    model_folder = save_served_model(spark, data_dir)

    def run_scoring(requests: DataFrame, outputs: StreamOutputs) -> None:
        jobs.score_requests(requests, outputs, Predictor.load(spark, model_folder))

    return _replay(spark, data_dir, "score_requests", run_scoring).read("predictions")
