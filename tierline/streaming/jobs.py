"""Streaming jobs. Each takes a streaming DataFrame and the ``StreamOutputs`` used to start its queries."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tierline.balancing import deduplicate_by_key
from tierline.functions.sql import alias_exprs
from tierline.functions.text import content_digest
from tierline.models.store import Predictor
from tierline.operators.cleaning import clean_listings
from tierline.operators.csv_lines import prepare_for_staging, parse_lines
from tierline.operators.deliveries import is_valid_header
from tierline.operators.facts import COUNTED_FACTS
from tierline.operators.features import build_gold_rows
from tierline.operators.lineage import check_daily_drop_rates
from tierline.operators.requests import (
    REQUEST_FIELDS,
    deduplicate_requests,
    get_rejected_requests,
    validate_requests,
)
from tierline.plans.lineage import (
    Record,
    enforce_drop_limit,
    measure_gates,
    stage_record,
)
from tierline.plans.scoring import answer_requests
from tierline.settings import DEFAULTS, Settings
from tierline.sources.lake import repartition_by_state
from tierline.sources.schemas import LISTING_COLUMNS, SILVER_COLUMNS
from tierline.sources.tables import nan_as_null, to_records
from tierline.streaming.outputs import StreamOutputs

RUNNING_COUNT_COLUMNS = (
    "rows",
    *(f"{name}_null" for name in LISTING_COLUMNS),
    "year_gt_2021",
)
EMPTY_RAW_STATS = {
    **dict.fromkeys(RUNNING_COUNT_COLUMNS, 0),
    "price_max": None,
    "duplicates_excluding_identity": 0,
}


def stage_lines(
    lines: DataFrame, outputs: StreamOutputs, settings: Settings = DEFAULTS
) -> None:
    """Parse incoming CSV lines into typed columns and append them to the ``staged`` table.

    The 'typed', 'malformed' and 'skipped' partitions are committed atomically. The last two retain the raw line.
    """
    parsed_df = parse_lines(
        lines, skip=f"line = '' OR {is_valid_header(settings.ingest)}"
    )
    outputs.append("staged", prepare_for_staging(parsed_df), partition_by="status")


def compute_running_stats(listings: DataFrame) -> DataFrame:
    """Aggregate raw listings into one row of running statistics. State is that row plus a hash per distinct listing."""
    listings = nan_as_null(listings)
    flags_df = listings.selectExpr(
        "price",
        *alias_exprs(**{stat: COUNTED_FACTS[stat] for stat in RUNNING_COUNT_COLUMNS}),
    )
    digests_df = listings.selectExpr(f"{content_digest()} AS content")
    distinct_df = deduplicate_by_key(digests_df, "content").selectExpr(
        "true AS original"
    )
    return flags_df.unionByName(distinct_df, allowMissingColumns=True).selectExpr(
        *alias_exprs(
            **{stat: f"count_if({stat})" for stat in RUNNING_COUNT_COLUMNS},
            price_max="max(price)",
            duplicates_excluding_identity="count_if(rows) - count_if(original)",
        )
    )


def track_facts(listings: DataFrame, outputs: StreamOutputs) -> None:
    """Publish the running statistics to ``facts`` after every batch."""
    outputs.publish(
        "facts",
        compute_running_stats(listings),
        lambda stats_df: to_records(stats_df)[0],
        mode="complete",
    )


def _build_lineage_records(batch_df: DataFrame, settings: Settings) -> list[Record]:
    return [
        stage_record(*metrics, settings.drop_guard)
        for metrics in measure_gates(batch_df, settings.quality)
    ]


def extend_layers(
    listings: DataFrame, outputs: StreamOutputs, settings: Settings = DEFAULTS
) -> None:
    """Append clean listings to ``silver`` and their features to ``gold``, and publish each batch's ``lineage``.

    Each output is a separate query that reads only the columns it needs and processes every listing exactly once.
    """
    silver_df = clean_listings(listings, settings.quality)
    lineage_input_df = listings.select("price", "year", "odometer", "state")
    outputs.append("silver", repartition_by_state(silver_df), partition_by="state")
    outputs.append("gold", build_gold_rows(silver_df, settings))
    outputs.publish(
        "lineage",
        lineage_input_df,
        lambda batch_df: _build_lineage_records(batch_df, settings),
    )


def guard_layers(
    listings: DataFrame,
    outputs: StreamOutputs,
    settings: Settings = DEFAULTS,
    strict: bool = False,
) -> None:
    """Like ``extend_layers``, but check each batch's drop rates before writing and store daily results in ``days``.

    With ``strict``, a batch that exceeds the drop limit writes its lineage and fails the job. It is retried on restart.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        records = _build_lineage_records(batch_df, settings)
        outputs.write_document("lineage", batch_id, records)
        for record in records if strict else ():
            enforce_drop_limit(record, settings.drop_guard)
        silver_df = clean_listings(batch_df, settings.quality)
        outputs.write_batch(
            "silver", batch_id, repartition_by_state(silver_df), partition_by="state"
        )
        outputs.write_batch("gold", batch_id, build_gold_rows(silver_df, settings))

    outputs.for_each_batch("layers", listings.select(*SILVER_COLUMNS), process_batch)
    outputs.snapshot("days", check_daily_drop_rates(listings, settings))


def _validate_and_deduplicate_requests(
    requests: DataFrame, settings: Settings
) -> DataFrame:
    """Validate requests and keep the first delivery of each. Only rejected requests carry their body into the shuffle."""
    validation_exprs = ["failed_fields", "if(accepted, NULL, body) AS body", "accepted"]
    select_exprs = ["request_id", "received_at", *REQUEST_FIELDS, *validation_exprs]
    return deduplicate_requests(
        validate_requests(requests, settings.quality).selectExpr(*select_exprs)
    )


def gate_requests(
    requests: DataFrame, outputs: StreamOutputs, settings: Settings = DEFAULTS
) -> None:
    """Append deduplicated requests to ``requests``, with typed fields if accepted and the raw body if rejected.

    The table is partitioned by ``accepted``, and both partitions are committed atomically.
    """
    outputs.append(
        "requests",
        _validate_and_deduplicate_requests(requests, settings),
        partition_by="accepted",
    )


def score_requests(
    requests: DataFrame, outputs: StreamOutputs, predictor: Predictor
) -> None:
    """Route each request exactly once to ``predictions`` or ``rejected``, parsing its body only once.

    Both tables share deduplication state, so a redelivery is ignored even if a newer model would validate it differently.
    """
    validated_df = outputs.relay(
        "judged", _validate_and_deduplicate_requests(requests, predictor.settings)
    )
    outputs.append("rejected", get_rejected_requests(validated_df))
    outputs.append("predictions", answer_requests(validated_df, predictor))
