"""Audit dropped rows in stage logs across runs, and in listings by posting day."""

from pyspark.sql import DataFrame

from tierline.balancing import join_lookup
from tierline.functions.sql import (
    array,
    columns,
    inline,
    literal,
    is_in,
    percent,
    struct,
)
from tierline.operators.cleaning import get_cleaning_filters, remaining_row_aggregates
from tierline.operators.ordering import RANGE_ROWS, with_lag
from tierline.settings import DEFAULTS, DropGuardSettings, Settings
from tierline.sources.storage import materialize


def _exceeds_drop_limit(guard: DropGuardSettings) -> str:
    """Return a predicate for drops over the limit. Uses decimals so that the exact limit passes at any row count."""
    return (
        "100 * sign(rows_in)::INT * rows_dropped::DECIMAL(20, 0)"
        f" > {literal(guard.max_drop_pct)}::DECIMAL(12, 8) * abs(rows_in)"
    )


def check_daily_drop_rates(
    listings: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the drop rate and verdict of each cleaning filter per posting day. Supports streaming input."""
    day_expr = r"if(posting_date RLIKE r'\A[0-9]{4}-[0-9]{2}-[0-9]{2}', left(posting_date, 10), 'unknown')"
    stages = inline(
        struct(
            stage=literal(cleaning_filter.stage),
            rows_in=f"counts[{i}]",
            rows_out=f"counts[{i + 1}]",
        )
        for i, cleaning_filter in enumerate(get_cleaning_filters(settings.quality))
    )
    guard = settings.drop_guard
    return (
        listings.groupBy(*columns(posting_day=day_expr))
        .agg(*columns(counts=array(remaining_row_aggregates(settings.quality))))
        .selectExpr("posting_day", stages)
        .selectExpr(
            "*",
            "rows_in - rows_out AS rows_dropped",
            f"{is_in('stage', guard.whitelist)} AS whitelisted",
        )
        .selectExpr(
            *("posting_day", "stage", "rows_in", "rows_out"),
            f"coalesce({percent('rows_dropped', 'rows_in', 4)}, 0D) AS pct_dropped",
            "whitelisted",
            f"if({_exceeds_drop_limit(guard)} AND NOT whitelisted, 'violation', 'ok') AS verdict",
        )
    )


def apply_drop_guard(
    stage_log: DataFrame, guard: DropGuardSettings = DEFAULTS.drop_guard
) -> DataFrame:
    """Label each record 'ok', 'violation' or 'unreported', and flag whether its run failed."""
    exceeds_limit = _exceeds_drop_limit(guard)
    checked_df = stage_log.selectExpr(
        *("record_id", "run_id", "stage", "rows_in"),
        "rows_in - rows_out AS rows_dropped",
        f"{is_in('stage', guard.whitelist)} AS whitelisted",
    ).selectExpr(
        *("record_id", "run_id", "stage", "rows_dropped"),
        f"if(rows_in = 0 AND rows_dropped IS NOT NULL, 0D, {percent('rows_dropped', 'rows_in', 4)}) AS pct_dropped",
        "whitelisted",
        f"CASE WHEN rows_dropped IS NULL THEN 'unreported' WHEN {exceeds_limit} AND NOT whitelisted THEN 'violation'"
        " ELSE 'ok' END AS verdict",
    )
    failed_runs = materialize(
        checked_df.filter("verdict != 'ok'")
        .selectExpr("run_id", "true AS failed")
        .distinct()
    )
    flagged_df = join_lookup(checked_df, failed_runs, ["run_id"], "left")
    return flagged_df.selectExpr(
        *checked_df.columns, "failed IS NOT NULL AS run_failed"
    )


def find_row_count_mismatches(
    stage_log: DataFrame, range_rows: int = RANGE_ROWS
) -> DataFrame:
    """Find records whose ``rows_in`` differs from the previous ``rows_out`` (``declared_rows`` for a first stage)."""
    records = stage_log.select(
        "record_id", "run_id", "stage", "rows_in", "rows_out", "declared_rows"
    )
    return (
        with_lag(records, ["run_id"], "record_id", ["stage", "rows_out"], range_rows)
        .filter(
            "if(previous IS NULL, rows_in != declared_rows, NOT rows_in <=> previous.rows_out)"
        )
        .selectExpr(
            *("record_id", "run_id", "stage"),
            "previous.stage AS previous_stage",
            "if(previous IS NULL, 'wrong_start', 'gap') AS problem",
            "rows_in",
            "if(previous IS NULL, declared_rows, previous.rows_out) AS expected_rows",
        )
        .selectExpr("*", "rows_in - expected_rows AS difference")
    )
