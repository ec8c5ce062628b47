"""DuckDB SQL equivalents of the ``streams`` queries, processing each table as a single batch."""

from tierline.queries.deliveries_sql import build_typed_ctes
from tierline.queries.inputs_sql import (
    BRONZE_CTE,
    CONTENT_COLUMN_LIST,
    SILVER_CTES,
    percent,
)
from tierline.queries.requests_sql import VALIDATED_REQUESTS
from tierline.sources.schemas import LISTING_COLUMNS

STREAM_CSV_INGEST = f"""
    WITH {build_typed_ctes(is_header=f"line = '{','.join(LISTING_COLUMNS)}'")}
    SELECT lines.file_name, count(typed.line_id) AS typed_rows,
        count(*) FILTER (NOT is_header AND line <> '') - typed_rows AS malformed_lines,
        count(*) FILTER (is_header OR line = '') AS skipped_lines, max(price) AS price_max
    FROM lines LEFT JOIN typed ON lines.line_id = typed.line_id GROUP BY 1"""

STREAM_RAW_FACTS = f"""
    WITH {BRONZE_CTE},
    facts AS (
        SELECT count(*) AS rows, {", ".join(f"count(*) - count({name}) AS {name}_null" for name in LISTING_COLUMNS)},
            count(*) FILTER (year > 2021) AS year_gt_2021, max(price) AS price_max,
            count(*) - count(DISTINCT row({CONTENT_COLUMN_LIST})) AS duplicates_excluding_identity
        FROM bronze)
    FROM (SELECT COLUMNS(*)::DOUBLE FROM facts) UNPIVOT INCLUDE NULLS (value FOR fact IN (COLUMNS(*)))"""

STREAM_SILVER_GOLD = f"""
    WITH {SILVER_CTES},
    ended AS (
        SELECT id, CASE WHEN b.year IS NULL OR b.odometer IS NULL THEN 'drop_null_year_odometer'
            WHEN b.price IS NULL OR b.price <= 0 OR b.price > 200000 THEN 'drop_invalid_price'
            ELSE coalesce(tier, 'apply_quality_gates') END AS outcome
        FROM bronze b LEFT JOIN tiered USING (id)),
    possible(outcome) AS (
        SELECT unnest(['drop_null_year_odometer', 'drop_invalid_price', 'apply_quality_gates'])
        UNION ALL SELECT tier FROM tiers)
    SELECT outcome, count(id) AS n_rows FROM possible LEFT JOIN ended USING (outcome) GROUP BY outcome"""

STREAM_DROP_GUARD = f"""
    WITH {SILVER_CTES},
    reached AS (
        SELECT coalesce(nullif(regexp_extract(b.posting_date, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}'), ''), 'unknown')
                AS posting_day,
            CASE WHEN b.year IS NULL OR b.odometer IS NULL THEN 1
                WHEN b.price IS NULL OR b.price <= 0 OR b.price > 200000 THEN 2
                WHEN silver.id IS NULL THEN 3 ELSE 4 END AS last_step
        FROM bronze b LEFT JOIN silver ON b.id = silver.id),
    stages(step, stage) AS (
        VALUES (1, 'drop_null_year_odometer'), (2, 'drop_invalid_price'), (3, 'apply_quality_gates'))
    SELECT posting_day, stage, count(*) FILTER (last_step >= step) AS rows_in,
        count(*) FILTER (last_step > step) AS rows_out,
        coalesce({percent("rows_in - rows_out", "rows_in", 4)}, 0) AS pct_dropped, step = 2 AS whitelisted,
        if(4 * rows_out < 3 * rows_in AND step <> 2, 'violation', 'ok') AS verdict
    FROM reached, stages GROUP BY posting_day, step, stage"""

STREAM_REQUEST_GATE = f"""
    WITH {VALIDATED_REQUESTS}
    SELECT if(accepted, 'accepted', array_to_string(failed_fields, ',')) AS outcome, count(*) AS n_requests,
        min(received_at) AS first_received_at, max(received_at) AS last_received_at
    FROM judged GROUP BY 1"""
