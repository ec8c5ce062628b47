"""DuckDB SQL equivalents of the queries in ``listings``."""

from tierline.queries import inputs_sql
from tierline.queries.inputs_sql import (
    BRONZE_CTE,
    CONTENT_COLUMN_LIST,
    FEATURE_LIST,
    GOLD_CTES,
    SILVER_CTES,
    SPLIT_CTES,
    percent,
)
from tierline.sources.schemas import LISTING_COLUMNS


def _null_pct(column: str) -> str:
    return f"{percent(f'count(*) - count({column})', 'count(*)')} AS {column}_null_pct"


_FACT_AGGREGATES = f"""
    count(*) AS rows, 26::BIGINT AS columns, max(price) AS price_max,
    {", ".join(f"count(*) - count({name}) AS {name}_null, {_null_pct(name)}" for name in LISTING_COLUMNS)},
    count(*) FILTER (year > 2021) AS year_gt_2021, count(*) FILTER (price = 0) AS price_eq_0,
    count(*) FILTER (price > 100000) AS price_gt_100k, count(*) FILTER (odometer > 500000) AS odometer_gt_500k,
    count(*) - count(DISTINCT id) AS duplicate_ids,
    count(*) - count(DISTINCT row({CONTENT_COLUMN_LIST})) AS duplicates_excluding_identity"""

_BASIS_CTES = f"""{BRONZE_CTE},
    raw AS (SELECT {_FACT_AGGREGATES} FROM bronze),
    post_dropna AS (SELECT {_FACT_AGGREGATES} FROM bronze WHERE year IS NOT NULL AND odometer IS NOT NULL)"""

RAW_FACTS = f"""
    WITH {_BASIS_CTES}
    SELECT raw.rows AS n_rows, raw.columns AS n_columns, county_null_pct, year_null, odometer_null, year_gt_2021,
        price_max, duplicates_excluding_identity, duplicate_ids
    FROM raw"""

DECLARED_FACTS_CHECK = f"""
    WITH {_BASIS_CTES},
    measured AS (
        UNPIVOT (
            SELECT 'raw' AS basis, COLUMNS(*)::DOUBLE FROM raw
            UNION ALL SELECT 'post_dropna', COLUMNS(*)::DOUBLE FROM post_dropna)
        ON COLUMNS(* EXCLUDE basis) INTO NAME fact VALUE observed)
    SELECT basis, fact, if(isnan(expected), NULL, expected) AS expected, observed,
        coalesce(abs(observed - expected) <= if(suffix(fact, '_pct'), 0.1 + 1e-12, 0), false) AS passed,
        if(observed IS NULL, 'not measured', NULL) AS note
    FROM declared_facts LEFT JOIN measured USING (basis, fact)"""

_SILVER_CHECKS = {
    ("id", "not_null"): "id IS NULL",
    ("price", "not_null"): "price IS NULL",
    ("year", "not_null"): "year IS NULL",
    ("odometer", "not_null"): "odometer IS NULL",
    ("state", "not_null"): "coalesce(state, '') = ''",
    ("id", "unique"): "id IN (SELECT id FROM bronze GROUP BY id HAVING count(*) > 1)",
    ("price", "in_range"): "price <= 0 OR price > 200000",
    ("year", "in_range"): "year NOT BETWEEN 1900 AND 2022",
    ("odometer", "in_range"): "odometer NOT BETWEEN 0 AND 500000",
}
SILVER_RULE_REPORT = f"WITH {BRONZE_CTE}" + " UNION ALL ".join(
    f"""
    SELECT '{column}' AS column_name, '{check}' AS check_name, count(*) AS n_failed, n_failed = 0 AS passed,
        coalesce(list(id ORDER BY id)[:10], []) AS example_ids,
        coalesce({f"list({column} ORDER BY id)[:10]" if check == "in_range" else "NULL"}, []) AS example_values
    FROM bronze WHERE {violation_condition}"""
    for (column, check), violation_condition in _SILVER_CHECKS.items()
)

DUPLICATE_LISTING_GROUPS = f"""
    WITH {BRONZE_CTE}
    SELECT min(id) AS first_id, max(id) AS last_id, count(*) AS copies, state, price
    FROM bronze GROUP BY {CONTENT_COLUMN_LIST} HAVING copies > 1"""

ROW_LOSS_DIAGNOSIS = f"""
    WITH {_BASIS_CTES},
    complete AS (FROM bronze WHERE COLUMNS(* EXCLUDE county) IS NOT NULL),
    filters AS (
        SELECT count(*) AS raw_rows,
            (SELECT count(county) FROM complete) AS complete_all_columns,
            (SELECT count(*) FROM complete) AS complete_excluding_county,
            count(*) FILTER (price > 0 AND price <= 200000) AS price_filter_rows,
            (SELECT count(*) FROM complete WHERE price > 0 AND price <= 200000) AS complete_and_priced,
            {percent("raw_rows - price_filter_rows", "raw_rows")} AS price_filter_pct_dropped
        FROM bronze)
    SELECT raw_rows, post_dropna.rows AS post_dropna_rows, size_null_pct, cylinders_null_pct, condition_null_pct,
        vin_null_pct, paint_color_null_pct, price_eq_0, price_gt_100k, odometer_gt_500k, filters.* EXCLUDE raw_rows
    FROM filters POSITIONAL JOIN post_dropna"""

SILVER_BUILD = f"WITH {SILVER_CTES} SELECT * FROM silver"
GOLD_BUILD = f"WITH {GOLD_CTES} SELECT {FEATURE_LIST}, tier AS price_tier, id FROM gold"


def _build_gold_query(names: dict[str, str]) -> str:
    return f"WITH {GOLD_CTES} SELECT id, {', '.join(names)} FROM gold"


FEATURES_AGE = _build_gold_query(inputs_sql.AGE_FEATURES)
FEATURES_MILEAGE = _build_gold_query(inputs_sql.MILEAGE_FEATURES)
FEATURES_BRAND = _build_gold_query(inputs_sql.BRAND_FEATURES)
FEATURES_BODY_CONDITION = _build_gold_query(inputs_sql.BODY_CONDITION_FEATURES)
FEATURES_FUEL_TRANSMISSION_TITLE = _build_gold_query(
    inputs_sql.FUEL_TRANSMISSION_TITLE_FEATURES
)
FEATURES_INTERACTIONS = _build_gold_query(inputs_sql.INTERACTION_FEATURES)

FEATURE_MANIFEST_AUDIT = f"""
    WITH {SPLIT_CTES},
    spans(feature_group, low, high) AS (VALUES
        ('temporal', 1, 9), ('odometer', 10, 19), ('manufacturer', 20, 25), ('vehicle_type', 26, 29),
        ('condition', 30, 33), ('fuel', 34, 39), ('transmission', 40, 42), ('title_status', 43, 46),
        ('interactions', 47, 49))
    SELECT feature, place AS position, feature_group, high - low + 1 AS group_size, count(split) AS n_rows,
        n_rows - count(value) AS n_null, count(*) FILTER (NOT isfinite(value)) AS n_not_finite,
        min(value) AS min_value, max(value) AS max_value,
        n_not_finite = 0 AND (n_null = 0 OR place IN (30, 49)) AS passed
    FROM feature_order JOIN spans ON place BETWEEN low AND high LEFT JOIN cells USING (feature)
    GROUP BY feature, place, feature_group, low, high"""
