"""DuckDB SQL equivalents of the queries in ``exploration``."""

from tierline.queries.inputs_sql import (
    BRONZE_CTE,
    SILVER_CTES,
    percent,
    strip_whitespace,
)

PRICE_SUMMARY_BY_LAYER = f"WITH {SILVER_CTES}" + " UNION ALL ".join(f"""
    SELECT '{layer}' AS layer, count(*) AS n_rows, count(*) FILTER (price = 0) AS zero_price,
        round(avg(price), 2) AS mean_price, round(median(price), 2) AS median_price, max(price) AS max_price
    FROM {layer}""" for layer in ("bronze", "silver"))

TIER_DISTRIBUTION = f"""
    WITH {SILVER_CTES}
    SELECT tier, tier_code, count(id) AS n_rows, {percent("n_rows", "sum(n_rows) OVER ()")} AS pct
    FROM tiers LEFT JOIN tiered USING (tier, tier_code) GROUP BY tier, tier_code"""

MISSINGNESS_PROFILE = f"""
    WITH {BRONZE_CTE}
    SELECT column_name, all_rows - n_values AS n_null, {percent("n_null", "all_rows")} AS pct_null,
        row_number() OVER (ORDER BY n_values, column_name)::INT AS position
    FROM (
        UNPIVOT (SELECT count(*) AS all_rows, count(COLUMNS(*)) FROM bronze)
        ON COLUMNS(* EXCLUDE all_rows) INTO NAME column_name VALUE n_values)"""

PRICE_CORRELATIONS = f"""
    WITH {SILVER_CTES}
    SELECT count(*) AS n_rows, nullif(round(corr(2021 - year, price), 4), 'nan') AS corr_age_price,
        nullif(round(corr(odometer, price), 4), 'nan') AS corr_odometer_price,
        nullif(round(corr(year, price), 4), 'nan') AS corr_year_price
    FROM silver"""

DEPRECIATION_CURVE = f"""
    WITH {SILVER_CTES}
    SELECT greatest(2021 - year, 0) AS age, count(*) AS n_rows, round(median(price)) AS median_price,
        n_rows > 200 AS on_curve
    FROM silver WHERE year >= 1990 GROUP BY 1"""

MILEAGE_BAND_PRICES = f"""
    WITH {SILVER_CTES}
    SELECT CASE WHEN odometer <= 30000 THEN '1 <=30k' WHEN odometer <= 60000 THEN '2 30-60k'
            WHEN odometer <= 100000 THEN '3 60-100k' WHEN odometer <= 150000 THEN '4 100-150k'
            ELSE '5 >150k' END AS mileage_band,
        count(*) AS n_rows, round(median(price)) AS median_price
    FROM silver GROUP BY 1"""

BRAND_PRICE_RANKING = f"""
    WITH {SILVER_CTES},
    brands AS (
        SELECT lower({strip_whitespace("manufacturer")}) AS brand, count(*) AS n_rows, round(median(price)) AS median_price,
            {percent("count(*) FILTER (price > 40000)", "n_rows", 1)} AS pct_luxury_tier,
            row_number() OVER (ORDER BY n_rows > 2000 DESC, median_price DESC, brand)::INT AS place
        FROM silver WHERE manufacturer IS NOT NULL GROUP BY 1)
    SELECT * EXCLUDE place, if(n_rows > 2000 AND place <= 15, place, NULL) AS top_rank FROM brands"""

TOP_STATES = f"""
    WITH {SILVER_CTES}
    SELECT state, row_number() OVER (ORDER BY count(*) DESC, state)::INT AS position, count(*) AS n_rows,
        round(median(price)) AS median_price
    FROM silver GROUP BY state QUALIFY position <= 10"""


def _build_section_query(
    section: str, query: str, item_expr: str, metrics: str, condition: str = "true"
) -> str:
    return f"""
    SELECT '{section}' AS section, {item_expr} AS item, unnest(string_split('{metrics}', ', ')) AS metric,
        unnest([{metrics}]::DOUBLE[]) AS value
    FROM ({query}) WHERE {condition}"""


EXPLORATION_REPORT = " UNION ALL ".join(
    [
        _build_section_query(
            "price_summary_by_layer",
            PRICE_SUMMARY_BY_LAYER,
            "layer",
            "n_rows, zero_price, mean_price, median_price, max_price",
        ),
        _build_section_query(
            "tier_distribution", TIER_DISTRIBUTION, "tier", "tier_code, n_rows, pct"
        ),
        _build_section_query(
            "missingness_profile",
            MISSINGNESS_PROFILE,
            "column_name",
            "n_null, pct_null, position",
        ),
        _build_section_query(
            "price_correlations",
            PRICE_CORRELATIONS,
            "'all'",
            "n_rows, corr_age_price, corr_odometer_price, corr_year_price",
        ),
        _build_section_query(
            "depreciation_curve",
            DEPRECIATION_CURVE,
            r"regexp_replace(age::VARCHAR, '\.0$', '')",
            "n_rows, median_price",
            "on_curve",
        ),
        _build_section_query(
            "mileage_band_prices",
            MILEAGE_BAND_PRICES,
            "mileage_band",
            "n_rows, median_price",
        ),
        _build_section_query(
            "brand_price_ranking",
            BRAND_PRICE_RANKING,
            "brand",
            "n_rows, median_price, pct_luxury_tier, top_rank",
            "top_rank IS NOT NULL",
        ),
        _build_section_query(
            "top_states", TOP_STATES, "state", "position, n_rows, median_price"
        ),
    ]
)
