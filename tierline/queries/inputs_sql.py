"""Common table expressions shared by the DuckDB queries. The default settings are intentionally hardcoded."""

from tierline.sources.schemas import CONTENT_COLUMNS, NUMERIC_COLUMNS

CONTENT_COLUMN_LIST = ", ".join(CONTENT_COLUMNS)


def strip_whitespace(expression: str) -> str:
    return (
        rf"regexp_replace({expression}, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')"
    )


def rounded_ratio(numerator: str, denominator: str, decimals: int) -> str:
    """Return SQL for a ratio of integers, rounded half away from zero without floating-point error."""
    scaled = f"(2 * abs({numerator})::HUGEINT * {10**decimals} + ({denominator})) // (2 * nullif({denominator}, 0))"
    return f"(sign({numerator}) * ({scaled})::DOUBLE / {10**decimals})"


def percent(numerator: str, denominator: str, decimals: int = 2) -> str:
    return rounded_ratio(f"100 * ({numerator})", denominator, decimals)


BRONZE_CTE = f"""
    bronze AS (
        SELECT * REPLACE ({", ".join(f"if(isnan({name}), NULL, {name}) AS {name}" for name in NUMERIC_COLUMNS)})
        FROM listings)"""

SILVER_CTES = f"""{BRONZE_CTE},
    tiers(tier_code, tier) AS (VALUES (0, 'Budget'), (1, 'Mid-Range'), (2, 'Premium'), (3, 'Luxury')),
    silver AS (
        SELECT * EXCLUDE (county, description, url, image_url, vin) FROM bronze
        WHERE price > 0 AND price <= 200000 AND year BETWEEN 1900 AND 2022 AND odometer BETWEEN 0 AND 500000
            AND state <> ''),
    tiered AS (
        SELECT * FROM silver JOIN tiers
        ON tier_code = CASE WHEN price <= 8000 THEN 0 WHEN price <= 20000 THEN 1 WHEN price <= 40000 THEN 2
            ELSE 3 END)"""


def _category_flag(column: str, values: str) -> str:
    return f"coalesce(list_contains(string_split('{values}', ', '), {column}), false)"


# Feature expressions, thresholds and category values, defined independently of the Spark implementation.
AGE_FEATURES = {
    "vehicle_age": "greatest(2021 - year, 0)",
    "age_squared": "vehicle_age * vehicle_age",
    "is_new": "vehicle_age <= 3",
    "is_old": "vehicle_age >= 15",
    "is_vintage": "vehicle_age >= 25",
    "age_category_numeric": "1 + len(list_filter([3, 7, 15, 25], lambda edge: edge < 2021 - year))",
    "decade": "floor(year / 10) * 10",
    "is_2010s": "year BETWEEN 2010 AND 2019",
    "is_2000s": "year BETWEEN 2000 AND 2009",
}
MILEAGE_FEATURES = {
    "log_odometer": "ln(1 + odometer)",
    "sqrt_odometer": "sqrt(odometer)",
    "mileage_category_numeric": "1 + len(list_filter([30000, 60000, 100000, 150000], lambda edge: edge < odometer))",
    "low_mileage": "odometer <= 50000",
    "high_mileage": "odometer >= 100000",
    "very_high_mileage": "odometer >= 150000",
    "mileage_per_year": "odometer / (vehicle_age + 1)",
    "low_mileage_for_age": "mileage_per_year < 10000",
    "high_mileage_for_age": "mileage_per_year > 15000",
    "mileage_age_interaction": "odometer * vehicle_age",
}
BRAND_FEATURES = {
    "is_luxury": _category_flag(
        "manufacturer",
        "bmw, mercedes-benz, audi, lexus, acura, infiniti, cadillac, lincoln, volvo, jaguar, porsche, tesla",
    ),
    "is_reliable": _category_flag(
        "manufacturer", "toyota, honda, nissan, mazda, subaru, hyundai, kia"
    ),
    "is_american": _category_flag(
        "manufacturer", "ford, chevrolet, gmc, dodge, jeep, chrysler, buick, pontiac"
    ),
    "is_european": _category_flag(
        "manufacturer",
        "bmw, mercedes-benz, audi, volkswagen, volvo, jaguar, land rover, mini, porsche, ferrari, alfa-romeo",
    ),
    "is_japanese": _category_flag(
        "manufacturer", "toyota, honda, nissan, mazda, subaru, lexus, acura, infiniti"
    ),
    "brand_tier_numeric": "greatest(3 * is_luxury, 2 * is_reliable, 1)",
}
BODY_CONDITION_FEATURES = {
    "is_luxury_type": _category_flag("type", "convertible, coupe, wagon"),
    "is_utility_type": _category_flag("type", "truck, suv, pickup"),
    "is_economy_type": _category_flag("type", "sedan, hatchback, mini-van"),
    "is_sports_type": _category_flag("type", "coupe, convertible"),
    "condition_numeric": "CASE condition WHEN 'new' THEN 6 WHEN 'like new' THEN 5 WHEN 'excellent' THEN 4"
    " WHEN 'good' THEN 3 WHEN 'fair' THEN 2 WHEN 'poor' THEN 1 WHEN 'salvage' THEN 0 END",
    "is_excellent_condition": _category_flag("condition", "new, like new, excellent"),
    "is_poor_condition": _category_flag("condition", "poor, salvage"),
    "needs_work": _category_flag("condition", "fair, poor, salvage"),
}
FUEL_TRANSMISSION_TITLE_FEATURES = {
    "is_electric": _category_flag("fuel", "electric"),
    "is_hybrid": _category_flag("fuel", "hybrid"),
    "is_diesel": _category_flag("fuel", "diesel"),
    "is_gas": _category_flag("fuel", "gas"),
    "is_alternative_fuel": "is_electric + is_hybrid",
    "is_premium_fuel": "is_electric + is_hybrid + is_diesel",
    "is_manual": _category_flag("transmission", "manual"),
    "is_automatic": _category_flag("transmission", "automatic"),
    "is_other_transmission": "1 - is_manual - is_automatic",
    "has_clean_title": _category_flag("title_status", "clean"),
    "has_lien": _category_flag("title_status", "lien"),
    "is_salvage": _category_flag("title_status", "salvage"),
    "title_issues": _category_flag("title_status", "lien, salvage, rebuilt"),
}
INTERACTION_FEATURES = {
    "luxury_age_interaction": "is_luxury * vehicle_age",
    "luxury_mileage_interaction": "is_luxury * mileage_per_year",
    "condition_age_interaction": "condition_numeric * vehicle_age",
}
FEATURES = (
    AGE_FEATURES
    | MILEAGE_FEATURES
    | BRAND_FEATURES
    | BODY_CONDITION_FEATURES
    | FUEL_TRANSMISSION_TITLE_FEATURES
    | INTERACTION_FEATURES
)
FEATURE_LIST = ", ".join(FEATURES)


def build_features_query(source: str) -> str:
    """Build a query that normalises the categorical columns of ``source`` and adds the feature columns."""
    categorical_columns = (
        "manufacturer",
        "type",
        "condition",
        "fuel",
        "transmission",
        "title_status",
    )
    normalised_exprs = ", ".join(
        f"lower({strip_whitespace(name)}) AS {name}" for name in categorical_columns
    )
    feature_exprs = ", ".join(
        f"({expression})::DOUBLE AS {name}" for name, expression in FEATURES.items()
    )
    return f"SELECT *, {feature_exprs} FROM (SELECT * REPLACE ({normalised_exprs}) FROM {source})"


GOLD_CTES = f"""{SILVER_CTES},
    gold AS ({build_features_query("tiered")}),
    feature_order AS (SELECT unnest({list(FEATURES)}) AS feature, unnest(range(1, 50))::INT AS place)"""

SPLIT_CTES = f"""{GOLD_CTES},
    dealt AS (
        SELECT *, CASE WHEN drawn <= round(0.2 * n) THEN 'test' WHEN drawn <= round(0.4 * n) THEN 'val'
            ELSE 'train' END AS split
        FROM (
            SELECT *, count(*) OVER (PARTITION BY tier) AS n,
                row_number() OVER (PARTITION BY tier ORDER BY md5(id || ':42'), id) AS drawn
            FROM gold)),
    cells AS (
        SELECT split, tier_code, unnest({list(FEATURES)}) AS feature, unnest([{FEATURE_LIST}]) AS value FROM dealt)"""
