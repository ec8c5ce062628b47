"""Feature definitions. Each feature is computed from a single row and never uses the price.

A feature group maps feature names to SQL expressions over ``year``, ``odometer`` and the normalized categorical
columns, where an empty string represents a missing value.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from tierline.functions.sql import array, bucketize, literal, map_lookup
from tierline.settings import FeatureSettings

FeatureGroup = Callable[[FeatureSettings], Mapping[str, str]]

# Manufacturers by prestige, reputation and origin. The sets overlap.
LUXURY_BRANDS = (
    "bmw",
    "mercedes-benz",
    "audi",
    "lexus",
    "acura",
    "infiniti",
    "cadillac",
    "lincoln",
    "volvo",
    "jaguar",
    "porsche",
    "tesla",
)
RELIABLE_BRANDS = ("toyota", "honda", "nissan", "mazda", "subaru", "hyundai", "kia")
AMERICAN_BRANDS = (
    "ford",
    "chevrolet",
    "gmc",
    "dodge",
    "jeep",
    "chrysler",
    "buick",
    "pontiac",
)
EUROPEAN_BRANDS = (
    "bmw",
    "mercedes-benz",
    "audi",
    "volkswagen",
    "volvo",
    "jaguar",
    "land rover",
    "mini",
    "porsche",
    "ferrari",
    "alfa-romeo",
)
JAPANESE_BRANDS = (
    "toyota",
    "honda",
    "nissan",
    "mazda",
    "subaru",
    "lexus",
    "acura",
    "infiniti",
)

# When the condition is missing, these stay null until the fitted preprocessor imputes them.
NULLABLE_FEATURES = ("condition_numeric", "condition_age_interaction")

# Features with these name prefixes are binary flags (always 0 or 1).
FLAG_PREFIXES = ("is_", "has_", "low_", "high_", "very_high_", "needs_", "title_issues")


def _is_in(column: str, *values: str) -> str:
    """Build a membership test. Unlike ``IN``, it compiles to a loop, keeping the projection small enough for the JIT."""
    return (
        f"array_contains({array(map(literal, values))}, {column})"
        if values[1:]
        else f"{column} = '{values[0]}'"
    )


def vehicle_age(settings: FeatureSettings) -> str:
    age = f"({settings.current_year} - year)"
    return f"if({age} < 0, 0D, {age})" if settings.clip_negative_age else age


def _mileage_per_year(settings: FeatureSettings) -> str:
    return f"try_divide(odometer, {vehicle_age(settings)} + 1)"


def _condition_score(settings: FeatureSettings) -> str:
    return map_lookup("condition", settings.condition_scale)


def age_group(settings: FeatureSettings) -> dict[str, str]:
    age = vehicle_age(settings)
    return {
        "vehicle_age": age,
        "age_squared": f"{age} * {age}",
        "is_new": f"{age} <= {settings.age_new}",
        "is_old": f"{age} >= {settings.age_old}",
        "is_vintage": f"{age} >= {settings.age_vintage}",
        "age_category_numeric": f"1 + {bucketize(age, settings.age_edges)}",
        "decade": "floor(year / 10) * 10",
        "is_2010s": "year BETWEEN 2010 AND 2019",
        "is_2000s": "year BETWEEN 2000 AND 2009",
    }


def mileage_group(settings: FeatureSettings) -> dict[str, str]:
    annual_mileage = _mileage_per_year(settings)
    return {
        "log_odometer": "log1p(odometer)",
        "sqrt_odometer": "sqrt(odometer)",
        "mileage_category_numeric": f"1 + {bucketize('odometer', settings.mileage_edges)}",
        "low_mileage": f"odometer <= {settings.mileage_low}",
        "high_mileage": f"odometer >= {settings.mileage_high}",
        "very_high_mileage": f"odometer >= {settings.mileage_very_high}",
        "mileage_per_year": annual_mileage,
        "low_mileage_for_age": f"{annual_mileage} < {settings.mileage_per_year_low}",
        "high_mileage_for_age": f"{annual_mileage} > {settings.mileage_per_year_high}",
        "mileage_age_interaction": f"odometer * {vehicle_age(settings)}",
    }


def brand_group(_: FeatureSettings) -> dict[str, str]:
    is_luxury = _is_in("manufacturer", *LUXURY_BRANDS)
    is_reliable = _is_in("manufacturer", *RELIABLE_BRANDS)
    return {
        "is_luxury": is_luxury,
        "is_reliable": is_reliable,
        "is_american": _is_in("manufacturer", *AMERICAN_BRANDS),
        "is_european": _is_in("manufacturer", *EUROPEAN_BRANDS),
        "is_japanese": _is_in("manufacturer", *JAPANESE_BRANDS),
        "brand_tier_numeric": f"CASE WHEN {is_luxury} THEN 3 WHEN {is_reliable} THEN 2 ELSE 1 END",
    }


def body_group(_: FeatureSettings) -> dict[str, str]:
    return {
        "is_luxury_type": _is_in("type", "convertible", "coupe", "wagon"),
        "is_utility_type": _is_in("type", "truck", "suv", "pickup"),
        "is_economy_type": _is_in("type", "sedan", "hatchback", "mini-van"),
        "is_sports_type": _is_in("type", "coupe", "convertible"),
    }


def condition_group(settings: FeatureSettings) -> dict[str, str]:
    return {
        "condition_numeric": _condition_score(settings),
        "is_excellent_condition": _is_in("condition", "new", "like new", "excellent"),
        "is_poor_condition": _is_in("condition", "poor", "salvage"),
        "needs_work": _is_in("condition", "fair", "poor", "salvage"),
    }


def fuel_group(_: FeatureSettings) -> dict[str, str]:
    return {
        **{
            f"is_{fuel}": _is_in("fuel", fuel)
            for fuel in ("electric", "hybrid", "diesel", "gas")
        },
        "is_alternative_fuel": _is_in("fuel", "electric", "hybrid"),
        "is_premium_fuel": _is_in("fuel", "electric", "hybrid", "diesel"),
    }


def transmission_group(_: FeatureSettings) -> dict[str, str]:
    return {
        "is_manual": _is_in("transmission", "manual"),
        "is_automatic": _is_in("transmission", "automatic"),
        "is_other_transmission": "NOT " + _is_in("transmission", "manual", "automatic"),
    }


def title_group(_: FeatureSettings) -> dict[str, str]:
    return {
        "has_clean_title": _is_in("title_status", "clean"),
        "has_lien": _is_in("title_status", "lien"),
        "is_salvage": _is_in("title_status", "salvage"),
        "title_issues": _is_in("title_status", "lien", "salvage", "rebuilt"),
    }


def interaction_group(settings: FeatureSettings) -> dict[str, str]:
    is_luxury = f"double({_is_in('manufacturer', *LUXURY_BRANDS)})"
    return {
        "luxury_age_interaction": f"{is_luxury} * {vehicle_age(settings)}",
        "luxury_mileage_interaction": f"{is_luxury} * {_mileage_per_year(settings)}",
        "condition_age_interaction": f"{_condition_score(settings)} * {vehicle_age(settings)}",
    }


# The order of the groups determines the feature order.
FEATURE_GROUPS: Mapping[str, FeatureGroup] = {
    "temporal": age_group,
    "odometer": mileage_group,
    "manufacturer": brand_group,
    "vehicle_type": body_group,
    "condition": condition_group,
    "fuel": fuel_group,
    "transmission": transmission_group,
    "title_status": title_group,
    "interactions": interaction_group,
}
