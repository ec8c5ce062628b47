"""Apply feature definitions to listings and requests, and audit the resulting features."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from tierline.errors import ContractViolation
from tierline.functions.features import FEATURE_GROUPS, NULLABLE_FEATURES, FeatureGroup
from tierline.functions.sql import alias_exprs, array, columns, is_finite, is_in
from tierline.functions.text import normalise_category
from tierline.functions.tiers import price_to_tier_code, tier_code, tier_name
from tierline.settings import DEFAULTS, FeatureSettings, Settings
from tierline.sources.schemas import CATEGORY_COLUMNS
from tierline.sources.tables import from_records

# Columns that would cause target leakage.
FORBIDDEN_COLUMNS = ("price", "log_price", "price_category")

# Non-feature columns in the gold table and its splits.
_METADATA_COLUMNS = ("id", "price_tier", "tier_code", "split", "fold")


class Feature(NamedTuple):
    name: str
    group: str
    expression: str


def define_features(
    settings: FeatureSettings = DEFAULTS.features,
    groups: Mapping[str, FeatureGroup] = FEATURE_GROUPS,
) -> list[Feature]:
    """Return the feature definitions of all groups, in order. Raises ``ContractViolation`` on duplicate names."""
    features = [
        Feature(name, group, f"double({expression})")
        for group, build_exprs in groups.items()
        for name, expression in build_exprs(settings).items()
    ]
    duplicates = [
        name
        for name, count in Counter(feature.name for feature in features).items()
        if count > 1
    ]
    if duplicates:
        raise ContractViolation(
            f"more than one feature group produces {', '.join(duplicates)}"
        )
    return features


def derive_features(
    vehicles: DataFrame,
    keep_cols: Sequence[str],
    settings: FeatureSettings = DEFAULTS.features,
    groups: Mapping[str, FeatureGroup] = FEATURE_GROUPS,
) -> DataFrame:
    """Return ``keep_cols`` followed by the features derived from year, odometer and the six category columns."""
    category_exprs = {
        name: normalise_category(f"coalesce({name}, '')") for name in CATEGORY_COLUMNS
    }
    normalised_df = vehicles.selectExpr(
        *keep_cols, "year", "odometer", *alias_exprs(**category_exprs)
    )
    return normalised_df.selectExpr(
        *keep_cols,
        *(
            f"{feat.expression} AS {feat.name}"
            for feat in define_features(settings, groups)
        ),
    )


def build_gold_rows(silver: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return features, ``price_tier`` and ``id`` per clean listing. Rows priced <= 0 have no tier and are dropped."""
    priced_df = silver.filter("price > 0")
    labelled_df = priced_df.selectExpr(
        "*",
        f"{tier_name(price_to_tier_code('price', settings.tier_edges))} AS price_tier",
    )
    features_df = derive_features(labelled_df, ["price_tier", "id"], settings.features)
    return features_df.selectExpr(*feature_names(features_df), "price_tier", "id")


def feature_names(gold: DataFrame) -> list[str]:
    """Return the gold feature column names, in order. Raises ``ContractViolation`` if any leaks the target."""
    names = [name for name in gold.columns if name not in _METADATA_COLUMNS]
    leakage_cols = [name for name in names if name in FORBIDDEN_COLUMNS]
    if leakage_cols:
        raise ContractViolation(f"gold must not hold {', '.join(leakage_cols)}")
    return names


def require_features(df: DataFrame, expected: Sequence[str]) -> None:
    present = set(df.columns)
    missing = [name for name in expected if name not in present]
    if missing:
        raise ContractViolation(f"expected features are missing: {', '.join(missing)}")


def feature_array(df: DataFrame, expected: Sequence[str]) -> str:
    """Return a SQL array of the ``expected`` features, in order. Raises ``ContractViolation`` if ``df`` lacks any."""
    require_features(df, expected)
    return array(expected)


def with_tier_code(gold: DataFrame) -> DataFrame:
    return gold.selectExpr("*", f"{tier_code('price_tier')} AS tier_code")


def audit_features(
    gold: DataFrame, settings: FeatureSettings = DEFAULTS.features
) -> DataFrame:
    """Report each feature's group, null count, minimum and maximum. Only condition-derived features may be null."""
    features = define_features(settings)
    group_sizes = Counter(feature.group for feature in features)
    manifest = from_records(
        gold.sparkSession,
        (
            {
                "index": index,
                "feature": feat.name,
                "feature_group": feat.group,
                "group_size": group_sizes[feat.group],
            }
            for index, feat in enumerate(features)
        ),
        "index int, feature string, feature_group string, group_size int",
    )
    feature_stats = (
        gold.selectExpr(
            f"posexplode({feature_array(gold, [feat.name for feat in features])}) AS (index, value)"
        )
        .groupBy("index")
        .agg(
            *columns(
                n_rows="count(*)",
                n_null="count_if(value IS NULL)",
                n_not_finite=f"count_if(value IS NOT NULL AND NOT {is_finite('value')})",
                min_value="min(value)",
                max_value="max(value)",
            )
        )
    )
    return (
        manifest.join(feature_stats, "index", "left")
        .fillna(0, ["n_rows", "n_null", "n_not_finite"])
        .selectExpr(
            "feature",
            "index + 1 AS position",
            *(
                "feature_group",
                "group_size",
                "n_rows",
                "n_null",
                "n_not_finite",
                "min_value",
                "max_value",
            ),
            f"n_not_finite = 0 AND (n_null = 0 OR {is_in('feature', NULLABLE_FEATURES)}) AS passed",
        )
    )
