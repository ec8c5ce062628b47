"""Exploratory data analysis of a lake, combined into a single long-format table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType

from tierline.functions.sql import inline, literal, struct
from tierline.operators import exploration
from tierline.session import map_concurrently
from tierline.settings import DEFAULTS, Settings
from tierline.sources.lake import Lake
from tierline.sources.schemas import LISTING_COLUMNS


def _unpivot_metrics(section: str, key_col: str | None, df: DataFrame) -> DataFrame:
    """Unpivot the numeric columns other than ``key_col`` into one row per input row and metric."""
    numeric_cols = [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    item_expr = (
        f"format_number({key_col}, '0.{'#' * 30}')"
        if key_col in numeric_cols
        else key_col or "'all'"
    )
    metrics_expr = inline(
        struct(metric=literal(name), value=f"double({name})")
        for name in numeric_cols
        if name != key_col
    )
    return df.selectExpr(
        f"{literal(section)} AS section", f"{item_expr} AS item", metrics_expr
    )


def explore(lake: Lake, settings: Settings = DEFAULTS) -> DataFrame:
    """Profile the stored bronze and silver layers, returning ``section``, ``item``, ``metric`` and ``value``."""
    bronze = lake.bronze.read().selectExpr(*LISTING_COLUMNS)
    silver = lake.silver.read()
    sections = [
        (
            "price_summary_by_layer",
            "layer",
            lambda: exploration.summarise_prices(bronze, silver),
        ),
        (
            "tier_distribution",
            "tier",
            lambda: exploration.count_tiers(silver, settings),
        ),
        (
            "missingness_profile",
            "column_name",
            lambda: exploration.profile_missingness(bronze),
        ),
        ("price_correlations", None, lambda: exploration.correlate_with_price(silver)),
        (
            "depreciation_curve",
            "age",
            lambda: exploration.compute_depreciation_curve(silver, settings).filter(
                "on_curve"
            ),
        ),
        (
            "mileage_band_prices",
            "mileage_band",
            lambda: exploration.summarise_mileage_band_prices(silver, settings),
        ),
        (
            "brand_price_ranking",
            "brand",
            lambda: exploration.rank_brands(silver, settings).filter("top_rank > 0"),
        ),
        ("top_states", "state", lambda: exploration.rank_states(silver)),
    ]
    section_dfs = map_concurrently(
        lake.spark,
        lambda section: _unpivot_metrics(*section[:2], section[2]()),
        sections,
    )
    return reduce(DataFrame.union, section_dfs)
