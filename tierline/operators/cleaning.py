"""The three data quality filters that turn raw listings into clean ones."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tierline.functions.sql import between
from tierline.settings import DEFAULTS, QualitySettings
from tierline.sources.schemas import SILVER_COLUMNS
from tierline.sources.tables import nan_as_null


@dataclass(frozen=True)
class CleaningFilter:
    stage: str
    keeps: str
    reason: str


def get_cleaning_filters(
    quality: QualitySettings = DEFAULTS.quality,
) -> tuple[CleaningFilter, ...]:
    return (
        CleaningFilter(
            "drop_null_year_odometer",
            "year IS NOT NULL AND odometer IS NOT NULL AND NOT isnan(year) AND NOT isnan(odometer)",
            "age and mileage carry most of the signal and are never made up",
        ),
        CleaningFilter(
            "drop_invalid_price",
            between("price", quality.price),
            f"a price outside {quality.price} is a placeholder or a typing error",
        ),
        CleaningFilter(
            "apply_quality_gates",
            f"{between('year', quality.year)} AND {between('odometer', quality.odometer)} AND state != ''",
            f"a listing needs a state, a year in {quality.year} and an odometer in {quality.odometer}",
        ),
    )


def is_clean(quality: QualitySettings = DEFAULTS.quality) -> str:
    return " AND ".join(
        row_filter.keeps for row_filter in get_cleaning_filters(quality)
    )


def clean_listings(
    listings: DataFrame, quality: QualitySettings = DEFAULTS.quality
) -> DataFrame:
    """Apply the cleaning filters and select the silver columns.

    Only the coordinates can still be NaN after filtering, so only they need NaN replaced with null.
    """
    return nan_as_null(
        listings.filter(is_clean(quality)).selectExpr(*SILVER_COLUMNS), ["lat", "long"]
    )


def remaining_row_aggregates(quality: QualitySettings = DEFAULTS.quality) -> list[str]:
    """Build SQL aggregates that count the rows before the first filter and after each filter."""
    filters = get_cleaning_filters(quality)
    conditions = [
        " AND ".join(row_filter.keeps for row_filter in filters[: i + 1])
        for i in range(len(filters))
    ]
    return ["count(*)", *(f"count_if({condition})" for condition in conditions)]


def count_rows_per_filter(
    listings: DataFrame, quality: QualitySettings = DEFAULTS.quality
) -> list[tuple[CleaningFilter, int, int]]:
    """Return each filter with its input and output row counts, computed in a single scan of four columns."""
    counts = listings.selectExpr(*remaining_row_aggregates(quality)).first()
    return list(zip(get_cleaning_filters(quality), counts, counts[1:]))
