"""Exploratory price analysis queries over ``listings``."""

from pyspark.sql import DataFrame, SparkSession

from tierline.operators import exploration
from tierline.plans.exploration import explore
from tierline.queries.inputs import create_lake, load_silver
from tierline.sources.tables import read_table


def price_summary_by_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts and price statistics before and after cleaning."""
    return exploration.summarise_prices(
        read_table(spark, data_dir, "listings"), load_silver(spark, data_dir)
    )


def tier_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cleaned listings in each price tier."""
    return exploration.count_tiers(load_silver(spark, data_dir))


def missingness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the raw columns by null count, highest first."""
    return exploration.profile_missingness(read_table(spark, data_dir, "listings"))


def price_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation of price with age, mileage and model year."""
    return exploration.correlate_with_price(load_silver(spark, data_dir))


def depreciation_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the median price by vehicle age."""
    return exploration.compute_depreciation_curve(load_silver(spark, data_dir))


def mileage_band_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the median price by mileage band."""
    return exploration.summarise_mileage_band_prices(load_silver(spark, data_dir))


def brand_price_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise prices for every brand and rank the 15 most expensive high-volume brands."""
    return exploration.rank_brands(load_silver(spark, data_dir))


def top_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 states with the most cleaned listings."""
    return exploration.rank_states(load_silver(spark, data_dir))


def approx_price_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate median prices for each state, brand and mileage band in a single scan."""
    return exploration.estimate_median_prices(load_silver(spark, data_dir))


def exploration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all of this module's exact metrics in one table, computed from the stored layers."""
    return explore(create_lake(spark, data_dir, with_gold=False))
