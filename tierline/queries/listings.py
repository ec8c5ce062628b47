"""Data quality checks, layer builds and feature queries for ``listings``."""

from pyspark.sql import DataFrame, SparkSession

from tierline.functions.features import FEATURE_GROUPS
from tierline.operators import facts, rules
from tierline.operators.features import audit_features, derive_features
from tierline.operators.redundancy import estimate_redundancy
from tierline.plans.diagnosis import diagnose_row_loss
from tierline.queries.inputs import gold_of, create_lake, load_silver
from tierline.sources.lake import Lake
from tierline.sources.tables import read_table


def raw_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the summary statistics that fingerprint the raw listings dataset."""
    return facts.summarise_delivery(read_table(spark, data_dir, "listings"))


def declared_facts_check(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Compare each declared fact with its observed value in the listings. If ``strict``, raise on a failed check."""
    listings_df = read_table(spark, data_dir, "listings")
    declared_df = read_table(spark, data_dir, "declared_facts")
    if strict:
        facts.enforce_facts(listings_df, declared_df)
    return facts.check_facts(listings_df, declared_df)


def silver_rule_report(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Validate the raw listings against the silver contract. If ``strict``, raise on a failed check."""
    listings_df = read_table(spark, data_dir, "listings")
    if strict:
        rules.enforce_contract(listings_df, rules.silver_contract())
    return rules.report_violations(listings_df, rules.silver_contract())


def duplicate_listing_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of duplicate listings that differ only in ID, URL and image URL."""
    return facts.find_duplicate_groups(read_table(spark, data_dir, "listings"))


def row_loss_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many rows would remain after dropping those with nulls or out-of-range prices."""
    return diagnose_row_loss(Lake.fresh(spark), read_table(spark, data_dir, "listings"))


def silver_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver layer and read it back."""
    return create_lake(spark, data_dir, with_gold=False).silver.read()


def gold_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver and gold layers and read gold back."""
    return create_lake(spark, data_dir).gold.read()


def _derive_feature_groups(
    spark: SparkSession, data_dir: str, *names: str
) -> DataFrame:
    return derive_features(
        load_silver(spark, data_dir),
        ["id"],
        groups={name: FEATURE_GROUPS[name] for name in names},
    )


def features_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the age and decade features for each cleaned listing."""
    return _derive_feature_groups(spark, data_dir, "temporal")


def features_mileage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the total and per-year mileage features for each cleaned listing."""
    return _derive_feature_groups(spark, data_dir, "odometer")


def features_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the brand tier, reliability and origin features for each cleaned listing."""
    return _derive_feature_groups(spark, data_dir, "manufacturer")


def features_body_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the body style and condition features for each cleaned listing."""
    return _derive_feature_groups(spark, data_dir, "vehicle_type", "condition")


def features_fuel_transmission_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the fuel, transmission and title status flags for each cleaned listing."""
    return _derive_feature_groups(
        spark, data_dir, "fuel", "transmission", "title_status"
    )


def features_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the brand-age, brand-mileage and condition-age interaction features for each cleaned listing."""
    return _derive_feature_groups(spark, data_dir, "interactions")


def feature_manifest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each feature's group, null count, minimum and maximum."""
    return audit_features(gold_of(spark, data_dir))


def approx_feature_redundancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct feature vectors in the cleaned listings, per tier and overall."""
    return estimate_redundancy(gold_of(spark, data_dir))
