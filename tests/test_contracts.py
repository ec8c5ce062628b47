"""Tests that strict validation accepts valid data and raises descriptive errors for contract violations."""

import pytest

from tests.support import create_df, make_listing, collect_rows
from tierline.errors import ContractViolation
from tierline.operators.facts import check_facts, enforce_facts
from tierline.operators.outcomes import enforce_labels
from tierline.operators.rules import (
    RAW_CONTRACT,
    enforce_contract,
    report_violations,
    silver_contract,
)
from tierline.queries.deliveries import raw_rule_violations
from tierline.queries.evaluation import tier_label_check
from tierline.queries.listings import declared_facts_check, silver_rule_report
from tierline.queries.preparation import tier_quota_sample
from tierline.settings import DEFAULTS
from tierline.sources.tables import read_table


def test_raw_contract_accepts_outliers_that_silver_rejects(spark):
    outlier_df = create_df(
        spark, "listings", [make_listing(1, price=3.7e9, odometer=9e5, year=2023.0)]
    )
    enforce_contract(outlier_df.selectExpr("*", "'a.csv' AS file_name"), RAW_CONTRACT)
    with pytest.raises(ContractViolation) as exc_info:
        enforce_contract(outlier_df, silver_contract())
    for message in (
        "price in_range: 1 rows",
        "3700000000.0",
        "odometer in_range",
        "year in_range",
    ):
        assert message in str(exc_info.value)


def test_raw_contract_detects_shifted_columns(spark):
    shifted_df = create_df(
        spark, "listings", [make_listing(n, year=3.0) for n in range(12)]
    )
    with pytest.raises(
        ContractViolation, match=r"year in_range: 12 rows.*values \[(3\.0, ){9}3\.0\]"
    ):
        enforce_contract(
            shifted_df.selectExpr("*", "'a.csv' AS file_name"), RAW_CONTRACT
        )


def test_unique_check_reports_all_rows_with_duplicate_id(spark):
    df = create_df(
        spark,
        "listings",
        [
            make_listing(1),
            make_listing(1),
            make_listing(2),
            make_listing(3, id=None),
            make_listing(4, id=None),
        ],
    )
    violations = collect_rows(
        report_violations(df, silver_contract()).filter("NOT passed")
    )
    assert {row["check_name"]: row["example_ids"] for row in violations} == {
        "unique": ["1", "1"],
        "not_null": [None, None],
    }


def test_silver_contract_respects_quality_settings(spark):
    df = create_df(spark, "listings", [make_listing(1)])
    enforce_contract(df, silver_contract())
    with pytest.raises(ContractViolation, match="price in_range"):
        enforce_contract(
            df, silver_contract(DEFAULTS.override({"quality.price.high": 9000}).quality)
        )


def test_tolerance_applies_only_to_percentage_facts(spark):
    listings_df = create_df(
        spark,
        "listings",
        [make_listing(1), make_listing(1, year=None), make_listing(2, size="compact")],
    )
    cases = [
        ("raw", "size_null_pct", 66.77, True),
        ("raw", "year_null_pct", 33.44, False),
        ("raw", "rows", 3.05, False),
        ("raw", "duplicate_ids", 1, True),
        ("post_dropna", "duplicate_ids", 0, True),
        ("raw", "wheels", 4, False),
    ]
    facts_df = create_df(
        spark,
        "declared_facts",
        [dict(zip(("basis", "fact", "expected"), case)) for case in cases],
    )
    results = {
        (row["basis"], row["fact"]): row["passed"]
        for row in collect_rows(check_facts(listings_df, facts_df))
    }
    assert results == {(basis, fact): passed for basis, fact, _, passed in cases}
    with pytest.raises(
        ContractViolation,
        match=r"(?s)rows: expected 3.05, observed 3.0.*not measured.*year_null_pct",
    ):
        enforce_facts(listings_df, facts_df)


def test_error_lists_unknown_labels(spark, odd_dir):
    scores_df = read_table(spark, odd_dir, "model_scores")
    enforce_labels(scores_df.filter("model_name = 'twin a'"), "predicted_tier")
    with pytest.raises(
        ContractViolation, match=r"4 labels.*\[None, '2', 'Premium ', 'budget'\]"
    ):
        enforce_labels(scores_df, "predicted_tier")


def test_raw_contract_allows_duplicate_ids_across_files(spark):
    df = create_df(
        spark,
        "listings",
        [make_listing(1, region="a.csv"), make_listing(1, region="b.csv")],
    )
    enforce_contract(df.withColumnRenamed("region", "file_name"), RAW_CONTRACT)


@pytest.mark.parametrize(
    ("query", "message"),
    [
        (raw_rule_violations, "id unique: 3 rows"),
        (silver_rule_report, "state not_null: 2 rows"),
        (declared_facts_check, "raw Rows"),
        (tier_label_check, "'budget'"),
        (tier_quota_sample, "of 1295"),
    ],
)
def test_strict_queries_raise_on_edge_case_tables(spark, odd_dir, query, message):
    with pytest.raises(ContractViolation, match=message):
        query(spark, odd_dir, strict=True)
