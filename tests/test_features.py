import pytest

from tests.support import create_df, make_listing, collect_rows
from tierline.errors import ContractViolation
from tierline.functions.features import FEATURE_GROUPS, FLAG_PREFIXES
from tierline.operators.features import (
    audit_features,
    define_features,
    derive_features,
    feature_names,
    build_gold_rows,
)
from tierline.settings import DEFAULTS


def collect_gold_rows(spark, *overrides, settings=DEFAULTS):
    listings_df = create_df(
        spark,
        "listings",
        [make_listing(n, **override) for n, override in enumerate(overrides)],
    )
    return collect_rows(build_gold_rows(listings_df, settings).orderBy("id"))


def test_boundary_price_maps_to_lower_tier_and_does_not_affect_features(spark):
    rows = collect_gold_rows(
        spark, *({"price": price} for price in (8000, 8000.01, 20000, 40000, 40001))
    )
    assert [row.pop("price_tier") for row in rows] == [
        "Budget",
        "Mid-Range",
        "Mid-Range",
        "Premium",
        "Luxury",
    ]
    assert all({**row, "id": "0"} == rows[0] for row in rows)


def test_future_model_year_clips_age_to_zero(spark):
    (row,) = collect_gold_rows(spark, {"year": 2022, "odometer": 1200})
    assert (row["vehicle_age"], row["mileage_per_year"], row["is_new"]) == (0, 1200, 1)


def test_categories_are_normalised_and_nulls_match_no_category(spark):
    dirty_row, null_row = collect_gold_rows(
        spark,
        {"manufacturer": "\xa0HONDA\t", "condition": " Like New"},
        dict.fromkeys(
            [
                "manufacturer",
                "condition",
                "fuel",
                "transmission",
                "title_status",
                "type",
            ]
        ),
    )
    assert (
        dirty_row["is_reliable"],
        dirty_row["brand_tier_numeric"],
        dirty_row["condition_numeric"],
    ) == (1, 2, 5)
    assert (
        null_row["is_gas"],
        null_row["brand_tier_numeric"],
        null_row["is_other_transmission"],
    ) == (0, 1, 1)
    null_features = {name for name, value in null_row.items() if value is None}
    assert null_features == {"condition_numeric", "condition_age_interaction"}


def test_thresholds_are_read_from_settings(spark):
    overrides = {
        "features.current_year": 2030,
        "features.condition_scale.worn": 1.5,
        "tier_edges": [1, 2, 3],
    }
    (row,) = collect_gold_rows(
        spark, {"condition": "worn"}, settings=DEFAULTS.override(overrides)
    )
    assert row["condition_numeric"] == 1.5
    assert (row["vehicle_age"], row["is_old"], row["price_tier"]) == (15, 1, "Luxury")


def test_accepts_custom_feature_groups_and_rejects_duplicate_names(spark):
    groups = {**FEATURE_GROUPS, "own": lambda _: {"is_bus": "type = 'bus'"}}
    (row,) = collect_rows(
        derive_features(
            create_df(spark, "listings", [make_listing(1, type="Bus")]),
            [],
            groups=groups,
        )
    )
    assert (len(row), row["is_bus"]) == (50, 1)
    with pytest.raises(ContractViolation, match="is_gas"):
        define_features(
            groups={**FEATURE_GROUPS, "again": lambda _: {"is_gas": "true"}}
        )


@pytest.mark.parametrize("column", ["price", "log_price", "price_category"])
def test_rejects_gold_with_price_column(spark, column):
    gold_df = build_gold_rows(create_df(spark, "listings", [make_listing(1)]))
    with pytest.raises(ContractViolation, match=column):
        feature_names(gold_df.selectExpr("*", f"1D AS {column}"))


def test_audit_detects_division_by_zero_from_unclipped_age(spark):
    settings = DEFAULTS.override({"features.clip_negative_age": False})
    gold_df = build_gold_rows(
        create_df(spark, "listings", [make_listing(1, year=2022, condition=None)]),
        settings,
    )
    failed = {
        row["feature"]
        for row in collect_rows(audit_features(gold_df).filter("NOT passed"))
    }
    assert failed == {
        "mileage_per_year",
        "low_mileage_for_age",
        "high_mileage_for_age",
        "luxury_mileage_interaction",
    }


def test_feature_has_flag_prefix_iff_boolean(spark):
    rules = [
        rule
        for group in FEATURE_GROUPS.values()
        for rule in group(DEFAULTS.features).items()
    ]
    select_exprs = [f"{expression} AS {name}" for name, expression in rules]
    dtypes = create_df(spark, "listings", []).selectExpr(*select_exprs).dtypes
    assert all(
        (dtype == "boolean") == name.startswith(FLAG_PREFIXES) for name, dtype in dtypes
    )
