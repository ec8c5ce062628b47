"""Check that sketch-based queries match the exact results within their documented error bounds."""

import numpy as np
import pytest

from tests.support import collect_rows, run_sql
from tierline.queries.exploration import approx_price_medians
from tierline.queries.inputs_sql import FEATURES, SPLIT_CTES
from tierline.queries.listings import approx_feature_redundancy
from tierline.queries.preparation import approx_scaler_fit


@pytest.fixture(scope="module", params=["small_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def gold(data_dir):
    return (
        run_sql(f"WITH {SPLIT_CTES} FROM dealt", data_dir)
        .to_pandas()
        .assign(everything="all")
    )


def is_approx_quantile(estimate, values, quantile):
    """Return whether the rank error is within 1%. Spark and DuckDB logarithms may differ in the last digit."""
    tolerance = 1e-12 * abs(estimate)
    return (
        np.mean(values < estimate - tolerance) <= quantile + 0.01
        and np.mean(values > estimate + tolerance) <= 1.01 - quantile
    )


def test_approx_price_medians_within_error_bounds(spark, data_dir, gold):
    labels = {
        1: "1 <=30k",
        2: "2 30-60k",
        3: "3 60-100k",
        4: "4 100-150k",
        5: "5 >150k",
    }
    bands = gold.mileage_category_numeric.map(labels)
    dimensions = {
        "all": gold.everything,
        "state": gold.state,
        "brand": gold.manufacturer,
        "mileage_band": bands,
    }
    groups = {
        (name, item): prices
        for name, group_key in dimensions.items()
        for item, prices in gold.price.groupby(group_key)
    }
    estimates = {
        (row["dimension"], row["item"]): row
        for row in collect_rows(approx_price_medians(spark, data_dir))
    }
    assert estimates.keys() == groups.keys()
    for key, prices in groups.items():
        assert estimates[key]["n_rows"] == len(prices) and is_approx_quantile(
            estimates[key]["median_price"], prices, 0.5
        )


def test_approx_feature_redundancy_within_error_bounds(spark, data_dir, gold):
    groups = {
        tier: rows[list(FEATURES)]
        for group_key in ("tier", "everything")
        for tier, rows in gold.groupby(group_key)
    }
    estimates = {
        row["tier"]: row
        for row in collect_rows(approx_feature_redundancy(spark, data_dir))
    }
    assert estimates.keys() == groups.keys()
    for tier, rows in groups.items():
        actual = estimates[tier]
        assert actual["n_rows"] == len(rows)
        assert actual["distinct_signatures"] == pytest.approx(
            len(rows.drop_duplicates()), rel=0.02
        )
        assert actual["redundancy_pct"] == pytest.approx(
            100 - 100 * actual["distinct_signatures"] / len(rows)
        )


def test_approx_scaler_fit_within_error_bounds(spark, data_dir, gold):
    estimates = {
        row["feature"]: row for row in collect_rows(approx_scaler_fit(spark, data_dir))
    }
    assert estimates.keys() == FEATURES.keys()
    for feature, actual in estimates.items():
        values = gold[feature][gold.split == "train"]
        assert actual["n_values"] == values.count()
        if not actual["n_values"]:
            assert list(actual.values())[2:] == [None] * 5
            continue
        assert is_approx_quantile(actual["fill_value"], values.dropna(), 0.5)
        for name, quantile in (("q1", 0.25), ("centre", 0.5), ("q3", 0.75)):
            assert is_approx_quantile(
                actual[name], values.fillna(actual["fill_value"]), quantile
            )
        assert actual["q1"] <= actual["centre"] <= actual["q3"]
        assert actual["scale"] == (actual["q3"] - actual["q1"] or 1)
