"""Check range-partitioned windows against brute force, using ranges small enough to split each group many times."""

import random
import statistics

import pytest

from tests.support import assert_same_rows, collect_rows
from tierline.functions.sql import columns
from tierline.operators.ordering import with_running_totals, with_lag
from tierline.operators.quantiles import median, rank_distinct_values
from tierline.sources.tables import from_records

RANGE_SIZES = [20, 10**6]


@pytest.fixture(scope="module")
def records():
    rng = random.Random(1)
    sort_keys = [
        float("-inf"),
        float("inf"),
        0.0,
        *(rng.lognormvariate(0, 9) - 1 for _ in range(400)),
    ]
    return [
        {
            "key": rng.choice(["hot", "hot", "hot", None, f"rare {rng.randrange(40)}"]),
            "place": sort_key,
            "amount": rng.randrange(5),
            "value": rng.choice([None, 7.0, 7.0, -0.0, rng.gauss(0, 50)]),
        }
        for sort_key in sort_keys
    ]


@pytest.fixture(scope="module")
def table(spark, records):
    return from_records(
        spark, records, "key string, place double, amount bigint, value double"
    )


@pytest.mark.parametrize("range_rows", RANGE_SIZES)
@pytest.mark.parametrize("descending", [False, True])
def test_running_totals(table, records, range_rows, descending):
    sign = -1 if descending else 1

    def build_expected_row(row):
        group = [other for other in records if other["key"] == row["key"]]
        running_total = sum(
            other["amount"]
            for other in group
            if sign * other["place"] <= sign * row["place"]
        )
        return {
            **row,
            "running_amount": running_total,
            "total_amount": sum(other["amount"] for other in group),
        }

    totals_df = with_running_totals(
        table, ["key"], "place", ["amount"], descending, range_rows
    )
    assert_same_rows(collect_rows(totals_df), list(map(build_expected_row, records)))


@pytest.mark.parametrize("range_rows", RANGE_SIZES)
def test_lag(table, records, range_rows):
    def build_expected_row(row):
        preceding = [
            other["place"]
            for other in records
            if other["key"] == row["key"] and other["place"] < row["place"]
        ]
        return {**row, "previous": {"place": max(preceding)} if preceding else None}

    lagged_df = with_lag(table, ["key"], "place", ["place"], range_rows)
    assert_same_rows(collect_rows(lagged_df), list(map(build_expected_row, records)))


@pytest.mark.parametrize("range_rows", RANGE_SIZES)
def test_exact_medians(table, records, range_rows):
    def build_expected_row(key):
        values = [
            row["value"]
            for row in records
            if row["key"] == key and row["value"] is not None
        ]
        return {"key": key, "middle": statistics.median(values) if values else None}

    medians_df = (
        rank_distinct_values(table, ["key"], "value", range_rows)
        .groupBy("key")
        .agg(*columns(middle=median("value")))
    )
    assert_same_rows(
        collect_rows(medians_df),
        [build_expected_row(key) for key in {row["key"] for row in records}],
    )
