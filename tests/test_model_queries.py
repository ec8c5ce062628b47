"""Tests for the built-in model queries: columns, keys, scores and consistency across queries."""

import inspect

import numpy as np
import pytest

from tests.support import confusion_counts, macro_f1, collect_rows
from tierline.functions.tiers import TIERS
from tierline.queries import deliveries, requests
from tierline.queries.catalogue import QUERIES
from tierline.settings import DEFAULTS

SETTINGS = DEFAULTS.with_round_budget(5).override({"models.random_forest.n_trees": 10})


def assert_valid_probabilities(probabilities, predicted_tiers):
    probabilities = np.array(probabilities)
    assert probabilities.min() >= 0 and probabilities.sum(axis=1) == pytest.approx(1)
    assert [TIERS[code] for code in probabilities.argmax(axis=1)] == predicted_tiers


def test_query_default_settings_match_cli_defaults():
    settings_params = [
        inspect.signature(query).parameters.get("settings")
        for query in QUERIES.values()
    ]
    assert [parameter.default for parameter in settings_params if parameter] == [
        DEFAULTS
    ] * 12


def test_all_accepted_requests_are_scored_and_newer_vehicles_get_higher_tiers(
    spark, small_dir
):
    years = dict(
        requests.request_validation(spark, small_dir)
        .filter("accepted")
        .select("request_id", "year")
        .collect()
    )
    rows = collect_rows(requests.score_requests_batch(spark, small_dir))
    assert sorted(row["request_id"] for row in rows) == sorted(years)
    probabilities = [
        [entry["probability"] for entry in row["probabilities"]] for row in rows
    ]
    assert_valid_probabilities(probabilities, [row["tier"] for row in rows])
    assert [row["confidence"] for row in rows] == list(map(max, probabilities))
    year, code = np.array(
        [(years[row["request_id"]], TIERS.index(row["tier"])) for row in rows]
    ).T
    assert code[year >= 2018].mean() > code[(year >= 2000) & (year <= 2010)].mean() + 1


def test_triage_scores_every_clean_listing_in_its_split(spark, small_dir, examples):
    rows = collect_rows(requests.listing_price_triage(spark, small_dir))
    expected = [
        (row["id"], row["split"], TIERS[row["tier_code"]])
        for row in collect_rows(examples.rows)
    ]
    assert sorted(
        (row["id"], row["split"], row["asking_tier"]) for row in rows
    ) == sorted(expected)
    assert_valid_probabilities(
        [row["probabilities"] for row in rows], [row["predicted_tier"] for row in rows]
    )
    test_rows = [
        row | {"true_tier": row["asking_tier"]}
        for row in rows
        if row["split"] == "test"
    ]
    assert macro_f1(confusion_counts(test_rows)) >= 0.45


def test_layer_size_report_covers_the_only_valid_file(spark, odd_dir):
    rows = collect_rows(deliveries.layer_size_report(spark, odd_dir))
    sizes = [(row["layer"], row["n_rows"], row["state_partitions"]) for row in rows]
    assert sizes == [("bronze", 32, None), ("silver", 29, 3), ("gold", 29, None)]
    for row in rows:
        assert row["size_reduction_pct"] == pytest.approx(
            100 * (1 - row["layer_bytes"] / row["csv_bytes"]), abs=0.005
        )
