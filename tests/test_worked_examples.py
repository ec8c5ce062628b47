"""Test queries on small synthetic datasets against hand-calculated expected values."""

import json

import pytest

from tests import odd_tables
from tests.support import HEADER, make_listing, make_export_lines
from tierline.functions.tiers import TIERS
from tierline.queries import deliveries, evaluation, exploration, runs

BUDGET, MID_RANGE, PREMIUM, LUXURY = TIERS

# Listings 1-4 are the test split and 5-7 the train split; 5 and 6 are reposts of 1, and 8 is dropped during cleaning.
LISTINGS = [
    make_listing(1, price=8000, year=2001, odometer=150_000),
    make_listing(2, price=10_000, year=2011, odometer=60_000, state="tx"),
    make_listing(3, price=22_000, year=2021, odometer=30_000, manufacturer=" BMW"),
    make_listing(
        4, price=80_000, year=2022, odometer=0, manufacturer="bmw", state="tx"
    ),
    make_listing(5, price=9000, year=2001, odometer=150_000),
    make_listing(6, price=9001, year=2001, odometer=150_000, state="TX"),
    make_listing(7, price=1999, year=1989, odometer=200_000, manufacturer=None),
    make_listing(8, price=0, year=None),
]
# (listing ID, predicted tier index, probabilities) for a model that misclassifies only listing 1.
CAREFUL_MODEL_SCORES = [
    (1, 1, [0.3, 0.7, 0, 0]),
    (2, 1, [0.4, 0.6, 0, 0]),
    (3, 2, [0, 0, 1, 0]),
    (4, 3, [0, 0, 0, 1]),
]
SCORES = [
    *(("careful", "test", *score) for score in CAREFUL_MODEL_SCORES),
    *(("careful", "train", listing_id, 1, None) for listing_id in (5, 6, 7)),
    *(("gloomy", "test", listing_id, 0, None) for listing_id in (1, 2, 8)),
]
# (run_id, stage, rows_in, rows_out); every run declares 100 rows.
LINEAGE_ROWS = [
    (1, "ingest_bronze", 100, 75),
    (1, "drop_invalid_price", 75, 25),
    (2, "ingest_bronze", 90, 60),
    (2, "build_gold", 61, None),
    (2, "build_gold", 0, 0),
]
MODEL_ENTRY = {
    "model": "m",
    "macro_f1": 0.5,
    "ordinal": {"tier_mae": 2},
    "per_class": [{"class": LUXURY, "recall": 0.25}],
}
REPORT = {"models": [MODEL_ENTRY]}
COMMAS = "," * 25

WORKED_EXAMPLES = {
    runs.lineage_drop_guard: [
        (0, 1, "ingest_bronze", 25, 25, False, "ok", False),
        (1, 1, "drop_invalid_price", 50, 66.6667, True, "ok", False),
        (2, 2, "ingest_bronze", 30, 33.3333, False, "violation", True),
        (3, 2, "build_gold", None, None, False, "unreported", True),
        (4, 2, "build_gold", 0, 0, False, "ok", True),
    ],
    runs.lineage_chain_check: [
        (2, 2, "ingest_bronze", None, "wrong_start", 90, 100, -10),
        (3, 2, "build_gold", "ingest_bronze", "gap", 61, 60, 1),
        (4, 2, "build_gold", "build_gold", "gap", 0, None, None),
    ],
    runs.reported_metrics: [
        (1, "m", LUXURY, "recall", 0.25),
        (1, "m", None, "macro_f1", 0.5),
        (1, "m", None, "tier_mae", 2),
    ],
    deliveries.csv_dialect_audit: [
        ("a.csv", "backslash_escape", 4, 3, 1, 1, False),
        ("a.csv", "no_quoting", 4, 1, 3, -1, False),
        ("a.csv", "standard", 4, 2, 2, 0, True),
    ],
    # The four test prices are 0%, 25%, 10% and 100% away from their tier boundaries.
    evaluation.boundary_effect: [
        ("careful", 10, 2, 0.5, 0.5, 0, 1, 0.25, 0),
        ("careful", 20, 2, 0.5, 0.5, 0, 1, 0.25, 0),
        ("careful", 5, 1, 0.25, 1, 0, 1, 0.25, 0),
        *(("gloomy", band, 1, 0.5, 0, 1, 0, 0, 0.25) for band in (10, 20, 5)),
    ],
    evaluation.memorisation_check: [("careful", 3, 4, 2, 33.33, 1, 25, 1, 0, -1)],
    evaluation.model_leaderboard: [
        (0, "majority_baseline", 4, 0.1, 0.25, 0, 0.75, 1, 0, False),
        (1, "careful", 4, 2 / 3, 0.75, 0.875, 1, 0.25, 2 / 3 - 0.1, True),
        (2, "gloomy", 2, 1 / 3, 0.5, 0, 1, 0.5, 1 / 3 - 0.1, False),
    ],
    exploration.price_summary_by_layer: [
        ("bronze", 8, 1, 17_500, 9000.5, 80_000),
        ("silver", 7, 0, 20_000, 9001, 80_000),
    ],
    exploration.tier_distribution: [
        (BUDGET, 0, 2, 28.57),
        (LUXURY, 3, 1, 14.29),
        (MID_RANGE, 1, 3, 42.86),
        (PREMIUM, 2, 1, 14.29),
    ],
    exploration.depreciation_curve: [
        (0, 2, 51_000, False),
        (10, 1, 10_000, False),
        (20, 3, 9000, False),
    ],
    exploration.mileage_band_prices: [
        ("1 <=30k", 2, 51_000),
        ("2 30-60k", 1, 10_000),
        ("4 100-150k", 3, 9000),
        ("5 >150k", 1, 1999),
    ],
    exploration.brand_price_ranking: [
        ("bmw", 2, 51_000, 50, None),
        ("toyota", 4, 9001, 0, None),
    ],
    exploration.top_states: [
        ("TX", 3, 1, 9001),
        ("ca", 1, 4, 8500),
        ("tx", 2, 2, 45_000),
    ],
}


@pytest.fixture(scope="module")
def worked_dir(tmp_path_factory):
    return odd_tables.write_tables(
        tmp_path_factory.mktemp("worked"),
        listings=LISTINGS,
        model_scores=[
            dict(
                model_name=name,
                split=split,
                listing_id=str(listing_id),
                predicted_tier=TIERS[tier_index],
                probabilities=probs,
            )
            for name, split, listing_id, tier_index, probs in SCORES
        ],
        lineage_log=[
            dict(
                zip(("run_id", "stage", "rows_in", "rows_out"), row),
                record_id=record_id,
                declared_rows=100,
            )
            for record_id, row in enumerate(LINEAGE_ROWS)
        ],
        run_reports=[{"run_id": 1, "payload": json.dumps(REPORT)}],
        export_lines=make_export_lines(
            {
                "a.csv": [
                    HEADER,
                    COMMAS,
                    f'"a,b"{COMMAS}',
                    rf'"a,\"b"{COMMAS}',
                    "",
                    "short",
                ]
            }
        ),
    )


@pytest.mark.parametrize("query", WORKED_EXAMPLES)
def test_query_returns_expected_rows(spark, worked_dir, query):
    rows = sorted(map(tuple, query(spark, worked_dir).collect()), key=repr)
    assert rows == [pytest.approx(row) for row in WORKED_EXAMPLES[query]]


def test_roc_and_pr_curves_with_positive_ranked_second_in_two_of_four_tiers(
    spark, worked_dir
):
    roc_rows = (
        evaluation.roc_curve_grid(spark, worked_dir).orderBy("grid_index").collect()
    )
    assert [row.true_positive_rate for row in roc_rows] == pytest.approx(
        [0.5] * 167 + [1] * 333
    )
    pr_curve_df = evaluation.precision_recall_grid(spark, worked_dir).orderBy(
        "grid_index"
    )
    precisions = [row.precision for row in pr_curve_df.collect()]
    # Precision at full recall uses the lowest threshold, where one in four listings is a true positive.
    assert precisions == pytest.approx(
        [*(0.5 + step / 499 / 4 for step in range(499)), 0.25]
    )


def test_missingness_profile_ranks_columns_by_count_then_name(spark, worked_dir):
    stats_by_column = {
        row.column_name: row[1:]
        for row in exploration.missingness_profile(spark, worked_dir).collect()
    }
    ranked = [
        stats_by_column[name] for name in ("county", "manufacturer", "year", "url")
    ]
    assert ranked == [(8, 100, 1), (1, 12.5, 15), (1, 12.5, 16), (0, 0, 26)]


def test_price_correlations_for_three_listings(spark, tmp_path):
    listings = [
        make_listing(n, price=1000 * (n + 1), year=2000 + n, odometer=miles)
        for n, miles in enumerate([10, 30, 20])
    ]
    data_dir = odd_tables.write_tables(tmp_path, listings=listings)
    assert exploration.price_correlations(spark, data_dir).first() == (3, -1, 0.5, 1)
