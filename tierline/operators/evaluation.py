"""Evaluation reports for tier predictions.

Outcomes are aggregated once into a 4x4 confusion matrix per model, and the metrics are derived from those counts.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tierline.functions import metrics
from tierline.functions.metrics import CELLS, METRICS, N_ROWS, cell
from tierline.functions.sql import (
    alias_exprs,
    array,
    columns,
    literal,
    ratio,
    ratio_or_zero,
    struct,
)
from tierline.functions.tiers import CODES, TIERS, argmax_tier_code, tier_name
from tierline.operators.quantiles import median, rank_distinct_values
from tierline.operators.sampling import StratifiedSplit
from tierline.settings import DEFAULTS
from tierline.sources.tables import from_records, to_records

BASELINE_NAME = "majority_baseline"
EDGE_BANDS_PCT = (5, 10, 20)
N_TOP_CONFUSIONS = 5

PREMIUM = TIERS.index("Premium")
LUXURY = TIERS.index("Luxury")
N_ERRORS = f"({N_ROWS} - {metrics.count_at_distance(0)})"


def _rounded_ratio(numerator: str, denominator: str) -> str:
    return f"round({ratio_or_zero(numerator, denominator)}, 4)"


def _map_cells(expression: str) -> str:
    """Build SQL that maps ``expression`` over the confusion matrix cells.

    Each cell ``c`` has the fields ``t`` (true code), ``p`` (predicted code) and ``n`` (count).
    """
    cells = f"transform(confusion, (n, i) -> {struct(t=f'int(i DIV {len(CODES)})', p=f'i % {len(CODES)}', n='n')})"
    return f"transform({cells}, c -> {expression})"


# SQL expressions for arrays of report rows. Flat reports explode them; the training report keeps them nested.
CELL_ROWS = _map_cells(
    struct(
        true_tier=tier_name("c.t"),
        predicted_tier=tier_name("c.p"),
        n_rows="c.n",
        row_share=_rounded_ratio("c.n", metrics.support("c.t")),
    )
)
TIER_ROWS = "transform(sequence(0, {}), tier -> {})".format(
    CODES[-1],
    struct(
        tier=tier_name("tier"),
        support=metrics.support("tier"),
        n_predicted=metrics.n_predicted("tier"),
        precision=metrics.precision("tier"),
        recall=metrics.recall("tier"),
        f1=metrics.f1("tier"),
    ),
)
DISTANCE_ROWS = (
    "transform(transform(sequence(1, {}), d -> {}), (found, nearer) -> {})".format(
        CODES[-1],
        metrics.count_at_distance("d"),
        struct(
            distance="nearer + 1",
            n_rows="found",
            n_correct=metrics.count_at_distance(0),
            n_errors=N_ERRORS,
            share_of_errors=_rounded_ratio("found", N_ERRORS),
            share_of_all=_rounded_ratio("found", N_ROWS),
            error_rate=_rounded_ratio(N_ERRORS, N_ROWS),
        ),
    )
)
TOP_CONFUSION_ROWS = "transform(slice(sort_array(filter({}, c -> c.t != c.p)), 1, {}), (c, ahead) -> {})".format(
    _map_cells(struct(fewer="-c.n", t="c.t", p="c.p")),
    N_TOP_CONFUSIONS,
    struct(
        position="ahead + 1",
        true_tier=tier_name("c.t"),
        predicted_tier=tier_name("c.p"),
        n_rows="-c.fewer",
        distance="abs(c.t - c.p)",
        share_of_errors=_rounded_ratio("-c.fewer", N_ERRORS),
    ),
)


def compute_confusion_matrices(
    outcomes: DataFrame, keys: Sequence[str] = ("model_name",), **extra_aggs: str
) -> DataFrame:
    """Return one row per group with ``confusion`` (16 counts, by true then predicted tier) and ``extra_aggs``."""
    counts = array(
        f"count_if(true_code = {true} AND predicted_code = {predicted})"
        for true, predicted in CELLS
    )
    return outcomes.groupBy(*keys).agg(*columns(confusion=counts, **extra_aggs))


def explode_report_rows(confusions: DataFrame, report_rows: str) -> DataFrame:
    """Explode one of the ``*_ROWS`` arrays for each model."""
    return confusions.selectExpr("model_name", f"inline({report_rows})")


def score_confusions(
    spark: SparkSession, confusions: Sequence[Sequence[int]]
) -> list[dict[str, Any]]:
    """Return ``confusion``, ``per_tier`` rows and all metrics for each of a study's few confusion matrices."""
    df = from_records(
        spark,
        ({"confusion": counts} for counts in confusions),
        "confusion array<bigint>",
    )
    return to_records(
        df.selectExpr(
            "confusion", *metrics.metric_exprs(*METRICS), f"{TIER_ROWS} AS per_tier"
        )
    )


def compute_train_test_stats(outcomes: DataFrame) -> DataFrame:
    """Compute each model's test ``confusion``, ``n_test``, ``n_train``, ``train_accuracy`` and ``overfitting_gap``."""
    masked_outcomes = outcomes.selectExpr(
        "model_name",
        "predicted_code",
        "if(split = 'test', true_code, NULL) AS true_code",
        "if(split = 'train', true_code = predicted_code, NULL) AS train_hit",
    )
    counts = compute_confusion_matrices(
        masked_outcomes,
        n_test="count(true_code)",
        n_train="count(train_hit)",
        train_accuracy=ratio("count_if(train_hit)", "count(train_hit)"),
    )
    return counts.selectExpr(
        "*", f"train_accuracy - {METRICS['accuracy']} AS overfitting_gap"
    )


def summarise_models(outcomes: DataFrame) -> DataFrame:
    """Return each model's test and train accuracy, and its macro and weighted precision, recall and F1."""
    averages = [
        f"{average}_{name}"
        for average in ("macro", "weighted")
        for name in ("precision", "recall", "f1")
    ]
    return (
        compute_train_test_stats(outcomes)
        .filter("n_test > 0")
        .selectExpr(
            *("model_name", "n_test", "n_train"),
            *metrics.metric_exprs("accuracy"),
            *("train_accuracy", "overfitting_gap"),
            *metrics.metric_exprs(*averages),
        )
    )


def compute_ordinal_agreement(confusions: DataFrame) -> DataFrame:
    """Compute the ordinal metrics, which account for the distance between the true and predicted tiers."""
    return confusions.selectExpr(
        "model_name",
        f"{N_ROWS} AS n_test",
        *metrics.metric_exprs(*metrics.ORDINAL_METRICS),
    )


def find_weak_tiers(confusions: DataFrame) -> DataFrame:
    """Return each model's lowest-recall tier and how many Luxury rows it predicts as Luxury or as Premium."""
    recalls = struct(
        recall=metrics.recall("tier"), code="tier", support=metrics.support("tier")
    )
    luxury_rows = metrics.support(LUXURY)
    luxury_as_premium = cell(LUXURY, PREMIUM)
    lowest_recall = (
        f"array_min(transform(sequence(0, {CODES[-1]}), tier -> {recalls})) AS weakest"
    )
    return confusions.selectExpr("*", lowest_recall).selectExpr(
        "model_name",
        *alias_exprs(
            weakest_tier=tier_name("weakest.code"),
            weakest_recall="weakest.recall",
            weakest_support="weakest.support",
            luxury_rows=luxury_rows,
            luxury_correct=cell(LUXURY, LUXURY),
            luxury_as_premium=luxury_as_premium,
            luxury_as_premium_pct=ratio_or_zero(
                f"100 * {luxury_as_premium}", luxury_rows
            ),
        ),
    )


def predict_majority_class(tier_counts: DataFrame) -> DataFrame:
    """Return the most frequent tier in ``train_counts`` and its ``confusion`` matrix against ``test_counts``."""
    return tier_counts.selectExpr(
        "*", f"{argmax_tier_code('train_counts')} AS guess"
    ).selectExpr(
        f"{tier_name('guess')} AS predicted_tier",
        "train_counts",
        f"{metrics.constant_baseline_confusion('test_counts', 'guess')} AS confusion",
    )


def score_baseline(split: StratifiedSplit) -> DataFrame:
    """Compute the majority-class baseline and its headline metrics from the split sizes, without scanning rows."""
    counts = {"train_counts": split.sizes["train"], "test_counts": split.sizes["test"]}
    df = from_records(
        split.rows.sparkSession,
        [counts],
        "train_counts array<bigint>, test_counts array<bigint>",
    )
    return predict_majority_class(df).selectExpr(
        "*", f"{N_ROWS} AS n_test", *metrics.metric_exprs(*metrics.HEADLINE_METRICS)
    )


def rank_models(outcomes: DataFrame) -> DataFrame:
    """Rank models by test macro F1, then kappa.

    Position 0 is a majority-class baseline computed on deduplicated listings.
    """
    tier_counts = {
        f"{split}_counts": array(
            f"count_if(split = '{split}' AND true_code = {code})" for code in CODES
        )
        for split in ("train", "test")
    }
    listings = outcomes.select("split", "id", "true_code").distinct()
    majority_prediction = predict_majority_class(
        listings.selectExpr(*alias_exprs(**tier_counts))
    )
    baseline = majority_prediction.selectExpr(
        "confusion", *metrics.metric_exprs("macro_f1")
    ).first()
    baseline_row = from_records(
        outcomes.sparkSession,
        [
            {
                "is_baseline": True,
                "model_name": BASELINE_NAME,
                "confusion": baseline.confusion,
            }
        ],
        "is_baseline boolean, model_name string, confusion array<bigint>",
    )
    metric_names = (
        "macro_f1",
        "accuracy",
        "quadratic_weighted_kappa",
        "adjacent_accuracy",
        "tier_mae",
    )
    rank = (
        "row_number() OVER (PARTITION BY is_baseline"
        " ORDER BY round(macro_f1, 12) DESC, round(quadratic_weighted_kappa, 12) DESC NULLS LAST, model_name)"
    )
    return (
        compute_confusion_matrices(outcomes.filter("split = 'test'"))
        .selectExpr("false AS is_baseline", "model_name", "confusion")
        .union(baseline_row.filter("array_max(confusion) > 0"))
        .selectExpr(
            "is_baseline",
            "model_name",
            f"{N_ROWS} AS n_test",
            *metrics.metric_exprs(*metric_names),
        )
        .selectExpr(
            f"if(is_baseline, 0, {rank}) AS position",
            *("model_name", "n_test", *metric_names),
            f"macro_f1 - {literal(baseline.macro_f1)} AS vs_baseline",
        )
        .selectExpr("*", "position = 1 AS is_best")
    )


def edge_distance(price: str, edges: Sequence[float]) -> str:
    """Build SQL for a price's distance to the nearest tier edge, relative to that edge. Ties use the lower edge."""
    when_clauses = " ".join(
        f"WHEN {price} <= {literal((a + b) / 2)} THEN {literal(a)}"
        for a, b in zip(edges, edges[1:])
    )
    nearest_edge = f"CASE {when_clauses} ELSE {literal(edges[-1])} END"
    return f"abs({price} - {nearest_edge}) / {nearest_edge}"


def measure_boundary_effect(
    outcomes: DataFrame, edges: Sequence[float] = DEFAULTS.tier_edges
) -> DataFrame:
    """Compute each model's error rates inside and outside each band around the tier edges.

    ``outcomes`` must have a ``price`` column.
    """
    distances = outcomes.selectExpr(
        "model_name",
        "true_code != predicted_code AS wrong",
        f"{edge_distance('price', edges)} AS distance",
    )
    keys = ["model_name", "wrong"]
    in_band_count = "sum(if(distance <= band_pct / 100, n_rows, 0))"
    stats_by_correctness = (
        rank_distinct_values(distances, keys, "distance")
        .selectExpr("*", f"explode({array(map(str, EDGE_BANDS_PCT))}) AS band_pct")
        .groupBy(*keys, "band_pct")
        .agg(*columns(n="sum(n_rows)", near=in_band_count, middle=median("distance")))
    )
    band_stats = stats_by_correctness.groupBy("model_name", "band_pct").agg(
        *columns(
            all_rows="sum(n)",
            near_rows="sum(near)",
            errors="sum(if(wrong, n, 0))",
            near_errors="sum(if(wrong, near, 0))",
            median_distance_correct="max(if(wrong, NULL, middle))",
            median_distance_errors="max(if(wrong, middle, NULL))",
        )
    )
    ratio_exprs = {
        "share_of_test": ratio("near_rows", "all_rows"),
        "error_rate_near": ratio("near_errors", "near_rows"),
        "error_rate_elsewhere": ratio("errors - near_errors", "all_rows - near_rows"),
        "share_of_errors_near": ratio("near_errors", "errors"),
    }
    return band_stats.filter("near_rows NOT IN (0, all_rows)").selectExpr(
        *("model_name", "band_pct", "near_rows"),
        *(f"round({expr}, 4) AS {name}" for name, expr in ratio_exprs.items()),
        *("median_distance_correct", "median_distance_errors"),
    )
