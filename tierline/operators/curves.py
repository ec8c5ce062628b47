"""Exact one-vs-rest threshold metrics per tier: ROC AUC, average precision and their curves."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tierline.functions.sql import columns, is_finite, ratio
from tierline.functions.tiers import CODES, tier_name
from tierline.operators.ordering import RANGE_ROWS, with_running_totals
from tierline.sources.storage import materialize

GRID_POINTS = 500
_KEYS = ["model_name", "tier_code"]
_HAS_VALID_PROBABILITIES = " AND ".join(
    [
        f"size(probabilities) = {len(CODES)}",
        *(is_finite(f"get(probabilities, {c})") for c in CODES),
    ]
)


def count_scores(outcomes: DataFrame) -> DataFrame:
    """Materialize the counts of ``positives`` and ``negatives`` per model, tier and distinct ``score``.

    Outcomes without four finite probabilities are not counted, but produce a null score so their model still appears.
    """
    null_scores = f"array_repeat(double(NULL), {len(CODES)})"
    scores = outcomes.selectExpr(
        "model_name",
        "true_code",
        f"posexplode(if({_HAS_VALID_PROBABILITIES}, probabilities, {null_scores})) AS (tier_code, score)",
    )
    return materialize(
        scores.groupBy(*_KEYS, "score").agg(
            *columns(
                positives="count_if(score IS NOT NULL AND true_code = tier_code)",
                negatives="count_if(score IS NOT NULL AND true_code != tier_code)",
            )
        )
    )


def sweep_thresholds(outcomes: DataFrame, range_rows: int = RANGE_ROWS) -> DataFrame:
    """Return ``count_scores`` with cumulative counts at or above each score, and totals per model and tier."""
    return with_running_totals(
        count_scores(outcomes),
        _KEYS,
        "score",
        ["positives", "negatives"],
        True,
        range_rows,
    )


def compute_curve_areas(thresholds: DataFrame) -> DataFrame:
    """Compute ``auc`` and ``average_precision`` per model and ``tier``, plus 'macro' and 'weighted' average rows."""
    precision = ratio("running_positives", "running_positives + running_negatives")
    # For each negative, count the positives with a higher score. Ties count as half.
    concordant_pairs = "sum(negatives * (running_positives - positives / 2))"
    per_tier = thresholds.groupBy(*_KEYS).agg(
        *columns(
            support="sum(positives)",
            auc=ratio(concordant_pairs, "double(sum(positives)) * sum(negatives)"),
            average_precision=ratio(f"sum(positives * {precision})", "sum(positives)"),
        )
    )
    means = {
        metric: f"if(count({metric}) = count(*), {ratio(f'sum({metric} * weight)', 'sum(weight)')}, NULL)"
        for metric in ("auc", "average_precision")
    }
    return (
        per_tier.selectExpr(
            "*",
            f"explode(array({tier_name('tier_code')}, 'macro', 'weighted')) AS tier",
        )
        .selectExpr("*", "if(tier = 'weighted', support, 1) AS weight")
        .groupBy("model_name", "tier")
        .agg(*columns(support="sum(support)", **means))
    )


def _average_on_grid(
    thresholds: DataFrame,
    count_col: str,
    y_start: str,
    y_end: str,
    x_name: str,
    y_name: str,
) -> DataFrame:
    """Interpolate the four tiers' curves onto an evenly spaced grid and average them.

    Each threshold defines a segment from ``y_start`` to ``y_end`` whose width is its share of the ``count_col`` total.
    Grid points are assigned to segments with integer arithmetic so that none is skipped or duplicated.
    """
    max_index = GRID_POINTS - 1
    left = f"(running_{count_col} - {count_col}) * {max_index}"
    right = f"running_{count_col} * {max_index}"
    total = f"total_{count_col}"
    is_final = (
        "running_positives = total_positives AND running_negatives = total_negatives"
    )
    interpolated_y = f"{y_start} + ({y_end} - {y_start}) * (grid_index * {total} - {left}) / ({count_col} * {max_index})"
    points = (
        thresholds.filter(
            "score IS NOT NULL AND total_positives > 0 AND total_negatives > 0"
        )
        .selectExpr(
            "*",
            f"int(({left} + {total} - 1) DIV nullif({total}, 0)) AS first_index",
            f"int(({right} + {total} - 1) DIV nullif({total}, 0)) - int(NOT ({is_final})) AS last_index",
        )
        .filter("first_index <= last_index")
        .selectExpr("*", "explode(sequence(first_index, last_index)) AS grid_index")
        .selectExpr(
            *_KEYS,
            "grid_index",
            f"if(grid_index = {max_index}, {y_end}, {interpolated_y}) AS height",
        )
    )
    # Sum the tiers in a fixed order so that floating-point rounding cannot break a curve's monotonicity.
    y_sum = " + ".join(f"max(if(tier_code = {code}, height, NULL))" for code in CODES)
    return (
        points.groupBy("model_name", "grid_index")
        .agg(*columns(mean_height=f"({y_sum}) / {len(CODES)}"))
        .filter("mean_height IS NOT NULL")
        .selectExpr(
            "model_name",
            "grid_index",
            f"grid_index / {max_index} AS {x_name}",
            f"mean_height AS {y_name}",
        )
    )


def trace_roc(thresholds: DataFrame) -> DataFrame:
    """Compute the macro-averaged ROC curve for each model whose true labels cover all four tiers."""
    y_start = "(running_positives - positives) / total_positives"
    y_end = "running_positives / total_positives"
    return _average_on_grid(
        thresholds,
        "negatives",
        y_start,
        y_end,
        "false_positive_rate",
        "true_positive_rate",
    )


def trace_precision_recall(thresholds: DataFrame) -> DataFrame:
    """Compute the macro-averaged precision-recall curve for each model whose true labels cover all four tiers."""
    predicted_positives = "(running_positives + running_negatives)"
    y_start = f"coalesce({ratio('running_positives - positives', f'{predicted_positives} - positives - negatives')}, 1D)"
    return _average_on_grid(
        thresholds,
        "positives",
        y_start,
        f"running_positives / {predicted_positives}",
        "recall",
        "precision",
    )
