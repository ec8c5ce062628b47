"""Classification metrics as SQL expressions over a ``confusion`` column: 16 counts, by true then predicted tier.

Logged models, newly fitted models, folds and bootstrap resamples are all aggregated to that column first, so
each metric is defined once.
"""

from collections.abc import Callable

from tierline.functions.sql import array, ratio, ratio_or_zero, total
from tierline.functions.tiers import CODES

CELLS = [(true, predicted) for true in CODES for predicted in CODES]


def cell(true: int, predicted: int) -> str:
    return f"confusion[{CELLS.index((true, predicted))}]"


def _array_sum(values: str, zero: str = "0D") -> str:
    return f"aggregate({values}, {zero}, (so_far, term) -> so_far + term)"


def _sum_over_tiers(term: str) -> str:
    """Sum ``term`` over all tiers, with ``code`` bound to the tier code."""
    return _array_sum(f"transform(sequence(0, {CODES[-1]}), code -> {term})")


def _sum_over_cells(term: str, zero: str = "0D") -> str:
    """Sum ``term`` over all cells, with ``n`` bound to the cell's count and ``i`` to its index."""
    return _array_sum(f"transform(confusion, (n, i) -> {term})", zero)


_TRUE = f"int(i DIV {len(CODES)})"
_PREDICTED = f"(i % {len(CODES)})"
_TIER_DISTANCE = f"abs({_TRUE} - {_PREDICTED})"

N_ROWS = _array_sum("confusion", "0L")


def support(code: int | str) -> str:
    return total(
        f"confusion[{code} * {len(CODES)} + {predicted}]" for predicted in CODES
    )


def n_predicted(code: int | str) -> str:
    return total(f"confusion[{true * len(CODES)} + {code}]" for true in CODES)


def hits(code: int | str) -> str:
    return f"confusion[{code} * {len(CODES) + 1}]"


def precision(code: int | str) -> str:
    return ratio_or_zero(hits(code), n_predicted(code))


def recall(code: int | str) -> str:
    return ratio_or_zero(hits(code), support(code))


def f1(code: int | str) -> str:
    return ratio_or_zero(f"2 * {hits(code)}", f"{support(code)} + {n_predicted(code)}")


def count_at_distance(distance: int | str) -> str:
    """Count the rows whose prediction is ``distance`` tiers from the true tier."""
    return _sum_over_cells(f"if({_TIER_DISTANCE} = {distance}, n, 0L)", "0L")


def _macro_average(metric: Callable[[str], str]) -> str:
    """Return the unweighted mean over the tiers present in the labels or predictions."""
    return ratio(
        _sum_over_tiers(metric("code")),
        _sum_over_tiers(f"sign({support('code')} + {n_predicted('code')})"),
    )


def _weighted_average(metric: Callable[[str], str]) -> str:
    return ratio(_sum_over_tiers(f"{metric('code')} * {support('code')}"), N_ROWS)


def _weighted_kappa(power: int) -> str:
    """Return weighted kappa. Both sums use the same per-term scale, so a constant prediction scores exactly 0."""
    weight = f"pow({_TIER_DISTANCE}, {power})"
    observed = _sum_over_cells(f"{weight} * n * {N_ROWS}")
    expected = _sum_over_cells(
        f"{weight} * {support(_TRUE)} * {n_predicted(_PREDICTED)}"
    )
    return f"(1 - {ratio(observed, expected)})"


METRICS = {
    "accuracy": ratio(count_at_distance(0), N_ROWS),
    "macro_precision": _macro_average(precision),
    "macro_recall": _macro_average(recall),
    "macro_f1": _macro_average(f1),
    "weighted_precision": _weighted_average(precision),
    "weighted_recall": _weighted_average(recall),
    "weighted_f1": _weighted_average(f1),
    "quadratic_weighted_kappa": _weighted_kappa(2),
    "linear_weighted_kappa": _weighted_kappa(1),
    "adjacent_accuracy": ratio(
        f"{count_at_distance(0)} + {count_at_distance(1)}", N_ROWS
    ),
    "tier_mae": ratio(_sum_over_cells(f"{_TIER_DISTANCE} * n"), N_ROWS),
}
ORDINAL_METRICS = (
    "quadratic_weighted_kappa",
    "linear_weighted_kappa",
    "adjacent_accuracy",
    "tier_mae",
)
HEADLINE_METRICS = (
    "accuracy",
    "macro_f1",
    "weighted_f1",
    "quadratic_weighted_kappa",
    "adjacent_accuracy",
    "tier_mae",
)


def metric_exprs(*names: str) -> list[str]:
    """Return aliased metric expressions for ``selectExpr``. All are null for an empty confusion matrix."""
    return [f"{METRICS[name]} AS {name}" for name in names]


def constant_baseline_confusion(tier_counts: str, baseline_code: str) -> str:
    """Build the confusion counts for always predicting ``baseline_code``, given the row count of each tier."""
    return array(
        f"if({baseline_code} = {predicted}, {tier_counts}[{true}], 0L)"
        for true, predicted in CELLS
    )
