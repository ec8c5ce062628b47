"""Check evaluation metrics against brute-force pairwise and row-wise calculations."""

import numpy as np
import pytest

from tests.support import assert_same_rows, macro_f1, collect_rows
from tierline.errors import ConvergenceWarning
from tierline.functions.tiers import TIERS
from tierline.operators import curves
from tierline.operators.evaluation import score_confusions
from tierline.operators.newton import minimise
from tierline.operators.ordinal import decode_cumulative
from tierline.operators.outcomes import join_ground_truth
from tierline.queries import evaluation
from tierline.queries.inputs import load_silver
from tierline.sources.tables import from_records, read_table


@pytest.fixture(scope="module")
def outcomes(spark, odd_dir):
    return join_ground_truth(
        read_table(spark, odd_dir, "model_scores"), load_silver(spark, odd_dir)
    )


@pytest.fixture(scope="module")
def scores(outcomes):
    """Return the one-vs-rest (positive, negative) scores of valid rows, keyed by model and tier."""
    grouped_scores = {}
    for row in collect_rows(outcomes):
        values = np.array(row["probabilities"] or [], dtype=float)
        if len(values) == 4 and np.isfinite(values).all():
            for code, tier in enumerate(TIERS):
                grouped_scores.setdefault((row["model_name"], tier), ([], []))[
                    row["true_code"] != code
                ].append(values[code])
    return {
        key: tuple(map(np.array, class_scores))
        for key, class_scores in grouped_scores.items()
    }


def test_confusion_matrix_metrics_match_row_level_metrics(spark):
    y_true = np.array([0, 0, 0, 1, 1, 1, 1, 3, 3])
    y_pred = np.array([0, 1, 3, 1, 1, 0, 1, 1, 3])
    (metrics,) = score_confusions(
        spark, [np.bincount(4 * y_true + y_pred, minlength=16).tolist()]
    )
    distances = np.abs(y_true[:, None] - y_pred[None, :])
    assert metrics["macro_f1"] == pytest.approx((2 / 5 + 6 / 9 + 2 / 4) / 3)
    assert metrics["linear_weighted_kappa"] == pytest.approx(
        1 - np.diag(distances).mean() / distances.mean()
    )
    assert metrics["quadratic_weighted_kappa"] == pytest.approx(
        1 - np.diag(distances**2).mean() / (distances**2).mean()
    )
    assert (metrics["accuracy"], metrics["adjacent_accuracy"], metrics["tier_mae"]) == (
        5 / 9,
        7 / 9,
        7 / 9,
    )


def test_constant_prediction_has_zero_kappa_with_large_counts(spark):
    counts = [0] * 16
    counts[1::4] = [123_456_789_011, 987_654_321_013, 555_555_555_557, 77_777_777_773]
    assert score_confusions(spark, [counts])[0]["quadratic_weighted_kappa"] == 0


def test_range_partitioned_curve_areas_match_pairwise_calculation(outcomes, scores):
    areas = collect_rows(
        curves.compute_curve_areas(curves.sweep_thresholds(outcomes, range_rows=50))
    )
    tier_areas = [
        row for row in areas if row["tier"] in TIERS and row["auc"] is not None
    ]
    assert len(tier_areas) == sum(
        all(map(len, class_scores)) for class_scores in scores.values()
    )
    for row in tier_areas:
        positives, negatives = scores[row["model_name"], row["tier"]]
        tp = (positives >= positives[:, None]).sum(1)
        fp = (negatives >= positives[:, None]).sum(1)
        assert row["auc"] == pytest.approx(
            np.mean(np.sign(positives[:, None] - negatives) + 1) / 2
        )
        assert row["average_precision"] == pytest.approx(np.mean(tp / (tp + fp)))


@pytest.mark.parametrize("trace", [curves.trace_roc, curves.trace_precision_recall])
def test_curves_are_independent_of_range_partitioning(outcomes, trace):
    multi_range = curves.sweep_thresholds(outcomes, range_rows=50)
    single_range = curves.sweep_thresholds(outcomes)
    assert_same_rows(
        collect_rows(trace(multi_range)), collect_rows(trace(single_range))
    )


def test_sigmoid_calibration_minimises_log_loss(spark, odd_dir, scores):
    rows = collect_rows(evaluation.sigmoid_calibration_fit(spark, odd_dir))
    fits = {(row["model_name"], row["tier"]): row for row in rows}
    assert fits.keys() == scores.keys()
    for key, (positives, negatives) in scores.items():
        fit = fits[key]
        values = np.concatenate([positives, negatives])
        assert (fit["positives"], fit["negatives"]) == (len(positives), len(negatives))
        if not len(positives) or not len(negatives) or np.ptp(values) == 0:
            assert fit["slope"] is fit["intercept"] is fit["loss"] is None
            continue
        n_pos, n_neg = len(positives), len(negatives)
        targets = np.repeat(
            [(n_pos + 1) / (n_pos + 2), 1 / (n_neg + 2)], [n_pos, n_neg]
        )
        probs = 1 / (1 + np.exp(fit["slope"] * values + fit["intercept"]))
        assert [
            np.mean(targets - probs),
            np.mean((targets - probs) * values),
        ] == pytest.approx([0, 0], abs=1e-9)
        assert fit["loss"] == pytest.approx(
            -np.mean(targets * np.log(probs) + (1 - targets) * np.log1p(-probs))
        )


def test_newton_recovers_from_overshooting():
    def objective(points):
        root = np.sqrt(1 + points**2)
        return root[:, 0], points / root, root[:, :, None] ** -3

    points, losses = minimise(objective, np.array([[0.5], [30.0]]), max_passes=100)
    assert points.ravel() == pytest.approx(
        [0, 0], abs=1e-9
    ) and losses == pytest.approx([1, 1])
    with pytest.warns(ConvergenceWarning, match=r"fits \[1\] did not converge"):
        minimise(objective, np.array([[0.5], [30.0]]), max_passes=6)


def test_bootstrap_is_deterministic_and_leaves_undefined_metrics_null(spark, odd_dir):
    intervals = collect_rows(evaluation.bootstrap_intervals(spark, odd_dir))
    assert_same_rows(
        collect_rows(evaluation.bootstrap_intervals(spark, odd_dir)), intervals
    )
    single_tier = {
        r["metric"]: (r["ci_lower"], r["ci_upper"])
        for r in intervals
        if r["model_name"] == "one tier"
    }
    assert (
        len(single_tier),
        single_tier["macro_f1"],
        single_tier["quadratic_weighted_kappa"],
    ) == (6, (1, 1), (None, None))


@pytest.mark.parametrize(
    ("cumulative", "probabilities", "code", "inverted"),
    [
        ([0.9, 0.6, 0.1], [0.1, 0.3, 0.5, 0.1], 2, False),
        ([0.75, 0.5, 0.25], [0.25] * 4, 0, False),
        ([0.2, 0.7, 0.4], [8 / 15, 0, 3 / 15, 4 / 15], 0, True),
    ],
)
def test_decodes_cumulative_probabilities(
    spark, cumulative, probabilities, code, inverted
):
    (row,) = collect_rows(
        decode_cumulative(
            from_records(
                spark, [{"cumulative": cumulative}], "cumulative array<double>"
            )
        )
    )
    assert row["probabilities"] == pytest.approx(probabilities)
    assert (row["predicted_code"], row["inverted"]) == (code, inverted)
