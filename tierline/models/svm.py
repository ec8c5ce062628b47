"""One-vs-rest linear SVMs, one per tier and fold, with margins calibrated into probabilities.

MLlib's LinearSVC supports only standard hinge loss and needs hundreds of passes for each of the twelve SVMs. Squared
hinge loss is smooth enough for Newton's method (Keerthi and DeCoste, 2005), so all twelve share about ten passes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tierline.functions.sql import array, literal
from tierline.functions.tiers import CODES, normalise_scores
from tierline.models.base import TierModel, scores_to_predictions
from tierline.models.examples import Examples
from tierline.operators.calibration import fit_sigmoids
from tierline.operators.newton import minimise
from tierline.operators.sampling import assign_folds
from tierline.settings import SvmSettings


def _margins_expr(coefs_expr: str) -> str:
    """Build SQL for the margins of ``features`` under an array of SVMs, each given as coefficients, then intercept."""
    products = "zip_with(features, machine, (value, coefficient) -> coalesce(value, 1D) * coefficient)"
    return f"transform({coefs_expr}, machine -> aggregate({products}, 0D, (so_far, term) -> so_far + term))"


def _nested_array_literal(values: Sequence | float) -> str:
    return (
        literal(values)
        if isinstance(values, float)
        else array(map(_nested_array_literal, values))
    )


@dataclass(frozen=True, kw_only=True)
class CalibratedSvmModel(TierModel):
    """One SVM per fold and tier, with Platt scaling applied to its coefficients so that margins are log odds."""

    machines: list[list[list[float]]]

    def predict(self, df: DataFrame) -> DataFrame:
        fold_probs = f"transform({_nested_array_literal(self.machines)}, own -> transform({_margins_expr('own')}, m -> 1 / (1 + exp(-m))))"
        summed_probs = (
            f"aggregate({fold_probs}, array_repeat(0D, {len(CODES)}),"
            f" (so_far, chances) -> zip_with(so_far, {normalise_scores('chances')}, (a, b) -> a + b))"
        )
        return scores_to_predictions(df.selectExpr("*", f"{summed_probs} AS scores"))


def _compute_hinge_moments(
    df: DataFrame, coefs: np.ndarray, tier_weights: np.ndarray
) -> np.ndarray:
    """Compute each SVM's weighted second moments of (features, 1, margin - label) over rows that violate its margin.

    The moments give the loss, gradient and Hessian. They are aggregated per partition, then summed across partitions.
    """
    n_terms = coefs.shape[1] + 1
    shape = (len(coefs), n_terms, n_terms)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        moments = np.zeros(shape)
        for batch in batches:
            features = (
                batch["features"]
                .flatten()
                .to_numpy()
                .reshape(batch.num_rows, n_terms - 2)
            )
            design = np.column_stack([features, np.ones(batch.num_rows)])
            tiers = batch["tier_code"].to_numpy()
            folds = batch["fold"].to_numpy()
            for model_index, margins in enumerate(coefs @ design.T):
                fold, tier = divmod(model_index, len(tier_weights))
                labels = np.where(tiers == tier, 1.0, -1.0)
                is_active = (folds != fold) & (labels * margins < 1)
                terms = np.column_stack(
                    [design[is_active], (margins - labels)[is_active]]
                )
                moments[model_index] += terms.T @ (
                    terms * tier_weights[tiers[is_active], None]
                )
        yield pa.record_batch(
            {"cell": np.arange(moments.size), "value": moments.ravel()}
        )

    sums = (
        df.mapInArrow(aggregate_partition, "cell long, value double")
        .groupBy("cell")
        .sum("value")
        .toArrow()
    )
    return sums.sort_by("cell").column(1).to_numpy().reshape(shape)


def fit_linear_svms(
    df: DataFrame,
    shape: tuple[int, int],
    tier_weights: Sequence[float],
    settings: SvmSettings,
) -> np.ndarray:
    """Fit each fold's four SVMs on the other folds, minimising ``C * sum(weighted squared hinge loss) + ||w||^2 / 2``.
    ``shape`` is (folds, features), and the result has shape folds x tiers x (features + 1).
    """
    n_folds, n_features = shape
    penalty_mask = np.append(np.ones(n_features), 0)

    def objective(coefs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        moments = settings.penalty_c * _compute_hinge_moments(
            df, coefs, np.array(tier_weights)
        )
        return (
            moments[:, -1, -1] + coefs**2 @ penalty_mask / 2,
            2 * moments[:, -1, :-1] + coefs * penalty_mask,
            2 * moments[:, :-1, :-1] + np.diag(penalty_mask),
        )

    coefs, _ = minimise(
        objective,
        np.zeros((n_folds * len(CODES), n_features + 1)),
        settings.max_iterations,
    )
    return coefs.reshape(n_folds, len(CODES), n_features + 1)


def fit_calibrated_svm(
    examples: Examples, settings: SvmSettings, seed: int
) -> CalibratedSvmModel:
    """Fit the SVMs and calibrate each on its held-out fold. Calibration is unweighted."""
    shape = (settings.calibration_folds, len(examples.preparation.features))
    folds_df = assign_folds(
        examples.part("train"), settings.calibration_folds, seed
    ).rows
    train_df = folds_df.select("features", "tier_code", "fold").persist()
    try:
        coefs = fit_linear_svms(train_df, shape, examples.tier_weights, settings)
        margins = _margins_expr(f"{_nested_array_literal(coefs.tolist())}[fold]")
        sigmoids = fit_sigmoids(
            train_df.selectExpr(
                "string(fold) AS model_name",
                "tier_code AS true_code",
                f"{margins} AS probabilities",
            )
        )
    finally:
        train_df.unpersist()

    calibrated_coefs = np.zeros_like(coefs)
    for sigmoid in sigmoids:
        model_index = int(sigmoid["model_name"]), sigmoid["tier_code"]
        if sigmoid["slope"] is None:
            calibrated_coefs[model_index][-1] = math.log(
                (sigmoid["positives"] + 1) / (sigmoid["negatives"] + 1)
            )
        else:
            calibrated_coefs[model_index] = -sigmoid["slope"] * coefs[model_index]
            calibrated_coefs[model_index][-1] -= sigmoid["intercept"]
    return CalibratedSvmModel(machines=calibrated_coefs.tolist())
