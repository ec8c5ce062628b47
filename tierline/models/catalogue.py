"""Registry of the eight classifiers, keyed by name."""

from __future__ import annotations

import warnings
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame

from tierline.errors import SettingsError, FallbackModelWarning
from tierline.models.base import PriorModel, TierModel
from tierline.models.boosting import fit_boosted
from tierline.models.examples import Examples
from tierline.models.multiclass import fit_forest, fit_logistic, fit_tree
from tierline.models.ordinal import boosted_learner, fit_ordinal
from tierline.models.svm import fit_calibrated_svm
from tierline.operators.evaluation import compute_confusion_matrices
from tierline.settings import DEFAULTS, ModelSettings, Settings

# Order matters: it breaks ties between models with equal scores.
LEARNERS: dict[str, Callable[[Examples, ModelSettings, int], TierModel]] = {
    "decision_tree": lambda examples, settings, seed: fit_tree(
        examples, settings.decision_tree, seed
    ),
    "random_forest": lambda examples, settings, seed: fit_forest(
        examples, settings.random_forest, seed
    ),
    "boosted": lambda examples, settings, seed: fit_boosted(
        examples, settings.boosted, seed
    ),
    "logistic": lambda examples, settings, _: fit_logistic(examples, settings.logistic),
    "calibrated_svm": lambda examples, settings, seed: fit_calibrated_svm(
        examples, settings.calibrated_svm, seed
    ),
    "boosted_ordinal": lambda examples, settings, seed: fit_ordinal(
        examples, boosted_learner(settings.boosted, seed)
    ),
    "boosted_tuned": lambda examples, settings, seed: fit_boosted(
        examples, settings.boosted_tuned, seed
    ),
    "boosted_ordinal_tuned": lambda examples, settings, seed: fit_ordinal(
        examples, boosted_learner(settings.boosted_tuned, seed)
    ),
}
MODEL_NAMES = tuple(LEARNERS)


def check_model_names(names: Iterable[str]) -> None:
    unknown = [name for name in names if name not in LEARNERS]
    if unknown:
        raise SettingsError(
            f"unknown models {', '.join(unknown)}; choose from {', '.join(MODEL_NAMES)}"
        )


def fit_model(
    name: str, examples: Examples, settings: Settings = DEFAULTS
) -> TierModel:
    """Fit the named model on the training split. Boosted models use the validation split only for early stopping.

    If the data cannot support training, warn and fall back to a ``PriorModel``.
    """
    check_model_names([name])
    if examples.obstacle:
        warnings.warn(
            f"{examples.obstacle}, so the tier shares stand in for {name}",
            FallbackModelWarning,
            stacklevel=2,
        )
        return PriorModel(
            tier_totals=[
                n * weight
                for n, weight in zip(examples.sizes["train"], examples.tier_weights)
            ]
        )
    return LEARNERS[name](examples, settings.models, settings.seed)


def compute_confusion_matrix(predictions_df: DataFrame) -> list[int]:
    """Return the flattened 4x4 confusion matrix of ``tier_code`` against ``predicted_code``."""
    return (
        compute_confusion_matrices(
            predictions_df.selectExpr("tier_code AS true_code", "predicted_code"),
            keys=(),
        )
        .first()
        .confusion
    )
