"""Ordinal classification with three binary classifiers, each predicting whether the price is above a given tier."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml import Estimator, Model
from pyspark.sql import DataFrame

from tierline.functions.tiers import CODES
from tierline.models.base import TrainingHistory, TierModel, with_positive_probabilities
from tierline.models.boosting import fit_booster
from tierline.models.examples import Examples
from tierline.operators.ordinal import decode_cumulative
from tierline.session import map_concurrently
from tierline.settings import BoostingSettings

# Takes examples and a SQL condition for the positive class, and fits a model that adds a ``probability`` column.
BinaryLearner = Callable[[Examples, str], tuple[Model, TrainingHistory | None]]


@dataclass(frozen=True, kw_only=True)
class OrdinalModel(TierModel):
    """An ordinal classifier that also outputs three ``cumulative`` probabilities, and ``inverted`` if non-monotonic."""

    def predict(self, df: DataFrame) -> DataFrame:
        return decode_cumulative(
            with_positive_probabilities(df, self.members, "cumulative")
        )


def boosted_learner(settings: BoostingSettings, seed: int) -> BinaryLearner:
    return lambda examples, condition: fit_booster(
        examples, [condition], settings, seed
    )


def mllib_learner(classifier: Estimator) -> BinaryLearner:
    """Wrap a probabilistic MLlib classifier as a binary learner. Set its ``weightCol="weight"`` to balance tiers."""
    return lambda examples, condition: (
        classifier.copy().fit(examples.labelled("train", condition)),
        None,
    )


def fit_ordinal(examples: Examples, learner: BinaryLearner) -> OrdinalModel:
    fits = map_concurrently(
        examples.spark,
        lambda code: learner(examples, f"tier_code > {code}"),
        CODES[:-1],
    )
    return OrdinalModel(
        members=[model for model, _ in fits],
        histories=[history for _, history in fits if history],
    )
