"""Base class and shared helpers for fitted tier classifiers."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml import Model
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.functions.sql import array, evaluate_once, literal, total
from tierline.functions.tiers import CODES, argmax_tier_code, normalise_scores


@dataclass(frozen=True)
class TrainingHistory:
    """Boosting history with the validation loss of each completed round (empty without validation rows)."""

    val_losses: Sequence[float]
    best_round: int
    round_budget: int

    @property
    def early_stopped(self) -> bool:
        return 0 < len(self.val_losses) < self.round_budget


@dataclass(frozen=True, kw_only=True)
class TierModel(ABC):
    """A fitted classifier whose ``members`` are MLlib models or boosters. Subclass fields must be JSON-serialisable."""

    members: Sequence[Model] = ()
    histories: Sequence[TrainingHistory] = ()

    @abstractmethod
    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``probabilities``, in tier order, and ``predicted_code`` to a DataFrame with prepared ``features``."""

    @property
    def best_round(self) -> int | None:
        """The last boosting round used by any member."""
        return max((history.best_round for history in self.histories), default=None)

    def importances(self) -> list[float] | None:
        """Return the normalised split gain per prepared feature, averaged over members, or None for non-tree models."""
        tree_models = [
            member
            for member in self.members
            if hasattr(type(member), "featureImportances")
        ]
        if not tree_models:
            return None
        totals = sum(member.featureImportances.toArray() for member in tree_models)
        return (
            totals / totals.sum()
            if totals.any()
            else np.full(len(totals), 1 / len(totals))
        ).tolist()


def with_member_outputs(
    df: DataFrame, members: Sequence[Model], output_col: str, expression: str
) -> DataFrame:
    """Add ``output_col`` by evaluating ``expression`` over the members' class probabilities (``output_0``, ...)."""
    input_cols = df.columns
    scored_df = df.select(
        F.struct(*input_cols).alias("given"),
        array_to_vector(F.col("features")).alias("features"),
    )
    for i, member in enumerate(members):
        probabilities = vector_to_array(F.col("probability")).alias(f"output_{i}")
        scored_df = member.transform(scored_df).select(
            *scored_df.columns, probabilities
        )
    return scored_df.selectExpr("given.*", f"{expression} AS {output_col}")


def with_positive_probabilities(
    df: DataFrame, members: Sequence[Model], output_col: str
) -> DataFrame:
    """Add ``output_col``, an array of each binary classifier's positive-class probability."""
    return with_member_outputs(
        df, members, output_col, array(f"output_{i}[1]" for i in range(len(members)))
    )


def scores_to_predictions(scored_df: DataFrame) -> DataFrame:
    """Replace the four ``scores`` with ``probabilities`` and the most probable tier's ``predicted_code``."""
    passthrough_cols = [name for name in scored_df.columns if name != "scores"]
    return (
        scored_df.selectExpr(*passthrough_cols, f"{evaluate_once('scores')} AS scores")
        .selectExpr(*passthrough_cols, f"{normalise_scores('scores')} AS probabilities")
        .selectExpr("*", f"{argmax_tier_code('probabilities')} AS predicted_code")
    )


@dataclass(frozen=True, kw_only=True)
class PriorModel(TierModel):
    """Predicts the weighted training class priors for every row. Used as a fallback when a model cannot be trained."""

    tier_totals: Sequence[float]

    def predict(self, df: DataFrame) -> DataFrame:
        cumulative_expr = array(
            total(f"probabilities[{higher}]" for higher in CODES[code + 1 :])
            for code in CODES[:-1]
        )
        predictions_df = scores_to_predictions(
            df.selectExpr("*", f"{array(map(literal, self.tier_totals))} AS scores")
        )
        return predictions_df.selectExpr(
            "*", f"{cumulative_expr} AS cumulative", "false AS inverted"
        )
