"""Preprocess gold features for modelling: median imputation, variance filter, ANOVA selection and robust scaling."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import DataFrame

from tierline.functions.sql import array, literal
from tierline.operators.feature_statistics import FeatureStatistics, describe_features
from tierline.operators.features import require_features
from tierline.settings import DEFAULTS, FeatureSelectionSettings

TRAIN_ROWS = "split = 'train'"
ALL_ROWS = "true"

# F-scores within this relative tolerance are treated as tied, to allow for floating-point error.
_TIE_TOLERANCE = 1e-9


def rank_features(
    statistics: Sequence[FeatureStatistics],
    selection: FeatureSelectionSettings = DEFAULTS.selection,
) -> list[FeatureStatistics]:
    """Rank the features that pass the variance filter by descending F-score. On ties, the later feature ranks first."""
    scores = {
        feat: -math.inf if feat.f_score is None else feat.f_score
        for feat in reversed(statistics)
        if feat.variance is not None and feat.variance > selection.variance_threshold
    }

    def get_max_tied_score(feat: FeatureStatistics) -> float:
        return max(
            score
            for score in scores.values()
            if math.isclose(score, scores[feat], rel_tol=_TIE_TOLERANCE)
        )

    return sorted(scores, key=get_max_tied_score, reverse=True)


def select_features(
    statistics: Sequence[FeatureStatistics],
    selection: FeatureSelectionSettings = DEFAULTS.selection,
) -> list[FeatureStatistics]:
    """Return the top ``k_best`` features in their original order."""
    top_features = rank_features(statistics, selection)[: selection.k_best]
    return [feat for feat in statistics if feat in top_features]


@dataclass(frozen=True)
class PreparedFeature:
    feature: str
    fill_value: float
    centre: float
    scale: float


@dataclass(frozen=True)
class Preparation:
    """Fitted preprocessing steps for the selected features, in order. Applies to any DataFrame with those features."""

    steps: tuple[PreparedFeature, ...]

    @classmethod
    def of_selected(cls, selected: Sequence[FeatureStatistics]) -> Preparation:
        return cls(
            tuple(
                PreparedFeature(feat.feature, feat.fill_value, feat.centre, feat.scale)
                for feat in selected
            )
        )

    @classmethod
    def from_records(cls, records: Sequence[Mapping[str, Any]]) -> Preparation:
        return cls(tuple(PreparedFeature(**record) for record in records))

    def to_records(self) -> list[dict[str, Any]]:
        return [dict(vars(step)) for step in self.steps]

    @property
    def features(self) -> list[str]:
        return [step.feature for step in self.steps]

    def unscaled(self) -> Preparation:
        """Return a copy with the same imputation and feature selection, but no centring or scaling."""
        return Preparation(
            tuple(replace(step, centre=0.0, scale=1.0) for step in self.steps)
        )

    def apply(self, df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Return ``keep_cols`` and a ``features`` array of preprocessed values."""
        require_features(df, self.features)
        values = array(
            f"(coalesce({step.feature}, {literal(step.fill_value)}) - {literal(step.centre)}) / {literal(step.scale)}"
            for step in self.steps
        )
        return df.selectExpr(*keep_cols, f"CAST({values} AS ARRAY<DOUBLE>) AS features")


def fit_preparations(
    labelled_df: DataFrame,
    scopes: Mapping[str, str],
    selection: FeatureSelectionSettings = DEFAULTS.selection,
) -> dict[str, Preparation]:
    """Fit one ``Preparation`` per scope, using only that scope's rows."""
    return {
        scope: Preparation.of_selected(select_features(statistics, selection))
        for scope, statistics in describe_features(labelled_df, scopes).items()
    }


def fit_preparation(
    split_df: DataFrame, selection: FeatureSelectionSettings = DEFAULTS.selection
) -> Preparation:
    """Fit a ``Preparation`` on the rows whose ``split`` is 'train'."""
    return fit_preparations(split_df, {"train": TRAIN_ROWS}, selection)["train"]
