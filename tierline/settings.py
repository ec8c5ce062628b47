"""Immutable settings for all thresholds and hyperparameters, with overrides by dotted key."""

from __future__ import annotations

import hashlib
import json
from collections.abc import Mapping
from dataclasses import asdict, dataclass, field, fields, is_dataclass, replace
from typing import Any

from tierline.errors import SettingsError
from tierline.sources.schemas import LISTING_COLUMNS


@dataclass(frozen=True)
class Bounds:
    """A numeric range with an inclusive upper bound."""

    low: float
    high: float
    low_inclusive: bool = True

    def __str__(self) -> str:
        return f"{'[' if self.low_inclusive else '('}{self.low:g}, {self.high:g}]"


@dataclass(frozen=True)
class IngestSettings:
    """Parsing and validation settings for ingesting source files into bronze.

    ``header_aliases`` maps alternative header names to column names. ``multiline_records`` allows line breaks in
    quoted fields. ``declared_facts`` holds expected statistics for the accepted rows, keyed by ``fact`` or
    ``basis.fact``. With ``by_content``, files are identified by SHA-256 rather than by name, size and timestamp.
    With ``strict``, a rejected file fails the run.
    """

    header: str = ",".join(LISTING_COLUMNS)
    header_aliases: dict[str, str] = field(default_factory=dict)
    multiline_records: bool = False
    declared_facts: dict[str, float] = field(default_factory=dict)
    by_content: bool = False
    min_county_null_pct: float = 99.9
    pct_tolerance: float = 0.1
    strict: bool = False


@dataclass(frozen=True)
class QualitySettings:
    """Valid value ranges, shared by the cleaning filters, the silver contract and request validation."""

    price: Bounds = Bounds(0.0, 200_000.0, low_inclusive=False)
    year: Bounds = Bounds(1900.0, 2022.0)
    odometer: Bounds = Bounds(0.0, 500_000.0)


@dataclass(frozen=True)
class DropGuardSettings:
    """The maximum percentage of rows a stage may drop, and the stages exempt from that limit."""

    max_drop_pct: float = 25.0
    whitelist: tuple[str, ...] = ("drop_invalid_price",)


@dataclass(frozen=True)
class FeatureSettings:
    """Feature thresholds. Ages are relative to the scrape year, so features do not depend on the run date."""

    current_year: int = 2021
    clip_negative_age: bool = True
    age_new: float = 3.0
    age_old: float = 15.0
    age_vintage: float = 25.0
    age_edges: tuple[float, ...] = (3.0, 7.0, 15.0, 25.0)
    mileage_edges: tuple[float, ...] = (30_000.0, 60_000.0, 100_000.0, 150_000.0)
    mileage_low: float = 50_000.0
    mileage_high: float = 100_000.0
    mileage_very_high: float = 150_000.0
    mileage_per_year_low: float = 10_000.0
    mileage_per_year_high: float = 15_000.0
    # Ordinal encoding of the seller-reported condition; unmapped values stay null.
    condition_scale: dict[str, float] = field(
        default_factory=lambda: {
            "new": 6,
            "like new": 5,
            "excellent": 4,
            "good": 3,
            "fair": 2,
            "poor": 1,
            "salvage": 0,
        }
    )


@dataclass(frozen=True)
class SamplingSettings:
    """Per-tier holdout fractions, and per-tier row counts for the fixed-size comparison dataset."""

    test_share: float = 0.2
    val_share: float = 0.2
    tier_quotas: tuple[int, ...] = (1295, 1791, 2585, 396)

    def __post_init__(self) -> None:
        if (
            min(self.test_share, self.val_share) < 0
            or self.test_share + self.val_share >= 1
        ):
            raise SettingsError(
                "test_share and val_share must not be negative and must leave rows to train on"
            )


@dataclass(frozen=True)
class FeatureSelectionSettings:
    """The variance threshold and top-k limit for feature selection."""

    variance_threshold: float = 0.01
    k_best: int = 25


@dataclass(frozen=True)
class DecisionTreeSettings:
    max_depth: int = 10
    min_leaf_rows: int = 10
    max_bins: int = 64


@dataclass(frozen=True)
class RandomForestSettings(DecisionTreeSettings):
    max_bins: int = 32
    n_trees: int = 100


@dataclass(frozen=True)
class LogisticRegressionSettings:
    penalty_c: float = 1.0
    max_iterations: int = 500


@dataclass(frozen=True)
class SvmSettings:
    penalty_c: float = 1.0
    max_iterations: int = 5000
    calibration_folds: int = 3


@dataclass(frozen=True)
class BoostingSettings:
    """Gradient boosting hyperparameters. Leaf weight is the weighted sum of the loss Hessian over a leaf's rows."""

    max_depth: int = 4
    min_leaf_weight: float = 7.0
    learning_rate: float = 0.05
    row_share: float = 0.7
    feature_share: float = 0.6
    max_bins: int = 32
    round_budget: int = 500
    patience: int = 30

    def __post_init__(self) -> None:
        if min(self.round_budget, self.patience) < 1:
            raise SettingsError("round_budget and patience must be at least 1")


@dataclass(frozen=True)
class ModelSettings:
    """Hyperparameters for each model.

    ``partition_rows`` is the number of training rows per task. Like the seed, it affects which rows a tree samples.
    """

    partition_rows: int = 20_000
    decision_tree: DecisionTreeSettings = DecisionTreeSettings()
    random_forest: RandomForestSettings = RandomForestSettings()
    logistic: LogisticRegressionSettings = LogisticRegressionSettings()
    calibrated_svm: SvmSettings = SvmSettings()
    boosted: BoostingSettings = BoostingSettings()
    boosted_tuned: BoostingSettings = BoostingSettings(
        max_depth=8,
        learning_rate=0.15,
        row_share=0.8,
        feature_share=0.8,
        round_budget=3000,
        patience=50,
    )


@dataclass(frozen=True)
class EvaluationSettings:
    primary_metric: str = "macro_f1"
    tie_breaker: str = "quadratic_weighted_kappa"
    cv_folds: int = 5
    bootstrap_resamples: int = 1000
    bootstrap_level: float = 0.95
    leakage_threshold: float = 0.95


@dataclass(frozen=True)
class Settings:
    """All settings for a run. ``tier_edges`` are the inclusive upper price bounds of the three lower tiers."""

    seed: int = 42
    compression: str = "snappy"
    tier_edges: tuple[float, ...] = (8000.0, 20_000.0, 40_000.0)
    ingest: IngestSettings = field(default_factory=IngestSettings)
    quality: QualitySettings = field(default_factory=QualitySettings)
    drop_guard: DropGuardSettings = field(default_factory=DropGuardSettings)
    features: FeatureSettings = field(default_factory=FeatureSettings)
    sampling: SamplingSettings = field(default_factory=SamplingSettings)
    selection: FeatureSelectionSettings = field(
        default_factory=FeatureSelectionSettings
    )
    models: ModelSettings = field(default_factory=ModelSettings)
    evaluation: EvaluationSettings = field(default_factory=EvaluationSettings)

    def __post_init__(self) -> None:
        if len(self.tier_edges) != 3 or list(self.tier_edges) != sorted(
            set(self.tier_edges)
        ):
            raise SettingsError("tier_edges must be three ascending prices")

    def override(self, overrides: Mapping[str, Any]) -> Settings:
        """Return a copy with changes given by dotted name (``quality.price.high``) or as nested mappings."""
        return _apply_override(self, overrides, "settings")

    def with_round_budget(self, n_rounds: int) -> Settings:
        """Return a copy that limits every boosted model to ``n_rounds`` boosting rounds."""
        return self.override(
            {
                "models.boosted.round_budget": n_rounds,
                "models.boosted_tuned.round_budget": n_rounds,
            }
        )


def _apply_override(current: Any, override: Any, path: str) -> Any:
    """Apply ``override`` to a setting or section, validating it against the current value's type."""
    if is_dataclass(current) and isinstance(override, Mapping):
        values = {item.name: getattr(current, item.name) for item in fields(current)}
        for dotted_key, value in override.items():
            name, _, rest = dotted_key.partition(".")
            if name not in values:
                raise SettingsError(
                    f"{path} has no '{name}'; it has {', '.join(values)}"
                )
            values[name] = _apply_override(
                values[name], {rest: value} if rest else value, f"{path}.{name}"
            )
        return replace(current, **values)
    if isinstance(current, dict) and isinstance(override, Mapping):
        return {**current, **override}
    if isinstance(current, tuple) and isinstance(override, (list, tuple)):
        return tuple(
            _apply_override(current[0], item, path) if current else item
            for item in override
        )
    if type(override) is type(current) or (type(current), type(override)) == (
        float,
        int,
    ):
        return type(current)(override) if isinstance(current, float) else override
    raise SettingsError(f"{path} takes a value like {current!r}, not {override!r}")


def fingerprint(*parts: Any) -> str:
    """Return a short, deterministic hash of settings sections and other JSON-serialisable values."""
    canonical = json.dumps(parts, sort_keys=True, default=asdict)
    return hashlib.sha256(canonical.encode()).hexdigest()[:16]


DEFAULTS = Settings()
