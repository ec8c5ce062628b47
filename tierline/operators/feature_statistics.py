"""Per-feature statistics for gold rows, computed exactly from value counts or estimated from sketches.

Each feature's distinct values are counted per tier, and all exact statistics are derived from those counts.
MLlib's stages would each rescan the data and give different results: an approximate median, the sample variance, a
ranking by p-values that underflow to 0, and scaling that zeroes out rare flags.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame

from tierline.functions.features import FLAG_PREFIXES
from tierline.functions.sql import alias_exprs, array, columns, literal
from tierline.operators.features import feature_names
from tierline.operators.quantiles import median, rank_value_counts, value_at
from tierline.sources.storage import materialize, release_scratch_tables

QUARTILES = {"q1": 0.25, "centre": 0.5, "q3": 0.75}
_SKETCH_SIZE = 2000
_GRID_STEPS = 1000


class TierMoments(NamedTuple):
    """Row count, mean offset from the fill value, and sum of squared deviations of an imputed feature in one tier."""

    code: int
    n: int
    mean: float
    squares: float


@dataclass(frozen=True)
class FeatureStatistics:
    """Statistics of a feature after median imputation. Undefined ones, e.g. for an all-null feature, are None."""

    feature: str
    n_null: int = 0
    fill_value: float | None = None
    q1: float | None = None
    centre: float | None = None
    q3: float | None = None
    tiers: tuple[TierMoments, ...] = ()

    @property
    def _n_rows(self) -> int:
        return sum(tier.n for tier in self.tiers)

    @property
    def _within_tiers(self) -> float:
        return sum(tier.squares for tier in self.tiers)

    def _between_tiers(self, x_field: str, y_field: str) -> float:
        """Return the between-tier sum of cross-products of two ``TierMoments`` fields, weighted by row count."""

        def compute_deviations(field: str) -> list[float]:
            grand_mean = (
                sum(tier.n * getattr(tier, field) for tier in self.tiers) / self._n_rows
            )
            return [getattr(tier, field) - grand_mean for tier in self.tiers]

        return sum(
            tier.n * a * b
            for tier, a, b in zip(
                self.tiers, compute_deviations(x_field), compute_deviations(y_field)
            )
        )

    @property
    def scale(self) -> float | None:
        """The interquartile range, falling back to 1 when it is 0 so that rare flags are preserved."""
        return (self.q3 - self.q1 or 1.0) if self.tiers else None

    @property
    def variance(self) -> float | None:
        return (
            (self._within_tiers + self._between_tiers("mean", "mean")) / self._n_rows
            if self.tiers
            else None
        )

    @property
    def f_score(self) -> float | None:
        """The one-way ANOVA F-statistic of the feature across tiers."""
        n_tiers = len(self.tiers)
        if n_tiers < 2 or n_tiers == self._n_rows:
            return None
        ms_within = self._within_tiers / (self._n_rows - n_tiers)
        return (
            self._between_tiers("mean", "mean") / (n_tiers - 1) / ms_within
            if ms_within
            else math.inf
        )

    @property
    def abs_correlation(self) -> float | None:
        """The absolute Pearson correlation with the tier code."""
        if len(self.tiers) < 2 or not self.variance:
            return None
        sum_squares_product = (
            self.variance * self._n_rows * self._between_tiers("code", "code")
        )
        return min(
            abs(self._between_tiers("mean", "code")) / math.sqrt(sum_squares_product),
            1.0,
        )


def _imputed_value_at(
    rank: str, n_values: str, n_null: str, unshifted: str, shifted: str
) -> str:
    """Return SQL for the value at ``rank`` after imputation. Imputed rows sort in the middle, shifting higher ranks."""
    return (
        f"CASE WHEN {rank} < {n_values} DIV 2 THEN {unshifted}"
        f" WHEN {rank} < {n_values} DIV 2 + {n_null} THEN fill_value ELSE {shifted} END"
    )


def _compute_order_statistics(counts: DataFrame) -> DataFrame:
    """Compute each series' null count, median, and quartiles after median imputation."""
    n_null = "(total_n_rows - total_n_values)"
    lookups, quartiles = {}, {}
    for name, probability in QUARTILES.items():
        position = f"{probability}D * (total_n_rows - 1)"
        bounds = []
        for rounding in ("floor", "ceil"):
            rank = f"{rounding}({position})"
            alias = f"{name}_{rounding}"
            lookups[alias] = value_at("value", rank)
            lookups[f"{alias}_shifted"] = value_at("value", f"{rank} - {n_null}")
            bounds.append(
                _imputed_value_at(
                    rank, "total_n_values", n_null, alias, f"{alias}_shifted"
                )
            )
        quartiles[name] = (
            f"{bounds[0]} + ({position} - floor({position})) * ({bounds[1]} - {bounds[0]})"
        )
    return (
        rank_value_counts(counts, ["series"], "value")
        .groupBy("series", "total_n_rows", "total_n_values")
        .agg(*columns(fill_value=median("value"), **lookups))
        .selectExpr(
            "series", f"{n_null} AS n_null", "fill_value", *alias_exprs(**quartiles)
        )
    )


def _compute_tier_moments(
    counts: DataFrame, fill_values: list[float | None]
) -> DataFrame:
    """Compute moments per series and tier, centring on the median to avoid catastrophic cancellation."""
    fill_expr = f"double({array(map(literal, fill_values))}[series])"
    total = "sum(n_rows * offset)"
    sum_squares = f"if(min(offset) = max(offset), 0D, sum(n_rows * offset * offset) - {total} * {total} / sum(n_rows))"
    return (
        counts.selectExpr(
            "series",
            "tier_code",
            "n_rows",
            f"coalesce(value, {fill_expr}) - {fill_expr} AS offset",
        )
        .filter("offset IS NOT NULL")
        .groupBy("series", "tier_code")
        .agg(
            *columns(
                n="sum(n_rows)", mean=f"{total} / sum(n_rows)", squares=sum_squares
            )
        )
    )


def _count_values(scoped_df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Materialize ``n_rows`` and ``n_values`` per series, tier and value. Flags are summed to avoid exploding them."""
    flags = [name for name in names if name.startswith(FLAG_PREFIXES)]
    non_flags = [name for name in names if name not in flags]

    def build_series_expr(subset: Sequence[str]) -> str:
        return f"start + {array(str(names.index(name)) for name in subset)}[place] AS series"

    flag_counts = (
        scoped_df.groupBy("start", "tier_code")
        .agg(
            *columns(n="count(*)", sums=array(f"bigint(sum({name}))" for name in flags))
        )
        .selectExpr("start", "tier_code", "n", "posexplode(sums) AS (place, ones)")
        .selectExpr(
            build_series_expr(flags),
            "tier_code",
            "stack(2, 0D, n - ones, 1D, bigint(ones)) AS (value, n)",
        )
        .filter("n > 0")
    )
    non_flag_counts = (
        scoped_df.selectExpr(
            "start", "tier_code", f"posexplode({array(non_flags)}) AS (place, value)"
        )
        .selectExpr(build_series_expr(non_flags), "tier_code", "value")
        .groupBy("series", "tier_code", "value")
        .agg(*columns(n_rows="count(*)"))
    )
    return materialize(
        non_flag_counts.union(flag_counts).selectExpr(
            "*", "nvl2(value, n_rows, 0L) AS n_values"
        )
    )


def describe_features(
    labelled_df: DataFrame, scopes: Mapping[str, str]
) -> dict[str, list[FeatureStatistics]]:
    """Compute exact statistics per scope, in feature order, for gold rows with a ``tier_code``.

    ``scopes`` maps scope names to row filters. Scopes may overlap and share the same scan.
    """
    names = feature_names(labelled_df)
    n_series = len(scopes) * len(names)
    # Each (scope, feature) pair gets its own series index.
    offsets = dict(zip(scopes, range(0, n_series, len(names))))
    memberships = array(
        f"if({condition}, {offsets[scope]}, NULL)"
        for scope, condition in scopes.items()
    )
    scoped_df = labelled_df.selectExpr(
        "tier_code", *names, f"explode({memberships}) AS start"
    ).filter("start IS NOT NULL")
    counts = _count_values(scoped_df, names)
    order_stats = {
        series: values
        for series, *values in _compute_order_statistics(counts).collect()
    }
    fill_values = [
        order_stats[series][1] if series in order_stats else None
        for series in range(n_series)
    ]
    moments = defaultdict(tuple)
    for series, *values in sorted(_compute_tier_moments(counts, fill_values).collect()):
        moments[series] += (TierMoments(*values),)
    release_scratch_tables(counts)
    return {
        scope: [
            FeatureStatistics(name, *order_stats.get(series, ()), tiers=moments[series])
            for series, name in enumerate(names, offset)
        ]
        for scope, offset in offsets.items()
    }


def estimate_scales(gold: DataFrame) -> DataFrame:
    """Estimate fill values and quartiles from one KLL sketch per feature, with a rank error of about 0.2%."""

    def estimate_value_at(rank: str) -> str:
        return f"get(grid, int(round(try_divide({rank} + 0.5D, n_values) * {_GRID_STEPS})))"

    def estimate_quartile(probability: float) -> str:
        rank = f"floor({probability}D * n_rows)"
        return _imputed_value_at(
            rank,
            "n_values",
            "n_null",
            estimate_value_at(rank),
            estimate_value_at(f"{rank} - n_null"),
        )

    names = feature_names(gold)
    sketches = array(f"kll_sketch_agg_double({name}, {_SKETCH_SIZE})" for name in names)
    # Query a fixed grid: sketches accept only constant probabilities, but imputed quartile ranks depend on the data.
    probabilities = array(f"{step / _GRID_STEPS}D" for step in range(_GRID_STEPS + 1))
    return (
        gold.selectExpr("count(*) AS n_rows", f"{sketches} AS sketches")
        .selectExpr(
            "n_rows",
            f"explode(map_from_arrays({array(map(literal, names))}, sketches)) AS (feature, sketch)",
        )
        .selectExpr("*", "kll_sketch_get_n_double(sketch) AS n_values")
        .selectExpr(
            "*",
            "n_rows - n_values AS n_null",
            f"if(n_values > 0, kll_sketch_get_quantile_double(sketch, {probabilities}), NULL) AS grid",
        )
        .selectExpr("*", f"{estimate_value_at('n_values DIV 2')} AS fill_value")
        .selectExpr(
            "feature",
            "n_values",
            "fill_value",
            *alias_exprs(**{q: estimate_quartile(p) for q, p in QUARTILES.items()}),
        )
        .selectExpr("*", "if(q3 = q1, 1D, q3 - q1) AS scale")
    )
