"""Stratified splits, folds and samples with exact sizes.

Within a tier, rows are ordered by a seeded hash of their id and assigned to splits in that order, so the result
does not depend on input order or partitioning. This requires only the boundary keys between splits, not a rank
for every row. The boundaries are located from counts per hash prefix, which avoids shuffling the full rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame

from tierline.errors import ContractViolation
from tierline.functions.sql import array, literal, is_in
from tierline.functions.tiers import CODES, TIERS
from tierline.settings import DEFAULTS, Settings

Counts = tuple[int, ...]
Part = str | int | bool

# Each counting pass extends the key prefix by this many hex digits, until at most SORTED_ROWS rows share it.
DIGITS_PER_PASS = 3
SORTED_ROWS = 1_000_000
_HASH_DIGITS = 32


@dataclass(frozen=True)
class StratifiedSplit:
    """Rows labelled with their split, and each split's row count per tier."""

    rows: DataFrame
    sizes: Mapping[Part, Counts]

    def size(self, split: Part) -> int:
        return sum(self.sizes.get(split, ()))


class _CutPoint(NamedTuple):
    """A split boundary: the row at 1-based ``rank`` among the ``n_rows`` whose keys start with ``prefix``."""

    prefix: str
    rank: int
    n_rows: int


def _count_prefixes(keys_df: DataFrame, prefix_length: int) -> list[tuple[str, int]]:
    """Return (key prefix, row count) pairs sorted by prefix."""
    counts = (
        keys_df.selectExpr(f"left(key, {prefix_length}) AS prefix")
        .groupBy("prefix")
        .count()
        .toArrow()
    )
    return sorted(zip(*counts.to_pydict().values()))


def _refine_cut_point(
    prefix: str, rank: int, prefix_counts: Sequence[tuple[str, int]]
) -> _CutPoint:
    """Narrow the cut point at ``rank`` within ``prefix`` to one of the longer prefixes in ``prefix_counts``."""
    for longer_prefix, n_rows in prefix_counts:
        if longer_prefix.startswith(prefix):
            if rank <= n_rows:
                return _CutPoint(longer_prefix, rank, n_rows)
            rank -= n_rows
    raise ContractViolation("the rows changed while they were being split")


def _resolve_cut_keys(
    keys_df: DataFrame, cuts: Sequence[_CutPoint], max_sort_rows: int
) -> list[str]:
    """Return the full sort key of the row at each cut point."""
    if not cuts:
        return []
    prefix_length = len(cuts[0].prefix)
    prefix_expr = f"left(key, {prefix_length})"
    candidates = keys_df.filter(is_in(prefix_expr, [cut.prefix for cut in cuts]))
    if (
        max(cut.n_rows for cut in cuts) > max_sort_rows
        and prefix_length + DIGITS_PER_PASS <= _HASH_DIGITS
    ):
        counts = _count_prefixes(candidates, prefix_length + DIGITS_PER_PASS)
        return _resolve_cut_keys(
            keys_df,
            [_refine_cut_point(cut.prefix, cut.rank, counts) for cut in cuts],
            max_sort_rows,
        )
    positions = [f"{cut.prefix}#{cut.rank}" for cut in cuts]
    position_expr = f"concat({prefix_expr}, '#', row_number() OVER (PARTITION BY {prefix_expr} ORDER BY key)) AS place"
    key_by_position = dict(
        candidates.selectExpr(position_expr, "key")
        .filter(is_in("place", positions))
        .collect()
    )
    return [key_by_position[position] for position in positions]


def deal(
    df: DataFrame,
    output_col: str,
    salt: str,
    compute_sizes: Callable[[Counts], Mapping[Part, Sequence[int]]],
    max_sort_rows: int = SORTED_ROWS,
) -> StratifiedSplit:
    """Assign each row to a stratified split in ``output_col``. Rows need a unique ``id`` and a ``tier_code``.

    ``compute_sizes`` takes the row count per tier and returns each split's size per tier, in assignment order.
    """
    # Keys sort by tier, hash and id. Hex encoding preserves the id's order and makes it safe in a SQL literal.
    key_expr = f"concat(tier_code, md5(concat(id, {literal(f':{salt}')})), hex(id))"
    keys_df = df.selectExpr(f"coalesce({key_expr}, '') AS key")
    counts = _count_prefixes(keys_df, 1 + DIGITS_PER_PASS)
    tier_counts = tuple(
        sum(n_rows for prefix, n_rows in counts if prefix.startswith(str(code)))
        for code in CODES
    )
    if sum(tier_counts) < sum(n_rows for _, n_rows in counts):
        raise ContractViolation(
            f"every row needs an id and one of the tiers {', '.join(TIERS)}"
        )
    sizes = {split: tuple(size) for split, size in compute_sizes(tier_counts).items()}

    *splits, last_split = sizes
    cuts = {
        (split, code): _refine_cut_point(str(code), end_rank, counts)
        for code in CODES
        for split, end_rank in zip(
            splits, accumulate(sizes[split][code] for split in splits)
        )
        if sizes[split][code]
    }
    cut_keys = dict(
        zip(cuts, _resolve_cut_keys(keys_df, list(cuts.values()), max_sort_rows))
    )
    when_clauses = [
        f"WHEN {key_expr} <= {lookup_by_tier([cut_keys.get((split, code), '') for code in CODES])} THEN {literal(split)}"
        for split in splits
    ]
    split_expr = (
        f"CASE {' '.join(when_clauses)} ELSE {literal(last_split)} END"
        if when_clauses
        else literal(last_split)
    )
    return StratifiedSplit(
        df.drop(output_col).selectExpr("*", f"{split_expr} AS {output_col}"), sizes
    )


def split_rows(df: DataFrame, settings: Settings = DEFAULTS) -> StratifiedSplit:
    """Add a ``split`` column, assigning each tier's rows in hash order to 'test', then 'val', then 'train'."""
    sampling = settings.sampling

    def compute_sizes(tier_counts: Counts) -> dict[Part, list[int]]:
        test = [math.floor(n * sampling.test_share + 0.5) for n in tier_counts]
        held_out = [
            math.floor(n * (sampling.test_share + sampling.val_share) + 0.5)
            for n in tier_counts
        ]
        return {
            "test": test,
            "val": _subtract_counts(held_out, test),
            "train": _subtract_counts(tier_counts, held_out),
        }

    return deal(df, "split", str(settings.seed), compute_sizes)


def assign_folds(
    df: DataFrame, n_folds: int, seed: int = DEFAULTS.seed
) -> StratifiedSplit:
    """Add a 0-based ``fold`` column. Within a tier, fold sizes differ by at most one row."""

    def compute_sizes(tier_counts: Counts) -> dict[Part, list[int]]:
        return {
            fold: [n // n_folds + (fold < n % n_folds) for n in tier_counts]
            for fold in range(n_folds)
        }

    return deal(df, "fold", f"{seed}:folds:{n_folds}", compute_sizes)


def _sample_stratified(
    df: DataFrame, salt: str, compute_sample_sizes: Callable[[Counts], Sequence[int]]
) -> StratifiedSplit:
    """Return only the sampled rows, with the sizes of the sample ('drawn') and the remainder ('left')."""

    def compute_sizes(tier_counts: Counts) -> dict[Part, Sequence[int]]:
        sample_sizes = compute_sample_sizes(tier_counts)
        return {
            "drawn": sample_sizes,
            "left": _subtract_counts(tier_counts, sample_sizes),
        }

    assigned = deal(df, "draw", salt, compute_sizes)
    return StratifiedSplit(
        assigned.rows.filter("draw = 'drawn'").drop("draw"), assigned.sizes
    )


def sample_proportionally(
    df: DataFrame, target_rows: int, seed: int = DEFAULTS.seed
) -> StratifiedSplit:
    """Sample about ``target_rows`` rows, preserving tier proportions. Inputs up to that size are returned in full."""

    def compute_sample_sizes(tier_counts: Counts) -> list[int]:
        fraction = min(Fraction(target_rows, max(sum(tier_counts), 1)), 1)
        return [round(n * fraction) for n in tier_counts]

    return _sample_stratified(df, f"{seed}:subsample", compute_sample_sizes)


def sample_by_quota(
    df: DataFrame,
    quotas: Sequence[int],
    seed: int = DEFAULTS.seed,
    strict: bool = False,
) -> StratifiedSplit:
    """Sample exactly ``quotas`` rows per tier. A tier below its quota is returned in full, or raises if ``strict``."""

    def compute_sample_sizes(tier_counts: Counts) -> list[int]:
        shortfalls = [
            f"{tier} has {n} of {quota}"
            for tier, n, quota in zip(TIERS, tier_counts, quotas)
            if n < quota
        ]
        if strict and shortfalls:
            raise ContractViolation(
                f"too few listings for the quota: {', '.join(shortfalls)}"
            )
        return list(map(min, tier_counts, quotas))

    return _sample_stratified(df, f"{seed}:quota", compute_sample_sizes)


def balanced_weights(tier_counts: Counts) -> tuple[float, ...]:
    """Return class weights that give each non-empty tier equal total weight while preserving the overall total."""
    n_tiers = sum(n > 0 for n in tier_counts)
    return tuple(sum(tier_counts) / (n_tiers * n) if n else 0.0 for n in tier_counts)


def lookup_by_tier(values: Sequence[float | str]) -> str:
    """Build a SQL expression that indexes ``values`` by a row's ``tier_code``."""
    return f"{array(map(literal, values))}[tier_code]"


def _subtract_counts(left: Sequence[int], right: Sequence[int]) -> list[int]:
    return [a - b for a, b in zip(left, right)]
