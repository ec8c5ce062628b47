"""Compute data quality metrics (facts) for a delivery and validate them against their declared values."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tierline.errors import ContractViolation
from tierline.functions.sql import (
    alias_exprs,
    columns,
    inline,
    literal,
    is_in,
    percent,
    struct,
)
from tierline.functions.text import content_digest
from tierline.settings import DEFAULTS
from tierline.sources.schemas import LISTING_COLUMNS
from tierline.sources.tables import from_records, nan_as_null, to_records

# Row filter for each basis, the subset of rows that a fact is computed on.
BASES = {"raw": "true", "post_dropna": "year IS NOT NULL AND odometer IS NOT NULL"}

# Facts that count the rows matching a predicate.
COUNTED_FACTS = {
    "rows": "true",
    **{f"{name}_null": f"{name} IS NULL" for name in LISTING_COLUMNS},
    "year_gt_2021": "year > 2021",
    "price_eq_0": "price = 0",
    "price_gt_100k": "price > 100000",
    "odometer_gt_500k": "odometer > 500000",
}

# Facts that count duplicate rows, mapped to their key expressions.
DUPLICATE_FACTS = {
    "duplicates_excluding_identity": content_digest(),
    "duplicate_ids": "id",
}

RAW_FACTS = (
    "rows",
    "columns",
    "county_null_pct",
    "year_null",
    "odometer_null",
    "year_gt_2021",
    "price_max",
    "duplicates_excluding_identity",
    "duplicate_ids",
)


def fact_aggregates(basis: str = "raw") -> dict[str, str]:
    """Return SQL expressions for the facts computable in one aggregation. Assumes NaNs were converted to null."""
    counts = {
        fact: f"count_if({BASES[basis]} AND {condition})"
        for fact, condition in COUNTED_FACTS.items()
    }
    return {
        **counts,
        **{
            f"{name}_null_pct": percent(counts[f"{name}_null"], counts["rows"])
            for name in LISTING_COLUMNS
        },
        "columns": f"bigint({len(LISTING_COLUMNS)})",
        "price_max": f"max(if({BASES[basis]}, price, NULL))",
    }


def _aggregate_and_unpivot(
    df: DataFrame, aggregates: dict[tuple[str, str], str]
) -> DataFrame:
    """Run a single aggregation and unpivot the result to one row per (basis, fact)."""
    wide_df = df.selectExpr(
        *(f"double({expr}) AS figure_{i}" for i, expr in enumerate(aggregates.values()))
    )
    return wide_df.selectExpr(
        inline(
            struct(basis=literal(basis), fact=literal(fact), observed=f"figure_{i}")
            for i, (basis, fact) in enumerate(aggregates)
        )
    )


def _count_duplicates(
    listings: DataFrame, fact: str, bases: Sequence[str]
) -> DataFrame:
    key_counts = listings.groupBy(*columns(key=DUPLICATE_FACTS[fact])).agg(
        *columns(**{basis: f"count_if({BASES[basis]})" for basis in bases})
    )
    return _aggregate_and_unpivot(
        key_counts,
        {
            (basis, fact): f"coalesce(sum(greatest({basis} - 1, 0)), 0)"
            for basis in bases
        },
    )


def compute_facts(
    listings: DataFrame, facts: Sequence[str], bases: Sequence[str] = ("raw",)
) -> DataFrame:
    """Return ``basis``, ``fact`` and ``observed`` for ``rows`` and the given facts, reading only required columns."""
    listings = nan_as_null(listings)
    aggregates = {
        (basis, fact): aggregate
        for basis in bases
        for fact, aggregate in fact_aggregates(basis).items()
        if fact == "rows" or fact in facts
    }
    duplicate_counts = [
        _count_duplicates(listings, fact, bases)
        for fact in DUPLICATE_FACTS
        if fact in facts
    ]
    return reduce(
        DataFrame.union, duplicate_counts, _aggregate_and_unpivot(listings, aggregates)
    )


def summarise_delivery(listings: DataFrame) -> DataFrame:
    """Return a one-row summary of the listings: size, nulls, future years, maximum price and duplicates."""
    pivot_exprs = {
        fact: f"max(if(fact = '{fact}', observed, NULL))" for fact in RAW_FACTS
    }
    typed = {
        fact: expr if fact.endswith(("_pct", "_max")) else f"bigint({expr})"
        for fact, expr in pivot_exprs.items()
    }
    summary = compute_facts(listings, RAW_FACTS).selectExpr(*alias_exprs(**typed))
    return summary.withColumnsRenamed({"rows": "n_rows", "columns": "n_columns"})


def check_facts(
    listings: DataFrame,
    declared_facts: DataFrame,
    pct_tolerance: float = DEFAULTS.ingest.pct_tolerance,
) -> DataFrame:
    """Compare each declared fact with its observed value. The tolerance applies to percentages only."""
    supported_facts = [*fact_aggregates(), *DUPLICATE_FACTS]
    requested_facts = (
        declared_facts.filter(is_in("fact", supported_facts))
        .selectExpr("collect_set(fact)")
        .first()[0]
    )
    # Round so that a difference exactly at the tolerance does not fail due to floating-point error.
    within_tolerance = f"endswith(fact, '_pct') AND round(abs(observed - expected), 12) <= {literal(pct_tolerance)}"
    return (
        nan_as_null(declared_facts)
        .join(
            compute_facts(listings, requested_facts, list(BASES)),
            ["basis", "fact"],
            "left",
        )
        .selectExpr(
            *("basis", "fact", "expected", "observed"),
            f"coalesce(observed = expected OR {within_tolerance}, false) AS passed",
            "if(observed IS NULL, 'not measured', NULL) AS note",
        )
    )


def build_declared_facts(
    spark: SparkSession, expected_values: Mapping[str, float | None]
) -> DataFrame:
    """Build a DataFrame of declared facts from values keyed by ``basis.fact``, or ``fact`` for the raw basis."""
    parsed = (
        (name.rpartition("."), expected) for name, expected in expected_values.items()
    )
    records = (
        {"basis": basis or "raw", "fact": fact, "expected": expected}
        for (basis, _, fact), expected in parsed
    )
    return from_records(spark, records, "basis string, fact string, expected double")


def format_failed_checks(failed_checks: Sequence[Mapping[str, Any]]) -> list[str]:
    """Format failed ``check_facts`` results as a header followed by one line per check."""

    def format_check(
        basis: str,
        fact: str,
        expected: float,
        observed: float,
        note: str | None,
        **_: Any,
    ) -> str:
        return f"{basis} {fact}: expected {expected}, {note or f'observed {observed}'}"

    return [
        "declared facts do not hold:",
        *sorted(format_check(**check) for check in failed_checks),
    ]


def enforce_facts(
    listings: DataFrame,
    declared_facts: DataFrame,
    pct_tolerance: float = DEFAULTS.ingest.pct_tolerance,
) -> None:
    """Raise ``ContractViolation`` if any declared fact fails validation, listing every failure."""
    if failed_checks := to_records(
        check_facts(listings, declared_facts, pct_tolerance).filter("NOT passed")
    ):
        raise ContractViolation("\n  ".join(format_failed_checks(failed_checks)))


def find_duplicate_groups(listings: DataFrame) -> DataFrame:
    """Return one row per group of duplicate listings, ignoring identity columns."""
    return (
        nan_as_null(listings)
        .groupBy(*columns(content=content_digest()), "state", "price")
        .agg(*columns(first_id="min(id)", last_id="max(id)", copies="count(*)"))
        .filter("copies > 1")
        .select("first_id", "last_id", "copies", "state", "price")
    )
