"""Row-level data contracts. All rules are evaluated together so that a report lists every violation."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tierline.balancing import join_lookup
from tierline.errors import ContractViolation
from tierline.functions.sql import array, columns, literal, struct, between
from tierline.settings import DEFAULTS, Bounds, QualitySettings
from tierline.sources.storage import materialize
from tierline.sources.tables import from_records

N_EXAMPLES = 10

# Values outside these bounds indicate misaligned columns rather than seller-entered outliers.
RAW_BOUNDS = {
    "year": Bounds(1900.0, 2023.0),
    "lat": Bounds(-90.0, 90.0),
    "long": Bounds(-180.0, 180.0),
}


@dataclass(frozen=True)
class Rule:
    """A row-level check. ``broken`` is the SQL failure predicate; ``number`` is the value to report on failure."""

    column_name: str
    check_name: str
    broken: str
    number: str = "double(NULL)"


@dataclass(frozen=True)
class Contract:
    """A set of row-level rules, plus a uniqueness constraint on ``id`` within each ``id_scope`` group."""

    name: str
    rules: tuple[Rule, ...]
    id_scope: tuple[str, ...] = ()

    @property
    def any_broken(self) -> str:
        return " OR ".join(f"({rule.broken})" for rule in self.rules)


def _in_range(name: str, bounds: Bounds) -> Rule:
    return Rule(
        name, "in_range", f"NOT isnan({name}) AND NOT {between(name, bounds)}", name
    )


RAW_CONTRACT = Contract(
    "raw",
    (
        Rule("id", "not_null", "id IS NULL"),
        *(
            Rule(name, "non_negative", f"{name} < 0", name)
            for name in ("price", "odometer")
        ),
        *(_in_range(name, bounds) for name, bounds in RAW_BOUNDS.items()),
    ),
    id_scope=("file_name",),
)


def silver_contract(quality: QualitySettings = DEFAULTS.quality) -> Contract:
    column_bounds = {
        "price": quality.price,
        "year": quality.year,
        "odometer": quality.odometer,
    }
    return Contract(
        "silver",
        (
            Rule("id", "not_null", "id IS NULL"),
            *(
                Rule(name, "not_null", f"{name} IS NULL OR isnan({name})")
                for name in column_bounds
            ),
            Rule("state", "not_null", "state IS NULL OR state = ''"),
            *(_in_range(name, bounds) for name, bounds in column_bounds.items()),
        ),
    )


def find_violations(
    df: DataFrame, contract: Contract, keep_cols: Sequence[str] = ("id",)
) -> DataFrame:
    """Return one row per violation: ``keep_cols``, ``column_name``, ``check_name`` and ``failing_number``."""
    checks_expr = array(
        struct(
            column_name=literal(rule.column_name),
            check_name=literal(rule.check_name),
            failing_number=rule.number,
            broken=rule.broken,
        )
        for rule in contract.rules
    )
    violations = (
        df.filter(contract.any_broken)
        .selectExpr(*keep_cols, f"inline({checks_expr})")
        .filter("broken")
        .drop("broken")
    )

    key_cols = [*contract.id_scope, "id"]
    duplicate_keys = materialize(
        df.filter("id IS NOT NULL")
        .groupBy(*key_cols)
        .count()
        .filter("count > 1")
        .select(*key_cols)
    )
    duplicates = join_lookup(df, duplicate_keys, key_cols, "left_semi").selectExpr(
        *keep_cols, "'id'", "'unique'", "double(NULL)"
    )
    return violations.union(duplicates)


def report_violations(df: DataFrame, contract: Contract) -> DataFrame:
    """Return one row per check with its failure count and the first ten failing rows by id."""
    key_cols = ["column_name", "check_name"]
    violations = materialize(find_violations(df, contract))
    # The rank filter is applied map-side first, so at most ten rows per task and check are shuffled.
    examples = (
        violations.selectExpr(
            "*",
            f"row_number() OVER (PARTITION BY {', '.join(key_cols)} ORDER BY id, failing_number) AS place",
        )
        .filter(f"place <= {N_EXAMPLES}")
        .groupBy(*key_cols)
        .agg(
            *columns(
                examples="sort_array(collect_list(struct(place, id, failing_number)))"
            )
        )
    )
    checks = from_records(
        df.sparkSession,
        [*map(vars, contract.rules), {"column_name": "id", "check_name": "unique"}],
        "column_name string, check_name string",
    )
    return checks.join(
        violations.groupBy(*key_cols).count().join(examples, key_cols), key_cols, "left"
    ).selectExpr(
        *key_cols,
        "coalesce(count, 0L) AS n_failed",
        "count IS NULL AS passed",
        "coalesce(examples.id, array()) AS example_ids",
        "coalesce(array_compact(examples.failing_number), array()) AS example_values",
    )


def enforce_contract(
    df: DataFrame, contract: Contract, assume_unique_ids: bool = False
) -> None:
    """Raise ``ContractViolation`` with counts and examples if any check fails. Valid data needs one aggregation.

    That aggregation shuffles every id. Set ``assume_unique_ids`` to avoid this if uniqueness is already verified.
    """
    duplicates_expr = (
        "0"
        if assume_unique_ids
        else f"count(id) - count(DISTINCT {', '.join([*contract.id_scope, 'id'])})"
    )
    n_invalid, n_duplicates = df.selectExpr(
        f"count_if({contract.any_broken})", duplicates_expr
    ).first()
    if not n_invalid and not n_duplicates:
        return
    failed_checks = report_violations(df, contract).filter("NOT passed").collect()
    messages = sorted(
        f"{check.column_name} {check.check_name}: {check.n_failed} rows, such as ids {check.example_ids}"
        + (f" with values {check.example_values}" if check.example_values else "")
        for check in failed_checks
    )
    raise ContractViolation(
        "\n  ".join([f"the {contract.name} contract is broken:", *messages])
    )
