"""SQL expression builders for literals and the basic arithmetic shared by reports."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tierline.settings import Bounds


def literal(value: str | float | bool | None) -> str:
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    if isinstance(value, float):
        return f"double('{float(value)!r}')"
    return str(value)


def array(items: Iterable[str]) -> str:
    return f"array({', '.join(items)})"


def struct(**fields: str | int) -> str:
    return (
        "named_struct("
        + ", ".join(f"'{name}', {value}" for name, value in fields.items())
        + ")"
    )


def inline(structs: Iterable[str]) -> str:
    """Build a generator expression that expands each input row into one row per struct."""
    return f"inline({array(structs)})"


def alias_exprs(**expressions: str) -> list[str]:
    """Return aliased SQL expressions for ``selectExpr``."""
    return [f"{expression} AS `{name}`" for name, expression in expressions.items()]


def columns(**expressions: str) -> list[Column]:
    """Return aliased columns for ``agg``, ``groupBy`` and ``select``."""
    return [F.expr(expression) for expression in alias_exprs(**expressions)]


def evaluate_once(expression: str) -> str:
    """Prevent the optimiser from inlining an expensive expression into every filter that uses its result."""
    return f"explode(array({expression}))"


def evaluate_all_once(**expressions: str) -> str:
    """Like ``evaluate_once``, for several named expressions. Also splits a codegen method before it gets too large."""
    return inline([struct(**expressions)])


def total(terms: Iterable[str]) -> str:
    return f"({' + '.join(terms)})"


def is_in(value: str, choices: Sequence[str]) -> str:
    return f"{value} IN ({', '.join(map(literal, choices))})" if choices else "false"


def map_lookup(value: str, mapping: Mapping[str, float]) -> str:
    """Look up ``value`` in ``mapping``, evaluating it only once. The result is null for a missing key."""
    return f"map_from_arrays({array(map(literal, mapping))}, {array(map(literal, mapping.values()))})[{value}]"


def between(value: str, bounds: Bounds) -> str:
    """Check that ``value`` is within ``bounds``. Null for null; false for NaN, which Spark orders above every bound."""
    lower_op = ">=" if bounds.low_inclusive else ">"
    return f"({value} {lower_op} {literal(bounds.low)} AND {value} <= {literal(bounds.high)})"


def is_finite(value: str) -> str:
    """Check that ``value`` is finite. The result is false, never null, for null, NaN and infinities."""
    return f"coalesce(abs({value}) < double('inf'), false)"


def bucketize(value: str, edges: Sequence[float]) -> str:
    """Count the edges below ``value`` to get its bucket index. A value on an edge falls in the lower bucket."""
    return total(f"int({value} > {literal(edge)})" for edge in edges)


def ratio(numerator: str, denominator: str) -> str:
    """Divide as doubles, returning null when ``denominator`` is 0."""
    return f"try_divide(double({numerator}), {denominator})"


def ratio_or_zero(numerator: str, denominator: str) -> str:
    return f"coalesce({ratio(numerator, denominator)}, 0D)"


def percent(numerator: str, denominator: str, decimals: int = 2) -> str:
    """Compute a percentage, rounding half away from zero. A single division keeps ties exact until rounding."""
    return f"round(try_divide(100D * ({numerator}), {denominator}), {decimals})"
