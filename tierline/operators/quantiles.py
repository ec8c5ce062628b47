"""Distributed exact medians. Unlike Spark's ``median`` and ``percentile``, no task buffers all of a group's values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tierline.functions.sql import columns
from tierline.operators.ordering import RANGE_ROWS, with_running_totals
from tierline.sources.storage import materialize


def count_values(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Materialize per-group value counts as ``n_rows`` and ``n_values``. ``n_values`` is 0 for null."""
    return materialize(
        df.groupBy(*keys, column).agg(
            *columns(n_rows="count(*)", n_values=f"count({column})")
        )
    )


def rank_value_counts(
    counts: DataFrame, keys: Sequence[str], column: str, range_rows: int = RANGE_ROWS
) -> DataFrame:
    """Add the cumulative counts used by ``value_at`` and ``median`` to the output of ``count_values``."""
    return with_running_totals(
        counts, keys, column, ["n_values", "n_rows"], range_rows=range_rows
    )


def rank_distinct_values(
    df: DataFrame, keys: Sequence[str], column: str, range_rows: int = RANGE_ROWS
) -> DataFrame:
    """Count and rank each group's distinct values. Group the result by ``keys`` to aggregate with ``median``."""
    return rank_value_counts(count_values(df, keys, column), keys, column, range_rows)


def value_at(column: str, rank: str) -> str:
    """Return a SQL aggregate over ranked value counts that selects the group's value at the zero-based ``rank``."""
    return f"max(if({rank} BETWEEN running_n_values - n_values AND running_n_values - 1, {column}, NULL))"


def median(column: str) -> str:
    """Return a SQL aggregate for the median of ranked value counts, averaging the middle two for an even count."""
    return f"(({value_at(column, '(total_n_values - 1) DIV 2')} + {value_at(column, 'total_n_values DIV 2')}) / 2)"
