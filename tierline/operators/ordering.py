"""Running totals and lag that scale to groups of any size.

A plain window sorts each group in a single task. To avoid that, the order column is split into range buckets of
roughly equal row count. Each window covers one bucket of one group, and only a summary is carried between buckets.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import QuantileDiscretizer
from pyspark.sql import DataFrame

from tierline.functions.sql import columns

RANGE_ROWS = 200_000
MAX_RANGES = 10_000


def _count_ranges(df: DataFrame, range_rows: int) -> int:
    return min(math.ceil(df.count() / range_rows), MAX_RANGES)


def _with_range_bucket(df: DataFrame, order_col: str, n_ranges: int) -> DataFrame:
    """Add ``value_range``, a bucket index non-decreasing in ``order_col``. Boundaries only affect load balance."""
    discretizer = QuantileDiscretizer(
        numBuckets=n_ranges,
        relativeError=0.25 / n_ranges,
        inputCol="order_value",
        outputCol="value_range",
    )
    input_df = df.selectExpr(
        "*", f"coalesce(double({order_col}), double('-inf')) + 0D AS order_value"
    )
    return discretizer.fit(input_df).transform(input_df).drop("order_value")


def _window_clause(keys: Sequence[str], order_clause: str = "") -> str:
    return f"OVER (PARTITION BY {', '.join(keys)} {order_clause})"


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    sum_cols: Sequence[str],
    descending: bool = False,
    range_rows: int = RANGE_ROWS,
) -> DataFrame:
    """Add the inclusive cumulative sum ``running_<col>`` and group total ``total_<col>`` for each of ``sum_cols``.

    ``df`` is scanned more than once, so it should be materialized. Ties in ``order_col`` are ordered arbitrarily.
    """
    running_spec = f"{'DESC' if descending else 'ASC'} ROWS UNBOUNDED PRECEDING"
    n_ranges = _count_ranges(df, range_rows)
    if n_ranges <= 1:
        return df.selectExpr(
            "*",
            *(
                f"sum({name}) {_window_clause(keys, f'ORDER BY {order_col} {running_spec}')} AS running_{name}"
                for name in sum_cols
            ),
            *(
                f"sum({name}) {_window_clause(keys)} AS total_{name}"
                for name in sum_cols
            ),
        )

    bucketed_df = _with_range_bucket(df, order_col, n_ranges)
    partition_cols = [*keys, "value_range"]
    cross_bucket_window = _window_clause(keys, f"ORDER BY value_range {running_spec}")
    # Prepend a carry row to each bucket, holding the sum of the group's preceding buckets.
    carry_rows = (
        bucketed_df.groupBy(*partition_cols)
        .agg(*columns(**{name: f"sum({name})" for name in sum_cols}))
        .selectExpr(
            *partition_cols,
            "true AS is_carry",
            *(
                f"sum({name}) {_window_clause(keys)} AS total_{name}"
                for name in sum_cols
            ),
            *(
                f"sum({name}) {cross_bucket_window} - {name} AS {name}"
                for name in sum_cols
            ),
        )
    )
    bucket_window = _window_clause(
        partition_cols, f"ORDER BY is_carry NULLS LAST, {order_col} {running_spec}"
    )
    return (
        bucketed_df.unionByName(carry_rows, allowMissingColumns=True)
        .selectExpr(
            *df.columns,
            "is_carry",
            *(f"sum({name}) {bucket_window} AS running_{name}" for name in sum_cols),
            *(
                f"first(total_{name}) {bucket_window} AS total_{name}"
                for name in sum_cols
            ),
        )
        .filter("is_carry IS NULL")
        .drop("is_carry")
    )


def with_lag(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    fields: Sequence[str],
    range_rows: int = RANGE_ROWS,
) -> DataFrame:
    """Add ``previous``, a struct of ``fields`` from the group's prior row, or null. ``order_col`` must be unique."""
    lag_expr = f"lag(struct({', '.join(fields)}))"
    order_clause = f"ORDER BY {order_col}"
    group_lag_expr = f"{lag_expr} {_window_clause(keys, order_clause)} AS previous"
    n_ranges = _count_ranges(df, range_rows)
    if n_ranges <= 1:
        return df.selectExpr("*", group_lag_expr)

    bucket_window = _window_clause([*keys, "value_range"], order_clause)
    lagged_df = _with_range_bucket(df, order_col, n_ranges).selectExpr(
        *df.columns,
        f"{lag_expr} {bucket_window} AS previous",
        f"lead(true) {bucket_window} IS NULL AS closes_range",
    )
    # The first row of each bucket takes its lag from the last row of the group's previous bucket.
    first_rows = (
        lagged_df.filter("previous IS NULL OR closes_range")
        .selectExpr(*df.columns, "previous IS NULL AS opens_range", group_lag_expr)
        .filter("opens_range")
    )
    return (
        lagged_df.filter("previous IS NOT NULL")
        .drop("closes_range")
        .unionByName(first_rows.drop("opens_range"))
    )
