"""Partitioning and join helpers that mitigate data skew and increase parallelism for small tables."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, nullcontext

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.functions.sql import literal
from tierline.session import default_options

# Maximum row count for broadcasting a narrow lookup table.
BROADCAST_ROWS = 500_000

# A scan with this many on-disk bytes per core uses every core without repartitioning.
_SPLIT_BYTES = 8 * 2**20
# Several tasks per core limit the time that cores sit idle waiting for stragglers.
_TASKS_PER_CORE = 4
# Spark's default advisory shuffle partition size.
_SHUFFLE_TASK_BYTES = 64 * 2**20
# Any key ranked below this limit has under 1% of the rows and is left to adaptive query execution.
_MAX_HOT_KEYS = 100


def _cores(df: DataFrame) -> int:
    return df.sparkSession.sparkContext.defaultParallelism


def _estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on file sizes."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small table across all cores before expensive per-row work. No-op for large tables and streams.

    Scans are split by compressed size, so highly compressible data can put minutes of work into a single task.
    """
    if df.isStreaming or _estimate_size_bytes(df) > _cores(df) * _SPLIT_BYTES:
        return df
    return df.repartition(_cores(df))


def with_smaller_partitions(df: DataFrame) -> AbstractContextManager[None]:
    """Return a context manager that splits scans and shuffles into several tasks per core if ``df`` is large.

    Spark targets one task per core, so uneven partitions give a few tasks most of the rows or cause a second task wave.
    """
    size_bytes = _estimate_size_bytes(df)
    n_tasks = _TASKS_PER_CORE * _cores(df)
    if size_bytes <= _cores(df) * _SPLIT_BYTES:
        return nullcontext()
    options = {
        "spark.sql.files.minPartitionNum": str(n_tasks),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(
            min(size_bytes // n_tasks + 1, _SHUFFLE_TASK_BYTES)
        ),
    }
    return default_options(df.sparkSession, options)


def estimate_salt_buckets(df: DataFrame, key: str) -> str | None:
    """Return a SQL expression for the number of salt buckets per ``key`` value, or None if no value needs salting.

    Hot keys are found with a fixed-size sketch in a single pass over the column. The task count also considers shuffle
    partitions, since an autoscaling cluster has few cores at planning time.
    """
    top_keys, n_rows = df.selectExpr(
        f"approx_top_k({key}, {_MAX_HOT_KEYS})", "count(*)"
    ).first()
    n_tasks = max(
        _cores(df), int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    buckets_by_key = {
        value: round(n_tasks * count / n_rows) for value, count in top_keys or ()
    }
    cases = " ".join(
        f"WHEN {literal(value)} THEN {n_buckets}"
        for value, n_buckets in buckets_by_key.items()
        if n_buckets > 1
    )
    return f"CASE {key} {cases} ELSE 1 END" if cases else None


def join_salted(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    bulky: bool = False,
) -> DataFrame:
    """Perform a many-to-one join from ``df`` to ``lookup_df``, salting the last join key to handle skew.

    Rows with a hot key are spread across salt buckets, and only that key's lookup row is replicated to each bucket.
    The salt is based on row position so that identical rows are spread too. ``df`` should therefore be a filtered scan,
    whose row order is deterministic across task retries.

    Salting is skipped when Spark would auto-broadcast ``lookup_df``. Set ``bulky`` to prevent the broadcast when its
    rows are much larger in memory than the optimizer estimates.
    """
    if bulky:
        lookup_df = lookup_df.hint("merge")
    elif (
        _estimate_size_bytes(lookup_df)
        <= lookup_df.sparkSession._jconf.autoBroadcastJoinThreshold()
    ):
        return df.join(lookup_df, list(join_keys), how)
    n_buckets_expr = estimate_salt_buckets(df, join_keys[-1])
    if n_buckets_expr is None:
        return df.join(lookup_df, list(join_keys), how)
    salted_df = df.selectExpr(
        "*", f"int(pmod(monotonically_increasing_id(), {n_buckets_expr})) AS shard"
    )
    replicated_df = lookup_df.selectExpr(
        "*", f"explode(sequence(0, {n_buckets_expr} - 1)) AS shard"
    )
    return salted_df.join(replicated_df, [*join_keys, "shard"], how).drop("shard")


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    max_rows: int = BROADCAST_ROWS,
) -> DataFrame:
    """Join a narrow, materialized lookup with unique keys: broadcast up to ``max_rows`` rows, otherwise salt the join."""
    if lookup_df.count() <= max_rows:
        return df.join(F.broadcast(lookup_df), list(join_keys), how)
    return join_salted(df, lookup_df, join_keys, how)


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Return one row per ``key``. Streams keep every key in state, so arbitrarily late duplicates are still dropped.

    Spark only deduplicates before the shuffle in batch queries. In a stream, all rows of a hot key would go to one
    task, so each Arrow batch is deduplicated first.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(batch[key].unique(), batch[key]))

    return (
        df.mapInArrow(deduplicate_batches, df.schema) if df.isStreaming else df
    ).dropDuplicates([key])
