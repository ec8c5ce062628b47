"""DataFrame helpers shared by the operators: text selection, sampling and materialisation of intermediate results."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierline.balancing import repartition_if_small
from tierline.errors import SettingsError
from tierline.functions.sql import map_lookup
from tierline.session import default_options
from tierline.sources import storage

# Maximum number of narrow rows (up to about 200 bytes each) to broadcast to avoid shuffling the texts.
BROADCAST_ROWS = 100_000
# Approximate maximum number of such rows in one task's hash table.
HASHED_ROWS = 500_000
MAX_STRATA = 256

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def sanitised_text() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.make_valid_utf8(F.coalesce("text", F.lit("")))


def select_texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``doc_id``, the full sanitised ``text`` and ``extra_cols``, repartitioning if needed to use all cores."""
    return repartition_if_small(
        docs.select(
            F.col("doc_id").cast("long"), sanitised_text().alias("text"), *extra_cols
        )
    )


def count_bytes(docs: DataFrame) -> int:
    """Count text bytes, plus one terminator per text. File sizes would undercount, as duplicates compress well."""
    return docs.selectExpr("sum(coalesce(octet_length(text), 0) + 1L)").first()[0] or 0


def materialise(df: DataFrame, bucket_by: tuple[str, int] | None = None) -> DataFrame:
    """Write ``df`` to shared storage and clean up its shuffle files, which are no longer needed."""
    with default_options(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return (
            storage.materialize_bucketed(df, *bucket_by)
            if bucket_by
            else storage.materialize(df)
        )


def join_texts(
    texts: DataFrame,
    table: DataFrame,
    keys: list[str],
    how: str = "inner",
    n_items: int | None = None,
) -> DataFrame:
    """Join full texts to a narrow, materialised table with few rows per key, without sorting the texts.

    The table is broadcast if it has few rows (or ``n_items``, where rows hold lists). Otherwise a shuffle hash join is
    used. Hash tables cannot spill, so the partition count is chosen to keep each partition within ``HASHED_ROWS``.
    """
    n_items = table.count() if n_items is None else n_items
    if n_items <= BROADCAST_ROWS:
        return texts.join(F.broadcast(table), keys, how)
    n_partitions = math.ceil(n_items / HASHED_ROWS)
    if n_partitions > int(table.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        table = table.repartition(n_partitions, *keys)
    return texts.join(table.hint("shuffle_hash"), keys, how)


@dataclass(frozen=True)
class TextSample:
    """The ``texts`` sampled from a stratum, and the stratum's total size as measured by ``count_bytes``."""

    texts: list[str]
    stratum_bytes: int


def sample_strata(
    docs: DataFrame, stratum: Column, max_bytes: int
) -> dict[str, TextSample]:
    """Sample about ``max_bytes`` of text from each non-null stratum, in a deterministic order based on row content.

    The text that crosses the limit is truncated, so at most ``max_bytes`` characters are collected per stratum.
    """
    sized_df = docs.select(
        stratum.cast("string").alias("stratum"),
        sanitised_text().alias("text"),
        F.expr("coalesce(octet_length(text), 0) + 1L AS n_bytes"),
        F.expr("xxhash64(doc_id, text) / pow(2, 64) + 0.5D AS draw"),
    ).filter("stratum IS NOT NULL")
    strata = (
        sized_df.groupBy("stratum")
        .agg(F.sum("n_bytes"), F.min("draw"))
        .take(MAX_STRATA + 1)
    )
    if len(strata) > MAX_STRATA:
        raise SettingsError(f"cannot sample more than {MAX_STRATA} classes of text")
    samples = {name: TextSample([], n_bytes) for name, n_bytes, _ in sorted(strata)}
    if strata:
        thresholds = {
            name: max(2 * max_bytes / n_bytes, min_draw)
            for name, n_bytes, min_draw in strata
        }
        preceding_bytes = "sum(n_bytes) OVER (PARTITION BY stratum ORDER BY draw ROWS UNBOUNDED PRECEDING) - n_bytes"
        candidates_df = sized_df.filter(f"draw <= {map_lookup('stratum', thresholds)}")
        sampled_df = candidates_df.selectExpr(
            "*", f"{max_bytes} - ({preceding_bytes}) AS room"
        ).filter("room > 0")
        for _, name, text in sorted(
            sampled_df.selectExpr("draw", "stratum", "left(text, int(room))").collect()
        ):
            samples[name].texts.append(text)
    return samples


def sample_texts(docs: DataFrame, max_bytes: int) -> TextSample:
    """Sample the whole corpus as a single stratum; see ``sample_strata``."""
    return sample_strata(docs, F.lit("all"), max_bytes).get("all", TextSample([], 0))
