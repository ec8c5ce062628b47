"""SimHash near-duplicate detection using exact, tiled Hamming distance comparisons.

Fingerprints are deduplicated and then grouped into tiles by popcount. The Hamming distance between two fingerprints is
at least the difference in their popcounts, so tile pairs whose popcounts differ by more than the radius are pruned.
The remaining pairs are compared with XOR and popcount, and each emits a spanning forest instead of all its edges.

This is quadratic in the number of distinct fingerprints, so above about a million they are bucketed first. When the 64
bits are split into blocks, matching fingerprints differ in at most ``radius`` blocks. Each combination of equal blocks
defines a set of buckets, and tiles are built per bucket. No match is lost, and the work per fingerprint is bounded.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.balancing import join_lookup
from tierline.llm.batches import with_small_arrow_batches, make_text_udf
from tierline.llm.components import connected_components, union_components
from tierline.llm.corpus import join_texts, select_texts, materialise, sanitised_text
from tierline.sources.storage import release_scratch_tables

# Number of pairs compared at once, chosen so that the arrays fit in the CPU cache.
_PAIRS_PER_CHUNK = 2**16
_COMPARISONS_PER_TASK = 2**31
_PAIRS_PER_TASK = 50_000
_MAX_TASKS = 200_000


@dataclass(frozen=True)
class SimHashSettings:
    """Settings for fingerprinting shingles of ``shingle_words`` words and matching within Hamming distance ``radius``.

    ``tile_size`` and ``bucket_size`` only control partitioning.
    """

    shingle_words: int = 4
    radius: int = 4
    seed: int = 42
    tile_size: int = 16384
    bucket_size: int = 2**20

    def fingerprint(self, text: str) -> int:
        """Return the strict bitwise majority of the shingles' XXH64 hashes as a signed integer, or 0 if no words."""
        words = text.encode().lower().split()
        shingles = zip(
            *(
                islice(words, offset, None)
                for offset in range(min(self.shingle_words, len(words)))
            )
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(self.seed)),
            ">u8",
        )
        votes = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint32)
        )
        return int.from_bytes(
            np.packbits(votes > len(hashes) // 2).tobytes(), signed=True
        )

    def bucket_masks(self, n_fingerprints: int) -> list[int]:
        """Return signed bit masks such that any two matching fingerprints are equal under at least one.

        Uses only as many masks as are needed to keep buckets small.
        """
        masks = [0]
        for n_blocks in range(self.radius + 1, 65):
            if n_fingerprints >> masks[-1].bit_count() <= self.bucket_size:
                break
            blocks = [
                sum(1 << bit for bit in range(first_bit, 64, n_blocks))
                for first_bit in range(n_blocks)
            ]
            masks = list(map(sum, combinations(blocks, n_blocks - self.radius)))
        return [(mask + 2**63) % 2**64 - 2**63 for mask in masks]


def compare_tiles(
    left: np.ndarray, right: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Match two tiles and return the non-root fingerprints with their roots (the minimum of each component)."""
    nodes = np.union1d(left, right)
    roots = np.arange(len(nodes))
    left_nodes = np.searchsorted(nodes, left)
    right_nodes = np.searchsorted(nodes, right)
    left, right, chunk_rows = (
        left.view(np.uint64),
        right.view(np.uint64),
        max(1, _PAIRS_PER_CHUNK // len(right)),
    )
    for start in range(0, len(left), chunk_rows):
        distances = np.bitwise_count(left[start : start + chunk_rows, None] ^ right)
        if distances.min() <= radius:
            rows, columns = np.divmod(np.flatnonzero(distances <= radius), len(right))
            roots = union_components(
                roots, left_nodes[start + rows], right_nodes[columns]
            )
    non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
    return nodes[non_roots], nodes[roots[non_roots]]


def _build_tiles(fingerprints: DataFrame, settings: SimHashSettings) -> DataFrame:
    """Group distinct fingerprints by ``bucket`` and ``weight`` (popcount) into tiles of up to about ``tile_size``."""
    masks = F.lit(settings.bucket_masks(fingerprints.count()))
    bucketed = fingerprints.select(
        "fingerprint", F.explode(masks).alias("mask")
    ).selectExpr(
        "fingerprint",
        "xxhash64(mask, fingerprint & mask) AS bucket",
        "bit_count(fingerprint) AS weight",
    )
    tile_counts = bucketed.groupBy("bucket", "weight").agg(
        F.expr(f"ceil(count(*) / {settings.tile_size}) AS n_parts")
    )
    oversized = materialise(tile_counts.filter("n_parts > 1"))
    salted = join_lookup(bucketed, oversized, ["weight", "bucket"], "left").selectExpr(
        "fingerprint",
        "struct(bucket, weight, pmod(xxhash64(fingerprint), coalesce(n_parts, 1)) AS part) AS tile",
    )
    tiles = materialise(
        salted.groupBy("tile").agg(
            F.collect_list("fingerprint").alias("members"), F.count("*").alias("n")
        )
    )
    release_scratch_tables(oversized)
    return tiles


def pair_tiles(tiles: DataFrame, radius: int) -> DataFrame:
    """Return each unique same-bucket tile ``pair`` with popcounts within ``radius``, and its ``n_comparisons``."""
    candidate_weights = (
        f"explode(sequence(tile.weight, tile.weight + {radius})) AS weight"
    )
    left = tiles.selectExpr("tile", "n", "tile.bucket", candidate_weights)
    right = tiles.selectExpr(
        "tile AS other", "n AS n_other", "tile.bucket", "tile.weight"
    )
    pairs = left.join(right, ["bucket", "weight"]).filter(
        "tile < other OR tile = other AND n > 1"
    )
    return pairs.selectExpr(
        "array_distinct(array(tile, other)) AS pair", "n * n_other AS n_comparisons"
    )


def cluster_fingerprints(
    fingerprints: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Cluster distinct ``fingerprint`` values, mapping each non-root ``node`` to its component's minimum, ``root``."""
    tiles = _build_tiles(fingerprints, settings)
    pairs = materialise(pair_tiles(tiles, settings.radius))

    def compare_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            edges = [
                compare_tiles(pair[0], pair[-1], settings.radius)
                for pair in np.asarray(batch["sides"])
            ]
            yield pa.record_batch(
                [np.concatenate(column) for column in zip(*edges)], ["node", "root"]
            )

    # Size tasks by comparison count. Tile pairs are so small that sizing by bytes would put them all in one task.
    n_pairs, n_comparisons = pairs.selectExpr(
        "count(*)", "coalesce(sum(double(n_comparisons)), 0)"
    ).first()
    cores = fingerprints.sparkSession.sparkContext.defaultParallelism
    n_tasks = min(
        max(
            2 * cores,
            n_pairs // _PAIRS_PER_TASK,
            int(n_comparisons) // _COMPARISONS_PER_TASK,
        ),
        _MAX_TASKS,
    )
    joined = (
        pairs.selectExpr("pair", "explode(pair) AS tile")
        .join(tiles, "tile")
        .repartition(n_tasks, "pair")
    )
    pair_members = (
        joined.groupBy("pair")
        .agg(F.collect_list("members").alias("sides"))
        .select("sides")
    )
    roots = connected_components(
        pair_members.mapInArrow(compare_pairs, "node bigint, root bigint")
    )
    release_scratch_tables(tiles, pairs)
    return roots


def _assign_components(docs: DataFrame, settings: SimHashSettings) -> DataFrame:
    """Return the ``find_near_duplicates`` columns plus ``leads`` and ``text_hash``.

    ``leads`` flags each component's representative, and ``text_hash`` distinguishes rows that share an id.
    """
    fingerprint = make_text_udf(lambda: settings.fingerprint, "bigint")("text").alias(
        "fingerprint"
    )
    with with_small_arrow_batches(docs.sparkSession):
        hashed = materialise(
            select_texts(docs).select(
                "doc_id", fingerprint, F.xxhash64("text").alias("text_hash")
            )
        )
    agg_exprs = [
        F.expr("min(struct(doc_id, text_hash)) AS first"),
        F.expr("count(*) AS n_rows"),
    ]
    by_fingerprint = materialise(hashed.groupBy("fingerprint").agg(*agg_exprs))
    roots = cluster_fingerprints(by_fingerprint.select("fingerprint"), settings)
    with_roots = by_fingerprint.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    members = materialise(
        with_roots.withColumn("root", F.coalesce("root", "fingerprint"))
    )
    components = members.groupBy("root").agg(
        F.min("first").alias("leader"), F.sum("n_rows").alias("group_size")
    )
    dup_groups = materialise(components.filter("group_size > 1"))
    group_lookup = materialise(
        join_lookup(members, dup_groups, ["root"]).select(
            "fingerprint", "leader", "group_size"
        )
    )
    release_scratch_tables(by_fingerprint, roots, members, dup_groups)
    return join_lookup(hashed, group_lookup, ["fingerprint"], "left").selectExpr(
        "doc_id",
        "fingerprint",
        "if(leader IS NULL, doc_id, leader.doc_id) AS component_id",
        "coalesce(group_size, 1) AS group_size",
        "leader IS NULL OR leader <=> struct(doc_id, text_hash) AS leads",
        "text_hash",
    )


def find_near_duplicates(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint``, ``component_id`` (its component's minimum id) and ``group_size``.

    Text is split on ASCII whitespace, and only A-Z is lowercased. A text with too few words forms a single shingle.
    Null or blank text has fingerprint zero, which is matched like any other. Tied bits resolve to 0.
    """
    return _assign_components(docs, settings).drop("leads", "text_hash")


def drop_near_duplicates(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Keep one unchanged row per component, the one with the smallest id, even if rows or ids are duplicated."""
    counts = (
        _assign_components(docs, settings)
        .filter("group_size > 1")
        .groupBy("doc_id", "text_hash", "leads")
        .count()
    )
    dup_keys = materialise(
        counts.filter("NOT leads OR count > 1").selectExpr(
            "struct(doc_id, text_hash) AS key", "leads"
        )
    )
    key = F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(sanitised_text()).alias("text_hash"),
    )
    keyed = docs.select(key.alias("key"), F.struct("*").alias("row"))
    deduped = join_texts(keyed, dup_keys, ["key"], "anti")
    if not (dup_representatives := dup_keys.filter("leads")).isEmpty():
        deduped = deduped.union(
            join_texts(keyed, dup_representatives, ["key"], "semi").dropDuplicates(
                ["key"]
            )
        )
    return deduped.select("row.*")
