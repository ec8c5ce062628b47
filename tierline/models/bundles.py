"""Pack rows into matrices so that tasks can scan them repeatedly without per-row conversion."""

from __future__ import annotations

import io
import itertools
import math
import threading
from collections.abc import Iterator, Sequence
from weakref import WeakKeyDictionary

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tierline.models.examples import Examples
from tierline.models.histograms import (
    MAX_COUNT,
    RowBlock,
    bin_features,
    get_bin_dtype,
    compute_bin_edges,
    build_bin_index,
)
from tierline.operators.sampling import lookup_by_tier
from tierline.sources.storage import materialize

# Maximum number of binned rows per bundle.
_BINNED_ROWS = 1 << 16

# Bin edges per feature, and a materialised table of row counts with ``bins`` in place of the features.
Binned = tuple[list[np.ndarray], DataFrame]
# Binning results shared between fits, keyed by prepared DataFrame and then by ``max_bins``.
_BINNING_CACHE: WeakKeyDictionary[
    DataFrame, tuple[threading.Lock, dict[int, Binned]]
] = WeakKeyDictionary()


def to_matrix(list_array: pa.Array) -> np.ndarray:
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)


def to_list_array(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )


def pack(matrix: np.ndarray) -> bytes:
    """Serialise and compress a matrix in column-major order, since most features have low cardinality."""
    buffer = pa.BufferOutputStream()
    with pa.output_stream(buffer, compression="zstd") as stream:
        np.save(stream, np.asfortranarray(matrix))
    return buffer.getvalue().to_pybytes()


def unpack(packed: bytes) -> np.ndarray:
    return np.load(
        io.BytesIO(pa.input_stream(pa.py_buffer(packed), compression="zstd").read())
    )


def _filter_fit_rows(df: DataFrame, examples: Examples) -> DataFrame:
    train_val_df = df.filter(
        "split != 'test'" if examples.size("val") else "split = 'train'"
    )
    return train_val_df.selectExpr(
        "*", f"array({lookup_by_tier(examples.tier_weights)}) AS weights"
    )


def select_fit_rows(examples: Examples, *columns: str) -> DataFrame:
    """Select ``split``, ``features``, ``weights`` and the given columns from the training and any validation rows."""
    return _filter_fit_rows(examples.rows, examples).selectExpr(
        "split", "features", "weights", *columns
    )


def _bin_rows(examples: Examples, max_bins: int) -> Binned:
    edges = compute_bin_edges(examples.part("train"), examples.size("train"), max_bins)

    def encode_bins(feature_arrays: pa.Array) -> pa.Array:
        matrix = bin_features(to_matrix(feature_arrays), edges)
        buffers = [None, pa.py_buffer(matrix.tobytes())]
        return pa.Array.from_buffers(
            pa.binary(matrix[0].nbytes), len(matrix), buffers
        ).cast(pa.binary())

    train_val_df = examples.rows.filter("split != 'test'")
    binned_df = train_val_df.withColumn(
        "bins", F.arrow_udf(encode_bins, "binary")("features")
    ).drop("id", "features")
    return edges, materialize(binned_df.groupBy(binned_df.columns).count())


def count_binned(examples: Examples, targets_expr: str, max_bins: int) -> Binned:
    """Bin the rows for one fit and aggregate duplicates into ``count``, splitting counts above ``MAX_COUNT``.

    Only the first fit on a DataFrame scans and shuffles it; later fits reuse the cached counts. Each caller must
    release the returned table.
    """
    lock, cache = _BINNING_CACHE.setdefault(examples.rows, (threading.Lock(), {}))
    with lock:
        if max_bins not in cache:
            cache[max_bins] = _bin_rows(examples, max_bins)
    edges, cached_df = cache[max_bins]
    group_keys = "split", "weights", "targets", "bins"
    counts_df = (
        _filter_fit_rows(cached_df, examples)
        .selectExpr("*", targets_expr)
        .groupBy(*group_keys)
        .agg(F.sum("count").alias("count"))
    )
    chunked_count_expr = f"explode(transform(sequence(count, 1L, -{MAX_COUNT}L), rest -> least(rest, {MAX_COUNT}))) AS count"
    return edges, materialize(counts_df.selectExpr(*group_keys, chunked_count_expr))


def partition_binned_rows(
    counts_df: DataFrame, edges: Sequence[np.ndarray], max_partitions: int
) -> RDD[RowBlock]:
    """Repartition the rows into at most ``max_partitions`` and bundle them, sorted by value for determinism."""

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for split in batch["split"].unique():
                split_batch = batch.filter(pc.equal(batch["split"], split))
                bins = np.frombuffer(
                    b"".join(split_batch["bins"].to_pylist()), get_bin_dtype(edges)
                ).reshape(len(split_batch), -1)
                matrices = (
                    bins,
                    split_batch["count"].to_numpy(),
                    to_matrix(split_batch["weights"]),
                    to_matrix(split_batch["targets"]),
                )
                yield pa.record_batch(
                    {"split": [split], "packed": [list(map(pack, matrices))]}
                )

    def build_bundles(partition_id: int, rows: Iterator[Row]) -> Iterator[RowBlock]:
        for split, split_rows in itertools.groupby(rows, lambda row: row.split):
            matrices = [
                np.concatenate(list(map(unpack, packed)))
                for packed in zip(*(row.packed for row in split_rows))
            ]
            chunks = (
                np.array_split(matrix, math.ceil(len(matrix) / _BINNED_ROWS))
                for matrix in matrices
            )
            for chunk_index, (bins, counts, weights, targets) in enumerate(
                zip(*chunks)
            ):
                yield build_bin_index(bins, edges) | {
                    "split": split,
                    "number": (partition_id, chunk_index),
                    "counts": counts.astype(np.uint8),
                    "weights": weights,
                    "targets": np.asfortranarray(
                        targets, bool if np.isin(targets, (0, 1)).all() else float
                    ),
                }

    partitioned_df = counts_df.repartition(
        min(max_partitions, math.ceil(counts_df.count() / _BINNED_ROWS)),
        "bins",
        "targets",
    )
    sorted_df = partitioned_df.sortWithinPartitions(
        "split", "bins", "targets", "weights", "count"
    )
    return sorted_df.mapInArrow(
        pack_batches, "split string, packed array<binary>"
    ).rdd.mapPartitionsWithIndex(build_bundles)
