"""Distributed histogram-based tree training, for tables where MLlib's ensembles need too much time and disk space.

MLlib re-bins and re-caches its input on every fit, and stores a value per row and tree. This module bins rows once and
runs one job per level for all trees and outputs. Tasks aggregate row statistics by node and cut (candidate split) and
emit only those sums. Only the smaller sibling is aggregated; the other is derived by subtracting it from the parent.

Rows with identical bins and targets follow the same path in every tree, so they are deduplicated and given a count.

Each node has an integer key: a root's key is its tree index, and the children of ``k`` are ``2k`` and ``2k + 1``.
"""

from __future__ import annotations

import gc
import itertools
import math
import operator
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache, lru_cache
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import RDD, TaskContext
from pyspark.sql import DataFrame

from tierline.models.trees import Trees

# Limited by the number of bits that encode a row's decision path.
MAX_DEPTH = 16
# Maximum number of identical rows that one binned row can represent.
MAX_COUNT = 32
_DRAW_BITS = 14
_N_QUANTILES = 20_000
# Per-task memory budget for one level's sums. Trees are processed in batches if it would be exceeded.
_LEVEL_BYTES = 16 << 20
# Above this many tasks, partial sums are merged on the executors first.
_FAN_IN = 16
# Number of nodes whose cuts are scored per batch.
_NODE_BATCH_SIZE = 256
# Gains below this fraction of the node's score are treated as rounding error.
_EPSILON = 1e-12
# Size limits for shared histograms, as multiples of one feature's bin count. Each level uses the cheapest option.
_GROUP_WIDTHS = (2, 12, 40)
# Approximate cost of adding one row to a histogram, in matrix multiplication steps.
_ROW_COST = 12

# A block of binned rows: see ``build_bin_index``.
RowBlock = dict[str, Any]
# The sorted keys of the internal nodes at one depth, and their cuts.
Level = tuple[np.ndarray, np.ndarray]
# Features sharing a histogram: each row's joint bin code, the cuts, and a mask of the codes above each cut.
FeatureGroup = tuple[np.ndarray, np.ndarray, np.ndarray]
# Per depth, a tree's internal node positions among the previous level's children (left, then right), and their cuts.
Route = list[tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class TreeConfig:
    """Tree training parameters. ``size``, ``score`` and ``output`` expect the ``n_sums`` node sums on the first axis.

    Split gain is the children's total score minus the parent's. ``min_sizes`` is the minimum child size per output.
    ``n_candidates`` returns the number of features to try per node, and ``draws`` the table used for row sampling.
    """

    max_depth: int
    min_sizes: np.ndarray
    n_candidates: Callable[[int], int]
    draws: Callable[[], np.ndarray]
    n_sums: int
    size: Callable[[np.ndarray], np.ndarray]
    score: Callable[[np.ndarray], np.ndarray]
    output: Callable[[np.ndarray], np.ndarray]


def compute_bin_edges(train: DataFrame, n_rows: int, max_bins: int) -> list[np.ndarray]:
    """Compute approximate equal-frequency bin edges per feature by sampling evenly spaced ranks from each batch."""
    stride = math.ceil(n_rows / _N_QUANTILES)

    def sample_quantiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng(TaskContext.get().partitionId())
        for batch in batches:
            sorted_values = np.sort(
                batch["features"].flatten().to_numpy().reshape(batch.num_rows, -1),
                axis=0,
            )
            quantiles = list(sorted_values[rng.integers(stride) :: stride])
            yield pa.record_batch(
                {"features": pa.array(quantiles, pa.list_(pa.float64()))}
            )

    samples = (
        train.select("features")
        .mapInArrow(sample_quantiles, "features array<double>")
        .toArrow()["features"]
    )
    edges = []
    for column in (
        samples.combine_chunks().flatten().to_numpy().reshape(len(samples), -1).T
    ):
        values, counts = np.unique(column, return_counts=True)
        midpoints = values[:-1] / 2 + values[1:] / 2
        if len(values) > max_bins:
            target_ranks = np.arange(1, max_bins) * len(column) / max_bins
            midpoints = midpoints[
                np.unique(
                    np.abs(counts.cumsum()[:-1, None] - target_ranks).argmin(axis=0)
                )
            ]
        edges.append(midpoints)
    return edges


def get_bin_dtype(edges: Sequence[np.ndarray]) -> np.dtype:
    return np.min_scalar_type(max(map(len, edges)))


def bin_features(features: np.ndarray, edges: Sequence[np.ndarray]) -> np.ndarray:
    """Map each feature value to its bin index, the number of edges below it."""
    bins = np.column_stack(
        [
            np.searchsorted(col_edges, column)
            for col_edges, column in zip(edges, features.T)
        ]
    )
    return bins.astype(get_bin_dtype(edges))


def _get_split_features(edges: Sequence[np.ndarray]) -> np.ndarray:
    """Return the feature index of each cut. Cuts are the bin edges of all features, numbered consecutively."""
    return np.repeat(np.arange(len(edges)), list(map(len, edges)))


def _group_features(
    columns: np.ndarray, edges: Sequence[np.ndarray], width: int
) -> list[FeatureGroup]:
    """Group features with low joint cardinality so that they share a histogram.

    The first group also holds the sentinel cut -1, which every row is above.
    """
    features = _get_split_features(edges)
    ranks = np.concatenate([np.arange(len(col_edges)) for col_edges in edges])
    n_bins = max(map(len, edges)) + 1
    n_rows = columns.shape[1]
    encodings = [([], np.zeros(n_rows, np.intp))]
    for feature in sorted(range(len(edges)), key=lambda feature: -len(edges[feature])):
        for i, (members, codes) in enumerate(encodings):
            joint_codes = codes * n_bins + columns[feature]
            present = np.zeros(joint_codes.max() + 1, bool)
            present[joint_codes] = True
            if np.count_nonzero(present) <= width * n_bins:
                encodings[i] = [*members, feature], np.flatnonzero(
                    present
                ).searchsorted(joint_codes)
                break
        else:
            encodings.append(([feature], columns[feature].astype(np.intp)))

    groups = []
    for members, codes in encodings:
        cuts = np.flatnonzero(np.isin(features, members))
        row_by_code = np.zeros(codes.max() + 1, np.intp)
        row_by_code[codes] = np.arange(n_rows)
        above_cut = columns[:, row_by_code][features[cuts]] > ranks[cuts, None]
        if not groups:
            cuts = np.append(cuts, -1)
            above_cut = np.vstack([above_cut, np.ones(len(row_by_code), bool)])
        groups.append(
            (codes.astype(np.min_scalar_type(len(row_by_code) - 1)), cuts, above_cut)
        )
    return groups


def build_bin_index(bins: np.ndarray, edges: Sequence[np.ndarray]) -> RowBlock:
    """Build a row bitmap per cut (``above``) and candidate feature groupings for shared histograms (``groups``)."""
    columns = np.ascontiguousarray(bins.T)
    n_bins = max(map(len, edges)) + 1
    above = [
        np.packbits(column > rank)
        for column, col_edges in zip(columns, edges)
        for rank in range(len(col_edges))
    ]
    widths = [
        width for width in _GROUP_WIDTHS if width * n_bins**2 <= _ROW_COST * len(bins)
    ] or _GROUP_WIDTHS[:1]
    return {
        "above": np.array(above, np.uint8).reshape(-1, math.ceil(len(bins) / 8)),
        "groups": [_group_features(columns, edges, width) for width in widths],
    }


def _select_feature_groups(block: RowBlock, rows_per_node: float) -> list[FeatureGroup]:
    """Select the cheapest grouping. Wide groups need fewer passes over the rows; narrow ones less work per node."""
    return min(
        block["groups"],
        key=lambda groups: sum(
            _ROW_COST * rows_per_node + mask.size for *_, mask in groups
        ),
    )


def _get_node_slice(
    keys: np.ndarray, depth: int, first_tree: int, last_tree: int
) -> slice:
    """Return the slice of one level's sorted keys that covers ``first_tree`` to ``last_tree``, inclusive."""
    return slice(*keys.searchsorted([first_tree << depth, (last_tree + 1) << depth]))


def _build_routes(levels: Sequence[Level], tree_ids: np.ndarray) -> list[Route]:
    routes = [[] for _ in tree_ids]
    parent_keys = tree_ids
    starts = np.arange(len(tree_ids) + 1)
    for depth, (keys, cuts) in enumerate(levels):
        is_selected = np.isin(keys >> depth, tree_ids)
        keys, cuts = keys[is_selected], cuts[is_selected]
        tree_indices = tree_ids.searchsorted(keys >> depth)
        parents = parent_keys.searchsorted(keys >> 1) - starts[tree_indices]
        positions = (
            parents + (keys & 1) * np.diff(starts)[tree_indices]
            if depth
            else np.zeros_like(keys)
        )
        parent_keys = keys
        starts = tree_indices.searchsorted(np.arange(len(tree_ids) + 1))
        for route, (start, end) in zip(routes, itertools.pairwise(starts.tolist())):
            route.append((positions[start:end], cuts[start:end]))
    return routes


def _traverse_tree(block: RowBlock, route: Route) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's bit-encoded decision path (1 for right) and a row bitmap for each child of the last splits.

    Paths that reach a leaf early are padded with left branches.
    """
    paths = np.zeros(len(block["counts"]), np.uint8 if len(route) <= 8 else np.uint16)
    above = block["above"]
    node_masks = np.full((1, above.shape[1]), 255, np.uint8)
    for positions, cuts in route:
        parent_masks = node_masks
        node_masks = np.empty((2 * len(cuts), above.shape[1]), np.uint8)
        left = parent_masks.take(
            positions, axis=0, out=node_masks[: len(cuts)], mode="clip"
        )
        right = above.take(cuts, axis=0, out=node_masks[len(cuts) :], mode="clip")
        right &= left
        left ^= right
        paths += paths
        paths += np.unpackbits(np.bitwise_or.reduce(right), count=len(paths))
    return paths, node_masks


def _build_quantile_table(pmf: np.ndarray) -> np.ndarray:
    repeats = np.diff(
        np.rint(pmf.cumsum(axis=1) * 2**_DRAW_BITS).astype(int), prepend=0
    )
    outcomes = np.tile(np.arange(pmf.shape[1], dtype=np.uint8), len(pmf))
    return np.repeat(outcomes, repeats.ravel()).reshape(len(pmf), -1)


@lru_cache(maxsize=8)
def binomial_quantiles(share: float) -> np.ndarray:
    """Tabulate the quantiles of Binomial(count, ``share``) for counts 0 to ``MAX_COUNT``, for row subsampling."""
    pmf = np.eye(MAX_COUNT + 1)
    for count in range(MAX_COUNT):
        pmf[count + 1] = np.convolve(pmf[count], [1 - share, share])[:-1]
    return _build_quantile_table(pmf)


def poisson_quantiles() -> np.ndarray:
    """Return the Poisson equivalent of ``binomial_quantiles``, for a full-size bootstrap sample."""
    counts = np.arange(MAX_COUNT + 1.0)[:, None]
    return _build_quantile_table(
        np.column_stack(
            [np.exp(-counts), counts / np.arange(1, 4 * MAX_COUNT)]
        ).cumprod(axis=1)
    )


def _accumulate_histograms(
    sums: np.ndarray,
    block: RowBlock,
    levels: Sequence[Level],
    quantiles: np.ndarray,
    seed: Sequence[int],
) -> None:
    """Add a block to the last level's ``sums`` (pairs x cuts x nodes) in place. That level's cuts are ignored."""
    (keys, _), depth, n_rows = levels[-1], len(levels) - 1, len(block["counts"])
    tree_ids = np.unique(keys >> depth)
    # The smaller siblings hold about a quarter of the rows.
    groups = _select_feature_groups(
        block, n_rows * len(tree_ids) / len(keys) / (4 if depth else 1)
    )
    histograms = [
        np.zeros((len(sums), above_cut.shape[1] * len(keys)), complex)
        for *_, above_cut in groups
    ]
    offsets = [codes.astype(np.intp) * len(keys) for codes, *_ in groups]
    starts = block["counts"].astype(np.int32) << _DRAW_BITS
    terms = block["terms"]
    is_random = (quantiles[:, 0] != quantiles[:, -1]).any()
    if not is_random:
        terms = terms * quantiles.take(starts).astype(float)

    def select_rows(values: np.ndarray) -> np.ndarray:
        return values.take(row_indices, axis=-1) if depth else values

    node_by_path = np.zeros(1 << depth, np.intp)
    for tree_id, (*route, (positions, _)) in zip(
        tree_ids.tolist(), _build_routes(levels, tree_ids)
    ):
        node_slice = _get_node_slice(keys, depth, tree_id, tree_id)
        node_indices = node_slice.start
        if depth:
            paths, masks = _traverse_tree(block, route)
            row_indices = np.flatnonzero(
                np.unpackbits(
                    np.bitwise_or.reduce(masks[positions]), count=n_rows
                ).view(bool)
            )
            node_by_path[keys[node_slice] - (tree_id << depth)] = np.arange(
                node_slice.start, node_slice.stop
            )
            node_indices = node_by_path.take(select_rows(paths))
        sampled_terms = select_rows(terms[tree_id % len(terms)])
        if is_random:
            random_bits = np.random.SFC64(
                [*seed, tree_id, *block["number"]]
            ).random_raw(n_rows // 4 + 1)
            draws = select_rows(starts) + (
                select_rows(random_bits.view(np.uint16)[:n_rows]) >> (16 - _DRAW_BITS)
            )
            sampled_terms = np.multiply(
                sampled_terms, quantiles.take(draws), dtype=complex
            )
        for offset, histogram in zip(offsets, histograms):
            flat_indices = select_rows(offset) + node_indices
            for pair, values in zip(histogram, sampled_terms):
                np.add.at(pair, flat_indices, values)
    for (_, cuts, above_cut), histogram in zip(groups, histograms):
        sums_by_code = histogram.view(float).reshape(len(sums), above_cut.shape[1], -1)
        sums[:, cuts] += (above_cut.astype(float) @ sums_by_code).view(complex)


@cache
def _freeze_loaded_objects() -> None:
    """Exclude loaded objects from the worker's post-task GC, as scanning all modules takes longer than a tree level."""
    gc.collect()
    gc.freeze()


def _level_sums(
    train: RDD[RowBlock],
    levels: Sequence[Level],
    keys: np.ndarray,
    n_cuts: int,
    growth: TreeConfig,
    seed: Sequence[int],
) -> np.ndarray:
    """Aggregate each node's rows above each cut, weighted by its tree's sample counts, as sums x nodes x cuts."""
    n_sums = growth.n_sums
    get_quantiles = growth.draws

    def aggregate_partition(blocks: Iterator[RowBlock]) -> Iterator[np.ndarray]:
        _freeze_loaded_objects()
        sums = np.zeros((n_sums // 2, n_cuts + 1, len(keys)), complex)
        for block in blocks:
            _accumulate_histograms(
                sums, block, [*levels, (keys, keys)], get_quantiles(), seed
            )
        yield np.stack([sums.real, sums.imag], axis=1).reshape(
            n_sums, n_cuts + 1, -1
        ).transpose(0, 2, 1).copy()

    reduce_depth = max(1, math.ceil(math.log(train.getNumPartitions(), _FAN_IN)))
    return train.mapPartitions(aggregate_partition).treeReduce(
        operator.iadd, reduce_depth
    )


def quantize_gradients(
    gradients: np.ndarray, curvatures: np.ndarray, totals: np.ndarray
) -> np.ndarray:
    """Pack the gradient and Hessian of each output and row into a complex number, so both are summed at once.

    Values are quantized based on ``totals``, their absolute sums over all rows, so that every sum is exact in
    floating point. This makes the trees independent of aggregation order.
    """
    steps = [math.ulp(4 * total) for total in totals]
    real, imaginary = (
        np.rint(values.T / step) * step
        for values, step in zip((gradients, curvatures), steps)
    )
    packed = np.empty(real.shape, np.complex64)
    packed.real, packed.imag = real, imaginary
    return packed


def _find_best_splits(
    sums: np.ndarray, allowed: np.ndarray, tree_ids: np.ndarray, growth: TreeConfig
) -> tuple[np.ndarray, ...]:
    """Return each node's best allowed cut and its gain, or -1 and 0 if no cut improves the score."""
    min_sizes = np.maximum(
        growth.min_sizes[tree_ids % len(growth.min_sizes), None], np.finfo(float).tiny
    )
    cuts = np.empty(len(tree_ids), np.intp)
    gains = np.empty(len(tree_ids))
    with np.errstate(divide="ignore", invalid="ignore"):
        parent_scores = growth.score(sums[:, :, -1])
        for start in range(0, len(tree_ids), _NODE_BATCH_SIZE):
            batch = slice(start, start + _NODE_BATCH_SIZE)
            left, right = sums[:, batch, -1:] - sums[:, batch], sums[:, batch]
            is_valid = allowed[batch] & (
                np.minimum(growth.size(left), growth.size(right)) >= min_sizes[batch]
            )
            scores = np.where(is_valid, growth.score(left) + growth.score(right), 0)
            cuts[batch], gains[batch] = (
                scores.argmax(axis=1),
                scores.max(axis=1) - parent_scores[batch],
            )
    has_gain = gains > _EPSILON * parent_scores
    return np.where(has_gain, cuts, -1), np.where(has_gain, gains, 0)


def grow_nodes(
    train: RDD[RowBlock],
    edges: Sequence[np.ndarray],
    growth: TreeConfig,
    n_rounds: int,
    seed: Sequence[int],
) -> list[np.ndarray]:
    """Grow one tree per round and output, indexed in that order, and return the nodes by depth. Leaves have cut -1.

    Each block needs ``counts``, a unique ``number`` and ``terms``, a complex array of outputs x pairs of sums x rows.
    """
    features = np.append(_get_split_features(edges), 0)
    rng = np.random.default_rng(seed)
    feature_mask = np.arange(len(edges)) < growth.n_candidates(len(edges))
    max_nodes = _LEVEL_BYTES // (
        np.dtype(float).itemsize * growth.n_sums * len(features)
    )
    nodes_by_depth: dict[int, list[np.ndarray]] = {}

    def add_leaves(depth: int, keys: np.ndarray, totals: np.ndarray) -> np.ndarray:
        with np.errstate(divide="ignore", invalid="ignore"):
            outputs = np.where(growth.size(totals) > 0, growth.output(totals), 0).T
        nodes = np.zeros(
            len(keys),
            [
                ("key", "i8"),
                ("cut", "i4"),
                ("gain", "f8"),
                ("output", "f8", outputs.shape[1:]),
            ],
        )
        nodes["key"], nodes["cut"], nodes["output"] = keys, -1, outputs
        nodes_by_depth.setdefault(depth, []).append(nodes)
        return nodes

    def aggregate(levels: list[Level], keys: np.ndarray) -> np.ndarray:
        return _level_sums(train, levels, keys, len(features) - 1, growth, seed)

    def split_nodes(
        levels: list[Level], keys: np.ndarray, sums: np.ndarray
    ) -> tuple[list[Level], np.ndarray]:
        nodes = add_leaves(len(levels), keys, sums[:, :, -1])
        allowed = rng.permuted(np.tile(feature_mask, (len(keys), 1)), axis=1).take(
            features, axis=1
        )
        nodes["cut"], nodes["gain"] = _find_best_splits(
            sums, allowed, keys >> len(levels), growth
        )
        is_split = nodes["cut"] >= 0
        return [*levels, (keys[is_split], nodes["cut"][is_split])], sums.compress(
            is_split, axis=1
        )

    roots = np.arange(n_rounds * len(growth.min_sizes))
    stack = [split_nodes([], roots, aggregate([], roots))]
    while stack:
        levels, sums = stack.pop()
        (keys, cuts), depth = levels[-1], len(levels)
        if not len(keys):
            continue
        tree_ids = keys >> (depth - 1)
        children = np.column_stack([2 * keys, 2 * keys + 1]).ravel()
        right = sums[:, np.arange(len(keys)), cuts]
        left = sums[:, :, -1] - right
        if depth == growth.max_depth:
            add_leaves(
                depth, children, np.stack([left, right], axis=2).reshape(len(sums), -1)
            )
        elif len(keys) > max_nodes and tree_ids[0] < tree_ids[-1]:
            middle = max(tree_ids[len(tree_ids) // 2], tree_ids[0] + 1)
            for first, last in ((middle, tree_ids[-1]), (tree_ids[0], middle - 1)):
                spans = [
                    _get_node_slice(level[0], i, first, last)
                    for i, level in enumerate(levels)
                ]
                batch_levels = [
                    (level[0][span], level[1][span])
                    for level, span in zip(levels, spans)
                ]
                stack.append((batch_levels, sums[:, spans[-1]].copy()))
        else:
            smaller = 2 * np.arange(len(keys)) + (
                growth.size(right) < growth.size(left)
            )
            smaller_sums = aggregate(levels, children[smaller])
            child_sums = np.empty((len(sums), len(children), len(features)))
            child_sums[:, smaller], child_sums[:, smaller ^ 1] = (
                smaller_sums,
                sums - smaller_sums,
            )
            stack.append(split_nodes(levels, children, child_sums))
    return [np.concatenate(batches) for batches in nodes_by_depth.values()]


def predict_per_tree(
    block: RowBlock, nodes: Sequence[np.ndarray]
) -> Iterator[np.ndarray]:
    """Yield each tree's predictions for the rows in the block."""
    levels = [
        (level["key"][level["cut"] >= 0], level["cut"][level["cut"] >= 0])
        for level in nodes[:-1]
    ]
    outputs = nodes[0]["output"]
    for level in nodes[1:]:
        outputs = outputs.repeat(2)
        outputs[level["key"]] = level["output"]
    for leaf_values, route in zip(
        outputs.reshape(len(nodes[0]), -1),
        _build_routes(levels, np.arange(len(nodes[0]))),
    ):
        yield leaf_values.take(_traverse_tree(block, route)[0])


def export_trees(
    nodes: Sequence[np.ndarray],
    edges: Sequence[np.ndarray],
    output: int,
    n_outputs: int,
) -> tuple[Trees, np.ndarray]:
    """Return one output's trees with thresholds on unbinned features, and their gain-based feature importances."""
    levels = [
        level[(level["key"] >> depth) % n_outputs == output]
        for depth, level in enumerate(nodes)
    ]
    sizes = [np.ones(len(level), np.int32) for level in levels]
    for depth in reversed(range(len(levels) - 1)):
        sizes[depth][levels[depth]["cut"] >= 0] += (
            sizes[depth + 1][::2] + sizes[depth + 1][1::2]
        )
    positions = [sizes[0].cumsum() - sizes[0]]
    right = np.arange(sizes[0].sum(), dtype=np.int32)
    for level, child_sizes in zip(levels, sizes[1:]):
        parents = positions[-1][level["cut"] >= 0]
        right[parents] = parents + 1 + child_sizes[::2]
        positions.append(np.column_stack([parents + 1, right[parents]]).ravel())

    preorder = np.empty(len(right), levels[0].dtype)
    preorder[np.concatenate(positions)] = np.concatenate(levels)
    feature = np.append(_get_split_features(edges), -1).astype(np.int32)[
        preorder["cut"]
    ]
    is_split = preorder["cut"] >= 0
    value = np.where(
        is_split, np.concatenate([*edges, [0]])[preorder["cut"]], preorder["output"]
    )
    tree_gains = np.repeat(np.add.reduceat(preorder["gain"], positions[0]), sizes[0])
    importances = np.bincount(
        feature[is_split], preorder["gain"][is_split] / tree_gains[is_split], len(edges)
    )
    return Trees(positions[0], feature, value, right), importances / (
        importances.sum() or 1
    )
