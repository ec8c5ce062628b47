"""MLlib regression trees as flat arrays, so thousands of trees can be scored as one model in one query plan step."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from py4j.java_gateway import JavaObject
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor

_NODE_PATTERN = re.compile(
    r"(?P<root>Tree \d+)|If \(feature (?P<feature>\d+) <= (?P<edge>\S+)\)|(?P<right>Else)|Predict: (?P<leaf>\S+)"
)
# Number of levels evaluated with a row bitmap per node. Deeper levels have too many nodes and are traversed per row.
_BIT_LEVELS = 8
# The bitmaps for this many trees fit in the CPU cache.
_TREE_BATCH_SIZE = 4


class LeanForest(RandomForestRegressor):
    """An MLlib random forest that skips per-tree Python wrappers, which can take longer to create than a small fit."""

    class Fitted(RandomForestRegressionModel):
        trees = None

    def _create_model(self, java_model: JavaObject) -> RandomForestRegressionModel:
        return self.Fitted(java_model)


@dataclass(frozen=True)
class Trees:
    """Tree nodes in preorder. Splits route rows with ``feature`` <= ``value`` to the next node, others to ``right``.

    For leaves, ``feature`` is -1 and ``value`` is the prediction.
    """

    roots: np.ndarray
    feature: np.ndarray
    value: np.ndarray
    right: np.ndarray

    @classmethod
    def of_forest(cls, forest: RandomForestRegressionModel, weight: float) -> Trees:
        """Parse the forest's debug string, which has full numeric precision, and scale leaf values by ``weight``."""
        roots, nodes, split_stack = [], [], []
        for match in _NODE_PATTERN.finditer(forest.toDebugString):
            if match["root"]:
                roots.append(len(nodes))
            elif match["right"]:
                split_stack.pop()[2] = len(nodes)
            elif match["leaf"]:
                nodes.append([-1, weight * float(match["leaf"]), len(nodes)])
            else:
                nodes.append([int(match["feature"]), float(match["edge"]), None])
                split_stack.append(nodes[-1])
        if len(nodes) != forest.totalNumNodes:
            raise ValueError(
                "this version of MLlib describes its trees in an unknown form"
            )
        return cls(np.array(roots), *map(np.array, zip(*nodes)))

    def _answers(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a row bitmap per distinct split (1 for right) and each node's bitmap index. Leaves get all zeros."""
        split_nodes = np.flatnonzero(self.feature >= 0)
        thresholds, ranks = np.unique(self.value[split_nodes], return_inverse=True)
        unique_splits, inverse = np.unique(
            ranks * features.shape[1] + self.feature[split_nodes], return_inverse=True
        )
        bitmaps = np.zeros(
            (len(unique_splits) + 1, math.ceil(len(features) / 8)), np.uint8
        )
        for bitmap, rank, feature in zip(
            bitmaps, *np.divmod(unique_splits, features.shape[1])
        ):
            np.invert(np.packbits(features[:, feature] <= thresholds[rank]), out=bitmap)
        bitmap_indices = np.full(len(self.feature), len(unique_splits))
        bitmap_indices[split_nodes] = inverse
        return bitmaps, bitmap_indices

    def _upper_ways(
        self, features: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Traverse each tree's top levels, yielding its frontier nodes and each row's index into them."""
        bitmaps, bitmap_indices = self._answers(features)
        is_split = self.feature >= 0
        frontier = self.roots[None]
        indices_by_level = []
        while len(indices_by_level) < _BIT_LEVELS and is_split[frontier].any():
            indices_by_level.append(bitmap_indices[frontier])
            frontier = np.concatenate(
                [frontier + is_split[frontier], self.right[frontier]]
            )
        for start in range(0, len(self.roots), _TREE_BATCH_SIZE):
            batch = slice(start, start + _TREE_BATCH_SIZE)
            node_masks = np.empty(
                (*frontier[:, batch].shape, bitmaps.shape[1]), np.uint8
            )
            node_masks[0], paths = 255, np.zeros(
                (node_masks.shape[1], len(features)), np.uint8
            )
            for level in indices_by_level:
                left = node_masks[: len(level)]
                right = node_masks[len(level) : 2 * len(level)]
                bitmaps.take(level[:, batch], axis=0, out=right, mode="clip")
                right &= left
                left ^= right
                paths += np.unpackbits(
                    np.bitwise_or.reduce(right), axis=1, count=len(features)
                ) * len(level)
            yield from zip(frontier[:, batch].T, paths)

    def outputs(self, features: np.ndarray) -> np.ndarray:
        """Return the per-tree predictions for ``features``, with shape rows x trees."""
        # Both child pointers of a leaf point to the leaf itself, so all rows can take the same number of steps.
        features = np.asfortranarray(features)
        is_split = self.feature >= 0
        children = np.column_stack(
            [self.right, np.arange(len(is_split)) + is_split]
        ).ravel()
        flat_features = features.ravel(order="F")
        row_indices = np.arange(len(features))
        column_starts = self.feature.clip(0) * len(features)
        outputs = np.empty((len(self.roots), len(features)))
        for output, (frontier, positions) in zip(outputs, self._upper_ways(features)):
            if not is_split[frontier].any():
                self.value[frontier].take(positions, out=output, mode="clip")
                continue
            nodes, level = frontier.take(positions), frontier
            while len(level := level[is_split[level]]):
                goes_left = flat_features.take(
                    column_starts.take(nodes) + row_indices
                ) <= self.value.take(nodes)
                nodes = children.take(2 * nodes + goes_left)
                level = np.append(level + 1, self.right[level])
            output[:] = self.value.take(nodes)
        return outputs.T
