"""A histogram-based random forest for large tables that stores no per-row state for individual trees."""

from __future__ import annotations

import math
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import DenseVector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.functions.tiers import CODES
from tierline.models.bundles import (
    partition_binned_rows,
    count_binned,
    to_list_array,
    to_matrix,
)
from tierline.models.examples import Examples
from tierline.models.histograms import (
    RowBlock,
    TreeConfig,
    export_trees,
    grow_nodes,
    poisson_quantiles,
)
from tierline.models.trees import Trees
from tierline.settings import RandomForestSettings
from tierline.sources.storage import read_json, release_scratch_tables, write_json


@dataclass(frozen=True)
class HistogramForest:
    """A forest with an MLlib-style interface. Leaf values index into ``shares``, the weighted tier distributions."""

    trees: Trees
    shares: np.ndarray
    gains: np.ndarray

    @property
    def featureImportances(self) -> DenseVector:
        return DenseVector(self.gains)

    def transform(self, rows: DataFrame) -> DataFrame:
        """Score the ``features`` vector and add ``probability``, the tier distribution averaged over all trees."""
        trees, class_probs = self.trees, self.shares

        def predict(features: pa.Array) -> pa.Array:
            leaves = trees.outputs(to_matrix(features)).T
            return to_list_array(
                sum(class_probs.take(ids.astype(np.intp), axis=0) for ids in leaves)
                / len(leaves)
            )

        probabilities = F.arrow_udf(predict, "array<double>")(
            vector_to_array(F.col("features"))
        )
        return rows.withColumn("probability", array_to_vector(probabilities))

    def save(self, spark: SparkSession, path: str) -> None:
        arrays = *astuple(self.trees), self.shares, self.gains
        write_json(spark, path, [values.tolist() for values in arrays], indent=None)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> HistogramForest:
        *tree_arrays, class_probs, gains = map(np.array, read_json(spark, path))
        return cls(Trees(*tree_arrays), class_probs, gains)


def _gini_tree_config(
    settings: RandomForestSettings, tier_weights: np.ndarray
) -> TreeConfig:
    """Configure trees to minimise weighted Gini impurity, computed from per-tier row counts."""
    return TreeConfig(
        max_depth=settings.max_depth,
        min_sizes=np.array([settings.min_leaf_rows]),
        n_candidates=lambda n_features: math.ceil(math.sqrt(n_features)),
        draws=poisson_quantiles,
        n_sums=len(CODES),
        size=lambda sums: sums.sum(axis=0),
        score=lambda sums: np.einsum("t,t...", tier_weights**2, sums**2)
        / np.einsum("t,t...", tier_weights, sums),
        output=lambda sums: tier_weights[:, None] * sums / (tier_weights @ sums),
    )


def _with_tier_terms(bundle: RowBlock) -> RowBlock:
    one_hot = bundle["targets"].T == np.array(CODES)[:, None]
    return bundle | {
        "terms": (one_hot[::2] + 1j * one_hot[1::2]).astype(np.complex64)[None]
    }


def fit_histogram_forest(
    examples: Examples, settings: RandomForestSettings, seed: int
) -> HistogramForest:
    """Fit a forest with a bootstrap sample per tree and sqrt(n_features) candidate features per node."""
    targets_expr = "array(double(tier_code)) AS targets"
    edges, binned_counts = count_binned(
        examples.without_validation(), targets_expr, settings.max_bins
    )
    train = partition_binned_rows(binned_counts, edges, examples.n_long_tasks).map(
        _with_tier_terms
    )
    config = _gini_tree_config(settings, np.array(examples.tier_weights))
    try:
        nodes = grow_nodes(
            train.persist(StorageLevel.MEMORY_AND_DISK),
            edges,
            config,
            settings.n_trees,
            [seed % 2**64],
        )
    finally:
        train.unpersist()
        release_scratch_tables(binned_counts)

    indexed_levels = []
    for level in nodes:
        node_ids = sum(map(len, indexed_levels)) + np.arange(len(level))
        fields = {
            "key": level["key"],
            "cut": level["cut"],
            "gain": level["gain"],
            "output": node_ids,
        }
        indexed_levels.append(np.rec.fromarrays(fields.values(), names=list(fields)))
    trees, gains = export_trees(indexed_levels, edges, output=0, n_outputs=1)
    return HistogramForest(
        trees, np.concatenate([level["output"] for level in nodes]), gains
    )
