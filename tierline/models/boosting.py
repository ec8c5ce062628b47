"""Gradient boosting with patience-based early stopping.

MLlib's booster is binary-only, has no patience setting and cannot resume. This module stores each row's margins in a
table, and each round adds one regression tree per output, fitted to the Newton step of the loss. Consecutive rounds
have nearly identical gradients, so they are trained in blocks: one forest whose trees share passes over the data.
The table is rewritten after each block, so its rows are packed into bundles and only the latest version is kept.

Small tables use MLlib to train the forests. Large tables use ``histograms``, with the same split criteria.
"""

from __future__ import annotations

import math
import threading
import warnings
from collections.abc import Iterator, Sequence
from contextlib import closing
from dataclasses import astuple, dataclass, replace
from functools import partial
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD, Broadcast, StorageLevel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import DenseVector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.errors import FallbackModelWarning
from tierline.functions.sql import array, literal
from tierline.functions.tiers import CODES, price_to_tier_code
from tierline.models.base import TrainingHistory
from tierline.models.bundles import (
    partition_binned_rows,
    count_binned,
    pack,
    select_fit_rows,
    to_list_array,
    to_matrix,
    unpack,
)
from tierline.models.examples import Examples
from tierline.models.histograms import (
    MAX_DEPTH,
    RowBlock,
    TreeConfig,
    binomial_quantiles,
    quantize_gradients,
    export_trees,
    grow_nodes,
    predict_per_tree,
)
from tierline.models.multiclass import MulticlassModel
from tierline.models.trees import LeanForest, Trees
from tierline.operators.sampling import lookup_by_tier
from tierline.session import map_concurrently
from tierline.settings import BoostingSettings
from tierline.sources.storage import (
    checkpoint,
    checkpoint_rdd,
    read_json,
    release_scratch_tables,
    release_rdds,
    clean_up_shuffle_files,
    write_json,
)

# Cap on a block's summed learning rates, as a fraction of a Newton step, so stale gradients never overshoot.
BLOCK_STEP = 0.75

# Limit concurrent fits, since each one caches its own binned copy of the training data.
_FIT_SEMAPHORE = threading.BoundedSemaphore(16)
# MLlib requires minWeightFractionPerNode to be below 0.5, so that a split into two leaves is possible.
_MAX_LEAF_SHARE = 0.49
# Without a lower bound, a confidently misclassified row would produce an unbounded Newton step.
_MIN_HESSIAN = 0.02
_MIN_PROBABILITY = 1e-12

# A bundle stores a few thousand rows of one split as these matrices.
_PACKED_COLUMNS = ("features", "weights", "targets", "margins")
_BUNDLE_DDL = "split string, " + ", ".join(f"{name} binary" for name in _PACKED_COLUMNS)
# MLlib scans its input three times per output. Partitions that do not fit in memory are recomputed rather than spilled.
_IN_MEMORY = StorageLevel(
    useDisk=False, useMemory=True, useOffHeap=False, deserialized=True
)

# Binned rows are cached after every block and checkpointed at this interval.
_BLOCKS_PER_CHECKPOINT = 20

# A block's trees per output, feature importances per output, reduction in training loss,
# and validation loss after each round.
_BlockResult = tuple[Sequence[Trees], Sequence[np.ndarray], float, list[float]]

# Each price regression's target expression, and the inverse transform from ``prediction`` back to dollars.
PRICE_FRAMINGS = {
    "regression_raw_price": ("price", "prediction"),
    "regression_log_price": ("log1p(price)", "expm1(prediction)"),
}


def apply_early_stopping(
    val_losses: Sequence[float], settings: BoostingSettings
) -> TrainingHistory:
    """Truncate the loss history after ``patience`` consecutive rounds without improvement.

    If there are no validation losses, the best round is the last one allowed by ``round_budget``.
    """
    best_round = 0 if val_losses else settings.round_budget - 1
    for current_round, loss in enumerate(val_losses):
        if loss < val_losses[best_round]:
            best_round = current_round
        elif current_round - best_round >= settings.patience:
            return TrainingHistory(
                list(val_losses[: current_round + 1]), best_round, settings.round_budget
            )
    return TrainingHistory(list(val_losses), best_round, settings.round_budget)


def _softmax(margins: np.ndarray) -> np.ndarray:
    """Compute the row-wise softmax. A single margin is the positive-class logit, with the negative class fixed at 0."""
    logits = (
        margins
        if margins.shape[1] > 1
        else np.column_stack([np.zeros(len(margins)), margins])
    )
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _compute_losses(
    margins: np.ndarray, targets: np.ndarray, regression: bool
) -> np.ndarray:
    """Return each row's squared error, or its natural log loss on the same probabilities that the model returns."""
    if regression:
        return ((targets - margins) ** 2)[:, 0]
    labels = (
        targets.argmax(axis=1) if targets.shape[1] > 1 else targets[:, 0].astype(int)
    )
    return -np.log(
        _softmax(margins)[np.arange(len(labels)), labels].clip(
            _MIN_PROBABILITY, 1 - _MIN_PROBABILITY
        )
    )


@dataclass(frozen=True)
class Booster:
    """A boosted ensemble with an MLlib-style interface: initial margins and tree blocks with one entry per output."""

    start: Sequence[float]
    blocks: Sequence[Sequence[Trees]]
    gains: Sequence[Sequence[float]]
    regression: bool

    @property
    def n_rounds(self) -> int:
        return sum(len(block[0].roots) for block in self.blocks)

    @property
    def featureImportances(self) -> DenseVector:
        total_gains = np.sum(self.gains, axis=0)
        return DenseVector(total_gains / (total_gains.sum() or 1))

    def first_rounds(self, n_rounds: int) -> Booster:
        blocks = []
        for block in self.blocks:
            if n_rounds > 0:
                blocks.append(
                    [replace(trees, roots=trees.roots[:n_rounds]) for trees in block]
                )
            n_rounds -= len(block[0].roots)
        return replace(self, blocks=blocks, gains=self.gains[: len(blocks)])

    def transform(self, rows: DataFrame) -> DataFrame:
        """Score the ``features`` vector, adding ``prediction`` for regression or a ``probability`` vector otherwise."""

        def predict(feature_arrays: pa.Array) -> pa.Array:
            features = np.asfortranarray(to_matrix(feature_arrays))
            margins = np.tile(self.start, (len(features), 1))
            for block in self.blocks:
                margins += np.column_stack(
                    [trees.outputs(features).sum(axis=1) for trees in block]
                )
            return to_list_array(margins if self.regression else _softmax(margins))

        outputs = F.arrow_udf(predict, "array<double>")(
            vector_to_array(F.col("features"))
        )
        if self.regression:
            return rows.withColumn("prediction", outputs[0])
        return rows.withColumn("probability", array_to_vector(outputs))

    def save(self, spark: SparkSession, path: str) -> None:
        blocks = [
            [[values.tolist() for values in astuple(trees)] for trees in block]
            for block in self.blocks
        ]
        write_json(spark, path, {**vars(self), "blocks": blocks}, indent=None)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Booster:
        state = read_json(spark, path)
        blocks = [
            [Trees(*map(np.array, trees)) for trees in block]
            for block in state["blocks"]
        ]
        return cls(**state | {"blocks": blocks})


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, Any]]:
    return (
        batch.slice(i, 1).to_pylist()[0]
        for batch in batches
        for i in range(batch.num_rows)
    )


def _newton_steps(
    targets: np.ndarray, margins: np.ndarray, regression: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return the Newton step and curvature (Hessian diagonal) of the loss for each row and output."""
    predictions = margins if regression else _softmax(margins)[:, -margins.shape[1] :]
    curvatures = (
        np.ones_like(margins)
        if regression
        else (predictions * (1 - predictions)).clip(_MIN_HESSIAN)
    )
    return (targets - predictions) / curvatures, curvatures


def _bundle_rows(rows: DataFrame) -> DataFrame:
    """Pack each Arrow batch into one row per split, preserving partitioning and row order within each split."""

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for split in batch["split"].unique():
                split_batch = batch.filter(pc.equal(batch["split"], split))
                yield pa.record_batch(
                    {
                        "split": [split],
                        **{
                            name: [pack(to_matrix(split_batch[name]))]
                            for name in _PACKED_COLUMNS
                        },
                    }
                )

    return rows.mapInArrow(pack_batches, _BUNDLE_DDL)


def _update_margins(
    bundles: DataFrame, block: Sequence[Trees], regression: bool
) -> DataFrame:
    """Add a block's predictions to ``margins``, compute partial sums for ``_summarise`` and checkpoint the bundles."""

    def update_bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bundle in _iter_rows(batches):
            features, weights, targets, margins = (
                unpack(bundle[name]) for name in _PACKED_COLUMNS
            )
            val_losses = []
            for outputs in zip(*(trees.outputs(features).T for trees in block)):
                margins = margins + np.array(outputs).T
                if bundle["split"] == "val":
                    val_losses.append(
                        _compute_losses(margins, targets, regression).sum()
                    )
            sums = {
                "n_rows": [len(margins)],
                "loss": [
                    (
                        weights[:, 0] * _compute_losses(margins, targets, regression)
                    ).sum()
                ],
                "curvatures": [
                    (weights * _newton_steps(targets, margins, regression)[1]).sum(
                        axis=0
                    )
                ],
                "val_losses": [np.array(val_losses)],
            }
            bundle["margins"] = pack(margins)
            yield pa.record_batch(
                {name: [value] for name, value in bundle.items()} | sums
            )

    schema = f"{_BUNDLE_DDL}, n_rows bigint, loss double, curvatures array<double>, val_losses array<double>"
    return checkpoint(
        bundles.select("split", *_PACKED_COLUMNS).mapInArrow(update_bundles, schema)
    )


def _build_train_rows(bundles: DataFrame, regression: bool) -> DataFrame:
    """Unpack training rows with ``steps`` as labels and ``curvatures`` as weights, so leaves fit the next Newton step."""

    def unpack_bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bundle in _iter_rows(batches):
            features, weights, targets, margins = (
                unpack(bundle[name]) for name in _PACKED_COLUMNS
            )
            steps, curvatures = _newton_steps(targets, margins, regression)
            matrices = {
                "features": features,
                "steps": steps,
                "curvatures": weights * curvatures,
            }
            yield pa.record_batch(
                {name: to_list_array(matrix) for name, matrix in matrices.items()}
            )

    schema = "features array<double>, steps array<double>, curvatures array<double>"
    train_df = (
        bundles.filter("split = 'train'")
        .select(*_PACKED_COLUMNS)
        .mapInArrow(unpack_bundles, schema)
    )
    return train_df.withColumn("features", array_to_vector(F.col("features")))


def _grow(
    train: DataFrame,
    output: int,
    curvature: float,
    n_rounds: int,
    settings: BoostingSettings,
    seed: int,
) -> tuple[Trees, np.ndarray]:
    """Fit a block's trees for one output and return them with their feature importances."""
    forest = LeanForest(
        numTrees=n_rounds,
        bootstrap=False,
        maxDepth=settings.max_depth,
        maxBins=settings.max_bins,
        minWeightFractionPerNode=min(
            settings.min_leaf_weight / curvature, _MAX_LEAF_SHARE
        ),
        subsamplingRate=settings.row_share,
        featureSubsetStrategy=str(float(settings.feature_share)),
        weightCol="weight",
        seed=seed,
    )
    labelled_df = train.selectExpr(
        "features", f"steps[{output}] AS label", f"curvatures[{output}] AS weight"
    )
    with _FIT_SEMAPHORE:
        model = forest.fit(labelled_df)
    return (
        Trees.of_forest(model, settings.learning_rate),
        model.featureImportances.toArray(),
    )


def _summarise(
    bundles: DataFrame, n_outputs: int, n_rounds: int
) -> tuple[float, list[float], list[float]]:
    """Aggregate the weighted training loss and per-output curvature, and the validation loss per round of a block."""
    train_filter = "FILTER (WHERE split = 'train')"
    val_filter = "FILTER (WHERE split = 'val')"
    train_loss, curvatures, val_losses = bundles.selectExpr(
        f"sum(loss) {train_filter}",
        array(
            f"sum(curvatures[{output}]) {train_filter}" for output in range(n_outputs)
        ),
        array(
            f"sum(val_losses[{i}]) {val_filter} / sum(n_rows) {val_filter}"
            for i in range(n_rounds)
        ),
    ).first()
    return train_loss, curvatures, [loss for loss in val_losses if loss is not None]


def _initial_margins(rows: DataFrame, n_outputs: int, regression: bool) -> list[float]:
    """Return the constant margins that minimise the training loss."""
    means = (
        f"sum(weight * targets[{output}]) / sum(weight)" for output in range(n_outputs)
    )
    means = np.array(rows.filter("split = 'train'").selectExpr(*means).first())
    priors = means.clip(_MIN_PROBABILITY, 1 - _MIN_PROBABILITY)
    return (
        means
        if regression
        else np.log(priors if n_outputs > 1 else priors / (1 - priors))
    ).tolist()


def _block_rounds(settings: BoostingSettings) -> Iterator[tuple[int, int]]:
    """Split ``round_budget`` into blocks, yielding each block's starting round and number of rounds."""
    block_size = max(1, math.floor(BLOCK_STEP / settings.learning_rate))
    return (
        (offset, min(block_size, settings.round_budget - offset))
        for offset in range(0, settings.round_budget, block_size)
    )


def _fit_forest_blocks(
    examples: Examples,
    targets: str,
    start: Sequence[float],
    settings: BoostingSettings,
    seed: int,
    regression: bool,
) -> Iterator[_BlockResult]:
    """Fit each block as one MLlib forest per output."""
    outputs = range(len(start))
    input_df = select_fit_rows(
        examples.in_large_partitions(),
        targets,
        f"{array(map(literal, start))} AS margins",
    )
    bundles = _update_margins(_bundle_rows(input_df), [], regression)
    try:
        train_loss, curvatures, _ = _summarise(bundles, len(outputs), 0)
        for start_round, n_rounds in _block_rounds(settings):
            seeds = (
                np.random.default_rng([seed, start_round])
                .integers(2**31, size=len(outputs))
                .tolist()
            )
            train = _build_train_rows(bundles, regression).persist(_IN_MEMORY)
            jobs = [
                (train, output, curvatures[output], n_rounds, settings, seeds[output])
                for output in outputs
            ]
            try:
                block, importances = zip(
                    *map_concurrently(examples.spark, lambda job: _grow(*job), jobs)
                )
            finally:
                train.unpersist()
            bundles, previous_bundles, previous_loss = (
                _update_margins(bundles, block, regression),
                bundles,
                train_loss,
            )
            release_scratch_tables(previous_bundles)
            train_loss, curvatures, val_losses = _summarise(
                bundles, len(outputs), n_rounds
            )
            yield block, importances, previous_loss - train_loss, val_losses
    finally:
        release_scratch_tables(bundles)


def _update_binned_margins(
    bundles: RDD[RowBlock], nodes: Broadcast | None, n_rounds: int, regression: bool
) -> RDD[RowBlock]:
    """Add a block's predictions to ``margins``, compute partial ``sums`` for ``_totals`` and cache the bundles.

    The nodes are broadcast; otherwise every later task would serialise those of all blocks since the last checkpoint.
    """

    def update_bundle(bundle: RowBlock) -> RowBlock:
        weights = bundle["weights"]
        targets = bundle["targets"]
        margins = bundle["margins"].copy(order="F")
        counts = bundle["counts"]
        outputs = nodes and predict_per_tree(bundle, nodes.value)
        val_losses = []
        for _ in range(n_rounds):
            for column in margins.T:
                column += next(outputs)
            if bundle["split"] == "val":
                val_losses.append(
                    (counts * _compute_losses(margins, targets, regression)).sum()
                )
        if bundle["split"] == "val":
            return bundle | {
                "margins": margins,
                "sums": {"val_losses": np.array(val_losses)},
            }
        (steps, curvatures), weights = (
            _newton_steps(targets, margins, regression),
            weights * counts[:, None],
        )
        sums = {
            "loss": (
                weights[:, 0] * _compute_losses(margins, targets, regression)
            ).sum(),
            "gradients": np.abs(weights * curvatures * steps).sum(),
            "curvatures": (weights * curvatures).sum(axis=0),
        }
        return bundle | {"margins": margins, "sums": sums}

    return bundles.map(update_bundle).persist(StorageLevel.MEMORY_AND_DISK_DESER)


def _totals(bundles: RDD[RowBlock]) -> dict[str, Any]:
    def merge_sums(partial_sums: Iterator[dict[str, Any]]) -> list[dict[str, Any]]:
        totals = {}
        for sums in partial_sums:
            totals |= {
                name: totals.get(name, 0) + value for name, value in sums.items()
            }
        return [totals]

    return merge_sums(
        bundles.map(lambda bundle: bundle["sums"]).mapPartitions(merge_sums).collect()
    )[0]


def _with_gradients(
    bundles: RDD[RowBlock], totals: dict[str, Any], regression: bool
) -> RDD[RowBlock]:
    """Add quantised gradients to the training bundles, keeping only the fields needed to fit the next block."""
    magnitudes = np.array([totals["gradients"], totals["curvatures"].sum()])

    def compute_gradients(bundle: RowBlock) -> RowBlock:
        steps, curvatures = _newton_steps(
            bundle["targets"], bundle["margins"], regression
        )
        curvatures = bundle["weights"] * curvatures
        gradients = quantize_gradients(curvatures * steps, curvatures, magnitudes)
        return {
            name: bundle[name] for name in ("number", "counts", "above", "groups")
        } | {"terms": gradients[:, None]}

    return bundles.filter(lambda bundle: bundle["split"] == "train").map(
        compute_gradients
    )


def _newton_growth(settings: BoostingSettings, curvatures: np.ndarray) -> TreeConfig:
    """Configure trees to split on gradient and curvature sums, with leaves of learning rate times the Newton step."""
    return TreeConfig(
        max_depth=settings.max_depth,
        min_sizes=np.minimum(settings.min_leaf_weight, _MAX_LEAF_SHARE * curvatures),
        n_candidates=lambda n_features: math.ceil(settings.feature_share * n_features),
        draws=partial(binomial_quantiles, settings.row_share),
        n_sums=2,
        size=lambda sums: sums[1],
        score=lambda sums: sums[0] ** 2 / sums[1],
        output=lambda sums: settings.learning_rate * sums[0] / sums[1],
    )


def _fit_histogram_blocks(
    examples: Examples,
    targets: str,
    start: Sequence[float],
    settings: BoostingSettings,
    seed: int,
    regression: bool,
) -> Iterator[_BlockResult]:
    """Bin the rows once, then fit each block's trees for all outputs in shared passes over the data."""
    spark, outputs = examples.spark, range(len(start))
    edges, counts_df = count_binned(examples, targets, settings.max_bins)
    binned_rdd = partition_binned_rows(counts_df, edges, examples.n_long_tasks)
    binned_rdd = binned_rdd.map(
        lambda bundle: bundle | {"margins": np.tile(start, (len(bundle["counts"]), 1))}
    )
    last_checkpoint = bundles = previous_bundles = _update_binned_margins(
        binned_rdd, None, 0, regression
    )
    broadcasts: list[Broadcast] = []
    try:
        totals = _totals(bundles)
        for block_number, (start_round, n_rounds) in enumerate(
            _block_rounds(settings), 1
        ):
            train = _with_gradients(bundles, totals, regression).persist(_IN_MEMORY)
            try:
                nodes = grow_nodes(
                    train,
                    edges,
                    _newton_growth(settings, totals["curvatures"]),
                    n_rounds,
                    [seed, start_round],
                )
            finally:
                train.unpersist()
            broadcasts.append(spark.sparkContext.broadcast(nodes))
            bundles, previous_bundles = (
                _update_binned_margins(bundles, broadcasts[-1], n_rounds, regression),
                bundles,
            )
            if block_number % _BLOCKS_PER_CHECKPOINT == 0:
                last_checkpoint, previous_checkpoint = (
                    checkpoint_rdd(spark, bundles),
                    last_checkpoint,
                )
                release_rdds(spark, previous_checkpoint)
                while len(broadcasts) > 1:
                    broadcasts.pop(0).destroy()
            totals, previous_loss = _totals(bundles), totals["loss"]
            previous_bundles.unpersist()
            block, importances = zip(
                *(
                    export_trees(nodes, edges, output, len(outputs))
                    for output in outputs
                )
            )
            val_losses = [
                float(loss) / examples.size("val")
                for loss in totals.get("val_losses", ())
            ]
            yield block, importances, previous_loss - totals["loss"], val_losses
    finally:
        release_rdds(spark, last_checkpoint, bundles, previous_bundles)
        release_scratch_tables(counts_df)
        for broadcast in broadcasts:
            broadcast.destroy()


def fit_booster(
    examples: Examples,
    label_exprs: Sequence[str],
    settings: BoostingSettings,
    seed: int,
    regression: bool = False,
) -> tuple[Booster, TrainingHistory]:
    """Fit a regression, binary or multiclass booster. No round is fitted twice.

    Training ends on early stopping or after ``round_budget`` rounds, and rounds after the best one are dropped.
    Without validation rows, all ``round_budget`` rounds are used.
    """
    weight = lookup_by_tier(examples.tier_weights)
    targets = f"{array(f'double({label})' for label in label_exprs)} AS targets"
    weighted_df = examples.rows.selectExpr("split", f"{weight} AS weight", targets)
    initial_margins = _initial_margins(weighted_df, len(label_exprs), regression)
    fit_blocks = (
        _fit_histogram_blocks
        if examples.is_large and 0 < settings.max_depth <= MAX_DEPTH
        else _fit_forest_blocks
    )
    blocks, gains, val_losses = [], [], []
    with closing(
        fit_blocks(examples, targets, initial_margins, settings, seed, regression)
    ) as block_results:
        for block, importances, loss_reduction, block_val_losses in block_results:
            clean_up_shuffle_files(examples.spark)
            blocks.append(block)
            gains.append(
                (max(loss_reduction, 0) * np.mean(importances, axis=0)).tolist()
            )
            val_losses += block_val_losses
            history = apply_early_stopping(val_losses, settings)
            if history.best_round + settings.patience < len(val_losses):
                break
    return (
        Booster(initial_margins, blocks, gains, regression).first_rounds(
            history.best_round + 1
        ),
        history,
    )


def fit_boosted(
    examples: Examples, settings: BoostingSettings, seed: int
) -> MulticlassModel:
    """Fit boosted trees on the four tiers as unordered classes, using log loss for training and early stopping."""
    booster, history = fit_booster(
        examples, [f"tier_code = {code}" for code in CODES], settings, seed
    )
    return MulticlassModel(
        members=[booster], histories=[history], tier_codes=list(CODES)
    )


def regress_price(
    examples: Examples,
    framing: str,
    settings: BoostingSettings,
    tier_edges: Sequence[float],
    seed: int,
) -> DataFrame:
    """Fit an unweighted ``price`` regression and return the test rows with ``predicted_price`` and ``predicted_code``."""
    target_expr, price_expr = PRICE_FRAMINGS[framing]
    test_df = examples.part("test")
    if examples.preparation.steps:
        booster, _ = fit_booster(
            examples.unweighted(), [target_expr], settings, seed, regression=True
        )
        predictions_df = booster.transform(
            test_df.withColumn("features", array_to_vector(F.col("features")))
        )
    else:
        warnings.warn(
            f"no feature is selected, so the mean stands in for {framing}",
            FallbackModelWarning,
            stacklevel=2,
        )
        mean = examples.part("train").selectExpr(f"avg({target_expr})").first()[0]
        predictions_df = test_df.withColumn("prediction", F.lit(mean).cast("double"))
    return predictions_df.selectExpr(
        "id", "price", "tier_code", f"{price_expr} AS predicted_price"
    ).selectExpr(
        "*", f"{price_to_tier_code('predicted_price', tier_edges)} AS predicted_code"
    )
