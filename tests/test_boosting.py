import tracemalloc
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.regression import RandomForestRegressor

from tests.support import macro_f1, collect_rows
from tierline.functions.tiers import TIERS
from tierline.models import boosting
from tierline.models.base import with_positive_probabilities
from tierline.models.boosting import apply_early_stopping, fit_booster, fit_boosted
from tierline.models.trees import Trees
from tierline.settings import DEFAULTS, BoostingSettings
from tierline.sources import storage

LABEL = "tier_code > 1"
SETTINGS = DEFAULTS.with_round_budget(15)

# The high learning rate makes these trees overfit within a few rounds.
EARLY_STOPPING_SETTINGS = BoostingSettings(
    max_depth=7, min_leaf_weight=1.0, learning_rate=0.25, round_budget=500, patience=3
)


def compute_val_loss(booster, examples):
    rows = collect_rows(
        with_positive_probabilities(examples.part("val"), [booster], "chance")
    )
    return -np.mean(
        np.log(
            [
                row["chance"][0] if row["tier_code"] > 1 else 1 - row["chance"][0]
                for row in rows
            ]
        )
    )


@pytest.fixture(scope="module")
def stopped(examples):
    booster, history = fit_booster(examples, [LABEL], EARLY_STOPPING_SETTINGS, seed=42)
    return booster, history


@pytest.mark.parametrize(
    ("losses", "rounds_run", "best_round", "early_stopped"),
    [
        ([5, 4, 3, 2, 1], 5, 4, False),
        ([5, 4, 4, 4, 1], 4, 1, True),
        ([5, 6, 4, 6, 6], 5, 2, False),
        ([1, 2, 3, 0, 0], 3, 0, True),
    ],
)
def test_early_stopping_respects_patience(
    losses, rounds_run, best_round, early_stopped
):
    history = apply_early_stopping(losses, BoostingSettings(round_budget=5, patience=2))
    assert (history.val_losses, history.best_round) == (losses[:rounds_run], best_round)
    assert history.early_stopped == early_stopped


def test_exported_trees_match_forest_predictions(examples):
    train_df = examples.labelled("train", "tier_code")
    forest = RandomForestRegressor(numTrees=3, maxDepth=6, seed=1).fit(train_df)
    rows = forest.transform(train_df).collect()
    outputs = Trees.of_forest(forest, 1 / 3).outputs(
        np.array([row.features for row in rows])
    )
    assert outputs.sum(axis=1) == pytest.approx(
        [row.prediction for row in rows], abs=1e-12
    )


def test_early_stopping_uses_multiclass_log_loss_without_refitting_rounds(
    examples, monkeypatch
):
    tree_counts = []
    original_fit = RandomForestRegressor.fit
    monkeypatch.setattr(
        RandomForestRegressor,
        "fit",
        lambda forest, df: tree_counts.append(forest.getNumTrees())
        or original_fit(forest, df),
    )
    model = fit_boosted(examples, EARLY_STOPPING_SETTINGS, seed=42)
    (history,) = model.histories
    true_class_probs = [
        row["probabilities"][row["tier_code"]]
        for row in collect_rows(model.predict(examples.part("val")))
    ]
    assert history.early_stopped and -np.mean(
        np.log(true_class_probs)
    ) == pytest.approx(min(history.val_losses))
    assert (
        len(history.val_losses)
        <= sum(tree_counts) / len(TIERS)
        < len(history.val_losses) + max(tree_counts)
    )


def test_early_stopping_truncates_booster_to_best_round(examples, stopped):
    booster, history = stopped
    assert (
        history.early_stopped
        and len(history.val_losses)
        == history.best_round + EARLY_STOPPING_SETTINGS.patience + 1
    )
    assert booster.n_rounds == history.best_round + 1
    assert compute_val_loss(booster, examples) == pytest.approx(min(history.val_losses))


def test_fit_without_validation_trains_same_trees_for_full_round_budget(
    examples, stopped
):
    losses = stopped[1].val_losses[:6]
    settings = replace(EARLY_STOPPING_SETTINGS, round_budget=len(losses))
    booster, history = fit_booster(
        examples.without_validation(), [LABEL], settings, seed=42
    )
    assert (booster.n_rounds, history.val_losses, history.early_stopped) == (
        len(losses),
        [],
        False,
    )
    assert compute_val_loss(booster, examples) == pytest.approx(losses[-1])


def test_fit_retains_one_checkpoint_and_cleans_up_on_completion(
    spark, examples, monkeypatch
):
    def list_checkpoints():
        return set(storage.list_names(spark, spark.sparkContext.getCheckpointDir()))

    before = list_checkpoints()
    checkpoint_counts = []
    original_grow = boosting._grow
    monkeypatch.setattr(
        boosting,
        "_grow",
        lambda *args: checkpoint_counts.append(len(list_checkpoints() - before))
        or original_grow(*args),
    )
    fit_booster(
        examples.without_validation(),
        [LABEL],
        BoostingSettings(learning_rate=0.75, round_budget=3),
        seed=42,
    )
    assert checkpoint_counts == [1, 1, 1] and not list_checkpoints() - before


def test_large_table_fit_uses_all_rows_in_fewer_partitions_regardless_of_input_partitioning(
    examples, monkeypatch
):
    fit_calls = []
    original_fit = RandomForestRegressor.fit

    def spy_fit(forest, df):
        fit_calls.append((df.rdd.getNumPartitions(), df.count()))
        return original_fit(forest, df)

    monkeypatch.setattr(RandomForestRegressor, "fit", spy_fit)
    first, second = (
        fit_booster(
            replace(examples, rows=df, n_partitions=16),
            [LABEL],
            BoostingSettings(max_depth=2, round_budget=3),
            seed=42,
        )
        for df in (examples.rows.repartition(16), examples.rows)
    )
    assert fit_calls == [(8, examples.size("train"))] * 2
    assert first[1].val_losses == pytest.approx(second[1].val_losses, rel=1e-9)
    assert compute_val_loss(first[0], examples) == pytest.approx(
        min(first[1].val_losses)
    )


def test_scoring_peak_memory_stays_close_to_output_size():
    # A single-leaf tree, and a tree with its left leaf at depth 1 and two more leaves at depth 2.
    feature = [-1, 0, -1, 1, -1, -1]
    value = [9.0, 0.5, 1.0, 2.5, 2.0, 3.0]
    right = [0, 3, 2, 5, 4, 5]
    trees = Trees(*map(np.array, ([0, 1] * 50, feature, value, right)))
    features = np.tile([[0.5, 7.0], [0.6, 2.5], [0.6, 2.6], [np.nan, np.nan]], (500, 1))
    tracemalloc.start()
    try:
        outputs = trees.outputs(features)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert np.array_equal(outputs, np.tile([[9, 1], [9, 2], [9, 3], [9, 3]], (500, 50)))
    assert peak_bytes < 1.5 * outputs.nbytes


@pytest.mark.parametrize("depth", [0, 1, 8, 9, 20])
def test_trees_of_any_depth_share_one_comparison_per_distinct_split(depth):
    # A right-skewed tree: rows at or below each threshold go to a left leaf that outputs that threshold.
    feature = np.array([0, -1] * depth + [-1])
    thresholds = np.arange(2 * depth + 1) // 2 * 1.0
    trees = Trees(
        np.zeros(7, int),
        feature,
        thresholds,
        np.arange(len(feature)) + 2 * (feature >= 0),
    )
    features = np.append(np.arange(-1, 22, 0.5), np.nan)[:, None]
    expected = np.nan_to_num(np.ceil(features), nan=depth).clip(0, depth)
    assert np.array_equal(trees.outputs(features), expected.repeat(7, axis=1))
    assert len(trees._answers(features)[0]) == depth + 1
