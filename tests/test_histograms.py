"""Check the histogram-based boosting used on large tables for MLlib parity and internal consistency."""

import gc
import os
import tracemalloc
from dataclasses import astuple, replace

import numpy as np
import pytest
from pyspark import cloudpickle

from tests.support import collect_rows
from tierline.models import boosting, histograms
from tierline.models.boosting import fit_booster
from tierline.models.examples import Examples, repartition_by_id
from tierline.operators.preparation import Preparation
from tierline.settings import BoostingSettings
from tierline.sources import storage
from tierline.sources.tables import from_records

TIER_LABELS = [f"tier_code = {code}" for code in range(4)]
NO_SUBSAMPLING_SETTINGS = BoostingSettings(
    max_depth=4,
    min_leaf_weight=20.0,
    learning_rate=0.3,
    row_share=1.0,
    feature_share=1.0,
)


@pytest.fixture(scope="module")
def made_up(spark):
    """Return random examples and their feature matrix, with 10% duplicate vectors and few enough values for one bin each."""
    rng = np.random.default_rng(7)
    features = rng.integers([20, 2, 7, 1, 30], size=(3000, 5)).astype(float)
    features[:300] = features[0]
    prices = features @ [1, 6, -2, 0, 0.3] + rng.normal(0, 4, len(features))
    tiers = np.searchsorted([4, 10, 18], prices)
    splits = np.where(np.arange(len(features)) % 4, "train", "val")
    records = (
        {
            "id": str(n),
            "split": str(splits[n]),
            "tier_code": tiers[n],
            "price": prices[n],
            "features": features[n],
        }
        for n in range(len(features))
    )
    df = from_records(
        spark,
        records,
        "id string, split string, tier_code int, price double, features array<double>",
    )
    sizes = {
        split: tuple(np.bincount(tiers[splits == split]).tolist())
        for split in ("train", "val")
    }
    return (
        Examples(
            storage.checkpoint(repartition_by_id(df, 4)), sizes, Preparation(()), 4
        ),
        features,
    )


def get_tree_outputs(booster, features):
    return np.column_stack(
        [trees.outputs(features) for block in booster.blocks for trees in block]
    )


def get_tree_nodes(booster):
    return [
        [values.tolist() for values in astuple(trees)]
        for block in booster.blocks
        for trees in block
    ]


@pytest.mark.parametrize(
    ("labels", "regression"),
    [(TIER_LABELS, False), (["tier_code > 1"], False), (["price"], True)],
)
def test_histogram_trees_match_mllib_without_subsampling(
    made_up, request, labels, regression
):
    (examples, features), settings = made_up, replace(
        NO_SUBSAMPLING_SETTINGS, round_budget=5
    )
    expected, expected_history = fit_booster(examples, labels, settings, 42, regression)
    request.getfixturevalue("as_if_large")
    booster, history = fit_booster(examples, labels, settings, 42, regression)
    assert get_tree_outputs(booster, features) == pytest.approx(
        get_tree_outputs(expected, features), abs=1e-5
    )
    assert history.val_losses == pytest.approx(expected_history.val_losses)
    assert booster.featureImportances.toArray() == pytest.approx(
        expected.featureImportances.toArray(), abs=1e-6
    )


def test_multi_output_block_runs_one_job_per_level_plus_one_for_margins(
    spark, made_up, as_if_large
):
    def count_jobs(n_blocks):
        sc = spark.sparkContext
        job_group = storage.unique_name("fit")
        sc.setLocalProperty("spark.jobGroup.id", job_group)
        try:
            fit_booster(
                made_up[0],
                TIER_LABELS,
                replace(NO_SUBSAMPLING_SETTINGS, round_budget=2 * n_blocks),
                seed=42,
            )
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        return len(sc.statusTracker().getJobIdsForGroup(job_group))

    assert count_jobs(2) - count_jobs(1) == NO_SUBSAMPLING_SETTINGS.max_depth + 1


def test_bin_edges_use_midpoints_for_low_cardinality_and_quantiles_for_high(spark):
    df = spark.range(0, 60_000, numPartitions=3).selectExpr(
        "array(double(id), double(id % 3), 1D) AS features"
    )
    high_cardinality, low_cardinality, constant = histograms.compute_bin_edges(
        df, 60_000, max_bins=4
    )
    assert high_cardinality == pytest.approx([15_000, 30_000, 45_000], abs=10)
    assert (low_cardinality.tolist(), constant.tolist()) == ([0.5, 1.5], [])


def test_subsamples_rows_per_tree_and_features_per_node(made_up, as_if_large):
    def fit_stumps(**overrides):
        settings = replace(
            NO_SUBSAMPLING_SETTINGS,
            max_depth=1,
            learning_rate=0.03,
            round_budget=25,
            **overrides,
        )
        return fit_booster(
            made_up[0].without_validation(), ["price"], settings, 42, regression=True
        )[0].blocks[0][0]

    unsampled = fit_stumps()
    row_sampled = fit_stumps(row_share=0.5)
    feature_sampled = fit_stumps(feature_share=0.4)
    assert (
        len(set(unsampled.value[unsampled.roots + 1])) == 1
        and len(set(row_sampled.value[row_sampled.roots + 1])) == 25
    )
    assert len(set(feature_sampled.feature[feature_sampled.roots])) > 2


@pytest.mark.parametrize("share", [0.7, 1.0])
def test_binomial_sampling_of_duplicates_matches_per_row_sampling(share):
    quantiles = histograms.binomial_quantiles(share)
    counts = np.arange(histograms.MAX_COUNT + 1)
    assert quantiles.mean(axis=1) == pytest.approx(counts * share, rel=1e-4)
    assert quantiles.var(axis=1) == pytest.approx(
        counts * share * (1 - share), rel=1e-3
    )


def test_constant_features_produce_single_leaf_trees(made_up, as_if_large):
    examples = made_up[0]
    constant = replace(
        examples,
        rows=examples.rows.selectExpr(
            "split", "tier_code", "array(1D, 2D) AS features"
        ),
    )
    booster, _ = fit_booster(
        constant, TIER_LABELS, replace(NO_SUBSAMPLING_SETTINGS, round_budget=2), seed=42
    )
    assert all((trees.feature == -1).all() for trees in booster.blocks[0])


def test_deep_trees_are_batched_within_memory_limit_with_identical_results(
    made_up, as_if_large, monkeypatch
):
    examples = made_up[0]
    sizes = []
    original_level_sums = histograms._level_sums
    settings = replace(
        NO_SUBSAMPLING_SETTINGS,
        max_depth=10,
        min_leaf_weight=5.0,
        row_share=0.8,
        round_budget=1,
    )

    def level_sums_spy(*args):
        sums = original_level_sums(*args)
        sizes.append(sums.nbytes)
        return sums

    monkeypatch.setattr(histograms, "_level_sums", level_sums_spy)
    unbatched, history = fit_booster(examples, TIER_LABELS, settings, seed=42)
    limit = max(sizes) * 2 // 3
    sizes.clear()
    monkeypatch.setattr(histograms, "_LEVEL_BYTES", limit)
    assert (
        get_tree_nodes(fit_booster(examples, TIER_LABELS, settings, seed=42)[0])
        == get_tree_nodes(unbatched)
        and max(sizes) <= limit
    )

    rows = collect_rows(examples.part("val"))
    exp_margins = np.exp(
        unbatched.start
        + get_tree_outputs(unbatched, np.array([row["features"] for row in rows]))
    )
    true_class_probs = exp_margins[
        np.arange(len(rows)), [row["tier_code"] for row in rows]
    ] / exp_margins.sum(axis=1)
    assert history.val_losses == pytest.approx([-np.log(true_class_probs).mean()])


def test_quantized_gradient_sums_are_order_independent():
    rng = np.random.default_rng(3)
    gradients = rng.normal(size=(5000, 1)) ** 9
    hessians = rng.random((5000, 1)) ** 9
    (quantized,) = histograms.quantize_gradients(
        gradients, hessians, [np.abs(gradients).sum(), hessians.sum()]
    )
    sums = {rng.permutation(quantized).astype(complex).cumsum()[-1] for _ in range(20)}
    assert len(sums) == 1 and sums.pop() == pytest.approx(
        gradients.sum() + 1j * hessians.sum()
    )


def test_executor_side_aggregation_produces_identical_trees(
    made_up, as_if_large, monkeypatch
):
    examples = replace(
        made_up[0],
        rows=storage.checkpoint(repartition_by_id(made_up[0].rows, 6)),
        n_partitions=36,
    )
    settings = BoostingSettings(max_depth=2, learning_rate=0.3, round_budget=4)
    expected, expected_history = fit_booster(examples, TIER_LABELS, settings, seed=42)
    monkeypatch.setattr(histograms, "_FAN_IN", 3)
    booster, history = fit_booster(examples, TIER_LABELS, settings, seed=42)
    assert (get_tree_nodes(expected), expected.gains, expected_history) == (
        get_tree_nodes(booster),
        booster.gains,
        history,
    )


def test_large_fit_retains_one_checkpoint_and_cleans_up(
    spark, made_up, as_if_large, monkeypatch
):
    def get_checkpoints():
        return set(storage.list_names(spark, spark.sparkContext.getCheckpointDir()))

    def get_cached_rdd_ids():
        return set(spark.sparkContext._jsc.getPersistentRDDs())

    checkpoints_before = get_checkpoints()
    cached_before = get_cached_rdd_ids()
    checkpoint_counts = []
    grow_nodes = histograms.grow_nodes
    monkeypatch.setattr(boosting, "_BLOCKS_PER_CHECKPOINT", 2)
    monkeypatch.setattr(
        boosting,
        "grow_nodes",
        lambda *args: checkpoint_counts.append(
            len(get_checkpoints() - checkpoints_before)
        )
        or grow_nodes(*args),
    )
    settings = BoostingSettings(max_depth=1, learning_rate=0.75, round_budget=7)
    booster, history = fit_booster(
        made_up[0].without_validation(), TIER_LABELS, settings, seed=42
    )
    assert (booster.n_rounds, history.val_losses) == (7, [])
    assert (
        checkpoint_counts == [0, 0, 1, 1, 1, 1, 1]
        and not get_checkpoints() - checkpoints_before
        and not get_cached_rdd_ids() - cached_before
    )


def test_large_nodes_build_identical_histograms_in_fewer_passes():
    rng = np.random.default_rng(5)
    bins = rng.integers(8, size=(2001, 6), dtype=np.uint8)
    counts = rng.integers(1, 33, 2001, np.uint8)
    terms = (rng.integers(-9, 9, 2001) + 1j * rng.integers(9, size=2001)).astype(
        np.complex64
    )
    batch = histograms.build_bin_index(bins, [np.arange(7) + 0.5] * 6) | {
        "counts": counts,
        "terms": terms[None, None],
    }
    assert [
        len(histograms._select_feature_groups(batch, n_rows)) for n_rows in (2000, 1)
    ] == [3, 6]

    right_terms = np.where(bins[:, 0] > 3, terms * counts, 0)
    expected = [
        *(
            right_terms[column > bin_index].sum()
            for column in bins.T
            for bin_index in range(7)
        ),
        right_terms.sum(),
    ]
    levels = [(np.array([0]), np.array([3])), (np.array([1]), np.array([-1]))]
    for groups in batch["groups"]:
        sums = np.zeros((1, len(expected), 1), complex)
        histograms._accumulate_histograms(
            sums,
            batch | {"groups": [groups]},
            levels,
            histograms.binomial_quantiles(1.0),
            [42],
        )
        assert sums.ravel().tolist() == expected


def test_task_closures_exclude_earlier_trees_and_temp_files_are_removed(
    spark, made_up, as_if_large, monkeypatch
):
    closure_sizes = []
    original_totals = boosting._totals
    files_before = set(os.listdir(spark.sparkContext._temp_dir))
    monkeypatch.setattr(
        boosting,
        "_totals",
        lambda rdd: closure_sizes.append(len(cloudpickle.dumps(rdd.func)))
        or original_totals(rdd),
    )
    fit_booster(
        made_up[0],
        TIER_LABELS,
        replace(
            NO_SUBSAMPLING_SETTINGS, max_depth=6, min_leaf_weight=1.0, round_budget=4
        ),
        seed=42,
    )
    assert len(closure_sizes) == 3 and max(closure_sizes) < closure_sizes[0] + 1000
    assert set(os.listdir(spark.sparkContext._temp_dir)) <= files_before


def test_workers_freeze_gc_to_avoid_rescanning_modules(spark, made_up, as_if_large):
    fit_booster(
        made_up[0],
        TIER_LABELS,
        replace(NO_SUBSAMPLING_SETTINGS, round_budget=2),
        seed=42,
    )
    assert (
        spark.sparkContext.range(100, numSlices=100)
        .map(lambda _: gc.get_freeze_count())
        .max()
        > 10_000
    )


def test_split_search_peak_memory_is_below_half_the_histogram_size():
    rng = np.random.default_rng(9)
    growth = boosting._newton_growth(NO_SUBSAMPLING_SETTINGS, np.array([1e6]))
    sums = np.array([rng.normal(size=(4000, 100)), rng.uniform(30, 70, (4000, 100))])
    sums[:, :, -1], expected_splits = [[0], [100]], rng.integers(99, size=4000)
    sums[:, np.arange(4000), expected_splits], allowed = [[50], [50]], np.ones(
        (4000, 100), bool
    )
    tracemalloc.start()
    try:
        splits, gains = histograms._find_best_splits(
            sums, allowed, np.arange(4000), growth
        )
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert (
        np.array_equal(splits, expected_splits)
        and set(gains) == {100}
        and peak_bytes < sums.nbytes / 2
    )
