"""Tests for the histogram-based random forest used on large tables."""

from functools import partial

import numpy as np
import pytest

from tests.support import macro_f1, collect_rows
from tierline.models import forest, histograms
from tierline.models.multiclass import fit_forest
from tierline.settings import RandomForestSettings


def test_poisson_resampling_of_duplicates_matches_per_row_resampling():
    quantiles = histograms.poisson_quantiles()
    counts = np.arange(histograms.MAX_COUNT + 1)
    assert quantiles.mean(axis=1) == pytest.approx(counts, rel=1e-3)
    assert quantiles.var(axis=1) == pytest.approx(counts, rel=2e-3)


def test_leaf_sizes_weighted_class_probabilities_and_gini_gains(
    examples, as_if_large, monkeypatch
):
    monkeypatch.setattr(
        forest, "poisson_quantiles", partial(histograms.binomial_quantiles, 1.0)
    )
    (member,) = fit_forest(
        examples, RandomForestSettings(n_trees=1, max_depth=6), seed=42
    ).members
    rows = collect_rows(examples.part("train"))
    trees = member.trees
    features = np.array([row["features"] for row in rows])
    tiers = np.array([row["tier_code"] for row in rows])
    gains = np.zeros(features.shape[1])

    def visit_node(node, row_mask, depth):
        weights = np.bincount(tiers[row_mask], minlength=4) * examples.tier_weights
        impurity = weights.sum() * (1 - ((weights / weights.sum()) ** 2).sum())
        feature = trees.feature[node]
        if feature < 0:
            assert row_mask.sum() >= 10 and depth <= 6
            assert member.shares[int(trees.value[node])] == pytest.approx(
                weights / weights.sum()
            )
        else:
            left_mask = features[:, feature] <= trees.value[node]
            children = (node + 1, row_mask & left_mask), (
                trees.right[node],
                row_mask & ~left_mask,
            )
            child_impurity = sum(visit_node(*child, depth + 1) for child in children)
            gains[feature] += impurity - child_impurity
        return impurity

    visit_node(0, np.ones(len(rows), bool), 0)
    assert member.gains == pytest.approx(gains / gains.sum())
