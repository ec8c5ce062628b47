import numpy as np
import pandas as pd
import pytest

from tierline.errors import ContractViolation
from tierline.operators.feature_statistics import describe_features
from tierline.operators.preparation import (
    ALL_ROWS,
    TRAIN_ROWS,
    fit_preparation,
    fit_preparations,
    rank_features,
    select_features,
)
from tierline.settings import FeatureSelectionSettings
from tierline.sources.tables import nan_as_null


@pytest.fixture(scope="module")
def table():
    rng, n = np.random.default_rng(4), 601
    tier = rng.integers(0, 4, n)
    signal = tier + rng.normal(size=n)
    return pd.DataFrame(
        {
            "tier_code": tier,
            "split": np.where(np.arange(n) < 402, "train", "test"),
            "signal": signal,
            "mirrored": 7 - 3 * signal,
            "far_from_zero": 1e9 + tier / 4 + rng.normal(size=n),
            "some_missing": np.where(
                rng.random(n) < 0.3, np.nan, np.linspace(0, 50, n)
            ),
            "mostly_missing": np.where(rng.random(n) < 0.8, np.nan, signal),
            "all_missing": np.nan,
            "constant": 0.1,
            "rare_flag": (rng.random(n) < 0.05) * 1.0,
            "the_tier": tier * 0.7,
        }
    )


def to_spark_df(spark, table):
    return nan_as_null(spark.createDataFrame(table))


@pytest.fixture(scope="module")
def statistics(spark, table):
    return {
        stats.feature: stats
        for stats in describe_features(
            to_spark_df(spark, table), {"train": TRAIN_ROWS}
        )["train"]
    }


@pytest.mark.parametrize(
    "feature",
    ["signal", "far_from_zero", "some_missing", "mostly_missing", "rare_flag"],
)
def test_statistics_match_brute_force(table, statistics, feature):
    train = table[table.split == "train"]
    actual = statistics[feature]
    imputed = train[feature].fillna(train[feature].median())
    centred = imputed - imputed.median()
    tier_means = centred.groupby(train.tier_code).transform("mean")
    f_score = (
        ((tier_means - centred.mean()) ** 2).sum()
        / 3
        / (((centred - tier_means) ** 2).sum() / (len(train) - 4))
    )
    assert (actual.n_null, actual.fill_value) == (
        train[feature].isna().sum(),
        train[feature].median(),
    )
    assert [actual.q1, actual.centre, actual.q3] == pytest.approx(
        list(imputed.quantile([0.25, 0.5, 0.75])), rel=1e-14
    )
    assert [actual.variance, actual.f_score] == pytest.approx(
        [centred.var(ddof=0), f_score], rel=1e-10
    )
    assert actual.abs_correlation == pytest.approx(
        abs(centred.corr(train.tier_code)), rel=1e-10
    )


def test_degenerate_features(statistics):
    metrics = {
        name: (stats.variance, stats.f_score, stats.abs_correlation)
        for name, stats in statistics.items()
    }
    assert (
        metrics["all_missing"] == (None, None, None)
        and statistics["all_missing"].n_null == 402
    )
    assert (
        statistics["constant"].variance,
        statistics["constant"].abs_correlation,
    ) == (0, None)
    assert metrics["the_tier"][1:] == (float("inf"), pytest.approx(1))
    assert statistics["rare_flag"].scale == 1


def test_ranking_drops_zero_variance_features_and_prefers_later_feature_on_ties(
    statistics,
):
    feature_stats = list(statistics.values())
    ranked = [stats.feature for stats in rank_features(feature_stats)]
    assert ranked[:3] == ["the_tier", "mirrored", "signal"]
    assert statistics.keys() - set(ranked) == {"all_missing", "constant"}
    assert [
        stats.feature
        for stats in select_features(feature_stats, FeatureSelectionSettings(k_best=2))
    ] == ["mirrored", "the_tier"]


def test_held_out_rows_do_not_leak_into_fit(spark, table):
    corrupted = table.copy()
    held_out = table.split == "test"
    corrupted.loc[held_out, "tier_code"] = 3 - table.tier_code
    corrupted.loc[held_out, ["signal", "constant", "all_missing"]] = 1e6
    fits = fit_preparations(
        to_spark_df(spark, corrupted), {"train": TRAIN_ROWS, "leaky": ALL_ROWS}
    )
    assert fit_preparation(to_spark_df(spark, table)) == fits["train"] != fits["leaky"]


def test_preparation_reports_missing_features(spark, examples):
    with pytest.raises(ContractViolation, match="missing: vehicle_age"):
        examples.preparation.apply(spark.range(1), [])
