"""Queries that split and sample the cleaned listings and fit the preprocessing steps."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tierline.functions.sql import alias_exprs
from tierline.operators import sampling
from tierline.operators.evaluation import score_baseline
from tierline.operators.feature_statistics import (
    FeatureStatistics,
    describe_features,
    estimate_scales,
)
from tierline.operators.preparation import (
    ALL_ROWS,
    TRAIN_ROWS,
    fit_preparation,
    rank_features,
    select_features,
)
from tierline.queries.inputs import load_labelled, load_split
from tierline.session import map_concurrently
from tierline.settings import DEFAULTS
from tierline.sources.lake import Lake
from tierline.sources.tables import from_records

# Target row counts for a smoke test and for a hyperparameter search.
SUBSAMPLE_TARGETS = (300, 120_000)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each cleaned listing to the training, validation or test set in a stratified 60/20/20 split."""
    return load_split(spark, data_dir).rows.selectExpr(
        "id", "price_tier AS tier", "split"
    )


def stratified_subsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a small and a large subsample, both preserving the tier proportions."""
    labelled_df = load_labelled(spark, data_dir)

    def draw_subsample(target_rows: int) -> DataFrame:
        sample_df = sampling.sample_proportionally(labelled_df, target_rows).rows
        return sample_df.selectExpr(
            f"{target_rows}L AS target_rows", "price_tier AS tier", "id"
        )

    return reduce(
        DataFrame.union, map_concurrently(spark, draw_subsample, SUBSAMPLE_TARGETS)
    )


def tier_quota_sample(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Sample a fixed number of listings per tier. If ``strict``, raise when a tier has fewer rows than its quota."""
    quotas = DEFAULTS.sampling.tier_quotas
    sample = sampling.sample_by_quota(
        load_labelled(spark, data_dir), quotas, strict=strict
    )
    quota = sampling.lookup_by_tier(quotas)
    available = sampling.lookup_by_tier([sum(n) for n in zip(*sample.sizes.values())])
    return sample.rows.selectExpr(
        "price_tier AS tier",
        *alias_exprs(
            quota=f"bigint({quota})",
            available=f"bigint({available})",
            too_few=f"{available} < {quota}",
        ),
        "id",
    )


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each training listing to a cross-validation fold."""
    folds = sampling.assign_folds(
        load_split(spark, data_dir).rows.filter(TRAIN_ROWS),
        DEFAULTS.evaluation.cv_folds,
    )
    return folds.rows.selectExpr("id", "price_tier AS tier", "fold")


def balanced_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each training listing's class weight, balanced so that all tiers have equal total weight."""
    split = load_split(spark, data_dir)
    weight_expr = sampling.lookup_by_tier(
        sampling.balanced_weights(split.sizes["train"])
    )
    return split.rows.filter(TRAIN_ROWS).selectExpr(
        "id", "price_tier AS tier", f"{weight_expr} AS weight"
    )


def majority_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return test metrics for a baseline that always predicts the most frequent tier in the training set."""
    return score_baseline(load_split(spark, data_dir)).drop("confusion")


def _train_statistics(spark: SparkSession, data_dir: str) -> list[FeatureStatistics]:
    return describe_features(load_split(spark, data_dir).rows, {"train": TRAIN_ROWS})[
        "train"
    ]


def impute_variance_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's imputation value and variance on the training set."""
    statistics = _train_statistics(spark, data_dir)
    retained = rank_features(statistics)
    return from_records(
        spark,
        (
            {**vars(stats), "variance": stats.variance, "kept": stats in retained}
            for stats in statistics
        ),
        "feature string, n_null bigint, fill_value double, variance double, kept boolean",
    )


def anova_feature_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the features that pass the variance filter by ANOVA F-score on the training set."""
    k_best = DEFAULTS.selection.k_best
    records = (
        {
            "feature": stats.feature,
            "f_score": stats.f_score,
            "f_rank": rank,
            "selected": rank <= k_best,
        }
        for rank, stats in enumerate(
            rank_features(_train_statistics(spark, data_dir)), 1
        )
    )
    return from_records(
        spark, records, "feature string, f_score double, f_rank int, selected boolean"
    )


def robust_scaler_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the quartiles and scale of each selected feature on the training set."""
    selected = select_features(_train_statistics(spark, data_dir))
    return from_records(
        spark,
        (
            {**vars(stats), "position": position, "scale": stats.scale}
            for position, stats in enumerate(selected, 1)
        ),
        "feature string, position int, q1 double, centre double, q3 double, scale double",
    )


def approx_scaler_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the imputation values and quartiles of all features on the training set."""
    return estimate_scales(load_split(spark, data_dir).rows.filter(TRAIN_ROWS))


def prepared_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preprocess all cleaned listings into a feature matrix and save the fitted steps as the ``preparation`` report."""
    split_df = load_split(spark, data_dir).rows
    preparation = fit_preparation(split_df)
    Lake.fresh(spark).write_report(
        "preparation",
        {"features": preparation.features, "steps": preparation.to_records()},
    )
    return preparation.apply(split_df, ["id", "split", "tier_code"])


def leaky_fit_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare preprocessing fitted on the training set with a leaky fit on all rows."""
    statistics_by_scope = describe_features(
        load_split(spark, data_dir).rows, {"train": TRAIN_ROWS, "all": ALL_ROWS}
    )
    records = [{"feature": stats.feature} for stats in statistics_by_scope["all"]]
    for scope, statistics in statistics_by_scope.items():
        retained = rank_features(statistics)
        selected = select_features(statistics)
        for record, stats in zip(records, statistics):
            record[f"{scope}_fill"] = stats.fill_value
            record[f"{scope}_f_score"] = stats.f_score if stats in retained else None
            record[f"{scope}_selected"] = stats in selected
    return from_records(
        spark,
        records,
        "feature string, train_fill double, all_fill double, train_f_score double, all_f_score double,"
        " train_selected boolean, all_selected boolean",
    ).selectExpr("*", "train_selected != all_selected AS selection_differs")


def leakage_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's absolute correlation with the price tier; a value near 1 indicates target leakage."""
    statistics = describe_features(load_labelled(spark, data_dir), {"all": ALL_ROWS})[
        "all"
    ]
    return from_records(
        spark,
        (
            {**vars(stats), "abs_correlation": stats.abs_correlation}
            for stats in statistics
        ),
        "feature string, fill_value double, abs_correlation double",
    ).selectExpr(
        "*",
        f"coalesce(abs_correlation > {DEFAULTS.evaluation.leakage_threshold}D, false) AS offender",
    )
