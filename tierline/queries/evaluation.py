"""Queries that evaluate the predictions logged in ``model_scores`` and ``ordinal_scores``."""

from pyspark.sql import DataFrame, SparkSession

from tierline.functions.tiers import TIERS
from tierline.operators import curves, evaluation, ordinal
from tierline.operators.bootstrap import bootstrap_metrics
from tierline.operators.calibration import fit_sigmoids
from tierline.operators.features import derive_features
from tierline.operators.outcomes import count_labels, enforce_labels, join_ground_truth
from tierline.operators.redundancy import check_memorisation, with_signature
from tierline.queries.inputs import load_silver
from tierline.sources.schemas import CATEGORY_COLUMNS
from tierline.sources.tables import from_records, read_table


def _load_outcomes(spark: SparkSession, data_dir: str, *also: str) -> DataFrame:
    return join_ground_truth(
        read_table(spark, data_dir, "model_scores"),
        load_silver(spark, data_dir),
        ["test", *also],
    )


def _load_confusion_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.compute_confusion_matrices(_load_outcomes(spark, data_dir))


def _load_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    return curves.sweep_thresholds(_load_outcomes(spark, data_dir))


def tier_label_check(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Report whether each label logged by a model is a valid tier. If ``strict``, raise on invalid labels."""
    scores = read_table(spark, data_dir, "model_scores")
    if strict:
        enforce_labels(scores, "predicted_tier")
    return count_labels(scores)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each model's test rows by true and predicted tier."""
    return evaluation.explode_report_rows(
        _load_confusion_matrices(spark, data_dir), evaluation.CELL_ROWS
    )


def per_tier_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F1 per model and tier."""
    return evaluation.explode_report_rows(
        _load_confusion_matrices(spark, data_dir), evaluation.TIER_ROWS
    )


def model_metric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's accuracy, overfitting gap and averaged precision, recall and F1."""
    return evaluation.summarise_models(_load_outcomes(spark, data_dir, "train"))


def ordinal_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's weighted kappas, adjacent accuracy and mean tier error."""
    return evaluation.compute_ordinal_agreement(
        _load_confusion_matrices(spark, data_dir)
    )


def error_distance_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each model's errors by the distance between the true and predicted tier."""
    return evaluation.explode_report_rows(
        _load_confusion_matrices(spark, data_dir), evaluation.DISTANCE_ROWS
    )


def top_confusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's five most frequent misclassifications."""
    return evaluation.explode_report_rows(
        _load_confusion_matrices(spark, data_dir), evaluation.TOP_CONFUSION_ROWS
    )


def weak_tier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each model's worst-performing tier and how it classifies Luxury listings."""
    return evaluation.find_weak_tiers(_load_confusion_matrices(spark, data_dir))


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the logged models from best to worst, with the majority-class baseline listed first."""
    return evaluation.rank_models(_load_outcomes(spark, data_dir, "train"))


def roc_auc_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC per model and tier, plus both averages across tiers."""
    return curves.compute_curve_areas(_load_thresholds(spark, data_dir)).drop(
        "average_precision"
    )


def average_precision_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact average precision per model and tier, plus both averages across tiers."""
    return curves.compute_curve_areas(_load_thresholds(spark, data_dir)).drop("auc")


def roc_curve_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's macro-averaged ROC curve."""
    return curves.trace_roc(_load_thresholds(spark, data_dir))


def precision_recall_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's macro-averaged precision-recall curve."""
    return curves.trace_precision_recall(_load_thresholds(spark, data_dir))


def boundary_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure whether each model's errors are concentrated on prices near a tier boundary."""
    return evaluation.measure_boundary_effect(_load_outcomes(spark, data_dir))


def memorisation_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each model performs better on test rows whose features exactly match a training row."""
    scores = read_table(spark, data_dir, "model_scores")
    input_cols = ["year", "odometer", *CATEGORY_COLUMNS]
    # Carry the eight input columns through the join so that features are derived only for scored listings.
    outcomes = join_ground_truth(
        scores, load_silver(spark, data_dir), ["test", "train"], carry=input_cols
    )
    keep_cols = ["model_name", "split", "true_code", "predicted_code"]
    return check_memorisation(
        with_signature(derive_features(outcomes, keep_cols), keep_cols)
    )


def bootstrap_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 95% bootstrap confidence intervals for each model's main metrics."""
    return bootstrap_metrics(_load_confusion_matrices(spark, data_dir))


def sigmoid_calibration_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a sigmoid calibration to the test scores of each model and tier."""
    return from_records(
        spark,
        (
            {**fit, "tier": TIERS[fit["tier_code"]]}
            for fit in fit_sigmoids(_load_outcomes(spark, data_dir))
        ),
        "model_name string, tier string, positives bigint, negatives bigint, slope double, intercept double,"
        " loss double",
    )


def ordinal_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each logged triple of cumulative probabilities into class probabilities and a predicted tier."""
    return ordinal.decode_scores(read_table(spark, data_dir, "ordinal_scores"))


def ordinal_violation_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often each ordinal model's cumulative probabilities violate monotonicity."""
    return ordinal.count_inversions(read_table(spark, data_dir, "ordinal_scores"))
