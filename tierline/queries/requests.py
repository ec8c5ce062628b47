"""Batch inference with a saved model, on validated ``score_requests`` and on listings."""

from pyspark.sql import DataFrame, SparkSession

from tierline.models.catalogue import fit_model
from tierline.models.examples import Examples
from tierline.models.store import Predictor
from tierline.operators.features import define_features, feature_array, feature_names
from tierline.operators.requests import (
    REQUEST_FIELDS,
    featurise_requests,
    deduplicate_requests,
    get_rejected_requests,
    validate_requests,
)
from tierline.plans.scoring import score_batch
from tierline.plans.triage import triage_prices
from tierline.queries.inputs import gold_of, create_lake
from tierline.settings import DEFAULTS
from tierline.sources.storage import new_scratch_path, write_table
from tierline.sources.tables import read_table

SERVED_MODEL = "decision_tree"


def _validated_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate_requests(
        deduplicate_requests(read_table(spark, data_dir, "score_requests"))
    )


def _save_model(gold: DataFrame, folder: str) -> str:
    examples = Examples.of_gold(gold)
    model = fit_model(SERVED_MODEL, examples)
    Predictor(
        SERVED_MODEL, model, examples.preparation, feature_names(gold), DEFAULTS
    ).save(gold.sparkSession, folder)
    return folder


def save_served_model(spark: SparkSession, data_dir: str) -> str:
    """Fit and save the model used by the scoring queries, and return its directory."""
    return _save_model(gold_of(spark, data_dir), new_scratch_path(spark, "model"))


def request_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation result and typed fields for each request.

    Rejected requests are written to a separate partition along with their bodies.
    """
    result_cols = ["request_id", "accepted", "failed_fields", *REQUEST_FIELDS]
    df = _validated_requests(spark, data_dir).selectExpr(
        *result_cols, "received_at", "if(accepted, NULL, body) AS body"
    )
    return write_table(
        df, new_scratch_path(spark, "requests"), partition_by="accepted"
    ).select(*result_cols)


def request_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rejected requests with their bodies and failed fields, for debugging the client that sent them."""
    return get_rejected_requests(_validated_requests(spark, data_dir))


def request_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature array for each accepted request, in gold column order."""
    features_df = featurise_requests(_validated_requests(spark, data_dir))
    array_expr = feature_array(
        features_df, [feature.name for feature in define_features()]
    )
    return features_df.selectExpr("request_id", f"{array_expr} AS features")


def score_requests_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and reload a model, then return its prediction for each accepted request."""
    predictor = Predictor.load(spark, save_served_model(spark, data_dir))
    return score_batch(
        read_table(spark, data_dir, "score_requests"),
        predictor,
        new_scratch_path(spark, "scores"),
    )


def listing_price_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each cleaned listing's asking price tier with a saved model's prediction and classify the difference."""
    lake = create_lake(spark, data_dir)
    _save_model(lake.gold.read(), lake.model_folder)
    return triage_prices(lake)
