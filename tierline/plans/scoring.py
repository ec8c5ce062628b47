"""Score prediction requests with the saved model."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tierline.functions.sql import alias_exprs, literal, struct
from tierline.functions.tiers import tier_name
from tierline.models.store import Predictor
from tierline.operators.requests import (
    featurise_requests,
    deduplicate_requests,
    get_rejected_requests,
    validate_requests,
)
from tierline.session import run_concurrently
from tierline.sources import storage


def answer_requests(validated_df: DataFrame, predictor: Predictor) -> DataFrame:
    """Predict the tier, confidence and class probabilities of each valid request. Supports batch and streaming."""
    features_df = featurise_requests(validated_df, predictor.settings.features)
    return predictor.predict(features_df, ["request_id"]).selectExpr(
        "request_id",
        *alias_exprs(
            tier=tier_name("predicted_code"),
            confidence="probabilities[predicted_code]",
            probabilities=f"transform(probabilities, (p, code) -> {struct(tier=tier_name('code'), probability='p')})",
            model_name=literal(predictor.name),
        ),
    )


def score_batch(
    requests: DataFrame, predictor: Predictor, output_folder: str
) -> DataFrame:
    """Write new ``predictions`` and ``rejected`` tables under ``output_folder`` and return the predictions."""
    spark = requests.sparkSession
    validated_df = storage.materialize(
        validate_requests(deduplicate_requests(requests), predictor.settings.quality)
    )
    predictions, _ = run_concurrently(
        spark,
        lambda: storage.write_table(
            answer_requests(validated_df, predictor), f"{output_folder}/predictions"
        ),
        lambda: storage.write_table(
            get_rejected_requests(validated_df), f"{output_folder}/rejected"
        ),
    )
    storage.release_scratch_tables(validated_df)
    return predictions
