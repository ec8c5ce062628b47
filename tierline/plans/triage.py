"""Flag listings whose asking price is far from the tier predicted by the saved model."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tierline.balancing import repartition_if_small
from tierline.functions.sql import alias_exprs, literal
from tierline.functions.tiers import tier_name
from tierline.models.store import Predictor
from tierline.plans.training import split_gold
from tierline.sources import storage
from tierline.sources.lake import Lake

# A listing is flagged when its price is at least this many tiers from the predicted tier.
MIN_FLAGGED_TIER_GAP = 2


def triage_prices(lake: Lake) -> DataFrame:
    """Score the entire gold layer with the saved model and write a verdict for each listing.

    The table is partitioned by verdict; review the 'overpriced' and 'underpriced' partitions. Its path is recorded
    in the ``price_triage`` report. The ``split`` column shows which listings the model was trained on.
    """
    predictor = Predictor.in_use(lake)
    split_df = split_gold(lake.gold.read(), predictor.settings).rows
    predictions = predictor.predict(
        repartition_if_small(split_df), ["id", "split", "tier_code"]
    )
    gap_expr = "tier_code - predicted_code"
    triage_df = predictions.join(
        lake.silver.read().select("id", "price"), "id"
    ).selectExpr(
        *("id", "split", "price"),
        *alias_exprs(
            asking_tier=tier_name("tier_code"),
            predicted_tier=tier_name("predicted_code"),
            confidence="probabilities[predicted_code]",
            probabilities="probabilities",
            tier_gap=gap_expr,
            verdict=f"CASE WHEN abs({gap_expr}) < {MIN_FLAGGED_TIER_GAP} THEN 'plausible' WHEN {gap_expr} > 0 THEN 'overpriced'"
            " ELSE 'underpriced' END",
            model_name=literal(predictor.name),
        ),
    )
    path = f"{lake.root}/reports/{storage.unique_name('price_triage')}"
    stored_df = storage.write_table(triage_df, path, partition_by="verdict").select(
        triage_df.columns
    )
    counts = dict(stored_df.groupBy("verdict").count().collect())
    lake.write_report(
        "price_triage", {"model": predictor.name, "table": path, "verdicts": counts}
    )
    return stored_df
