"""Join logged predictions to ground truth labels.

An outcome is a row with ``model_name``, ``id``, ``split``, ``true_code``, ``predicted_code`` and ``probabilities``.
Outcomes are the input to all evaluation, whether they come from a log or from a newly fitted model.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tierline.balancing import join_salted
from tierline.errors import ContractViolation
from tierline.functions.sql import columns, is_in
from tierline.functions.tiers import TIERS, price_to_tier_code, tier_code
from tierline.settings import DEFAULTS, Settings

_LABELS_IN_MESSAGE = 50


def join_ground_truth(
    scores: DataFrame,
    silver: DataFrame,
    splits: Sequence[str] = ("test",),
    settings: Settings = DEFAULTS,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return outcomes, with ``price`` and the ``carry`` columns, for valid tier predictions that match a silver row."""
    predictions = scores.filter(
        f"{is_in('split', splits)} AND {is_in('predicted_tier', TIERS)}"
    ).selectExpr(
        "listing_id AS id",
        "model_name",
        "split",
        f"{tier_code('predicted_tier')} AS predicted_code",
        "probabilities",
    )
    labels = silver.selectExpr(
        "id",
        "price",
        f"{price_to_tier_code('price', settings.tier_edges)} AS true_code",
        *carry,
    )
    return join_salted(predictions, labels, ["id"])


def count_labels(scores: DataFrame) -> DataFrame:
    """Count rows per model and predicted label. ``tier_code`` is null for labels that are not declared tiers."""
    counts = scores.groupBy("model_name", "predicted_tier").agg(
        *columns(n_rows="count(*)")
    )
    code_expr = tier_code("predicted_tier")
    return counts.selectExpr(
        "model_name",
        "predicted_tier",
        f"{code_expr} AS tier_code",
        "n_rows",
        f"{code_expr} IS NOT NULL AS declared",
    )


def enforce_labels(df: DataFrame, column: str) -> None:
    """Raise ``ContractViolation`` with example values if ``column`` contains anything other than tier names."""
    invalid_df = df.filter(f"{tier_code(column)} IS NULL").select(column).distinct()
    examples = [row[0] for row in invalid_df.orderBy(column).take(_LABELS_IN_MESSAGE)]
    if examples:
        raise ContractViolation(
            f"{column} holds {invalid_df.count()} labels outside {list(TIERS)}, first {examples}"
        )
