"""Decode cumulative probabilities, P(tier > k), into a distribution over price tiers (Frank and Hall, 2001)."""

from pyspark.sql import DataFrame

from tierline.functions.sql import array, columns, is_finite, ratio
from tierline.functions.tiers import (
    argmax_tier_code,
    normalise_scores,
    probabilities_from_cumulative,
    tier_name,
)

CUMULATIVE_COLUMNS = ("above_budget", "above_mid_range", "above_premium")
_HAS_VALID_PROBABILITIES = " AND ".join(map(is_finite, CUMULATIVE_COLUMNS))


def decode_cumulative(df: DataFrame) -> DataFrame:
    """Add ``probabilities``, ``predicted_code`` and ``inverted``, derived from the ``cumulative`` array.

    The three cumulative probabilities come from separate models and may not decrease monotonically. Such rows are
    flagged as ``inverted``, and their negative tier probabilities are clipped to 0.
    """
    return df.selectExpr(
        "*", f"{probabilities_from_cumulative('cumulative')} AS shares"
    ).selectExpr(
        *df.columns,
        f"{normalise_scores('shares')} AS probabilities",
        f"{argmax_tier_code('shares')} AS predicted_code",
        "array_min(shares) < 0 AS inverted",
    )


def _decode_logged(scores: DataFrame) -> DataFrame:
    return decode_cumulative(
        scores.selectExpr("*", f"{array(CUMULATIVE_COLUMNS)} AS cumulative")
    )


def decode_scores(scores: DataFrame) -> DataFrame:
    """Return the distribution and predicted tier for logged rows whose cumulative probabilities are all finite."""
    return _decode_logged(scores.filter(_HAS_VALID_PROBABILITIES)).selectExpr(
        *("score_id", "listing_id", "model_name", "probabilities"),
        f"{tier_name('predicted_code')} AS predicted_tier",
        "probabilities[predicted_code] AS confidence",
        "inverted",
    )


def count_inversions(scores: DataFrame) -> DataFrame:
    """Count the rows per model whose logged cumulative probabilities violate monotonicity."""
    counts = (
        _decode_logged(scores)
        .groupBy("model_name")
        .agg(
            *columns(
                n_rows=f"count_if({_HAS_VALID_PROBABILITIES})",
                n_skipped=f"count_if(NOT ({_HAS_VALID_PROBABILITIES}))",
                n_inverted=f"count_if({_HAS_VALID_PROBABILITIES} AND inverted)",
            )
        )
    )
    return counts.selectExpr("*", f"{ratio('n_inverted', 'n_rows')} AS violation_rate")
