"""Sigmoid calibration of held-out scores (Platt, 1999)."""

from __future__ import annotations

from typing import Any

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.balancing import BROADCAST_ROWS
from tierline.errors import ContractViolation
from tierline.functions.sql import array, columns
from tierline.operators.curves import count_scores
from tierline.operators.newton import minimise
from tierline.sources.tables import from_records, to_records

MAX_PASSES = 100
_KEYS = ["model_name", "tier_code"]


def _loss_and_derivatives(
    scores: DataFrame, fits: list[dict[str, Any]], coefficients: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Compute the loss, gradient and Hessian of every fit in a single aggregation.

    Scores are min-max scaled to [0, 1] to keep each fit well conditioned.
    """
    parameters = from_records(
        scores.sparkSession,
        (
            {
                **fit,
                "fit": index,
                "yes": (fit["positives"] + 1) / (fit["positives"] + 2),
                "no": 1 / (fit["negatives"] + 2),
                "a": a,
                "b": b,
            }
            for index, (fit, (a, b)) in enumerate(zip(fits, coefficients.tolist()))
        ),
        "model_name string, tier_code int, fit int, low double, high double, yes double, no double, a double, b double",
    )
    terms = (
        scores.join(F.broadcast(parameters), _KEYS)
        .selectExpr(
            *("fit", "a", "b"),
            "(score - low) / (high - low) AS x",
            "positives + negatives AS n",
            "positives * yes + negatives * no AS target",
        )
        .selectExpr("*", "a * x + b AS z")
        .selectExpr("*", "1 / (1 + exp(z)) AS p")
    )
    loss = "n * (greatest(-z, 0) + log1p(exp(-abs(z)))) + target * z"
    grad, hess = "(target - n * p)", "n * p * (1 - p)"
    term_exprs = [
        loss,
        f"{grad} * x",
        grad,
        f"{hess} * x * x",
        f"{hess} * x",
        f"{hess} * x",
        hess,
    ]
    rows = (
        terms.groupBy("fit")
        .agg(*columns(sums=array(f"sum({term})" for term in term_exprs)))
        .collect()
    )
    sums = np.array([row.sums for row in sorted(rows)])
    return sums[:, 0], sums[:, 1:3], sums[:, 3:].reshape(-1, 2, 2)


def fit_sigmoids(outcomes: DataFrame) -> list[dict[str, Any]]:
    """Fit ``1 / (1 + exp(slope * score + intercept))`` for each model and tier, returning four records per model.

    Each record has ``model_name``, ``tier_code``, ``positives``, ``negatives``, ``slope``, ``intercept`` and the mean
    ``loss``. The last three are None if there are no positives, no negatives or only one distinct score.
    """
    scores = count_scores(outcomes).filter("score IS NOT NULL")
    aggs = columns(
        positives="sum(positives)",
        negatives="sum(negatives)",
        low="min(score)",
        high="max(score)",
    )
    score_stats = to_records(
        scores.groupBy(*_KEYS).agg(*aggs).limit(BROADCAST_ROWS + 1)
    )
    if len(score_stats) > BROADCAST_ROWS:
        raise ContractViolation(
            f"over {BROADCAST_ROWS} sigmoids are asked for; calibrate some of the models at a time"
        )
    records = [
        {**record, "slope": None, "intercept": None, "loss": None}
        for record in score_stats
    ]
    fits = [
        fit
        for fit in records
        if fit["positives"] and fit["negatives"] and fit["low"] < fit["high"]
    ]
    initial_guess = np.array(
        [[0, np.log((fit["negatives"] + 1) / (fit["positives"] + 1))] for fit in fits]
    )
    coefficients, losses = minimise(
        lambda trial: _loss_and_derivatives(scores, fits, trial),
        initial_guess,
        MAX_PASSES,
    )
    for fit, (a, b), loss in zip(fits, coefficients.tolist(), losses.tolist()):
        slope = a / (fit["high"] - fit["low"])
        fit.update(
            slope=slope,
            intercept=b - slope * fit["low"],
            loss=loss / (fit["positives"] + fit["negatives"]),
        )
    return records
