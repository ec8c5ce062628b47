"""Gibbs sampling and predictive probabilities for one Pitman-Yor process, in its Chinese restaurant representation.

Predictions depend on the seating arrangement only through the table count of each dish, so that count is sampled
directly. Conditional on all other dishes, the probability that ``c`` customers of a dish occupy ``t`` tables is
proportional to ``S(c, t) * weight ** t``. The generalised Stirling number ``S`` sums over all such arrangements, and
``weight`` is the new-table weight for the dish.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tierline.errors import SettingsError

# Stirling numbers are tabulated up to this customer count; larger counts use a saddle-point approximation.
TABULATED_CUSTOMERS = 128


@dataclass(frozen=True)
class Prior:
    """Pitman-Yor hyperparameters shared by all restaurants at one level of the hierarchy."""

    discount: float
    strength: float

    def __post_init__(self) -> None:
        if not (0 < self.discount < 1 and self.strength > 0):
            raise SettingsError(
                "a discount must lie between 0 and 1, and a strength above 0"
            )

    def new_table_weight(
        self, total_tables: np.ndarray, parent_prob: np.ndarray | float
    ) -> np.ndarray:
        """Return the new-table weight for a dish with probability ``parent_prob`` in the parent restaurant."""
        return (self.strength + self.discount * total_tables) * parent_prob

    def predict(
        self,
        customers: np.ndarray,
        tables: np.ndarray,
        total_customers: np.ndarray,
        total_tables: np.ndarray,
        parent_prob: np.ndarray | float,
    ) -> np.ndarray:
        """Return the predictive probability of a dish, summed over its existing tables and a new table."""
        weight = (
            customers
            - self.discount * tables
            + self.new_table_weight(total_tables, parent_prob)
        )
        return weight / (self.strength + total_customers)

    def draw_tables(
        self, customers: np.ndarray, weights: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Resample the table count of each dish, given its customer count and new-table weight."""
        customers, weights = np.broadcast_arrays(customers, weights)
        tables = np.minimum(customers, 1).ravel()
        resample_idx = np.flatnonzero(customers > 1)
        counts = customers.ravel()[resample_idx]
        weights = weights.ravel()[resample_idx]
        capped_counts = np.minimum(counts, TABULATED_CUSTOMERS + 1).astype(np.uint16)
        by_count = np.split(
            np.argsort(capped_counts, kind="stable"),
            np.cumsum(np.bincount(capped_counts))[:-1],
        )

        log_stirling = np.zeros(1)
        for count, dishes in enumerate(by_count[2 : TABULATED_CUSTOMERS + 1], 2):
            log_existing = log_stirling + np.log(
                count - 1 - self.discount * np.arange(1, count)
            )
            log_stirling = np.logaddexp(
                np.append(log_existing, -np.inf), np.append(-np.inf, log_stirling)
            )
            logits = log_stirling[:, None] + np.arange(count)[:, None] * np.log(
                weights[dishes]
            )
            cumulative = np.exp(logits - logits.max(axis=0)).cumsum(axis=0)
            tables[resample_idx[dishes]] = 1 + (
                cumulative < rng.random(len(dishes)) * cumulative[-1]
            ).sum(axis=0)
        for dishes in by_count[TABULATED_CUSTOMERS + 1 :]:
            tables[resample_idx[dishes]] = self._draw_for_crowds(
                counts[dishes], weights[dishes], rng
            )
        return tables.reshape(customers.shape)

    def _draw_for_crowds(
        self, customers: np.ndarray, weights: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Approximate ``draw_tables`` for large customer counts, in constant time per dish.

        The numbers of tables of each size are independent Poisson variables, tilted by ``(1 - gap) ** size`` so that
        the expected customer count equals the observed one. Conditional on that exact count, their sum is
        approximately normal.
        """
        low = np.full(len(customers), -600.0)
        high = np.zeros(len(customers))
        for _ in range(60):
            middle = (low + high) / 2
            too_many = (
                weights * -np.expm1(middle) * np.exp((self.discount - 1) * middle)
                > customers
            )
            low = np.where(too_many, middle, low)
            high = np.where(too_many, high, middle)
        gap = np.exp(low)
        tilted_mass = -np.expm1(self.discount * low)
        mean = weights / self.discount * tilted_mass
        variance = np.maximum(
            mean - customers * gap / (gap + (1 - self.discount) * (1 - gap)), 0
        )
        return np.clip(
            np.rint(rng.normal(mean + tilted_mass, np.sqrt(variance))), 1, customers
        )
