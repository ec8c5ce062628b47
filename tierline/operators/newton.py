"""Batched Newton's method for many small convex fits whose losses are sums over the same large table.

Scanning the table costs far more than the linear algebra on a few dozen parameters, so all fits share each pass,
and using Hessians reduces the number of passes to about ten.
"""

from __future__ import annotations

import warnings
from collections.abc import Callable

import numpy as np

from tierline.errors import ConvergenceWarning

# Maps parameters (fits, params) to losses (fits,), gradients (fits, params) and Hessians (fits, params, params).
Objective = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]

# A fit has converged once the expected decrease from its next step is below this fraction of the loss.
TOLERANCE = 1e-10


def _newton_steps(gradients: np.ndarray, hessians: np.ndarray) -> np.ndarray:
    """Compute Newton steps, using diagonal preconditioning to make the solve insensitive to feature scale."""
    curvature = np.einsum("fii->fi", hessians)
    scale = 1 / np.sqrt(np.where(curvature > 0, curvature, 1))
    inverse = np.linalg.pinv(
        hessians * scale[:, :, None] * scale[:, None, :], hermitian=True
    )
    return -scale * np.einsum("fij,fj->fi", inverse, scale * gradients)


def minimise(
    objective: Objective, initial_params: np.ndarray, max_passes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best parameters and loss for each fit. A step that increases the loss is halved for the next pass.

    Emits a ``ConvergenceWarning`` listing any fits that have not converged after ``max_passes``.
    """
    params = initial_params.astype(float)
    steps = np.zeros(initial_params.shape)
    losses = np.full(len(initial_params), np.inf)
    expected_decrease = np.full(len(initial_params), np.inf)
    active = np.ones(len(initial_params), dtype=bool)
    for _ in range(max_passes):
        if not active.any():
            break
        trial_losses, gradients, hessians = objective(params + steps)
        accepted = active & (trial_losses <= losses)
        params[accepted] += steps[accepted]
        losses[accepted] = trial_losses[accepted]
        steps = steps / 2
        expected_decrease = expected_decrease / 2
        steps[accepted] = _newton_steps(gradients[accepted], hessians[accepted])
        expected_decrease[accepted] = (
            -np.einsum("fi,fi->f", gradients[accepted], steps[accepted]) / 2
        )

        active &= expected_decrease > TOLERANCE * np.maximum(losses, 1)
        params[accepted & ~active] += steps[accepted & ~active]
    if active.any():
        unconverged = np.flatnonzero(active).tolist()
        warnings.warn(
            f"fits {unconverged} did not converge in {max_passes} passes",
            ConvergenceWarning,
            stacklevel=2,
        )
    return params, losses
