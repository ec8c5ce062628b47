"""Refresh a lake's layers and served model as a unit, so that a bad delivery never replaces published data."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame

from tierline.errors import (
    ContractViolation,
    DropLimitExceeded,
    NoValidRowsError,
    TierlineError,
    UntrainableDataError,
)
from tierline.plans.layers import DATA_STAGES, DataRun, check_stage_names
from tierline.plans.lineage import now
from tierline.plans.training import TrainingRun, train_models
from tierline.settings import DEFAULTS, Settings
from tierline.sources.lake import Lake
from tierline.sources.tables import Source

STAGES = (*DATA_STAGES, "train")
PUBLISHED = "published"
# Errors that block publishing, in the order they are detected.
OUTCOMES = {
    NoValidRowsError: "nothing_accepted",
    ContractViolation: "broken_facts",
    DropLimitExceeded: "mass_drop",
    UntrainableDataError: "untrainable",
}


@dataclass(frozen=True)
class RefreshResult:
    """The possibly partial results of a refresh, and the ``error`` that blocked publishing, if any."""

    data: DataRun
    metrics: dict[str, Any] | None
    error: TierlineError | None

    @property
    def outcome(self) -> str:
        return OUTCOMES[type(self.error)] if self.error else PUBLISHED


def refresh_lake(
    lake: Lake,
    source: Source | None,
    settings: Settings = DEFAULTS,
    stages: Sequence[str] = STAGES,
    train_fn: Callable[[Lake, Settings], TrainingRun] = train_models,
    force: bool = False,
    declared_facts: DataFrame | None = None,
    typed: bool = False,
    strict: bool = True,
) -> RefreshResult:
    """Run the stages in a staging area and commit their results only if all of them succeed.

    The ``refresh`` report records the outcome and reasons either way. If ``strict``, the error that blocked publishing
    is then re-raised. Layers completed before a failure or interruption are reused by the next run.
    """
    check_stage_names(stages, STAGES)
    staged_lake, metrics, error = lake.staged(), None, None
    data_run = DataRun(staged_lake, settings, force)
    try:
        data_run.run_stages(
            [stage for stage in stages if stage in DATA_STAGES],
            source,
            declared_facts,
            typed,
        )
        metrics = train_fn(staged_lake, settings).report if "train" in stages else None
        staged_lake.commit()
    except tuple(OUTCOMES) as exc:
        error = exc
    result = RefreshResult(data_run, metrics, error)
    reasons = [line.strip() for line in str(error or "").splitlines()]
    report = {
        "outcome": result.outcome,
        "reasons": reasons,
        "audit": data_run.audit,
        "ended_at": now(),
    }
    lake.write_report("refresh", report)
    if error and strict:
        raise error
    return result
