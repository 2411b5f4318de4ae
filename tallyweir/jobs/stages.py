"""Run pipeline stages sequentially and persist their status so that an interrupted run can be resumed."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from tallyweir.sources.scratch import scratch_scope
from tallyweir.sources.tables import create_small_df
from tallyweir.sources.warehouse import Warehouse

RUN_STATUS = "run_status"
SUCCESS = "success"
FAILED = "failed"
SKIPPED = "skipped"
UPSTREAM_FAILED = "upstream stage failed"

_OUTCOME_COLUMNS = {
    "stage_id": "int",
    "stage_name": "string",
    "is_optional": "boolean",
    "status": "string",
    "row_count": "bigint",
    "elapsed_seconds": "double",
    "error": "string",
}

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Stage:
    """A job that reads upstream tables, overwrites its own output tables and returns the primary one."""

    run: Callable[[], DataFrame]
    optional: bool = False
    retries: int = 2

    @property
    def name(self) -> str:
        return self.run.__name__


@dataclass(frozen=True)
class Outcome:
    """The execution status and metrics of one stage."""

    stage_id: int
    stage_name: str
    is_optional: bool
    status: str
    row_count: int | None = None
    elapsed_seconds: float = 0.0
    error: str | None = None
    attempts: int = 0

    @property
    def stops_the_run(self) -> bool:
        return self.status == FAILED and not self.is_optional


class StagedRun:
    """A pipeline of stages, numbered from 1, whose outcomes are persisted as a JSON document in the warehouse."""

    def __init__(
        self,
        stages: Sequence[Stage],
        warehouse: Warehouse,
        status_name: str = RUN_STATUS,
    ) -> None:
        self._stages = dict(enumerate(stages, 1))
        self._warehouse = warehouse
        self._status_name = status_name

    def run(self, start: int = 1, only: str | None = None) -> list[Outcome]:
        """Run all stages from stage ID ``start`` onward, or just the stage named by ``only``.

        The run continues if an optional stage fails. If a required stage fails, the remaining stages are skipped.
        """
        selected_ids = self._choose(start, only)
        previous_outcomes = [
            outcome
            for outcome in self.stored_outcomes()
            if outcome.stage_id not in selected_ids
        ]
        started_at = datetime.now(timezone.utc).isoformat(timespec="seconds")
        outcomes: list[Outcome] = []
        self._record(started_at, previous_outcomes)
        for stage_id in selected_ids:
            stage = self._stages[stage_id]
            if any(outcome.stops_the_run for outcome in outcomes):
                outcomes.append(
                    Outcome(
                        stage_id,
                        stage.name,
                        stage.optional,
                        SKIPPED,
                        error=UPSTREAM_FAILED,
                    )
                )
            else:
                outcomes.append(self._attempt(stage_id, stage))
            self._record(started_at, previous_outcomes + outcomes)
        return outcomes

    def resume(self) -> list[Outcome]:
        """Resume from the first stage that has not succeeded, or start a new run if all stages succeeded."""
        succeeded_ids = {
            outcome.stage_id
            for outcome in self.stored_outcomes()
            if outcome.status == SUCCESS
        }
        return self.run(start=min(set(self._stages) - succeeded_ids, default=1))

    def stored_outcomes(self) -> list[Outcome]:
        """Return the latest persisted outcome of each stage that has one."""
        return [
            Outcome(**entry)
            for entry in self._warehouse.read_document(self._status_name).get(
                "stages", []
            )
        ]

    def _choose(self, start: int, only: str | None) -> list[int]:
        ids_by_name = {stage.name: stage_id for stage_id, stage in self._stages.items()}
        if only is not None and only not in ids_by_name:
            raise ValueError(
                f"unknown stage {only!r}; the stages are {', '.join(ids_by_name)}"
            )
        if start not in self._stages:
            raise ValueError(
                f"there is no stage {start}; they are numbered 1 to {len(self._stages)}"
            )
        return (
            [stage_id for stage_id in self._stages if stage_id >= start]
            if only is None
            else [ids_by_name[only]]
        )

    def _attempt(self, stage_id: int, stage: Stage) -> Outcome:
        start_time = time.monotonic()
        for attempt in range(1, stage.retries + 2):
            try:
                with scratch_scope(self._warehouse.spark):
                    status, row_count, error = SUCCESS, stage.run().count(), None
                break
            except Exception as exc:
                log.exception("stage %s failed in attempt %d", stage.name, attempt)
                status, row_count, error = FAILED, None, f"{type(exc).__name__}: {exc}"
        elapsed = round(time.monotonic() - start_time, 3)
        log.info("stage %s: %s after %.1f s", stage.name, status, elapsed)
        return Outcome(
            stage_id,
            stage.name,
            stage.optional,
            status,
            row_count,
            elapsed,
            error,
            attempt,
        )

    def _record(self, started_at: str, outcomes: Sequence[Outcome]) -> None:
        if any(outcome.stops_the_run for outcome in outcomes):
            run_status = FAILED
        elif sum(outcome.status != SKIPPED for outcome in outcomes) == len(
            self._stages
        ):
            run_status = SUCCESS
        else:
            run_status = "incomplete"
        stages = [
            asdict(outcome)
            for outcome in sorted(outcomes, key=lambda outcome: outcome.stage_id)
        ]
        self._warehouse.update_document(
            self._status_name,
            {"run_at": started_at, "overall": run_status, "stages": stages},
        )


def outcomes_to_dataframe(
    spark: SparkSession, outcomes: Sequence[Outcome]
) -> DataFrame:
    """Return a DataFrame with one row per stage outcome."""
    rows = [
        [getattr(outcome, name) for name in _OUTCOME_COLUMNS] for outcome in outcomes
    ]
    return create_small_df(
        spark,
        rows,
        ", ".join(f"{name} {dtype}" for name, dtype in _OUTCOME_COLUMNS.items()),
    )
