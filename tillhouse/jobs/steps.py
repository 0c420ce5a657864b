"""Run a job's write steps in order, with ledger tracking, retries and alerts for each step."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from tillhouse.jobs.alerts import Alert, Failure, log_alert
from tillhouse.session import run_in_parallel
from tillhouse.sources.tables import DayPartitionedTable
from tillhouse.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Step:
    """A write to one table for a set of days. Runs as a single Spark job regardless of the number of days."""

    name: str
    days: Sequence[date]
    write: Callable[[Sequence[date]], None]


@dataclass(frozen=True)
class RunOptions:
    """Write mode, resume and retry settings for a job.

    Attributes:
        append: append to existing day partitions instead of overwriting them, so a rerun duplicates rows.
        resume: skip the days that the ledger lists as finished for a step.
        max_steps: stop cleanly after this many steps, for instance to fit a maintenance window.
        retries: number of times to retry a failed step, ``retry_seconds`` apart.
        alert: called after every failed attempt.
    """

    append: bool = False
    resume: bool = False
    max_steps: int | None = None
    retries: int = 0
    retry_seconds: float = 180
    alert: Alert = log_alert

    def store(
        self,
        table: DayPartitionedTable,
        df: DataFrame,
        days: Sequence[date],
        grouped: bool = False,
    ) -> None:
        """Create ``table`` if it does not exist, then append ``df`` or overwrite the partitions for ``days``."""
        table.create()
        if self.append:
            table.append(df, grouped)
        else:
            table.replace(df, days, grouped)


RERUN = RunOptions()
RESUME = RunOptions(resume=True)


class StepFailed(RuntimeError):
    """Raised when a step fails and has no retries left."""

    def __init__(self, failure: Failure) -> None:
        super().__init__(str(failure))
        self.failure = failure


def run_stages(
    job: str,
    warehouse: Warehouse,
    stages: Iterable[Sequence[Step]],
    options: RunOptions,
) -> list[Step]:
    """Run stages sequentially and the steps within each stage in parallel. Return the steps that ran."""
    completed_steps: list[Step] = []
    for stage in stages:
        if options.resume:
            stage = [
                replace(step, days=warehouse.ledger.pending(step.name, step.days))
                for step in stage
            ]
        steps = [step for step in stage if step.days]
        if options.max_steps is not None:
            steps = steps[: options.max_steps - len(completed_steps)]
        run_in_parallel(
            warehouse.spark,
            [partial(_run_step, job, warehouse, step, options) for step in steps],
        )
        completed_steps += steps
    return completed_steps


def _run_step(job: str, warehouse: Warehouse, step: Step, options: RunOptions) -> None:
    warehouse.spark.sparkContext.setJobDescription(
        f"{job}: {step.name}, {min(step.days)} to {max(step.days)}"
    )
    for attempts_left in reversed(range(options.retries + 1)):
        try:
            step.write(step.days)
            break
        except Exception as error:
            failure = Failure(
                job, step.name, step.days, error, will_retry=attempts_left > 0
            )
            _send_alert(options.alert, failure)
            if not failure.will_retry:
                raise StepFailed(failure) from error
            time.sleep(options.retry_seconds)
    warehouse.ledger.record(step.name, step.days)


def _send_alert(alert: Alert, failure: Failure) -> None:
    try:
        alert(failure)
    except Exception:
        log.exception("could not send the alert: %s", failure)
