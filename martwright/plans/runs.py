"""Persist step statuses so that a retried run executes only its incomplete steps."""

import logging
import threading
from collections.abc import Callable, Iterable
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame

from martwright.operators.checks import ChecksFailed
from martwright.operators.contracts import ContractBreach
from martwright.session import create_literal_df
from martwright.sources.warehouse import Table

BUILT = "built"
KEPT = "kept"
FAILED = "failed"
SKIPPED = "skipped"

_LOG_SCHEMA = "attempt int, step string, status string, good_rows bigint, bad_rows bigint, detail string"

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class StepResult:
    """The outcome of a single step."""

    status: str = BUILT
    good_rows: int | None = None
    bad_rows: int | None = None
    detail: str | None = None


class Attempt:
    """The next attempt of the run tracked in `log_table`. Steps execute synchronously on the calling thread."""

    def __init__(self, log_table: Table):
        history = log_table.read().collect() if log_table.exists() else []
        self.number = 1 + max((row.attempt for row in history), default=0)
        self.outcomes: dict[str, StepResult] = {}
        self._log = log_table
        self._log_rows = [row.asDict() for row in history]
        self._log_lock = threading.Lock()
        self._done = {
            row.step: StepResult(KEPT, row.good_rows, row.bad_rows)
            for row in history
            if row.status == BUILT
        }
        self._errors: list[Exception] = []

    def step(
        self, name: str, action: Callable[[], StepResult], after: Iterable[str] = ()
    ) -> None:
        """Run `action`, unless a previous attempt completed it or a dependency in `after` failed or was skipped."""
        unmet_dependencies = [
            dependency for dependency in after if dependency in self.unfinished
        ]
        if name in self._done:
            outcome = self._done[name]
        elif unmet_dependencies:
            outcome = StepResult(
                SKIPPED, detail=f"waits for {', '.join(unmet_dependencies)}"
            )
        else:
            outcome = self._run(action)
        logger.info("Attempt %d, %s: %s", self.number, name, outcome)
        row = {"attempt": self.number, "step": name, **asdict(outcome)}
        with self._log_lock:
            self._log_rows.append(row)
            self._log.write(
                create_literal_df(self._log.spark, self._log_rows, _LOG_SCHEMA)
            )
            self.outcomes = self.outcomes | {name: outcome}

    @property
    def unfinished(self) -> list[str]:
        """The steps that failed or were skipped in this attempt."""
        return sorted(
            name
            for name, outcome in self.outcomes.items()
            if outcome.status in (FAILED, SKIPPED)
        )

    def raise_errors(self) -> None:
        """Raise deferred errors, excluding check and contract failures. Call after all independent steps have run."""
        if self._errors:
            raise ExceptionGroup(
                f"Attempt {self.number} ended with errors.", self._errors
            )

    def statuses(self) -> DataFrame:
        """Return the logged outcome of each step across all attempts."""
        return self._log.read()

    def _run(self, action: Callable[[], StepResult]) -> StepResult:
        try:
            return action()
        except (ChecksFailed, ContractBreach) as validation_error:
            return StepResult(FAILED, detail=str(validation_error))
        except Exception as error:
            self._errors.append(error)
            return StepResult(FAILED, detail=type(error).__name__)
