"""Audit results and validation helpers for tables and artifacts."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any, Self

from pyspark.sql import DataFrame

from deedmark.errors import ConfigurationError, DataCheckError
from deedmark.sources.output import JobOutput

log = logging.getLogger(__name__)

ExpectedMetrics = Mapping[str, int]


@dataclass(frozen=True)
class AuditResult:
    """An audit's metrics and a message for each failed check.

    A failed audit is returned rather than raised, because its metrics are needed to diagnose the failure.
    """

    result: DataFrame
    failures: Sequence[str]

    @property
    def passed(self) -> bool:
        return not self.failures

    def reported(self, output: JobOutput, name: str) -> Self:
        """Log any failures, write the audit status to the job's reports and return self."""
        for failure in self.failures:
            log.warning("%s: %s", name, failure)
        output.report_figures(name, passed=self.passed, failures=list(self.failures))
        return self


def check_zero_counts(metrics: Mapping[str, Any], names: Sequence[str]) -> list[str]:
    """Return a failure message for each named violation count that is non-zero."""
    return [f"{name} is {metrics[name]}, expected 0" for name in names if metrics[name]]


def check_expectations(
    metrics: Mapping[str, Any], expected: Mapping[str, Any] | None
) -> list[str]:
    """Return a failure message for each metric that differs from its expected value."""
    expected = expected or {}
    unknown = sorted(set(expected) - set(metrics))
    if unknown:
        raise ConfigurationError(
            f"Cannot check {', '.join(unknown)}; choose from {', '.join(metrics)}."
        )
    return [
        f"{name} is {metrics[name]}, expected {value}"
        for name, value in expected.items()
        if metrics[name] != value
    ]


def raise_if_audit_failed(output: JobOutput, name: str) -> None:
    """Raise `DataCheckError` if the named audit failed, either in this run or in the run being resumed."""
    raise_on_failures(output.read_figures(name)["failures"], name.replace("_", " "))


def raise_on_failures(failures: Sequence[str], subject: str) -> None:
    """Raise `DataCheckError` if any check failed."""
    if failures:
        raise DataCheckError(f"The {subject} failed its checks: {'; '.join(failures)}")
