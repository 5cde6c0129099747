"""Exceptions and result types for reporting job failures to the scheduler."""

from abc import ABC, abstractmethod
from collections.abc import Sequence


class DataQualityError(RuntimeError):
    """Raised when a job wrote all the data it could, but files were quarantined or quality checks failed."""

    def __init__(self, problems: Sequence[str]):
        super().__init__("; ".join(problems))
        self.problems = tuple(problems)


class WriteConflictError(RuntimeError):
    """Raised when a table is not in the state its writer expects, for example after a concurrent write."""


class JobResult(ABC):
    """Base result for jobs that run to completion before reporting data quality issues."""

    @property
    @abstractmethod
    def problems(self) -> list[str]:
        """One-sentence descriptions of the issues that need investigation."""

    @property
    def succeeded(self) -> bool:
        return not self.problems

    def raise_if_failed(self) -> None:
        if self.problems:
            raise DataQualityError(self.problems)
