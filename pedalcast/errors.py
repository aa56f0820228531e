"""Exceptions that fail a job and tell the operator what to fix."""

from collections.abc import Iterable


class JobError(Exception):
    """Base class for errors caused by invalid input or configuration rather than a bug."""


class MissingColumnsError(JobError, KeyError):
    """A table is missing required columns."""

    def __init__(self, columns: Iterable[str]):
        self.columns = sorted(columns)
        super().__init__(self.columns)

    def __str__(self) -> str:
        return f"missing columns: {', '.join(self.columns)}"


class DataValidationError(JobError, ValueError):
    """Rows failed validation and the caller chose to fail rather than quarantine them."""


class SettingsError(JobError, ValueError):
    """Model settings are missing, unreadable or out of range."""


class StoredModelError(JobError, ValueError):
    """A stored model is missing or does not match what was saved."""


class PathConflictError(JobError, ValueError):
    """An output path would overwrite, or be nested in, an input or another output."""


class SizeLimitError(JobError, ValueError):
    """An object such as a model or its vocabulary exceeds its size limit."""


class FitError(JobError, RuntimeError):
    """Model fitting failed or did not converge."""
