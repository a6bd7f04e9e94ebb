"""Exceptions raised when a job's input or configuration is invalid."""


class GamewatchError(Exception):
    """Base class for non-retryable errors that the caller must fix."""


class ConfigurationError(GamewatchError):
    """A required Spark session setting is missing."""


class SourceError(GamewatchError):
    """A source table is missing or does not have the required columns and types."""


class ModelError(GamewatchError):
    """A model is missing, incomplete or inconsistent."""


class EmptyHistoryError(GamewatchError):
    """There are no rows to train on."""


class ReconciliationError(GamewatchError):
    """A stored table does not reconcile with its source events."""
