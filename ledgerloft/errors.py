"""Custom exceptions raised by ledgerloft jobs."""


class LedgerloftError(Exception):
    """Base class for all ledgerloft exceptions."""


class SchemaMismatchError(LedgerloftError):
    """Raised when a DataFrame has a missing, unexpected or incorrectly typed column."""


class NothingSavedError(LedgerloftError):
    """Raised when a folder contains no committed table, model or scaler."""


class WriteConflictError(LedgerloftError):
    """Raised when a concurrent writer commits a version during this write."""


class RowCountError(LedgerloftError):
    """Raised when the row count of a load's output files differs from the number of rows written."""


class TrainingDataError(LedgerloftError):
    """Raised when the input data cannot be used to train a model."""
