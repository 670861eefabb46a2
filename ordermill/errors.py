"""Exceptions that callers are expected to handle."""


class InvalidExtractError(ValueError):
    """An extract is missing columns or rows and must not overwrite stored data."""


class UsageError(ValueError):
    """A job received an invalid or unsupported request. Not retryable."""


class UnknownNameError(UsageError):
    """A metric query references a name that the metric model does not define."""


class UnclearQuestionError(UsageError):
    """A question could not be fully parsed, so it was not answered."""


class MissingTableError(LookupError):
    """A table was read before its first commit."""


class StaleTableError(RuntimeError):
    """A derived table has missed upstream changes and must be rebuilt."""


class LateRunError(RuntimeError):
    """A feed has late-arriving rows for a run the job has moved past and can no longer apply."""


class TableNameConflictError(RuntimeError):
    """A catalog name is already in use by an unrelated table."""


class FailedChecksError(RuntimeError):
    """Error-level checks failed, so nothing was published."""
