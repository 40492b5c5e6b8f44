"""Exceptions that callers can catch separately from Spark errors."""


class UnknownTableError(LookupError):
    """Raised when the requested table has not been declared."""


class ConflictError(RuntimeError):
    """Raised when another process's change to a table or checkpoint cannot be merged."""


class StagedFailure(RuntimeError):
    """Simulated failure for testing recovery. Like a crash, it leaves uncommitted files behind."""


def require_positive(**settings: int) -> None:
    """Raise `ValueError` if any of the given settings is not a positive integer."""
    for name, value in settings.items():
        if isinstance(value, bool) or not isinstance(value, int) or value < 1:
            raise ValueError(
                f"{name} must be a whole number of at least 1, not {value!r}"
            )
