"""User-facing errors, reported as messages without a stack trace."""

from collections.abc import Sequence


class SalesloomError(Exception):
    """Base class for input or configuration errors that the user can fix."""


class MissingColumnsError(SalesloomError):
    """Raised when the input is missing required columns."""

    def __init__(self, columns: Sequence[str]):
        super().__init__(f"Required columns are missing: {', '.join(columns)}")
        self.columns = tuple(columns)


class MissingInputError(SalesloomError):
    """Raised when no input is found at the given path."""

    def __init__(self, path: str):
        super().__init__(f"Input not found: {path}")
        self.path = path
