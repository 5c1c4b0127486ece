"""Exceptions raised for invalid or missing job input."""


class InputError(ValueError):
    """Raised when the input cannot be processed as requested."""


class EmptyInputError(InputError):
    """Raised when a table has no rows, which suggests a failed load rather than an empty result."""


class MissingTableError(InputError, FileNotFoundError):
    """Raised when reading a table that has not been delivered or written."""

    def __init__(self, path: str):
        super().__init__(f"nothing has been written to {path}")


class RejectedRowError(InputError):
    """Raised on the first invalid sheet row in fail-fast mode."""

    def __init__(self, row_id: int, code: str, message: str):
        super().__init__(f"row {row_id}: {code}: {message}")
        self.row_id = row_id
        self.code = code
