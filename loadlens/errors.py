"""Custom exceptions raised by the library."""

from collections.abc import Sequence


class InputError(ValueError):
    """Raised when the input or configuration is invalid, e.g. because columns are missing."""


class EmptyTrainingSetError(InputError):
    """Raised when no row has values for all the columns a model requires."""

    def __init__(self, columns: Sequence[str]) -> None:
        super().__init__(
            f"No rows are left to train on with the columns {', '.join(columns)}"
        )
