"""Exceptions that callers can handle."""


class InputError(ValueError):
    """The input lacks something the job needs, such as a column or enough rows of a class."""


class StorageError(RuntimeError):
    """Stored files are missing, incomplete, or were written for a different input or settings."""
