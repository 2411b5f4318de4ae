"""Public exception types raised by this library."""


class SchemaError(ValueError):
    """A table is missing a required column or contains rows that fail validation."""


class InsufficientDataError(ValueError):
    """There are too few rows to load a table or to train a model."""


class SizeLimitError(ValueError):
    """An in-memory lookup, such as the list of categories, exceeds its size limit."""


class UnknownModel(LookupError):
    """No saved model has the requested name."""


class StageFailedError(RuntimeError):
    """A required pipeline stage failed, so the run produced no result."""
