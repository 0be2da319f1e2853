"""Exception types that let callers distinguish between job failures."""


class CoverstarError(Exception):
    """Base class of the errors raised by this library."""


class SourceError(CoverstarError):
    """An input source is not configured, is unreadable or has no data to process."""


class ConstraintError(CoverstarError):
    """New table data violates a key constraint and was not published."""


class RetriesExhaustedError(CoverstarError):
    """A stage of the daily run has reached its retry limit."""
