"""Exceptions raised when a job cannot process its input."""


class InvalidInputError(ValueError):
    """Raised when an input file or row fails validation."""


class NoExecutedOrdersError(ValueError):
    """Raised when a report has no executed orders, and therefore no trading period."""
