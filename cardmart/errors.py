"""Exceptions raised by cardmart jobs."""


class CardmartError(Exception):
    """Base class for expected job failures; the message describes what to fix."""


class MissingInputError(CardmartError):
    """A required file, table or setting does not exist."""


class LayoutError(CardmartError):
    """An input is missing its header or required columns."""


class NoAcceptedRowsError(CardmartError):
    """Every record of the feed was rejected."""


class IntegrityError(CardmartError):
    """Continuing would leave the tables in an inconsistent state."""
