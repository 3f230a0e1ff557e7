"""Exceptions that jobs report as readable messages instead of Spark stack traces."""


class TxRiskError(Exception):
    """Base class of the errors raised by this library."""


class MissingInputError(TxRiskError, FileNotFoundError):
    """A required directory, table or model does not exist."""


class InvalidInputError(TxRiskError, ValueError):
    """A parameter, table or model exists but is invalid."""


class NotConvergedError(TxRiskError, RuntimeError):
    """An iterative computation reached its iteration limit without converging."""


class VerificationError(TxRiskError, RuntimeError):
    """Post-write verification found that a table does not match the data written to it."""
