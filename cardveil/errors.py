"""Exceptions that abort a job. Error messages never contain card numbers or secrets."""


class CardveilError(Exception):
    """Base class for all exceptions explicitly raised by this package."""


class ConfigurationError(CardveilError):
    """A policy file, secret, path or setting is missing or invalid."""


class TokenMapError(CardveilError):
    """The stored token map or a token map import is unusable."""


class TokenServiceError(CardveilError):
    """The token service was unreachable or did not return exactly one token per key."""


class ConcurrentWriteError(CardveilError):
    """Two jobs tried to write to the same table concurrently. The later write was not applied."""


class ValidationError(CardveilError):
    """A table failed validation, so no output was written for it."""
