"""Exceptions that jobs raise for expected failures."""


class CardmillError(Exception):
    """Base class for errors that the caller can fix."""


class ConfigurationError(CardmillError):
    """An option or session setting is invalid."""


class InputError(CardmillError):
    """An input is missing, empty or malformed."""


class DatasetError(CardmillError):
    """A write was rejected because it would corrupt an existing dataset."""


class ExtractionError(CardmillError):
    """Fetching raised an unexpected error for some ids."""
