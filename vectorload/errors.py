"""Exceptions raised when a load fails."""


class LoadError(Exception):
    """Base class for all errors raised by this library."""


class OptionError(LoadError):
    """An option is missing, unknown, out of range or in conflict with another option."""


class ClassNotFoundError(LoadError):
    """The requested class does not exist in the target."""


class SchemaMismatchError(LoadError):
    """The input has extra or missing columns compared with the class schema."""


class UnsupportedTypeError(LoadError):
    """A column cannot be cast to or encoded as its property's type."""


class InvalidRowsError(LoadError):
    """Some rows are invalid and no quarantine is configured.

    The message includes a sample of the invalid rows. If they were detected before anything was
    sent, ``rejected`` is a DataFrame containing all of them.
    """

    def __init__(self, message, rejected=None):
        super().__init__(message)
        self.rejected = rejected


class CountMismatchError(LoadError):
    """The target's object count after a load does not match the expected count."""


class DeliveryError(LoadError):
    """A request failed or the target rejected objects, and all retries are exhausted."""
