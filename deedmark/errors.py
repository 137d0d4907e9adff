"""Exceptions that the CLI reports as an error message instead of a stack trace."""


class DeedmarkError(Exception):
    """Base class for all expected errors raised by this package."""


class ConfigurationError(DeedmarkError, ValueError):
    """A setting or argument is invalid."""


class MissingInputError(DeedmarkError, FileNotFoundError):
    """A table or model artifact does not exist at the given path."""


class SchemaError(DeedmarkError, ValueError):
    """A table is missing required columns."""


class DataCheckError(DeedmarkError, ValueError):
    """The data failed a quality check that downstream steps depend on."""


class ArtifactError(DeedmarkError, ValueError):
    """A saved model or manifest is corrupt or has an unexpected type."""
