"""Custom exceptions raised by Ledgerloom."""


class ConfigError(ValueError):
    """A configuration file, rule file or Spark setting has a missing or invalid value."""


class IntegrityError(RuntimeError):
    """Data failed an integrity check required for publishing."""
