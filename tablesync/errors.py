"""Exceptions that fail a job before it writes incorrect data."""


class TableSyncError(Exception):
    """Base class for all tablesync errors."""


class ConfigurationError(TableSyncError):
    """A setting or argument has an invalid value."""


class SelectionError(TableSyncError):
    """A schema, table or hinted column that the job was asked for does not exist."""


class SchemaConflictError(TableSyncError):
    """A column's type changed in a way that would cause data loss."""


class LogOrderError(TableSyncError):
    """Log positions no longer reflect the order of changes."""


class MetadataTooLargeError(TableSyncError):
    """Metadata that is expected to be small, such as a column list, exceeds its size limit."""


class ConcurrentWriteError(TableSyncError):
    """Another job wrote to the table since this one opened it."""
