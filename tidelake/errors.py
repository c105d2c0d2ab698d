"""User-facing exceptions for problems with tables or incoming data."""


class TidelakeError(Exception):
    """Base class for this package's exceptions."""


class DefinitionError(TidelakeError):
    """A schema, query or job definition is invalid."""


class TableNotFoundError(TidelakeError):
    """The table was never loaded, or has been dropped."""


class VersionUnavailableError(TidelakeError):
    """The version has expired, precedes the table's last load, or does not exist yet."""


class ConcurrentWriteError(TidelakeError):
    """Another writer committed the same version first."""


class KeyCollisionError(TidelakeError):
    """A query maps different bronze keys to one silver key, so a merge would be ambiguous."""


class MissingCheckpointError(TidelakeError):
    """A stream's checkpoint is missing, so it would double-count rows already in its table."""


class IncompleteErasureError(TidelakeError):
    """A cleaned copy still contains an ID that should have been erased."""
