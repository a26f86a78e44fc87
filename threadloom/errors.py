"""Exceptions for rejected requests and cancelled jobs."""


class Refused(ValueError):
    """A request was rejected without modifying any dataset."""


class MissingDump(Refused):
    """A requested file, or the dump for a requested community, does not exist."""


class UnexpectedDumpError(Refused):
    """A file is not a dump, or is the wrong kind of dump."""


class TableNotFoundError(Refused):
    """A required dataset or table does not exist."""


class ProfileMismatchError(Refused):
    """The rows to append do not match the target table's schema or profile."""


class ReadOnlyViolationError(Refused):
    """An SQL statement is not read-only."""


class ConcurrentWriteError(Refused):
    """Another writer changed the dataset first."""


class JobCancelledError(Exception):
    """Raised by a caller's hook to cancel a load or build before its next commit."""
