"""Data integrity errors that abort a job and leave the stores unchanged."""

from collections.abc import Sequence


class DataIntegrityError(Exception):
    """Continuing would silently lose or corrupt data."""


class InvalidDimensionError(DataIntegrityError):
    """The dimension is missing required values or has duplicate keys, which would corrupt joins."""

    def __init__(self, reasons: Sequence[str]):
        super().__init__("; ".join(reasons))
        self.reasons = list(reasons)


class IncompleteFolderError(DataIntegrityError):
    """A directory is missing or may be only partially written."""


class MissingColumnsError(DataIntegrityError):
    """Externally written data is missing columns, which would propagate as nulls."""


class VersionAheadOfJournalError(DataIntegrityError):
    """A version is dated after the journal's last date, so refreshes would skip upcoming dates."""


class InconsistentHistoryError(DataIntegrityError):
    """A version has duplicate keys or is missing a key present in the previous version."""
