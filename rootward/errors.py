"""Exceptions raised by the library."""


class RootwardError(Exception):
    """Base class for all library exceptions."""


class LoopError(RootwardError):
    """A traversal detected a cycle and would not terminate."""


class ConfigurationError(RootwardError):
    """A required job setting is missing or invalid."""


class WarehouseError(RootwardError):
    """A layer or table is unsafe to use: it is missing, misnamed, externally owned or has an incompatible layout."""


class DataError(RootwardError):
    """The input violates a constraint that a job depends on, or the job's output fails validation."""


class ReleaseAuditError(RootwardError):
    """A release failed an audit before it became visible to readers."""
