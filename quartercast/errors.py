"""Exceptions raised when continuing a job would produce a wrong or misleading result."""


class JobError(Exception):
    """Base class for expected job failures. The CLI logs these without a traceback."""


class SchemaError(JobError):
    """A table has a missing or mistyped column, or is not stored in the declared format."""


class NoTrialsError(JobError):
    """The required trial table does not exist for a model version."""


class VersionExistsError(JobError):
    """A job tried to save new models under a version that already contains other models."""


class ConcurrentModificationError(JobError):
    """Another job modified the state after this job read it. This job had no effect and is safe to retry."""
