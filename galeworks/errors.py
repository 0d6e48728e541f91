"""Exceptions raised when a job rejects its input."""


class DataQualityError(ValueError):
    """The data violates a quality rule and the job cannot continue."""


class SchemaError(DataQualityError):
    """The input has missing or unexpected columns."""


class EmptyDatasetError(DataQualityError):
    """No rows remain to process."""


class SnapshotError(ValueError):
    """A storage location lacks the required data or is not a valid write target."""
