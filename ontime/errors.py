"""Exceptions for errors that the user can fix. The CLI reports them without a stack trace."""


class OntimeError(Exception):
    """Base class for all errors in this module."""


class MissingSettingError(OntimeError):
    """A required setting is missing."""


class ReportFolderError(OntimeError):
    """A report directory is missing, contains no data files or cannot be read."""


class OutputInUseError(OntimeError):
    """The output directory contains the job's own input, or files that are not from a previous run."""


class ArtifactNotFoundError(OntimeError, FileNotFoundError):
    """No complete table or model exists at the given path."""


class NoTrainingDataError(OntimeError, ValueError):
    """The input contains no flights usable for training."""


class ModelSaveError(OntimeError):
    """A trained model could not be saved."""


class LateMessagesError(OntimeError):
    """Out-of-order messages arrived with event times older than the watermark."""
