"""Errors and warnings that require user intervention."""


class CdcFlowError(Exception):
    """Base class for cdcflow errors."""


class TableNotFoundError(CdcFlowError):
    """A table was never created, was dropped, or is not shared."""


class ConcurrentChangeError(CdcFlowError):
    """A concurrent job replaced the data being rewritten. This job made no changes."""


class CheckpointMismatchError(CdcFlowError):
    """A stream was started with a checkpoint that does not match the data already written."""


class RebuildRequiredError(CdcFlowError):
    """The feed was reset or no longer retains changes that a replica has not yet applied."""


class HiddenUploadWarning(UserWarning):
    """A landing file has a name that Spark treats as hidden. It is skipped until renamed."""
