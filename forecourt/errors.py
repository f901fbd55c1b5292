"""Custom exceptions raised by the jobs."""


class ForecourtError(Exception):
    """Base class for all forecourt exceptions."""


class MissingTableError(ForecourtError):
    """A table was never published."""


class ConcurrentWriteError(ForecourtError):
    """Another job published the same table first."""


class MissingFileError(ForecourtError):
    """An expected file is not in the drop folder."""


class IncompleteFileError(ForecourtError):
    """An input file is missing required columns."""


class ConstraintError(ForecourtError):
    """Rows violate a table constraint; no data was overwritten."""


class StepFailedError(ForecourtError):
    """A job step failed. The original exception is available as ``__cause__``."""

    def __init__(self, step: str, cause: Exception):
        super().__init__(f"step {step} failed: {cause}")
        self.step = step
