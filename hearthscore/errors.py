"""Exceptions for job failures that the user can act on."""


class HearthscoreError(Exception):
    """Base class of every error raised by this package."""


class UnreadableInputError(HearthscoreError):
    """A file or directory is missing, incomplete or not in the expected format."""


class MissingInputError(HearthscoreError):
    """A study is missing a module, a join key or a column required for its label."""


class AmbiguousColumnError(HearthscoreError):
    """A requested column occurs more than once among the modules being joined."""


class NoWinnerError(HearthscoreError):
    """Training produced no model, and the job requires one to continue."""


class ModelUnavailableError(HearthscoreError):
    """A saved model cannot be loaded. ``status`` is ``"missing"`` or ``"broken"``."""

    def __init__(self, folder: str, status: str):
        super().__init__(
            f"The model in {folder} is {status}; train the study to create it"
        )
        self.status = status
