"""Exception types that callers may want to handle separately."""


class MissingColumnsError(ValueError):
    """An input is missing required columns."""


class UntrainableError(ValueError):
    """The training set is empty or contains only one class."""


class IncompleteDatasetError(RuntimeError):
    """A dataset is missing, or the job that writes it did not finish."""


class ChangedHistoryError(RuntimeError):
    """The baseline flights were replaced after an incremental result was initialized from them."""
