"""Exceptions and warnings raised by tierline jobs."""


class TierlineError(Exception):
    """Base class for errors that the CLI reports without a traceback."""


class SettingsError(TierlineError):
    """A setting, stage or model name is unknown or invalid."""


class ContractViolation(TierlineError):
    """The data violates a validation rule or declared fact."""


class NoValidRowsError(TierlineError):
    """The source data contains no valid rows."""


class UntrainableDataError(TierlineError):
    """The training set has fewer than two tiers, or no feature passes feature selection."""


class DropLimitExceeded(TierlineError):
    """A non-whitelisted stage dropped too many rows."""


class MissingInputError(TierlineError):
    """A required layer or model has not been built."""


class ReproducibilityError(TierlineError):
    """Two training runs with the same data and settings produced different results."""


class FallbackModelWarning(UserWarning):
    """The training data had no usable signal, so a constant predictor replaces the requested model."""


class ConvergenceWarning(UserWarning):
    """Training reached the iteration limit before converging."""
