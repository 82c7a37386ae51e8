"""Warnings for solvers that stop before converging."""

import warnings

from fitledger.models.catalog import ModelSpec


class ConvergenceWarning(UserWarning):
    """A solver reached its iteration limit. The returned model is the best one found so far."""


def warn_not_converged(spec: ModelSpec, limit_param: str = "max_iter") -> None:
    message = f"{spec.run_name} has not converged within {limit_param}={spec.params[limit_param]}."
    warnings.warn(message, ConvergenceWarning, stacklevel=2)
