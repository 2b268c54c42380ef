"""Named job steps for progress logging and error reporting."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager

_log = logging.getLogger(__name__)


class StepFailed(RuntimeError):
    """A job step failed, and no later steps were run. The original exception is chained as the cause."""

    def __init__(self, name: str):
        super().__init__(f"step '{name}' failed; later steps were not run")
        self.step = name


class CheckFailed(RuntimeError):
    """A job's output failed validation and was not published."""


@contextmanager
def step(name: str) -> Iterator[None]:
    """Log the step's start and finish, and wrap any exception in a `StepFailed` with the step name."""
    _log.info("step '%s' started", name)
    try:
        yield
    except Exception as error:
        raise StepFailed(name) from error
    _log.info("step '%s' finished", name)
