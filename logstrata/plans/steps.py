"""Named job steps for logging progress and failures."""

import logging
import time
from collections.abc import Iterator
from contextlib import contextmanager

log = logging.getLogger(__name__)


class StepFailed(RuntimeError):
    """Raised when a job step fails, with the original exception chained as its cause."""

    def __init__(self, step_name: str) -> None:
        super().__init__(f"step failed: {step_name}")
        self.step_name = step_name


@contextmanager
def step(name: str) -> Iterator[None]:
    """Log the step's duration on success, or log the error and raise :class:`StepFailed`."""
    start_time = time.monotonic()
    try:
        yield
    except StepFailed:
        raise
    except Exception as error:
        log.exception("step failed: %s", name)
        raise StepFailed(name) from error
    log.info("step done in %.1f s: %s", time.monotonic() - start_time, name)
