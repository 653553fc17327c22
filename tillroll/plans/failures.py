"""Error handling that logs job failures and propagates them to the scheduler."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager

log = logging.getLogger(__name__)


@contextmanager
def logged_failure(job: str) -> Iterator[None]:
    """Log any exception from `job` with its traceback, then re-raise it."""
    try:
        yield
    except Exception:
        log.exception("%s failed", job)
        raise
