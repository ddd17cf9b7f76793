"""Retry logic for calls to external systems."""

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass
from typing import TypeVar

Result = TypeVar("Result")

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RetryPolicy:
    """Retry with exponential backoff, making at most ``attempts`` calls."""

    attempts: int = 3
    pause_seconds: float = 1.0

    def call(self, func: Callable[..., Result], *args) -> Result:
        """Call ``func`` with retries and return its result. An exception from the last attempt propagates."""
        for attempt in range(1, self.attempts):
            try:
                return func(*args)
            except Exception as exc:
                _log.info("Attempt %d of %d failed: %r", attempt, self.attempts, exc)
                time.sleep(self.pause_seconds * 2 ** (attempt - 1))
        return func(*args)
