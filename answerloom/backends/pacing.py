"""Per-task rate limiting and ``Retry-After`` handling."""

import math
import threading
import time
from contextlib import suppress
from email.utils import mktime_tz, parsedate_tz


class Clock:
    """Wall-clock time in seconds."""

    def now(self) -> float:
        return time.time()

    def wait_until(self, timestamp: float) -> None:
        time.sleep(max(timestamp - self.now(), 0))


class SimulatedClock(Clock):
    """Starts at 0 and advances only in ``wait_until``, so a dry run can estimate job duration without sleeping."""

    def __init__(self):
        self._now = 0.0

    def now(self) -> float:
        return self._now

    def wait_until(self, timestamp: float) -> None:
        self._now = max(self._now, timestamp)


class TokenBucket:
    """Thread-safe rate limiter that allows at most ``rate * t + capacity`` requests in any t-second window.

    The bucket starts empty and does not fill until ``not_before``, so a subsequent or retried task adds no
    burst on top of the previous task's requests.
    """

    def __init__(
        self,
        clock: Clock,
        rate: float | None,
        capacity: float = 1,
        not_before: float = 0,
    ):
        self._clock = clock
        self._turn = threading.Lock()
        self._holding = threading.Lock()
        self._interval = 1 / rate if rate else 0
        self._reserve = (max(capacity, 1) - 1) * self._interval
        self._next_token = max(clock.now(), not_before) + self._interval
        self._held_until = 0.0

    def take(self) -> float:
        """Block until a token is available and return the time it was acquired."""
        with self._turn:
            while (available_at := max(self._next_token, self._held_until)) > (
                now := self._clock.now()
            ):
                self._clock.wait_until(available_at)
            self._next_token = (
                max(self._next_token, now - self._reserve) + self._interval
            )
            return now

    def hold(self, seconds: float) -> None:
        """Pause all requests for at least ``seconds``."""
        with self._holding:
            self._held_until = max(self._held_until, self._clock.now() + seconds)


def parse_retry_after(header: str, now: float) -> float | None:
    """Parse a ``Retry-After`` header (seconds or HTTP date) into a delay in seconds, or None if it is invalid."""
    with suppress(ValueError, OverflowError):
        date = parsedate_tz(header)
        seconds = mktime_tz(date) - now if date else float(header)
        return max(seconds, 0.0) if math.isfinite(seconds) else None
    return None
