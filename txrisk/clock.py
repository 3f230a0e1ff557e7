"""UTC time helpers and time-based ID generation."""

from __future__ import annotations

import threading
import time
from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, matching how tables store timestamps."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def now_column() -> Column:
    """Return the current UTC time as a literal column, independent of the session time zone."""
    return F.lit(utc_now().isoformat()).cast("timestamp_ntz")


class MonotonicIdGenerator:
    """Generates monotonically increasing IDs from the system time in nanoseconds.

    Jobs take more than a nanosecond per row, so each run's IDs are greater than the previous
    run's. This avoids scanning a table for its maximum ID.
    """

    def __init__(self):
        self._lock = threading.Lock()
        self._next = 0

    def reserve(self, count: int = 1) -> int:
        """Reserve ``count`` consecutive IDs and return the first."""
        with self._lock:
            first_id = max(self._next, time.time_ns())
            self._next = first_id + count
        return first_id


ID_GENERATOR = MonotonicIdGenerator()
