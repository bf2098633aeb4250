"""Event-time windows and day arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TEN_SECONDS = "10 seconds"
ONE_DAY = "1 day"


def event_time(ts_ms: Column) -> Column:
    """Epoch milliseconds as a timestamp."""
    return F.timestamp_millis(ts_ms)


def event_time_seconds(ts_ms: Column) -> Column:
    """Epoch milliseconds cut to whole seconds, as a timestamp."""
    return F.timestamp_seconds(F.floor(ts_ms / 1000))


def tumble(time: Column, size: str = TEN_SECONDS) -> Column:
    """Epoch-aligned, half-open window [start, end) of an event time."""
    return F.window(time, size)


def age_in_years(birthday_text: Column, as_of: str) -> Column:
    """Whole days from a ``yyyy-MM-dd`` birthday to ``as_of``, divided by 365 and truncated.

    Leap years are ignored on purpose; an unparsable birthday gives 0.
    """
    born = F.try_to_date(birthday_text, "yyyy-MM-dd")
    days = F.datediff(F.to_date(F.lit(as_of)), born)
    return F.coalesce((days / F.lit(365)).cast("int"), F.lit(0))
