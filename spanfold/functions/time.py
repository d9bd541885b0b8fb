"""Event-time arithmetic, kept in exact 64-bit integers.

Span start times are nanoseconds since the epoch. Spark timestamps hold
microseconds, and ``/`` goes through a double that can round up, so every step
here uses integer ``div`` and ``pmod``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The result table stores times as a fixed UTC+8 wall clock (no daylight saving).
WALL_CLOCK_OFFSET_SECONDS = 8 * 3600


def _epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def truncating_div(c: Column | str, divisor: int | Column) -> Column:
    """Integer division truncated toward zero (SQL ``div``), as Java's ``/`` on longs."""
    d = divisor if isinstance(divisor, Column) else F.lit(divisor)
    return F.call_function("div", _col(c), d)


def floor_div(c: Column | str, divisor: int) -> Column:
    """Integer division rounded toward negative infinity."""
    c = _col(c)
    return truncating_div(c - F.pmod(c, F.lit(divisor)), divisor)


def event_ms(start_ns: Column | str) -> Column:
    """Span start in ns -> event time in ms, truncated (never rounded)."""
    return truncating_div(_col(start_ns), 1_000_000)


def ms_to_timestamp(ms: Column | str) -> Column:
    """Epoch milliseconds -> a UTC instant (``timestamp``)."""
    return F.timestamp_millis(_col(ms))


def event_time(start_ns: Column | str) -> Column:
    """Span start in ns -> event time as a ``timestamp`` with ms precision."""
    return ms_to_timestamp(event_ms(start_ns))


def window_index(ms: Column | str, width_ms: int) -> Column:
    """Index k of the epoch-aligned window ``[k*w, (k+1)*w)`` holding ``ms``."""
    return floor_div(ms, width_ms)


def window_start_ms(ms: Column | str, width_ms: int) -> Column:
    """Start in ms of the epoch-aligned window holding ``ms``."""
    ms = _col(ms)
    return ms - F.pmod(ms, F.lit(width_ms))


def wall_clock(ms: Column | str, offset_seconds: int = WALL_CLOCK_OFFSET_SECONDS) -> Column:
    """Epoch ms -> ``timestamp_ntz`` wall clock at a fixed offset, whole seconds.

    Computed from the epoch as a zone-less time, so the session time zone plays
    no part: 16:00:00.999 UTC becomes 00:00:00 of the next day at UTC+8.
    """
    seconds = floor_div(ms, 1000) + F.lit(offset_seconds)
    return F.timestamp_add("SECOND", seconds, _epoch_ntz())


def epoch_ms_of_ntz(ts: Column | str) -> Column:
    """Milliseconds since the epoch of a ``timestamp_ntz`` read as UTC (truncated)."""
    micros = F.timestamp_diff("MICROSECOND", _epoch_ntz(), _col(ts))
    return floor_div(micros, 1000)
