"""Strict wall-clock parsing and lifecycle durations.

Event times arrive as text ``yyyy-MM-dd HH:mm:ss`` without a zone. A value parses
only if it has exactly that shape and names a real calendar time; anything else
(ISO ``T``/``Z`` forms, bare epoch numbers, impossible dates, padding) becomes
null. Parsing never raises, so one bad row cannot fail a job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WALLCLOCK_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"


def parse_wallclock(col: Column | str) -> Column:
    """Text -> ``timestamp_ntz`` with the same wall clock, or null if malformed.

    The regular expression fixes the exact shape; the cast then rejects values
    that are not real calendar times (February 30, hour 24, second 60).
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(WALLCLOCK_PATTERN), c.try_cast("timestamp_ntz"))


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Hours from ``start`` to ``end``, floored to whole minutes toward -infinity.

    24:00:59 after the start gives 24.0; one second before it gives -1/60.
    """
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    seconds = F.timestamp_diff("SECOND", s, e)
    return F.floor(seconds / F.lit(60)).cast("double") / F.lit(60.0)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Whole seconds from ``start`` to ``end``."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return F.timestamp_diff("SECOND", s, e)
