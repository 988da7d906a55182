"""Time texts on the wire: ``yyyy-MM-dd HH:mm:ss``, UTC, no zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedlens.schemas import TIME_FORMAT, TIME_PATTERN


def parse_timestamp(c: Column | str) -> Column:
    """Parse wire time text into a timestamp; NULL when it is not valid.

    Only the exact layout is accepted; impossible dates or times (Feb 30,
    hour 25), other layouts, padding, '' and NULL give NULL. The text is read
    as UTC whatever the session time zone.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.when(
        c.rlike(TIME_PATTERN),
        F.try_to_timestamp(F.concat(c, F.lit(" +00:00")), F.lit(TIME_FORMAT + " XXX")),
    )


def format_timestamp(c: Column | str) -> Column:
    """Format a timestamp as wire text (in the session time zone, UTC for jobs)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.date_format(c, TIME_FORMAT)
