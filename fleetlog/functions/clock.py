"""Arithmetic on timezone-naive timestamps.

Log timestamps are wall-clock times (``TIMESTAMP_NTZ``). Built-ins such as ``date_trunc`` and
``timestampdiff`` convert them through the session time zone, which shifts timestamps that fall in a
daylight-saving gap. The functions in this module are independent of the session time zone.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def timestamp_ntz_literal(dt: datetime) -> Column:
    """Return a ``TIMESTAMP_NTZ`` literal; ``lit`` would interpret ``dt`` in the local time zone."""
    return F.lit(dt.isoformat(sep=" ")).cast("timestamp_ntz")


def to_seconds(ts: Column | str) -> Column:
    """Return whole seconds since 0001-01-01, so values are non-negative and always round down."""
    ts_col = F.col(ts) if isinstance(ts, str) else ts
    return (ts_col - timestamp_ntz_literal(datetime.min)).cast("long")


def add_seconds(ts: Column, seconds: Column | int) -> Column:
    """Add ``seconds`` to ``ts``."""
    return ts + F.lit(seconds).cast("interval second")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return whole seconds from ``start`` to ``end``; negative if ``end`` is earlier."""
    return to_seconds(end) - to_seconds(start)


def period_index(ts: Column | str, seconds: int) -> Column:
    """Return the sequential index of the ``seconds``-long time bucket containing ``ts``."""
    return F.floor(to_seconds(ts) / seconds)


def hour_start(ts: Column | str = "ts") -> Column:
    """Truncate ``ts`` to the hour. Like any time window, this drops rows with a null timestamp."""
    return F.window(ts, "1 hour").start.alias("hour")


def event_date(ts: str = "ts") -> Column:
    """Return the calendar date of ``ts``."""
    return F.col(ts).cast("date").alias("event_date")
