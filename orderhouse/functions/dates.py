"""Date and time expressions for the zone-less timestamps of the extracts."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted shapes: "yyyy-MM-dd HH:mm:ss", or "yyyy-MM-dd" meaning midnight.
# The end is ``\z``, as ``$`` also matches before a final newline.
TIMESTAMP_SHAPE = r"^\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?\z"

_MICROS_PER_DAY = 86_400_000_000


def parse_timestamp(col: Column, shape: str = TIMESTAMP_SHAPE) -> Column:
    """Text to ``timestamp_ntz``; anything that is not a real date and time is null.

    A cast alone is too lenient (it accepts ``2017``, ``2017-1-01`` and the
    ISO ``T`` form) and a pattern alone too strict about calendars, so the text
    must first have the accepted shape and then survive ``try_cast``, which
    rejects impossible dates such as ``2017-02-30`` and hours such as 24.
    """
    return F.when(col.rlike(shape), col.try_cast("timestamp_ntz"))


def floored_days(start: Column, end: Column) -> Column:
    """Whole 24-hour periods from ``start`` to ``end``, rounded down, as a double.

    Two hours across midnight give 0 and one hour earlier gives -1, which is
    neither ``datediff`` (calendar days) nor ``timestampdiff(DAY)`` (truncated).
    """
    micros = F.timestamp_diff("MICROSECOND", start, end)
    return F.floor(micros / F.lit(_MICROS_PER_DAY)).cast("double")


def month_name(ts: Column) -> Column:
    """Full English month name, January to December."""
    return F.date_format(ts, "MMMM")


def ntz_literal(value: _dt.datetime) -> Column:
    """A zone-less timestamp literal with exactly the wall-clock value given.

    ``F.lit(datetime)`` goes through the Python process's and the session's
    time zones, which may differ; text cast to ``timestamp_ntz`` does not.
    """
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
