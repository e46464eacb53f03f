"""Date and time parsing for ledger dates and event timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MDY_PATTERN = "^([0-9]{2})/([0-9]{2})/([0-9]{4})$"
# ISO instant with a Z suffix; the fraction is cut (not rounded) to microseconds.
ISO_UTC_PATTERN = ("^([0-9]{4}-[0-9]{2}-[0-9]{2})T([0-9]{2}:[0-9]{2}:[0-9]{2})"
                   "(\\.[0-9]{1,6})?[0-9]*Z$")


def mdy_date(text: Column) -> Column:
    """``MM/DD/YYYY`` with two-digit month and day and a real calendar date."""
    parsed = F.call_function("try_to_date", text, F.lit("MM/dd/yyyy"))
    return F.when(text.rlike(MDY_PATTERN), parsed)


def utc_instant(text: Column) -> Column:
    """A ``...Z`` ISO instant as a ``timestamp_ntz`` in UTC wall time."""
    day = F.regexp_extract(text, ISO_UTC_PATTERN, 1)
    clock = F.regexp_extract(text, ISO_UTC_PATTERN, 2)
    fraction = F.regexp_extract(text, ISO_UTC_PATTERN, 3)
    wall = F.concat(day, F.lit(" "), clock, fraction)
    return F.when(text.rlike(ISO_UTC_PATTERN), wall.try_cast("timestamp_ntz"))


def wall_hour(ts: Column) -> Column:
    """A ``timestamp_ntz`` cut to the start of its hour, from its own fields.

    Works on wall-clock fields, so the result does not depend on the
    session time zone and stays ``timestamp_ntz``.
    """
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts),
                                F.lit(0), F.lit(0))


def wall_micros(ts: Column) -> Column:
    """Microseconds of wall-clock time since 1970-01-01 00:00 (no time zone)."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_diff("MICROSECOND", epoch, ts.cast("timestamp_ntz"))


def wall_instant(ts: Column) -> Column:
    """The instant whose UTC reading equals the wall time ``ts``.

    Event-time features (watermarks, windows) need instants; reading wall
    times as UTC keeps window boundaries on the wall clock in any session
    time zone.  :func:`wall_time` converts back.
    """
    return F.timestamp_micros(wall_micros(ts))


def wall_time(instant: Column) -> Column:
    """The ``timestamp_ntz`` wall time of an instant read in UTC."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), epoch)
