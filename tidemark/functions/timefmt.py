"""Time expressions: provider creation times, zone-less wall clocks and file-name times."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Month abbreviations as printed in provider creation times, January first.
MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]

# Provider creation time: weekday, month, day, wall clock, UTC offset, year.
CREATED_AT_PATTERN = r"^[A-Za-z]{3} ([A-Za-z]{3}) (\d{2}) (\d{2}:\d{2}:\d{2}) ([+-]\d{4}) (\d{4})$"


def created_at_instant(created_at: Column) -> Column:
    """The true instant of a creation time: its wall clock minus its UTC offset."""
    body = F.regexp_replace(created_at, r"^[A-Za-z]{3} ", "")
    parsed = F.try_to_timestamp(body, F.lit("MMM dd HH:mm:ss Z yyyy"))
    return F.when(created_at.rlike(CREATED_AT_PATTERN), parsed)


def created_at_wall_clock(created_at: Column) -> Column:
    """The printed wall clock of a creation time as ``yyyy-MM-ddTHH:mm:ss``; the offset is dropped.

    Built from the text itself so that it does not depend on the session time zone. Null
    when the text does not parse.
    """
    def part(i: int) -> Column:
        return F.regexp_extract(created_at, CREATED_AT_PATTERN, i)

    month = F.array_position(F.array(*[F.lit(m) for m in MONTHS]), part(1))
    text = F.concat(part(5), F.lit("-"), F.lpad(month.cast("string"), 2, "0"), F.lit("-"), part(2),
                    F.lit("T"), part(3))
    return F.when(created_at_instant(created_at).isNotNull(), text)


def wall_clock_utc(timestamp_text: Column) -> Column:
    """Read a zone-less ISO wall clock as a UTC instant, whatever the session time zone."""
    return F.concat(timestamp_text, F.lit("Z")).try_cast("timestamp")


def epoch_millis_name(name: Column) -> Column:
    """Milliseconds since the epoch named by a file name of digits only, else null.

    Numbers past the year 9999, such as nanoseconds, are no such time either.
    """
    millis = F.when(name.rlike(r"^[0-9]+$"), name.try_cast("long"))
    return F.timestamp_millis(F.when(millis <= 253_402_300_799_999, millis))


def utc_instant(value) -> Column:
    """A timestamp column for a clock given as a Column, a datetime or ISO text.

    Text without a zone and naive datetimes are read as UTC, so the instant does not depend
    on the session time zone. None gives the current time.
    """
    if value is None:
        return F.current_timestamp()
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return F.lit(value.astimezone(dt.timezone.utc).isoformat()).cast("timestamp")


def utc_date(ts: Column) -> Column:
    """The UTC calendar day of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))
