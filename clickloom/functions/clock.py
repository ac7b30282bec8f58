"""Local calendar parts of UTC instants.

Everything is derived from epoch seconds, so the time zone of the session never affects a result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    date_from_unix_date,
    dayofmonth,
    expr,
    floor,
    from_utc_timestamp,
    get,
    lit,
    lpad,
    pmod,
    replace,
    substring,
    timestamp_seconds,
    unix_seconds,
    when,
)

from clickloom.functions.columns import floor_to
from clickloom.schema import LOCAL_ZONE, SESSION_HOURS

MICROS_PER_MINUTE = 60_000_000
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

# Width of the bins in which clicks are counted to find a rhythm.
BIN_SECONDS = 20

# The quarters of a day, from midnight.
TIMES_OF_DAY = ("night", "morning", "afternoon", "evening")

# Accepted spellings of a UTC time: 2025-04-08 07:05:09, 2025/04/08 07:05:09 and 2025-04-08T07:05:09Z.
_TIME_PATTERN = r"([01]\d|2[0-3]):[0-5]\d:[0-5]\d"
_UTC_TIMESTAMP_PATTERN = rf"\A(?!0000)\d{{4}}(-\d\d-\d\d {_TIME_PATTERN}|/\d\d/\d\d {_TIME_PATTERN}|-\d\d-\d\dT{_TIME_PATTERN}Z)\z"


def parse_utc(text: Column) -> Column:
    """Parse one of the accepted spellings; other text and impossible dates give null."""
    standard = concat(replace(substring(text, 1, 19), lit("/"), lit("-")), lit("Z"))
    return when(text.rlike(_UTC_TIMESTAMP_PATTERN), standard.try_cast("timestamp"))


def bucket_start(time: Column, minutes: int) -> Column:
    """Return the start of the epoch-aligned bucket of ``minutes`` that holds the instant."""
    return timestamp_seconds(floor_to(unix_seconds(time), 60 * minutes))


def bin_number(time: Column, minutes: int) -> Column:
    """Return the counting bin, from 0, of an instant inside its epoch-aligned bucket of ``minutes``."""
    return floor(pmod(unix_seconds(time), lit(60 * minutes)) / BIN_SECONDS)


def second_of_day(time: Column, zone: str = LOCAL_ZONE) -> Column:
    """Return the whole seconds since local midnight."""
    return pmod(_local_seconds(time, zone), lit(SECONDS_PER_DAY))


def local_date(time: Column, zone: str = LOCAL_ZONE) -> Column:
    """Return the local date."""
    return date_from_unix_date(
        floor(_local_seconds(time, zone) / SECONDS_PER_DAY).cast("int")
    )


def local_day(time: Column, zone: str = LOCAL_ZONE) -> Column:
    """Return the local day of the month."""
    return dayofmonth(local_date(time, zone)).cast("tinyint")


def local_hour(time: Column, zone: str = LOCAL_ZONE) -> Column:
    """Return the local hour, 0 to 23."""
    return floor(second_of_day(time, zone) / SECONDS_PER_HOUR).cast("tinyint")


def day_and_hour(time: Column, zone: str = LOCAL_ZONE) -> dict[str, Column]:
    """Return the calendar features ``day`` and ``hour``, ready for ``withColumns``."""
    return {"day": local_day(time, zone), "hour": local_hour(time, zone)}


def local_time_text(time: Column, zone: str = LOCAL_ZONE) -> Column:
    """Write the local clock time like ``2025-03-30 07:05:09``, cutting off any fraction."""
    second = second_of_day(time, zone)
    parts = (floor(second / SECONDS_PER_HOUR), floor(second / 60) % 60, second % 60)
    clock = concat_ws(":", *(lpad(part.cast("string"), 2, "0") for part in parts))
    return concat(local_date(time, zone).cast("string"), lit(" "), clock)


def time_of_day(time: Column, zone: str = LOCAL_ZONE) -> Column:
    """Name the quarter of the local day."""
    return get(lit(list(TIMES_OF_DAY)), floor(local_hour(time, zone) / 6).cast("int"))


def session_number(
    time: Column,
    zone: str = LOCAL_ZONE,
    hours: Sequence[tuple[int, int]] = SESSION_HOURS,
) -> Column:
    """Return the number, from 1, of the daily session that holds the instant; null outside all."""
    by_hour = [
        next(
            (
                number
                for number, (first, last) in enumerate(hours, 1)
                if first <= hour <= last
            ),
            "null",
        )
        for hour in range(24)
    ]
    return get(
        expr(f"array({', '.join(map(str, by_hour))})"),
        local_hour(time, zone).cast("int"),
    )


def _local_seconds(time: Column, zone: str) -> Column:
    return unix_seconds(from_utc_timestamp(time, zone))
