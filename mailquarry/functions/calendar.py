"""Date and time expressions for epoch milliseconds, independent of session time zone and locale."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    call_function,
    convert_timezone,
    date_from_unix_date,
    dayofmonth,
    expr,
    extract,
    get,
    lit,
    regexp_extract,
    signum,
    timestamp_add,
    timestamp_diff,
    try_make_timestamp_ntz,
    try_subtract,
    unix_date,
    when,
    zeroifnull,
)

DAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)
HOUR_MILLIS = 60 * 60 * 1000
DAY_MILLIS = 24 * HOUR_MILLIS

# The Gregorian calendar, including weekdays, repeats every 400 years.
_GREGORIAN_CYCLE_MILLIS = 146_097 * DAY_MILLIS
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"

_MONTHS = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)
_HEADER_DATE_PATTERN = (
    r"^\s*(?:[A-Za-z]{3},\s*)?(\d\d?)\s+([A-Za-z]{3})\s+(\d{4})\s+(\d\d):(\d\d)(?::([0-5]\d))?"
    r"\s+([+-])([01]\d|2[0-3])([0-5]\d)\s*+(?:\(.*\)\s*)?$"
)


def epoch_micros(utc_timestamp: Column) -> Column:
    """Convert a ``TIMESTAMP_NTZ`` in UTC to epoch microseconds."""
    return timestamp_diff("MICROSECOND", expr(_EPOCH), utc_timestamp)


def floor_divide(dividend: Column, divisor: int) -> Column:
    """Divide integers without overflow, rounding toward negative infinity."""
    return call_function("div", dividend, lit(divisor)) - (dividend % divisor < 0).cast(
        "int"
    )


def millis_to_date(millis: Column, zone: Column | str = "UTC") -> Column:
    """Return the date in ``zone``, or null if it overflows DATE (5.8 million years from 1970)."""
    if _is_utc(zone):
        days = floor_divide(millis, DAY_MILLIS)
    else:
        offset_days = floor_divide(
            millis - _normalize_gregorian_cycle(millis), DAY_MILLIS
        )
        days = offset_days + unix_date(
            _normalized_local_timestamp(millis, zone).cast("date")
        )
    return date_from_unix_date(days.try_cast("int"))


def millis_to_month_start(millis: Column, zone: Column | str = "UTC") -> Column:
    """Return the first day of the month in ``zone``."""
    date = millis_to_date(millis, zone)
    return date_from_unix_date(try_subtract(unix_date(date), dayofmonth(date) - 1))


def weekday_number(weekday: str) -> int:
    """Return the weekday's index, from 0 for "Monday" to 6 for "Sunday"."""
    if weekday not in DAY_NAMES:
        raise ValueError(f"{weekday!r} is not one of {', '.join(DAY_NAMES)}")
    return DAY_NAMES.index(weekday)


def day_name(date: Column | str) -> Column:
    """Return the English weekday name of the date."""
    return get(lit(list(DAY_NAMES)), F.weekday(date))


def iso_year(date: Column | str) -> Column:
    """Return the ISO 8601 week-numbering year of the date."""
    return extract(lit("YEAROFWEEK"), date)


def day_and_hour_columns(millis: Column, zone: Column | str = "UTC") -> list[Column]:
    """Return ``day_name`` and ``hour_of_day`` in ``zone``, even for out-of-range timestamps."""
    local_ts = _normalized_local_timestamp(millis, zone)
    return [day_name(local_ts).alias("day_name"), F.hour(local_ts).alias("hour_of_day")]


def parse_header_millis(header: Column) -> Column:
    """Parse a header like "Tue, 5 Mar 2019 09:14:00 -0600" to epoch milliseconds; null if invalid.

    The weekday, seconds and trailing comment are optional. The weekday is not validated.
    """
    day, month, year, hour, minute, second, sign, zone_hours, zone_minutes = (
        regexp_extract(header, _HEADER_DATE_PATTERN, group) for group in range(1, 10)
    )
    parts = (year, array_position(lit(list(_MONTHS)), month), day, hour, minute)
    seconds = zeroifnull(second.try_cast("int"))
    local_ts = try_make_timestamp_ntz(
        *(part.try_cast("int") for part in parts), seconds
    )
    offset_minutes = 60 * zone_hours.try_cast("long") + zone_minutes.try_cast("long")
    signed_offset = when(sign == "-", -offset_minutes).otherwise(offset_minutes)
    return floor_divide(epoch_micros(local_ts), 1000) - 60_000 * signed_offset


def _normalized_local_timestamp(millis: Column, zone: Column | str) -> Column:
    """Return the local timestamp in ``zone``, possibly shifted by whole 400-year cycles."""
    utc = timestamp_add("MILLISECOND", _normalize_gregorian_cycle(millis), expr(_EPOCH))
    return utc if _is_utc(zone) else convert_timezone(lit("UTC"), lit(zone), utc)


def _normalize_gregorian_cycle(millis: Column) -> Column:
    """Shift distant timestamps to 400-800 years from 1970, where time zone rules are stable."""
    cycles = call_function("div", millis, lit(_GREGORIAN_CYCLE_MILLIS))
    return (
        millis % _GREGORIAN_CYCLE_MILLIS
        + signum(cycles).cast("long") * _GREGORIAN_CYCLE_MILLIS
    )


def _is_utc(zone: Column | str) -> bool:
    return isinstance(zone, str) and zone == "UTC"
