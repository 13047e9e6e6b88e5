"""Date and time helpers. CRM timestamps are timezone-naive, so nothing here depends on the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import get, hour, lit, make_dt_interval, minute, trunc

from leasemart.functions.columns import ColumnOrName, as_column
from leasemart.schemas import HOURS

WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)
MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND


def hours_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the signed fractional hours from `start` to `end`, or null if either is null."""
    seconds = (as_column(end) - as_column(start)).cast("decimal(18,6)")
    return (seconds * MICROS_PER_SECOND).cast("bigint") / MICROS_PER_HOUR


def to_stored_hours(hours: ColumnOrName) -> Column:
    """Cast hours to the marts' decimal type: six places, rounded half away from zero, null if magnitude >= 10,000."""
    return as_column(hours).try_cast(HOURS)


def is_too_large_to_store(hours: ColumnOrName) -> Column:
    """Check whether `to_stored_hours` would overflow. The expensive cast only runs near or beyond the limit."""
    may_overflow = F.abs(hours) > 10 ** (HOURS.precision - HOURS.scale) - 1
    return as_column(hours).isNotNull() & may_overflow & to_stored_hours(hours).isNull()


def to_calendar_date(ts: ColumnOrName) -> Column:
    """Return the calendar date of a timezone-naive timestamp."""
    return as_column(ts).cast("date")


def month_start(ts: ColumnOrName) -> Column:
    """Return the first day of the month for a timezone-naive timestamp."""
    return trunc(to_calendar_date(ts), "month")


def slot_start(ts: ColumnOrName, minutes: int) -> Column:
    """Round a timestamp down to a multiple of `minutes` since midnight.

    `date_trunc` would use the session time zone and shift timestamps that fall in a daylight-saving gap.
    """
    minute_of_day = hour(ts) * 60 + minute(ts)
    return to_calendar_date(ts).cast("timestamp_ntz") + make_dt_interval(
        mins=minute_of_day - minute_of_day % minutes
    )


def weekday_label(weekday: ColumnOrName) -> Column:
    """Return the English name for a weekday index (0 = Monday)."""
    return get(lit(list(WEEKDAYS)), as_column(weekday))


def weekday_name_from_time(ts: ColumnOrName) -> Column:
    """Return the English weekday name for a timezone-naive timestamp."""
    return weekday_label(F.weekday(to_calendar_date(ts)))
