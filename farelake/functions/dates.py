"""Date parsing and calendar functions. All are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    datediff,
    floor,
    get,
    lit,
    month,
    weekday,
    when,
)

from farelake.functions.binding import ColumnOrName, as_column

DAY_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
TIME_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"

WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)
# Each season spans three months, with winter starting in December.
SEASONS = ("Winter", "Spring", "Summer", "Fall")


def parse_timestamp(text: ColumnOrName) -> Column:
    """Parse yyyy-MM-dd, optionally followed by a space or T and HH:mm:ss. Return null for invalid input."""
    text = as_column(text)
    return when(
        text.rlike(rf"^{DAY_PATTERN}(?:[ T]{TIME_PATTERN})?\z"),
        text.try_cast("timestamp_ntz"),
    )


def parse_day(text: ColumnOrName) -> Column:
    """Parse a date from any format that `parse_timestamp` accepts."""
    return parse_timestamp(text).cast("date")


def lead_days() -> Column:
    """Return the calendar days from `search_date` to `flight_date`, negative if the flight is earlier."""
    return datediff("flight_date", "search_date")


def lead_week() -> Column:
    """Return the number of weeks from `search_date` to `flight_date`, rounded down."""
    return floor(lead_days() / 7).cast("int")


def weekday_name(day: ColumnOrName) -> Column:
    """Return the full English name of the day of the week."""
    return get(lit(list(WEEKDAYS)), weekday(day))


def is_weekend(day: ColumnOrName) -> Column:
    """Check whether the date is a Saturday or Sunday. Return false for null."""
    return coalesce(weekday(day) >= WEEKDAYS.index("Saturday"), lit(False))


def season(day: ColumnOrName) -> Column:
    """Return the date's meteorological season in the northern hemisphere."""
    return get(lit(list(SEASONS)), (month(day) % 12 / 3).cast("int"))
