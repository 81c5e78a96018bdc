"""Parsing and bucketing of the clock times and durations shown on search result pages."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    lit,
    lower,
    replace,
    size,
    split,
    substring_index,
    timestamp_add,
    try_add,
    try_multiply,
    try_subtract,
    when,
)

from farelake.functions.binding import ColumnOrName, as_column
from farelake.functions.text import (
    NOT_FOUND,
    WHITESPACE_CLASS,
    regexp_extract_or_null,
    strip,
)

DASHES = "[-–—]"
NEXT_DAY = "+1"
CLOCK_TIME_PATTERN = r"^(?:[01]?\d|2[0-3]):[0-5]?\d\z"
# Matches a single integer token, or two integer tokens with any further tokens ignored.
HOURS_MINUTES_PATTERN = (
    r"^{s}*+([+-]?\d++)(?:{s}*+\z|{s}++([+-]?\d++)(?:{s}|\z))".format(
        s=WHITESPACE_CLASS
    )
)

# Last hour (inclusive) of each period of the day. Later hours wrap around to night.
DAY_PERIODS = ((4, "night"), (11, "morning"), (16, "afternoon"), (21, "evening"))
# Maximum duration of each flight type, in minutes.
FLIGHT_TYPES = ((90, "très_court"), (180, "court"), (360, "moyen"), (720, "long"))
LONGEST_FLIGHT_TYPE = "très_long"


def split_time_range(text: ColumnOrName) -> tuple[Column, Column]:
    """Split '21:15 – 07:40+1' into departure and arrival. Both are 'N/A' unless there is exactly one dash."""
    parts = split(text, DASHES)
    departure, arrival = (
        when(size(parts) == 2, strip(parts[i])).otherwise(NOT_FOUND) for i in (0, 1)
    )
    return departure, arrival


def parse_clock_minutes(clock: ColumnOrName) -> Column:
    """Parse hour:minute into minutes since midnight, adding a day for '+1'. Return null for other suffixes."""
    clock = as_column(clock)
    cleaned = strip(replace(clock, lit(NEXT_DAY)))
    hour, minute = (
        substring_index(cleaned, ":", index).try_cast("int") for index in (1, -1)
    )
    return when(
        cleaned.rlike(CLOCK_TIME_PATTERN),
        (24 * clock.contains(NEXT_DAY).cast("int") + hour) * 60 + minute,
    )


def clock_to_timestamp(day: ColumnOrName, clock: ColumnOrName) -> Column:
    """Combine `day` and a clock time string into a timestamp."""
    return timestamp_add(
        "MINUTE", parse_clock_minutes(clock), as_column(day).cast("timestamp_ntz")
    )


def extract_hour(clock: ColumnOrName) -> Column:
    """Extract the hour from the one or two leading digits before the first ':'."""
    return regexp_extract_or_null(clock, r"^(\d\d?):").try_cast("int")


def parse_minutes(text: ColumnOrName) -> Column:
    """Parse a duration such as '9h 25min', '9h25' or '6h' into minutes. Return null on invalid input or overflow.

    Pages always display hours first, so a single number is treated as hours regardless of its unit.
    """
    tokens = replace(replace(lower(text), lit("h"), lit(" ")), lit("min"))
    hours, minutes = (
        regexp_extract_or_null(tokens, HOURS_MINUTES_PATTERN, group) for group in (1, 2)
    )
    extra_minutes = coalesce(minutes, lit("0")).try_cast("bigint")
    return try_add(
        try_multiply(hours.try_cast("bigint"), lit(60)), extra_minutes
    ).try_cast("int")


def minutes_excluding_layover(
    duration: ColumnOrName, layover: ColumnOrName, is_direct: ColumnOrName
) -> Column:
    """Subtract the layover from a connecting trip's duration. Return null for direct flights or negative results."""
    flight_minutes = try_subtract(duration, layover)
    return when(
        ~as_column(is_direct).eqNullSafe(True) & (flight_minutes >= 0), flight_minutes
    )


def day_period(moment: ColumnOrName) -> Column:
    """Classify a timestamp as 'morning', 'afternoon', 'evening' or 'night'."""
    return _bucketize(F.hour(moment), DAY_PERIODS, "night")


def flight_type(minutes: ColumnOrName) -> Column:
    """Classify a trip by its duration in minutes."""
    return _bucketize(as_column(minutes), FLIGHT_TYPES, LONGEST_FLIGHT_TYPE)


def _bucketize(
    value: Column, upper_bounds: tuple[tuple[int, str], ...], default_label: str
) -> Column:
    label = when(value.isNull(), None)
    for bound, name in upper_bounds:
        label = label.when(value <= bound, name)
    return label.otherwise(default_label)
