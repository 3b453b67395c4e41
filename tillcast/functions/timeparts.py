"""Open time parsing, dayparts and calendar features.

POS terminals write local times as strings. An open time is *valid* if it matches
`yyyy-MM-dd HH:mm:ss`, with `T` allowed as the separator and up to six fractional digits, and has a
real date in the supported year range. Anything else parses to null. Times are timezone-naive, so
the session time zone never shifts a bill's timestamp.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    concat,
    date_add,
    dayofmonth,
    expr,
    get,
    lit,
    month,
    substring,
    try_to_timestamp,
    unix_micros,
    weekday,
    weekofyear,
    when,
)

from tillcast.functions.text import is_full_match

# Inclusive hour range of each daypart, in chronological order.
DAYPART_HOURS = {"Breakfast": (6, 10), "Lunch": (11, 15), "Dinner": (16, 23)}
DAYPARTS = tuple(DAYPART_HOURS)
OFF_HOURS = "Other"

CALENDAR_COLUMNS = ("day_of_week", "month", "day_of_month", "week_of_year")

# Years outside this range come from unset clocks and overflow nanosecond timestamps.
FIRST_YEAR, LAST_YEAR = 1678, 2261

DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
OPEN_TIME_PATTERN = (
    DATE_PATTERN + r"[ T](?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:\.[0-9]{1,6})?"
)


def parse_date_prefix(text: Column) -> Column:
    """Parse the date from a string starting with `DATE_PATTERN`; null if invalid or unsupported."""
    in_year_range = (text >= str(FIRST_YEAR)) & (text < str(LAST_YEAR + 1))
    return when(in_year_range, text.try_cast("date"))


def clock_hour(text: Column) -> Column:
    """Extract the hour from a string matching `OPEN_TIME_PATTERN`."""
    return substring(text, 12, 2).try_cast("int")


def open_date(text: Column) -> Column:
    """Parse an open time to a date; null if invalid."""
    return when(is_full_match(text, OPEN_TIME_PATTERN), parse_date_prefix(text))


def open_time(text: Column) -> Column:
    """Parse an open time to a `timestamp_ntz`; null if invalid."""
    return when(open_date(text).isNotNull(), text.try_cast("timestamp_ntz"))


def normalize_open_time(text: Column, pattern: str) -> Column:
    """Convert open times in a Spark datetime `pattern` to the standard format; keep the rest."""
    utc_timestamp = try_to_timestamp(concat(text, lit("Z")), lit(f"{pattern}X"))
    return coalesce(utc_wall_clock(utc_timestamp).cast("string"), text)


def utc_wall_clock(timestamp: Column) -> Column:
    """Convert a timestamp to a `timestamp_ntz` in UTC, regardless of the session time zone."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return epoch + unix_micros(timestamp) * expr("INTERVAL 1 MICROSECOND")


def format_year_month(date: Column) -> Column:
    """Format a date as yyyy-MM."""
    return substring(date.cast("string"), 1, 7)


def daypart(hour: Column) -> Column:
    """Map an hour to its daypart, or to `OFF_HOURS` for overnight hours and null."""
    daypart_by_hour = [OFF_HOURS] * 24
    for name, (first, last) in DAYPART_HOURS.items():
        daypart_by_hour[first : last + 1] = [name] * (last + 1 - first)
    return coalesce(get(lit(daypart_by_hour), hour), lit(OFF_HOURS))


def daypart_index(name: Column) -> Column:
    """Return the zero-based index of a daypart in `DAYPARTS`."""
    return (array_position(lit(list(DAYPARTS)), name) - 1).cast("int")


def calendar_features(date: Column) -> dict[str, Column]:
    """Derive `CALENDAR_COLUMNS` from a date. Monday is day 0, and weeks are ISO weeks."""
    date_parts = (weekday(date), month(date), dayofmonth(date), weekofyear(date))
    return dict(zip(CALENDAR_COLUMNS, date_parts, strict=True))


def following_days(date: Column, days: int) -> Column:
    """Return an array of the next `days` calendar dates after `date`."""
    return array(*(date_add(date, offset) for offset in range(1, days + 1)))
