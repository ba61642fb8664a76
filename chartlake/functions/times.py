"""Column expressions for timestamps, dates, times of day and durations, always in UTC."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from chartlake.functions.numbers import floor_to

MINUTE = 60
HOUR = 3600
DAY = 86400

_TIMESTAMP_PATTERN = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)\z"

# Maps the regex for each supported ISO 8601 duration component to its seconds per unit.
_DURATION_PARTS = {
    r"(?i)([0-9]+)D": DAY,
    r"(?i)T([0-9]+)H": HOUR,
    r"(?i)T(?:[0-9]+H)?([0-9]+)M": MINUTE,
    r"(?i)T(?:[0-9]+H)?(?:[0-9]+M)?([0-9]+)S": 1,
}


def parse_instant(text: Column) -> Column:
    """Parse a full ISO 8601 timestamp with `Z` or an offset; return null for any other input."""
    return F.when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp"))


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return _to_utc_timestamp_ntz(timestamp).cast("date")


def utc_time_of_day(timestamp: Column) -> Column:
    """Format the UTC time of day as HH:mm:ss, truncating fractional seconds."""
    return F.substring(_to_utc_timestamp_ntz(timestamp).cast("string"), -8, 8)


def _to_utc_timestamp_ntz(timestamp: Column) -> Column:
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return F.timestamp_add("SECOND", F.unix_seconds(timestamp), epoch)


def utc_hour_start(timestamp: Column) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.timestamp_seconds(floor_to(F.unix_seconds(timestamp), HOUR))


def epoch_seconds(date: Column, time_str: Column) -> Column:
    """Convert a UTC date and an HH:mm:ss time to Unix epoch seconds."""
    hours, minutes, seconds = (
        F.substring(time_str, start, 2).cast("int") for start in (1, 4, 7)
    )
    return (
        F.unix_date(date).cast("bigint") * DAY
        + hours * HOUR
        + minutes * MINUTE
        + seconds
    )


def days_between(start: Column, end: Column) -> Column:
    """Count the calendar days from `start` to `end`, each a date or a yyyy-MM-dd string."""
    return F.datediff(end.cast("date"), start.cast("date"))


def month_of(date_str: Column) -> Column:
    """Extract yyyy-MM from a yyyy-MM-dd string."""
    return F.substring_index(date_str, "-", 2)


def duration_seconds(text: Column) -> Column:
    """Convert an ISO 8601 duration to seconds, using its whole days, hours, minutes and seconds.

    Weeks, months, fractional components, values that overflow 32 bits and null input count as 0.
    The total is a bigint, so the duration of a long live stream cannot overflow it.
    """
    total = F.lit(0)
    for pattern, seconds_per_unit in _DURATION_PARTS.items():
        # Prepend a zero so that a missing component still parses, since failed casts are slow.
        amount = F.concat(F.lit("0"), F.regexp_extract(text, pattern, 1))
        total += (
            F.coalesce(amount.try_cast("int").cast("bigint"), F.lit(0))
            * seconds_per_unit
        )
    return total
