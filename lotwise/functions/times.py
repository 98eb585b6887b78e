"""Timestamp helpers. Timestamps are TIMESTAMP_NTZ values in UTC; nothing here depends on the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    convert_timezone,
    date_format,
    expr,
    extract,
    lit,
    replace,
    substring_index,
    trunc,
    when,
)

from lotwise.schemas import MARKET_TIMEZONE


def to_market_time(utc_time: Column) -> Column:
    """Convert a UTC timestamp to the market's local time."""
    return convert_timezone(lit("UTC"), lit(MARKET_TIMEZONE), utc_time)


def from_market_time(local_time: Column) -> Column:
    """Convert the market's local time to UTC. Check `detect_dst_issue` before relying on the result."""
    return convert_timezone(lit(MARKET_TIMEZONE), lit("UTC"), local_time)


def detect_dst_issue(local_time: Column, utc_time: Column) -> Column:
    """Return 'skipped' for a local time in a DST gap, 'ambiguous' for one in a DST overlap, and null otherwise.

    `utc_time` is `from_market_time(local_time)`, which silently resolves both cases using the pre-transition offset.
    A skipped time therefore fails to round-trip, and an ambiguous one occurs again an hour later.
    """
    is_ambiguous = to_market_time(utc_time + expr("INTERVAL 1 HOUR")) == local_time
    return when(to_market_time(utc_time) != local_time, "skipped").when(
        is_ambiguous, "ambiguous"
    )


def whole_days_between(start: Column, end: Column) -> Column:
    """Count complete 24-hour periods from `start` to `end`; `datediff` would count calendar day boundaries."""
    return extract(lit("DAY"), end - start).cast("bigint")


def epoch_seconds(time: Column) -> Column:
    """Return the number of whole seconds since the Unix epoch."""
    return (time - expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")).cast("bigint")


def month_start(time: Column) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(time.cast("date"), "month")


def format_month(time: Column) -> Column:
    """Format a date or timestamp as yyyy-MM."""
    return date_format(month_start(time), "yyyy-MM")


def iso_text(time: Column) -> Column:
    """A time like 2025-01-31T09:00:00Z, with a fraction of a second only if it has one."""
    return concat(replace(time.cast("string"), lit(" "), lit("T")), lit("Z"))


def format_timestamp(time: Column) -> Column:
    """Format a timestamp as yyyy-MM-dd HH:mm:ss."""
    return substring_index(time.cast("string"), ".", 1)
