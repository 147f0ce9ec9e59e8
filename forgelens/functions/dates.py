"""Date arithmetic on ``timestamp_ntz`` columns, independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import col, date_add, expr, hour, lit, trunc, unix_date


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def timestamp_ntz_lit(value: date) -> Column:
    """Return a ``timestamp_ntz`` literal; ``lit(datetime)`` would apply the local time zone."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def calendar_date(timestamp: Column | str) -> Column:
    """Cast a timestamp to a date."""
    return _to_column(timestamp).cast("date")


def week_start(timestamp: Column | str) -> Column:
    """Return the Monday of the timestamp's week, as a date."""
    return trunc(calendar_date(timestamp), "week")


def month_start(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's month, as a date."""
    return trunc(calendar_date(timestamp), "month")


def monday_on_or_after(timestamp: Column | str) -> Column:
    """Return the first Monday that starts (00:00) at or after the timestamp."""
    return date_add(
        week_start(_to_column(timestamp) - expr("INTERVAL 1 MICROSECOND")), 7
    )


def epoch_hour(timestamp: Column | str) -> Column:
    """Return the number of whole hours since the Unix epoch."""
    return unix_date(calendar_date(timestamp)).cast("long") * 24 + hour(timestamp)


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Count the hour boundaries crossed: 10:59 to 11:01 is 1, and 10:01 to 10:59 is 0."""
    return epoch_hour(end) - epoch_hour(start)
