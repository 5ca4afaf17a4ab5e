"""Date parsing and calendar arithmetic, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    date_add,
    datediff,
    expr,
    hour,
    lit,
    make_dt_interval,
    month,
    sequence,
    transform,
    trunc,
    unix_micros,
    when,
    year,
)

from salesmill.functions.columns import ColumnOrName, as_column


def looks_like_iso_date(text: ColumnOrName) -> Column:
    """Check for the yyyy-MM-dd pattern in ASCII digits, without validating the date."""
    return as_column(text).rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z")


def iso_date(text: ColumnOrName) -> Column:
    """Parse a strict yyyy-MM-dd date or return null, regardless of ANSI and parser settings."""
    text = as_column(text).cast("string")
    return when(
        looks_like_iso_date(text) & ~text.startswith("0000"), text.try_cast("date")
    )


def year_and_month(date: ColumnOrName, prefix: str) -> list[Column]:
    """Return the grouping columns ``<prefix>_year`` and ``<prefix>_month``."""
    return [year(date).alias(f"{prefix}_year"), month(date).alias(f"{prefix}_month")]


def month_start(date: ColumnOrName) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date, "month")


def month_number(date: ColumnOrName) -> Column:
    """Return the number of months since year 0, for calendar-month differences."""
    return year(date) * 12 + month(date) - 1


def date_sequence(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return an array of dates from ``start`` to ``end``, inclusive."""
    offsets = sequence(lit(0), datediff(end, start))
    return transform(offsets, lambda offset: date_add(start, offset))


def month_sequence(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return an array of month starts from ``start`` (must be a month start) through ``end``."""
    offsets = sequence(lit(0), month_number(end) - month_number(start))
    return transform(offsets, lambda offset: add_months(start, offset))


def hour_start(stamp: ColumnOrName) -> Column:
    """Truncate a TIMESTAMP_NTZ to the hour. ``date_trunc`` would apply the session time zone."""
    midnight = as_column(stamp).cast("date").cast("timestamp_ntz")
    return midnight + make_dt_interval(hours=hour(stamp))


def to_utc_timestamp_ntz(timestamp: ColumnOrName) -> Column:
    """Convert a time-zone-aware timestamp to a TIMESTAMP_NTZ in UTC."""
    epoch = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return epoch + unix_micros(timestamp) * expr("INTERVAL 1 MICROSECOND")
