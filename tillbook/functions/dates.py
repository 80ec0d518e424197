"""Calendar arithmetic. A month is always represented by its first day."""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, lit, trunc


def truncate_to_month(date_col: Column | str) -> Column:
    return trunc(date_col, "month")


def calendar_months_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of calendar months from `start` to `end`, ignoring the day of month."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def shift_month(base_date: date, months: int) -> date:
    """Add `months` to `base_date` and return the first day of the resulting month."""
    year, month = divmod(base_date.year * 12 + base_date.month - 1 + months, 12)
    return date(year, month + 1, 1)


def timestamp_ntz_literal(timestamp: datetime | None) -> Column:
    """Build a literal to compare with `load_at`, independent of system and session time zones."""
    return lit(timestamp.isoformat() if timestamp else None).cast("timestamp_ntz")


def is_late_arrival(grace_days: int = 7) -> Column:
    """Check whether `invoice_date` is more than `grace_days` before the date of `load_at`."""
    return datediff(col("load_at").cast("date"), "invoice_date") > grace_days
