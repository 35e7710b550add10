"""Date helpers for TIMESTAMP_NTZ values. None of them depend on the session time zone."""

from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

UNDATED = "undated"
# Length of the prefix of an ISO date (e.g. 2024-03-31) that identifies each period.
_LABEL_LENGTHS = {"year": 4, "month": 7, "day": 10}


def timestamp_literal(timestamp: str | date) -> Column:
    """Return a TIMESTAMP_NTZ literal. A date is interpreted as midnight."""
    return F.lit(str(timestamp)).cast("timestamp_ntz")


def utc_now() -> Column:
    """Return the current UTC timestamp as a literal, constant across tasks and retries."""
    return timestamp_literal(datetime.now(UTC).replace(tzinfo=None))


def truncate_to_month(timestamp: Column | str) -> Column:
    """Return the first day of the month."""
    return F.trunc(F.to_date(timestamp), "month")


def period_label(timestamp: Column | str, period: str = "month") -> Column:
    """Return the year, month or day label, such as ``2024-03``, or ``undated`` for null."""
    date_str = F.to_date(timestamp).cast("string")
    return F.coalesce(F.substring(date_str, 1, _LABEL_LENGTHS[period]), F.lit(UNDATED))


def format_period_label(day: date | None, period: str) -> str:
    """Format a Python date the same way as ``period_label``."""
    return day.isoformat()[: _LABEL_LENGTHS[period]] if day else UNDATED
