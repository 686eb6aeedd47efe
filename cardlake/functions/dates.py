"""Date parsing, date truncation and audit columns."""

from collections.abc import Collection
from datetime import date, datetime, time

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, trunc, try_to_date, unix_date, when

ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_date(text: Column, pattern: str | None = None) -> Column:
    """Parse text as a date, returning null if invalid. The default format is strict ``yyyy-MM-dd``.

    A plain cast would also accept a bare year, padding and a trailing time, hiding data quality issues.
    """
    text = text.cast("string")
    if pattern is not None:
        return try_to_date(text, pattern)
    return when(text.rlike(ISO_DATE_PATTERN), text.try_cast("date"))


def truncate_to_month(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date_col, "month")


def is_in_dates(date_col: str, dates: Collection[date | None]) -> Column:
    """Check whether the column's value is in ``dates``. A None entry matches null."""
    non_null_dates = [day for day in dates if day is not None]
    if all(day.year > 1582 for day in non_null_dates):
        is_match = col(date_col).isin(non_null_dates)
    else:
        # Compare epoch days: a typo can produce a pre-Gregorian date, which literals and scan filters distort.
        is_match = unix_date(date_col).isin(
            [(day - date(1970, 1, 1)).days for day in non_null_dates]
        )
    return is_match | col(date_col).isNull() if None in dates else is_match


def start_of_day(day: date) -> datetime:
    """Return midnight at the start of the given day."""
    return datetime.combine(day, time.min)


def build_audit_columns(loaded_at: datetime) -> dict[str, Column]:
    """Build a run's ``load_date`` and ``load_timestamp`` columns as timezone-naive wall-clock values."""
    load_timestamp = lit(loaded_at.replace(tzinfo=None).isoformat()).cast(
        "timestamp_ntz"
    )
    return {"load_date": load_timestamp.cast("date"), "load_timestamp": load_timestamp}
