"""Date and time helpers. Timestamps are naive UTC and independent of the session time zone."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from askhouse.functions.names import as_column

# Month labels for the trends table, in calendar order.
SPANISH_MONTHS = (
    "Enero",
    "Febrero",
    "Marzo",
    "Abril",
    "Mayo",
    "Junio",
    "Julio",
    "Agosto",
    "Septiembre",
    "Octubre",
    "Noviembre",
    "Diciembre",
)


def utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)


def timestamp_literal(value: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal, converting timezone-aware values to UTC first."""
    if value.tzinfo is not None:
        value = value.astimezone(UTC).replace(tzinfo=None)
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def day_of(timestamp: Column | str) -> Column:
    return as_column(timestamp).cast("date")


def month_start(timestamp: Column | str) -> Column:
    return F.trunc(day_of(timestamp), "month")


def month_index(timestamp: Column | str) -> Column:
    """Return a sequential index that increments by one per calendar month."""
    return F.year(timestamp) * 12 + F.month(timestamp)


def hour_index(timestamp: Column | str) -> Column:
    """Return the number of whole hours since the Unix epoch."""
    return F.unix_date(day_of(timestamp)) * 24 + F.hour(timestamp)


def month_name(month: Column | str, names: Sequence[str] = SPANISH_MONTHS) -> Column:
    """Return the name for a month number (1 to 12), or null if it is out of range."""
    month_number = as_column(month)
    return F.when(
        month_number.between(1, len(names)),
        F.element_at(F.lit(list(names)), month_number),
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional seconds."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)").cast("double")
