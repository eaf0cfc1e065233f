"""Date and timestamp expressions that are independent of the session time zone."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_format,
    date_sub,
    dayofmonth,
    lit,
    make_ym_interval,
    month,
    quarter,
    timestamp_add,
    weekday,
    weekofyear,
    year,
)

from listenlake.functions.numbers import floor_to, integer_divide

MICROSECOND = timedelta(microseconds=1)
_EPOCH = datetime(1970, 1, 1)


def timestamp(value: datetime) -> Column:
    """Return a `timestamp_ntz` literal."""
    return lit(value.isoformat(" ")).cast("timestamp_ntz")


def subtract_months(ts: Column, months: int) -> Column:
    """Subtract calendar months, preserving the time of day. 31 March minus one month is the last day of February."""
    return ts - make_ym_interval(lit(0), lit(months))


def month_key(ts: Column | str) -> Column:
    """Return the month as a YYYYMM integer."""
    return year(ts) * 100 + month(ts)


def date_key(ts: Column | str) -> Column:
    """Return the date as a YYYYMMDD integer."""
    return month_key(ts) * 100 + dayofmonth(ts)


def month_start(ts: Column) -> Column:
    """Return the first day of the month."""
    date_col = ts.cast("date")
    return date_sub(date_col, dayofmonth(date_col) - 1)


def to_micros(ts: Column) -> Column:
    """Convert to epoch microseconds, which support Parquet predicate pushdown, unlike `timestamp_ntz`."""
    return integer_divide(ts - timestamp(_EPOCH), lit(MICROSECOND))


def from_micros(micros: Column) -> Column:
    return timestamp_add("MICROSECOND", micros, timestamp(_EPOCH))


def floor_time(ts: Column, step: timedelta) -> Column:
    """Round a timestamp down to a multiple of `step`."""
    return from_micros(floor_to(to_micros(ts), step // MICROSECOND))


def calendar_columns(date_col: Column) -> list[Column]:
    """Return date dimension columns: ISO weekday and week, English names, calendar month, quarter and year."""
    day_of_week = weekday(date_col) + 1
    return [
        date_key(date_col).alias("date_key"),
        date_col.alias("full_date"),
        day_of_week.cast("smallint").alias("day_of_week"),
        date_format(date_col, "EEEE").alias("day_name"),
        weekofyear(date_col).cast("smallint").alias("week_of_year"),
        month(date_col).cast("smallint").alias("month_number"),
        date_format(date_col, "MMMM").alias("month_name"),
        quarter(date_col).cast("smallint").alias("quarter_number"),
        year(date_col).cast("smallint").alias("year_number"),
        (day_of_week >= 6).alias("is_weekend"),
    ]
