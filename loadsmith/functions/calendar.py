"""Calendar parts of a zone-less timestamp, as model features.

All parts are read from the wall time as written (``TIMESTAMP_NTZ``), so they
are UTC parts for UTC data whatever the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadsmith.spec import with_checked_column


def year_of(ts: Column) -> Column:
    return F.year(ts)


def hour_of(ts: Column) -> Column:
    return F.hour(ts)


def month_of(ts: Column) -> Column:
    return F.month(ts)


def day_of_week(ts: Column) -> Column:
    """Monday 0 to Sunday 6 (``weekday``; Spark's ``dayofweek`` starts Sunday at 1)."""
    return F.weekday(ts)


def is_weekend(ts: Column) -> Column:
    """1 on Saturday and Sunday, else 0; also 0 for a missing timestamp."""
    return F.when(F.weekday(ts) >= 5, F.lit(1)).otherwise(F.lit(0))


def add_year(df: DataFrame, time_col: str = "DateUTC", name: str = "year") -> DataFrame:
    """Add the calendar year, replacing a column of exactly that name."""
    return with_checked_column(df, name, year_of(F.col(time_col)))


def add_calendar(df: DataFrame, time_col: str = "DateUTC") -> DataFrame:
    """Add ``Hour``, ``DayOfWeek``, ``Month`` and ``IsWeekend``."""
    ts = F.col(time_col)
    for name, col in (
        ("Hour", hour_of(ts)),
        ("DayOfWeek", day_of_week(ts)),
        ("Month", month_of(ts)),
        ("IsWeekend", is_weekend(ts)),
    ):
        df = with_checked_column(df, name, col)
    return df
