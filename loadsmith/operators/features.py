"""Model features of a repaired series: calendar parts, lags and a trailing mean.

Lags and the mean count rows, not hours: absent hours are not inserted, so
after one absent hour ``Load_Lag_24h`` is 25 hours old.  The trailing mean
includes the current row, so a model predicting the value from it sees part
of its own target; :func:`add_features` keeps this as the default because the
feature table is defined that way, and ``include_current=False`` gives the
leakage-free variant.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadsmith.functions.calendar import add_calendar
from loadsmith.functions.tokens import nan_to_null
from loadsmith.operators import windows as W
from loadsmith.spec import DEFAULT_SPEC, SALT, SeriesSpec, with_checked_column

CALENDAR_COLUMNS = ("Hour", "DayOfWeek", "Month", "IsWeekend")
DEFAULT_LAGS = (1, 24)
DEFAULT_MEAN_ROWS = 24


def lag_name(k: int) -> str:
    return f"Load_Lag_{k}h"


def mean_name(rows: int) -> str:
    return f"Rolling_Mean_{rows}h"


def feature_columns(lags=DEFAULT_LAGS, mean_rows: int = DEFAULT_MEAN_ROWS) -> list[str]:
    return [*CALENDAR_COLUMNS, *(lag_name(k) for k in lags), mean_name(mean_rows)]


def add_history(
    df: DataFrame,
    spec: SeriesSpec = DEFAULT_SPEC,
    lags=DEFAULT_LAGS,
    mean_rows: int = DEFAULT_MEAN_ROWS,
    include_current: bool = True,
) -> DataFrame:
    """Add lag and trailing-mean columns of the value; null outside any series."""
    w = spec.window()
    inside = spec.in_series()
    v = nan_to_null(F.col(spec.value))
    salted = SALT not in df.columns
    df = spec.with_salt(df)
    for k in lags:
        df = with_checked_column(df, lag_name(k), F.when(inside, W.lag_value(v, w, k)))
    mean = W.trailing_mean(v, w, mean_rows, include_current)
    df = with_checked_column(df, mean_name(mean_rows), F.when(inside, mean))
    return df.drop(SALT) if salted else df


def add_features(
    df: DataFrame,
    spec: SeriesSpec = DEFAULT_SPEC,
    lags=DEFAULT_LAGS,
    mean_rows: int = DEFAULT_MEAN_ROWS,
    include_current: bool = True,
) -> DataFrame:
    """Calendar parts of the time column plus lags and the trailing mean."""
    return add_history(add_calendar(df, spec.time), spec, lags, mean_rows, include_current)


def drop_incomplete(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Drop rows with a null or NaN in any of ``columns`` (default: all).

    Run it after the windows: it removes the warm-up rows of every series, a
    row with a missing value together with the next row and the row 24 later,
    and any row with a gap in an unrelated column.
    """
    return df.dropna(how="any", subset=columns)

