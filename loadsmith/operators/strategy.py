"""Choose between per-series and per-block execution of the series windows.

Per-series windows need one shuffle and are the fastest plan while every
series fits comfortably in one task.  When the longest series has more than
1,000,000 rows, the windows run per time block instead
(:mod:`loadsmith.operators.blocked`), so no task grows with a series.
``spark.loadsmith.maxSeriesRows`` sets another limit, and ``spark.loadsmith.seriesStrategy`` forces
``series`` or ``blocked``.  The check is a single aggregation over the key
columns, partial on the map side, of which two numbers reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadsmith.operators import blocked as B
from loadsmith.operators import features as FT
from loadsmith.operators import repair as R
from loadsmith.operators.fill import fill
from loadsmith.spec import DEFAULT_SPEC, ROWS_PER_TASK, SALT, SeriesSpec

MAX_SERIES_ROWS_CONF = "spark.loadsmith.maxSeriesRows"
BLOCK_HOURS_CONF = "spark.loadsmith.blockHours"
STRATEGY_CONF = "spark.loadsmith.seriesStrategy"
MAX_SERIES_ROWS = 1_000_000


def series_sizes(df: DataFrame, spec: SeriesSpec = DEFAULT_SPEC) -> tuple[int, int]:
    """Rows of the longest series and rows in total."""
    # Key-less groups are ignored by a conditional maximum rather than a filter:
    # a filter on the keys would be pushed below the aggregation and into
    # (re-evaluating) whatever expression produced the key columns.
    counts = df.groupBy(*spec.keys).count()
    row = counts.agg(
        F.max(F.when(spec.in_series(), F.col("count"))).alias("m"), F.sum("count").alias("n")
    ).first()
    return int(row["m"] or 0), int(row["n"] or 0)


def longest_series(df: DataFrame, spec: SeriesSpec = DEFAULT_SPEC) -> int:
    return series_sizes(df, spec)[0]


def choose(df: DataFrame, spec: SeriesSpec = DEFAULT_SPEC) -> str:
    """``"series"`` or ``"blocked"``, from the session setting or the data."""
    return _plan(df, spec)[0]


def _plan(df: DataFrame, spec: SeriesSpec) -> tuple[str, int]:
    """The strategy, and the number of rows if it was counted for that."""
    conf = df.sparkSession.conf
    strategy = conf.get(STRATEGY_CONF, "auto")
    if strategy in ("series", "blocked"):
        return strategy, 0
    longest, rows = series_sizes(df, spec)
    limit = int(conf.get(MAX_SERIES_ROWS_CONF, str(MAX_SERIES_ROWS)))
    return "blocked" if longest > limit else "series", rows


def _by_series(df: DataFrame, spec: SeriesSpec, rows: int, add) -> DataFrame:
    """``add`` applied to ``df``, whose series go to more tasks than usual if they need them."""
    if SALT in df.columns or rows <= ROWS_PER_TASK * df.sparkSession.sparkContext.defaultParallelism:
        return add(df)
    return add(spec.in_tasks(spec.with_salt(df), rows)).drop(SALT)


def _block_hours(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(BLOCK_HOURS_CONF, str(B.DEFAULT_BLOCK_HOURS)))


def repair_columns_at_scale(
    df: DataFrame,
    spec: SeriesSpec = DEFAULT_SPEC,
    threshold: float = R.CLEAN_THRESHOLD,
    window: int = R.MEDIAN_WINDOW,
    strategy: str | None = None,
) -> DataFrame:
    """``repair_columns`` with the execution strategy chosen for the data."""
    how, rows = (strategy, 0) if strategy else _plan(df, spec)
    if how == "blocked":
        return B.repair_columns_blocked(df, spec, threshold, window, _block_hours(df))
    return _by_series(df, spec, rows, lambda x: R.repair_columns(x, spec, threshold, window))


def masked_values_at_scale(df: DataFrame, spec: SeriesSpec = DEFAULT_SPEC, threshold: float = R.CLEAN_THRESHOLD) -> DataFrame:
    """``masked_values`` with the execution strategy chosen for the data."""
    if choose(df, spec) == "series":
        return R.masked_values(df, spec, threshold)
    repaired = B.repair_columns_blocked(df, spec, threshold, block_hours=_block_hours(df))
    known = F.when(spec.in_series() & ~F.col(R.FLAG), R.zero_to_null(F.col(R.ORIGINAL)))
    return repaired.withColumn(spec.value, known).select(*df.columns)


def fill_at_scale(df: DataFrame, method: str = "gaps", spec: SeriesSpec = DEFAULT_SPEC, output: str = "Value_filled") -> DataFrame:
    """``fill`` with the execution strategy chosen for the data."""
    if choose(df, spec) == "series":
        return fill(df, method, spec, output)
    return B.fill_blocked(df, method, spec, output, _block_hours(df))


def add_history_at_scale(
    df: DataFrame,
    spec: SeriesSpec = DEFAULT_SPEC,
    lags=FT.DEFAULT_LAGS,
    mean_rows: int = FT.DEFAULT_MEAN_ROWS,
    strategy: str | None = None,
    include_current: bool = True,
) -> DataFrame:
    """``add_history`` with the execution strategy chosen for the data."""
    how, rows = (strategy, 0) if strategy else _plan(df, spec)
    if how == "blocked":
        return B.add_history_blocked(df, spec, lags, mean_rows, _block_hours(df), include_current)
    return _by_series(df, spec, rows, lambda x: FT.add_history(x, spec, lags, mean_rows, include_current))
