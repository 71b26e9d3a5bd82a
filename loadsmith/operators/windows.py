"""Position-based window operators over one series window.

Every operator here counts rows, not hours, and uses only offset functions
(``lag``/``lead``) or bounded row frames, so all of them share one hash
exchange and one sort when they use the same :class:`SeriesSpec` window.
None of them uses a frame ending at ``unboundedFollowing`` (quadratic in
Spark): the next known value is ``lead ... IGNORE NULLS``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import Window
from pyspark.sql import functions as F

INF = float("inf")


def add_centered_median(df: DataFrame, value: Column, w: WindowSpec, out: str, half: int = 2) -> DataFrame:
    """Add ``out``: the exact median of the non-null values among ``half`` rows
    each side and the row.

    The frame shrinks at series ends; an even count averages the middle two
    (``0.5 * a + 0.5 * b``, the form of Spark's exact ``percentile``).  The
    neighbours come from ``lag``/``lead`` (offset frames, no per-row
    re-aggregation) and are sorted as a small array in generated code.
    """
    names = [f"__slot{i}" for i in range(2 * half + 1)]
    offsets = list(range(-half, half + 1))
    slot_cols = [
        (F.lag(value, -k).over(w) if k < 0 else F.lead(value, k).over(w) if k > 0 else value).alias(n)
        for n, k in zip(names, offsets)
    ]
    x = df.select("*", *slot_cols)
    slots = [F.col(n) for n in names]
    size = len(slots)
    known = slots[0].isNotNull().cast("int")
    for s in slots[1:]:
        known = known + s.isNotNull().cast("int")
    x = x.withColumn("__known", known).withColumn("__sorted", F.sort_array(F.array(*slots), asc=True))
    k = F.col("__known")
    first = F.lit(size) - k  # 0-based index of the smallest known value (nulls sort first)
    lo = F.get(F.col("__sorted"), first + F.floor((k - 1) / 2).cast("int"))
    hi = F.get(F.col("__sorted"), first + F.floor(k / 2).cast("int"))
    median = F.when(k == 0, F.lit(None).cast("double")).when(k % 2 == 1, lo).otherwise(
        F.lit(0.5) * lo + F.lit(0.5) * hi
    )
    return x.withColumn(out, median).drop(*names, "__known", "__sorted")


def relative_deviation(value: Column, median: Column) -> Column:
    """``(v - m) / m``; signed infinity when ``m`` is 0; null when either is null."""
    return F.when(value.isNull() | median.isNull(), F.lit(None).cast("double")).when(
        median == 0, F.when(value > 0, F.lit(INF)).otherwise(F.lit(-INF))
    ).otherwise((value - median) / median)


def anomaly_flag(value: Column, median: Column, threshold: float) -> Column:
    """Never-null flag: ``m == 0`` or ``|v - m| > threshold * |m|`` (strict)."""
    cond = median.isNotNull() & value.isNotNull() & (
        (median == 0) | (F.abs(value - median) > F.lit(float(threshold)) * F.abs(median))
    )
    return F.coalesce(cond, F.lit(False))


def lag_value(col: Column, w: WindowSpec, k: int) -> Column:
    return F.lag(col, k).over(w)


def trailing_mean(col: Column, w: WindowSpec, rows: int = 24, include_current: bool = True) -> Column:
    """Mean of the finite non-null values among the row and the ``rows - 1`` before,
    or, with ``include_current=False``, among the ``rows`` before the row."""
    finite = F.when(F.abs(col) < F.lit(INF), col)
    if include_current:
        return F.avg(finite).over(w.rowsBetween(-(rows - 1), Window.currentRow))
    return F.avg(finite).over(w.rowsBetween(-rows, -1))


def anchor(position: Column, value: Column) -> Column:
    """``struct(p, v)`` where the value is known, else null."""
    return F.when(value.isNotNull(), F.struct(position.alias("p"), value.alias("v")))


def previous_anchor(anchor_col: Column, w: WindowSpec) -> Column:
    """Last known anchor at or before the row (running frame, linear time)."""
    return F.last(anchor_col, ignorenulls=True).over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def next_anchor(anchor_name: str, w: WindowSpec) -> Column:
    """First known anchor strictly after the row: ``lead(a) IGNORE NULLS``."""
    return F.expr(f"lead(`{anchor_name}`) IGNORE NULLS").over(w)


def interpolate_between(position: Column, left: Column, right: Column) -> Column:
    """Straight line by position between two anchors, in NumPy's order of operations."""
    slope = (right["v"] - left["v"]) / (right["p"] - left["p"]).cast("double")
    return F.when(left.isNotNull() & right.isNotNull(), slope * (position - left["p"]).cast("double") + left["v"])
