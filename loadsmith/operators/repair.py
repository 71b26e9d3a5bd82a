"""The cleaning repair: blank dropouts and spikes, then fill every gap.

Per series, in series order:

1. NaN and exact zeros (also ``-0.0``) become missing (sensor dropouts).
2. ``m`` is the exact median of the known, finite values among the 2 rows
   before, the row and the 2 after (computed once, so a spike is part of its
   own window and missing rows still occupy slots).
3. A known value is flagged when ``m == 0`` or ``|v - m| > t * |m|`` and is
   blanked.
4. Each missing value is interpolated by position between the nearest known
   values before and after, else takes the next known value, else the
   previous one, else stays missing.

All steps are built-in window expressions over one :class:`SeriesSpec`
window: a single hash exchange on the series key and a single sort; the
Window operators are stacked on that order.  Rows outside any series get a
null value and are never flagged.  When the input already carries the
series salt (:meth:`SeriesSpec.with_salt`), it is kept, so that later window
steps over the same series (features, further passes) reuse the exchange.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from loadsmith.functions.tokens import finite_or_null, nan_to_null
from loadsmith.operators import windows as W
from loadsmith.operators.wide_median import NARROW_ROWS, add_wide_median
from loadsmith.spec import DEFAULT_SPEC, SALT, SeriesSpec

CLEAN_THRESHOLD = 0.60
AUDIT_THRESHOLD = 0.95
MEDIAN_WINDOW = 5

# Working column names, exposed by ``repair_columns``.
ORIGINAL = "Original_Value"
MEDIAN = "rolling_median"
DEVIATION = "Deviation"
FLAG = "is_flagged"
CHANGED = "is_changed"

_P = "__pos"
_V0 = "__v0"
_FINITE = "__finite"
_MASKED = "__masked"
_ANCHOR = "__anchor"
_LEFT = "__left"
_RIGHT = "__right"


def zero_to_null(col: Column) -> Column:
    """NaN and exact zero (``0.0`` and ``-0.0``) become null; negatives stay."""
    return F.when(nan_to_null(col) != 0, col)


def fill_expression(masked: Column, position: Column, left: Column, right: Column) -> Column:
    """Linear between neighbours, else next known, else previous known."""
    return F.coalesce(masked, W.interpolate_between(position, left, right), right["v"], left["v"])


def add_median(x: DataFrame, spec: SeriesSpec, w: WindowSpec, window: int, position: str) -> DataFrame:
    """Add the median of the finite values around each row, by the way that suits the window's width."""
    if window <= NARROW_ROWS:
        return W.add_centered_median(x, finite_or_null(F.col(_V0)), w, MEDIAN, window // 2)
    x = x.withColumn(_FINITE, finite_or_null(F.col(_V0)))
    return add_wide_median(x, _FINITE, position, MEDIAN, window // 2, spec).drop(_FINITE)


def repair_columns(
    df: DataFrame,
    spec: SeriesSpec = DEFAULT_SPEC,
    threshold: float = CLEAN_THRESHOLD,
    window: int = MEDIAN_WINDOW,
) -> DataFrame:
    """All input columns plus the repair's working columns.

    Adds ``Original_Value`` (input, NaN as null), ``rolling_median``,
    ``Deviation``, ``is_flagged`` and ``is_changed`` and replaces the value
    column with the repaired value.  Unused columns are pruned by Catalyst,
    so callers simply select what they need.
    """
    if window < 1 or window % 2 == 0:
        raise ValueError("the median window must be an odd number of rows")
    w = spec.window()
    inside = spec.in_series()
    v = F.col(spec.value)
    keep_salt = SALT in df.columns
    x = (
        spec.with_salt(df)
        .withColumn(ORIGINAL, nan_to_null(v))
        .withColumn(_V0, F.when(inside, zero_to_null(v)))
        .withColumn(_P, F.row_number().over(w))
    )
    x = add_median(x, spec, w, window, _P)
    out = (
        x.withColumn(DEVIATION, W.relative_deviation(F.col(_V0), F.col(MEDIAN)))
        .withColumn(FLAG, W.anomaly_flag(F.col(_V0), F.col(MEDIAN), threshold))
        .withColumn(_MASKED, F.when(~F.col(FLAG), F.col(_V0)))
        .withColumn(_ANCHOR, W.anchor(F.col(_P), F.col(_MASKED)))
        .withColumn(_LEFT, W.previous_anchor(F.col(_ANCHOR), w))
        .withColumn(_RIGHT, W.next_anchor(_ANCHOR, w))
        .withColumn(spec.value, fill_expression(F.col(_MASKED), F.col(_P), F.col(_LEFT), F.col(_RIGHT)))
        .withColumn(CHANGED, ~F.col(ORIGINAL).eqNullSafe(F.col(spec.value)))
    )
    helpers = [_P, _V0, _MASKED, _ANCHOR, _LEFT, _RIGHT] + ([] if keep_salt else [SALT])
    return out.drop(*helpers)


def repair(
    df: DataFrame,
    spec: SeriesSpec = DEFAULT_SPEC,
    threshold: float = CLEAN_THRESHOLD,
    window: int = MEDIAN_WINDOW,
) -> DataFrame:
    """Every input row and column, with the value column repaired."""
    return repair_columns(df, spec, threshold, window).select(*df.columns)


def masked_values(
    df: DataFrame,
    spec: SeriesSpec = DEFAULT_SPEC,
    threshold: float = CLEAN_THRESHOLD,
    window: int = MEDIAN_WINDOW,
) -> DataFrame:
    """The gapped series the fill step repairs: zeros, NaN and flagged values blanked."""
    w = spec.window()
    inside = spec.in_series()
    v0 = F.when(inside, zero_to_null(F.col(spec.value)))
    keep_salt = SALT in df.columns
    x = spec.with_salt(df).withColumn(_V0, v0).withColumn(_P, F.row_number().over(w))
    x = add_median(x, spec, w, window, _P).drop(_P)
    flag = W.anomaly_flag(F.col(_V0), F.col(MEDIAN), threshold)
    out = x.withColumn(spec.value, F.when(~flag, F.col(_V0))).drop(_V0, MEDIAN)
    return out if keep_salt else out.drop(SALT)


def summary_counts(repaired: DataFrame) -> DataFrame:
    """One row: ``flagged_rows`` and ``changed_rows`` of a ``repair_columns`` result."""
    return repaired.agg(
        F.count_if(F.col(FLAG)).alias("flagged_rows"),
        F.count_if(F.col(CHANGED)).alias("changed_rows"),
    )


def counts_by_series(repaired: DataFrame, spec: SeriesSpec = DEFAULT_SPEC, by: tuple[str, ...] = ()) -> DataFrame:
    """Per-series (and per ``by`` column) quality counts of a ``repair_columns`` result.

    Rows outside any series are left out; the aggregation is partial on the
    map side, so only one small row per series and task is shuffled.
    """
    missing = F.col(ORIGINAL).isNull() | (F.col(ORIGINAL) == 0)
    return (
        repaired.where(spec.in_series())
        .groupBy(*spec.keys, *by)
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(missing).alias("missing_rows"),
            F.count_if(F.col(FLAG)).alias("flagged_rows"),
            F.count_if(F.col(CHANGED)).alias("changed_rows"),
            F.count_if(F.col(spec.value).isNull()).alias("unfilled_rows"),
        )
    )
