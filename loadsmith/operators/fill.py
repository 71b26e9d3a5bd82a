"""Gap filling per series, by row position.

``interpolate_linear`` fills inner gaps on straight lines and carries the last
value over trailing gaps (leading gaps stay open); ``backward_fill`` and
``forward_fill`` take the next or previous known value; ``fill_gaps`` is the
cleaning job's combination: linear inside, the nearest known value at edges.
All run in linear time on one series window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadsmith.functions.tokens import nan_to_null
from loadsmith.operators import windows as W
from loadsmith.spec import DEFAULT_SPEC, SALT, SeriesSpec

METHODS = ("linear", "backward", "forward", "gaps")

_P = "__pos"
_A = "__anchor"
_L = "__left"
_R = "__right"


def filled_value(method: str, known: Column, position: Column, left: Column, right: Column) -> Column:
    """The value of a row from its own and the nearest known ones on either side."""
    if method not in METHODS:
        raise ValueError(f"unknown fill method {method!r}; expected one of {METHODS}")
    if method == "backward":
        return F.coalesce(known, right["v"])
    if method == "forward":
        return F.coalesce(known, left["v"])
    line = W.interpolate_between(position, left, right)
    return F.coalesce(known, line, left["v"]) if method == "linear" else F.coalesce(known, line, right["v"], left["v"])


def fill(
    df: DataFrame,
    method: str = "gaps",
    spec: SeriesSpec = DEFAULT_SPEC,
    output: str = "Value_filled",
) -> DataFrame:
    """Add ``output``, the value column with its gaps filled by ``method``.

    The value column itself has NaN turned into null; zeros are values here.
    Rows outside any series get null.
    """
    w = spec.window()
    v = F.col(spec.value)
    keep_salt = SALT in df.columns
    x = spec.with_salt(df).withColumn(spec.value, nan_to_null(v)).withColumn(_P, F.row_number().over(w))
    x = x.withColumn(_A, F.when(spec.in_series(), W.anchor(F.col(_P), F.col(spec.value))))
    x = x.withColumn(_L, W.previous_anchor(F.col(_A), w)).withColumn(_R, W.next_anchor(_A, w))
    known = F.when(spec.in_series(), F.col(spec.value))
    filled = filled_value(method, known, F.col(_P), F.col(_L), F.col(_R))
    helpers = [_P, _A, _L, _R] + ([] if keep_salt else [SALT])
    return x.withColumn(output, filled).drop(*helpers)
