"""Missing-value tokens of delimited text extracts.

The extracts mark a missing field with any of the tokens below (the default
missing-value list of the common Python CSV reader).  Spark's CSV reader takes
a single ``nullValue``, so text columns are read as strings and mapped here.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field texts that mean "missing", matched exactly (case and spaces count).
MISSING_TOKENS = (
    "", "NA", "N/A", "n/a", "#N/A", "#N/A N/A", "#NA", "<NA>", "NULL", "null", "None",
    "NaN", "nan", "-NaN", "-nan", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)


def null_if_missing(col: Column, tokens: tuple[str, ...] = MISSING_TOKENS) -> Column:
    """The text itself, or null when it is one of the missing tokens."""
    return F.when(~col.isin(*tokens), col)


def nan_to_null(col: Column) -> Column:
    """Doubles: NaN becomes null; every other value, zeros included, stays."""
    return F.when(~F.isnan(col), col)


def finite_or_null(col: Column) -> Column:
    """Doubles: only finite values survive; NaN, infinities and null give null."""
    return F.when(F.abs(col) < F.lit(float("inf")), col)


def fail_if(cond: Column, message: str, value: Column) -> Column:
    """``value``, but the job fails on any row where ``cond`` holds.

    Independent of the session's ANSI setting, so bad input always stops the
    job instead of turning into a silent null.
    """
    return F.when(cond, F.raise_error(F.lit(message))).otherwise(value)
