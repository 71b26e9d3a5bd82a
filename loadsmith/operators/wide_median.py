"""Centred medians over windows of many rows.

A narrow window is sorted anew for every row (:func:`loadsmith.operators.windows.add_centered_median`).
Over a week or a month of rows that would cost hundreds of columns and a long sort per
row.  Here each series is cut into blocks of equal row count, and every block slides an
ordered structure over its rows that takes one value in and one out per step, so the cost
per row grows only with the logarithm of the window.  Neighbouring blocks lend the rows
next to their borders; these copies carry the value alone.
"""

from __future__ import annotations

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadsmith.spec import DEFAULT_SPEC, SeriesSpec

#: Windows of more rows than this are worth the extra shuffle.
NARROW_ROWS = 25
BLOCK_ROWS = 8192

_GROUP = "__median_block"
_OWN = "__median_own"


def _slide(name: str, position: str, out: str, half: int, columns: list[str]):
    def run(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by(position)
        values = rows.column(name).to_pandas().astype("float64")
        medians = values.rolling(2 * half + 1, center=True, min_periods=1).median()
        found = rows.append_column(out, pa.array(pd.Series(medians), pa.float64(), from_pandas=True))
        return found.filter(pc.field(_OWN)).select([*columns, out])

    return run


def add_wide_median(df: DataFrame, value: str, position: str, out: str, half: int, spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    """Add ``out``: the exact median of the non-null ``value`` among ``half`` rows each side and the row.

    ``position`` numbers the rows of each series without gaps, from any start.  ``value`` must be
    finite or null, and null for rows outside any series.  Frames shrink at the ends of a series,
    and an even count averages the middle two.
    """
    size = max(BLOCK_ROWS, half)
    block, at = F.floor(F.col(position) / size).cast("long"), F.pmod(F.col(position), F.lit(size))
    # rows outside any series need no neighbours and are spread
    loose = F.pmod(F.xxhash64(*spec.tiebreaks), F.lit(1 << 16))
    near = F.array(F.lit(0), F.when(at < half, -1), F.when(at >= size - half, 1))
    steps = F.when(spec.in_series(), F.filter(near, lambda s: s.isNotNull())).otherwise(F.array(F.lit(0)))
    needed = {value, position, *spec.keys}
    lent = df.withColumn("__step", F.explode(steps)).withColumn(_OWN, F.col("__step") == 0)
    lent = lent.select(
        *(F.col(c) if c in needed else F.when(F.col(_OWN), F.col(c)).alias(c) for c in df.columns),
        _OWN,
        F.when(spec.in_series(), block + F.col("__step")).otherwise(loose).alias(_GROUP),
    )
    schema = T.StructType([*(T.StructField(f.name, f.dataType) for f in df.schema), T.StructField(out, T.DoubleType())])
    return lent.groupBy(*spec.keys, _GROUP).applyInArrow(_slide(value, position, out, half, df.columns), schema)
