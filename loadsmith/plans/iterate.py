"""Repeat the cleaning repair until a pass changes nothing.

One repair pass is not idempotent: blanking a spike moves the neighbours'
medians, so a second pass can flag more.  ``clean_until_stable`` applies the
same repair to its own output until a pass changes no value (two missing
values count as equal), or up to ``max_passes``.

Later passes repair only the neighbourhoods that the one before can have
unsettled.  A row is blanked because of the two rows on either side.  Where a pass
blanked none of them, they are the same in the next one, which therefore keeps the
row.  Series are cut into cells of ``CELL_ROWS`` rows; neighbouring cells with
unsettled rows form a stretch, which the repair treats as a series of its own.  A
stretch ends in rows that are known to stay: they anchor its gaps, and what the
repair makes of its two outermost rows, whose neighbours are missing, is ignored.

The result of the first pass is written to the run folder once.  Values that later
passes change are kept beside it and laid over it.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadsmith.operators import repair as R
from loadsmith.operators.blocked import with_series_rows
from loadsmith.operators.strategy import choose, repair_columns_at_scale
from loadsmith.session import checkpoint_root, new_run_folder
from loadsmith.sources.tables import read_readings, table_path
from loadsmith.spec import DEFAULT_SPEC, SeriesSpec

log = logging.getLogger(__name__)

MAX_PASSES = 20
CELL_ROWS = 8
#: Rows on either side that decide whether a row is blanked.
_HALF = R.MEDIAN_WINDOW // 2
#: Blanked rows can spread by ``_HALF``; then follow an anchor and the outermost rows of the stretch.
_REACH = 2 * _HALF + 1

_ROW = "__row"
_CELL = "__cell"
_STRETCH = "__stretch"
_LAST_CELL = "__last_cell"
_BLANKED = "__blanked"
_LATER = "__later_value"


def clean_until_stable_table(
    df: DataFrame,
    work_dir: str,
    spec: SeriesSpec = DEFAULT_SPEC,
    threshold: float = R.CLEAN_THRESHOLD,
    max_passes: int = MAX_PASSES,
) -> tuple[DataFrame, int]:
    """Rows of ``df`` with the value after the last pass, and the passes run."""
    spark = df.sparkSession
    checkpoint_root(spark)
    cols = df.columns
    strategy = choose(df, spec)
    if strategy == "blocked":
        numbered = with_series_rows(df, spec, _ROW)
    else:
        numbered = spec.with_salt(df).withColumn(_ROW, F.row_number().over(spec.window()) - 1)
    repaired = repair_columns_at_scale(numbered, spec, threshold, strategy=strategy)
    _settle(repaired, cols, spec, F.lit(False)).write.parquet(f"{work_dir}/first_pass")
    first = current = spark.read.parquet(f"{work_dir}/first_pass")
    places = [*spec.keys, _ROW]
    later = current.where("false").select(*places, F.col(spec.value).alias(_LATER))
    value = F.coalesce(_LATER, spec.value)
    passes = 1
    while passes < max_passes and _changes(current, passes):
        stretches = _stretches(current.where(_BLANKED), spec)
        unsettled = first.select(*cols, _ROW, _cell(F.col(_ROW)).alias(_CELL)).join(stretches, [*spec.keys, _CELL])
        unsettled = unsettled.join(later, places, "left").withColumn(spec.value, value).drop(_LATER)

        within = SeriesSpec((*spec.keys, _STRETCH), spec.time, spec.value, spec.tiebreak)
        repaired = repair_columns_at_scale(unsettled, within, threshold)
        before = (F.col(_STRETCH) > 0) & (F.col(_ROW) < F.col(_STRETCH) * CELL_ROWS + _HALF)
        after = F.col(_ROW) >= (F.col(_LAST_CELL) + 1) * CELL_ROWS - _HALF
        current = _settle(repaired, cols, spec, before | after).checkpoint()
        passes += 1
        changed = current.where(R.CHANGED).select(*places, F.col(spec.value).alias(_LATER))
        later = later.join(changed, places, "left_anti").unionByName(changed).checkpoint()
    result = first.join(later, places, "left").withColumn(spec.value, value) if passes > 1 else first
    return result.select(*cols, F.lit(passes).cast("int").alias("passes")), passes


def _cell(row):
    return F.floor(row / CELL_ROWS).cast("long")


def _settle(repaired: DataFrame, cols: list[str], spec: SeriesSpec, keep) -> DataFrame:
    """The rows after a pass, and which it blanked; rows with ``keep`` have their old value.

    A value that is missing after a pass has no known one in its series and stays so.
    """
    blanked = R.zero_to_null(F.col(R.ORIGINAL)).isNull() | F.col(R.FLAG)
    value = F.when(keep, F.col(R.ORIGINAL)).otherwise(F.col(spec.value))
    return repaired.select(
        *(value.alias(c) if c == spec.value else F.col(c) for c in cols),
        _ROW,
        (~keep & blanked & F.col(spec.value).isNotNull()).alias(_BLANKED),
        (~keep & F.col(R.CHANGED)).alias(R.CHANGED),
    )


def _changes(current: DataFrame, passes: int) -> int:
    read, changed = current.agg(F.count("*"), F.count_if(R.CHANGED)).first()
    log.info("pass %d repaired %d rows and changed %d", passes, read, changed)
    return changed


def _stretches(blanked: DataFrame, spec: SeriesSpec) -> DataFrame:
    """Cells within ``_REACH`` rows of a blanked row, with the first and last cell of their stretch."""
    row = F.col(_ROW)
    near = F.sequence(_cell(F.greatest(row - _REACH, F.lit(0))), _cell(row + _REACH))
    cells = blanked.select(*spec.keys, F.explode(near).alias(_CELL)).distinct()
    run = F.col(_CELL) - F.row_number().over(Window.partitionBy(*spec.keys).orderBy(_CELL))
    whole = Window.partitionBy(*spec.keys, "__run")
    return cells.withColumn("__run", run).select(
        *spec.keys, _CELL, F.min(_CELL).over(whole).alias(_STRETCH), F.max(_CELL).over(whole).alias(_LAST_CELL)
    )


def clean_until_stable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values after repeating the cleaning repair until a pass changes nothing."""
    readings = read_readings(spark, table_path(data_dir, "load_readings"))
    points = readings.select("line_no", "CountryCode", "area_code", "DateUTC", "Value")
    table, _ = clean_until_stable_table(points, new_run_folder(spark, "clean_until_stable"))
    return table
