"""The cleaning job and its parts, as DataFrame transforms and runnable jobs.

``clean`` repairs every series (see :mod:`loadsmith.operators.repair`) and adds
``year``.  ``run_clean`` is the production job: it writes the cleaned table as
comma CSV in year, series and time order (in ``year=`` folders) and reports
the number of flagged and changed rows through an observation on the written
rows, so the counts cost no second pass over the data.

The ``*(spark, data_dir)`` functions at the bottom run one job each over the
tables stored below ``data_dir``.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from loadsmith.functions.calendar import add_year
from loadsmith.functions.parsing import parse_iso_ts
from loadsmith.operators import repair as R
from loadsmith.operators.ordering import sort_keys
from loadsmith.operators.strategy import choose, fill_at_scale, masked_values_at_scale, repair_columns_at_scale
from loadsmith.plans import sqlparts as S
from loadsmith.session import new_run_folder
from loadsmith.sources.sinks import read_csv_back, write_csv
from loadsmith.sources.tables import HISTORY_SCHEMA, READINGS_SCHEMA, read_readings, read_table, table_path, type_readings
from loadsmith.spec import DEFAULT_SPEC, SALT, SeriesSpec

log = logging.getLogger(__name__)

CLEAN_WRITE_ORDER = ["year", "CountryCode", "area_code", "DateUTC", "line_no"]
POINT_COLUMNS = ["line_no", "CountryCode", "area_code", "DateUTC"]


def clean(
    df: DataFrame,
    spec: SeriesSpec = DEFAULT_SPEC,
    threshold: float = R.CLEAN_THRESHOLD,
    window: int = R.MEDIAN_WINDOW,
) -> DataFrame:
    """Every input row and column, ``Value`` repaired, plus ``year`` of the time."""
    repaired = repair_columns_at_scale(df, spec, threshold, window).select(*df.columns)
    return add_year(repaired, spec.time)


@dataclass
class CleanRun:
    """Outcome of :func:`run_clean`: the written table read back, and its counts."""

    table: DataFrame
    path: str
    flagged_rows: int
    changed_rows: int
    strategy: str = "series"


def write_order(spec: SeriesSpec) -> list[str]:
    return ["year", *spec.keys, spec.time, *spec.tiebreaks]


def run_clean(
    df: DataFrame,
    out_path: str,
    spec: SeriesSpec = DEFAULT_SPEC,
    threshold: float = R.CLEAN_THRESHOLD,
    mode: str = "errorifexists",
) -> CleanRun:
    """Clean ``df``, write it as comma CSV in export order, and read it back.

    The table is written in ``year=`` folders.  The rows are range-partitioned
    by series (key-less rows last) before the repair windows, so one shuffle
    both groups each series for its windows and orders the part files; a
    local sort by year, series and time then gives every file its order.
    Reading the folders in year order and the files in part order returns
    the rows in year, series, time and tie-break order, and readers can skip
    years by folder.  Series too long for one task are repaired per time
    block and range-partitioned by series and time afterwards.
    """
    how = choose(df, spec)
    final, obs = clean_for_writing(df, spec, threshold, how)
    write_csv(final, out_path, sep=",", mode=mode, partition_by=["year"])
    counts = obs.get
    log.info("cleaning flagged %s rows and changed %s rows", counts["flagged_rows"], counts["changed_rows"])
    table = read_csv_back(df.sparkSession, out_path, final.schema)
    return CleanRun(table, out_path, int(counts["flagged_rows"]), int(counts["changed_rows"]), how)


def clean_for_writing(
    df: DataFrame, spec: SeriesSpec = DEFAULT_SPEC, threshold: float = R.CLEAN_THRESHOLD, strategy: str | None = None
) -> tuple[DataFrame, Observation]:
    """The cleaned rows as :func:`run_clean` writes them, and the observation
    that collects their flagged and changed counts during the write.
    ``strategy`` is ``"series"`` or ``"blocked"``; by default it is chosen from the data."""
    spark = df.sparkSession
    cols = df.columns
    parts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "200")))
    last = [F.col(k).asc_nulls_last() for k in spec.keys]
    if (strategy or choose(df, spec)) == "blocked":
        repaired = repair_columns_at_scale(df, spec, threshold, strategy="blocked")
        repaired = repaired.repartitionByRange(parts, *last, *spec.order_cols())
    else:
        ranged = spec.with_salt(df).repartitionByRange(parts, *last, F.col(SALT).asc_nulls_last())
        repaired = R.repair_columns(ranged, spec, threshold)
    dated = add_year(repaired, spec.time)
    out_cols = [*cols, "year"] if "year" not in cols else cols
    obs = Observation("clean_counts")
    observed = dated.observe(
        obs, F.count_if(F.col(R.FLAG)).alias("flagged_rows"), F.count_if(F.col(R.CHANGED)).alias("changed_rows")
    )
    # The sort comes last: the writer keeps an order that it can see and sorts anew otherwise.
    return observed.select(*out_cols).sortWithinPartitions(*sort_keys(write_order(spec))), obs


def changed_report(repaired: DataFrame, spec: SeriesSpec = DEFAULT_SPEC, index_col: str | None = None) -> DataFrame:
    """Changed rows of a ``repair_columns`` result in the audit report's columns."""
    idx = index_col or spec.tiebreak
    return repaired.where(F.col(R.CHANGED)).select(
        F.col(idx).alias("Original_Index"),
        *spec.keys,
        spec.time,
        R.ORIGINAL,
        F.col(spec.value).alias("New_Interpolated_Value"),
    )


def first_rows(report: DataFrame, order: list[str], limit: int = 100) -> DataFrame:
    """The first ``limit`` rows in ``order`` (planned as a top-k, no full sort)."""
    return report.orderBy(*sort_keys(order)).limit(limit)


# ---------------------------------------------------------------- jobs over a data folder


def _readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_readings(spark, table_path(data_dir, "load_readings"))


def _repaired(spark: SparkSession, data_dir: str) -> DataFrame:
    return repair_columns_at_scale(_readings(spark, data_dir))


def scan_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw readings with a declared schema, ``DateUTC`` typed and NaN as null."""
    return _readings(spark, data_dir)


def normalize_ts_auto(spark: SparkSession, data_dir: str) -> DataFrame:
    """ISO ``DateUTC`` text read as zone-less timestamps with no given format."""
    raw = read_table(spark, table_path(data_dir, "load_readings"), READINGS_SCHEMA)
    return raw.select("line_no", parse_iso_ts(F.col("DateUTC")).alias("DateUTC"))


def clean_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaning job: repair, write comma CSV in export order, read back."""
    run = run_clean(_readings(spark, data_dir), new_run_folder(spark, "clean_series"), mode="overwrite")
    return run.table


def long_series_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaning job on decades of readings in a few very long series."""
    history = type_readings(read_table(spark, table_path(data_dir, "load_history"), HISTORY_SCHEMA))
    return run_clean(history, new_run_folder(spark, "long_series_clean"), mode="overwrite").table


def clean_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: rows flagged against the median and rows whose value changed."""
    return R.summary_counts(_repaired(spark, data_dir))


def anomaly_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of readings flagged as spikes or dips at threshold 0.60."""
    return _repaired(spark, data_dir).agg(F.count_if(F.col(R.FLAG)).alias("anomaly_count"))


def repair_counts_by_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-series rows, missing inputs, flags, changes and unfilled values."""
    return R.counts_by_series(_repaired(spark, data_dir))


def repair_counts_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series and calendar year: rows, missing inputs, flags, changes and
    unfilled values of the cleaning job, to see whether dropouts cluster in time.
    Series run across years, so the repair itself sees whole series."""
    repaired = add_year(_repaired(spark, data_dir))
    return R.counts_by_series(repaired, by=("year",))


def repair_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """The repair with its working columns for every reading."""
    return _repaired(spark, data_dir).select(
        *POINT_COLUMNS, R.ORIGINAL, R.MEDIAN, R.DEVIATION, R.FLAG, "Value"
    )


def rolling_median_centered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centred 5-row median of each reading's series."""
    return _repaired(spark, data_dir).select(*POINT_COLUMNS, F.col(R.ORIGINAL).alias("Value"), R.MEDIAN)


def relative_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signed relative distance of each reading from its centred median."""
    return _repaired(spark, data_dir).select(
        *POINT_COLUMNS, R.zero_to_null(F.col(R.ORIGINAL)).alias("Value"), R.MEDIAN, R.DEVIATION
    )


def flag_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The readings flagged as spikes or dips, with their median and deviation."""
    return (
        _repaired(spark, data_dir)
        .where(F.col(R.FLAG))
        .select(*POINT_COLUMNS, F.col(R.ORIGINAL).alias("Value"), R.MEDIAN, R.DEVIATION)
    )


def mask_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The gapped series: zeros, NaN and flagged readings blanked, rows kept."""
    return masked_values_at_scale(_readings(spark, data_dir)).select(*POINT_COLUMNS, "Value")


def zero_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact zero readings (and NaN) blanked; every other value kept."""
    return _readings(spark, data_dir).select(*POINT_COLUMNS, R.zero_to_null(F.col("Value")).alias("Value"))


def snapshot_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reading's value beside an unchanged copy taken before any repair."""
    return _readings(spark, data_dir).select("line_no", "Value", F.col("Value").alias(R.ORIGINAL))


def calendar_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar year of each raw reading."""
    return add_year(_readings(spark, data_dir)).select("line_no", "DateUTC", "year")


def _filled(spark: SparkSession, data_dir: str, method: str) -> DataFrame:
    return fill_at_scale(_readings(spark, data_dir), method).select(*POINT_COLUMNS, "Value", "Value_filled")


def interpolate_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner gaps on straight lines by position; trailing gaps keep the last value."""
    return _filled(spark, data_dir, "linear")


def backward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing readings take the next known reading of their series."""
    return _filled(spark, data_dir, "backward")


def forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing readings take the previous known reading of their series."""
    return _filled(spark, data_dir, "forward")


def fill_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every gap filled as the cleaning job does: linear inside, nearest at edges."""
    return _filled(spark, data_dir, "gaps")


def first_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 100 raw readings the cleaning job changes, in series and time order."""
    report = changed_report(_repaired(spark, data_dir))
    return first_rows(report, ["CountryCode", "area_code", "DateUTC", "Original_Index"])


# ---------------------------------------------------------------- reference SQL (DuckDB)

_REPAIR_060 = "WITH " + S.repair_ctes(S.readings_source(), 0.60).lstrip()
_POINT = "line_no, CountryCode, area_code, DateUTC"

CLEAN_SERIES_SQL = f"""{_REPAIR_060}
SELECT line_no, DateUTC, CountryCode, area_code, Value, measure_item, cov_ratio, created_utc,
       updated_utc, remark, CAST(year(DateUTC) AS INTEGER) AS year
FROM repaired"""

CLEAN_SUMMARY_SQL = f"""{_REPAIR_060}
SELECT count(*) FILTER (WHERE is_flagged) AS flagged_rows, count(*) FILTER (WHERE is_changed) AS changed_rows
FROM repaired"""

ANOMALY_COUNT_SQL = f"""{_REPAIR_060}
SELECT count(*) FILTER (WHERE is_flagged) AS anomaly_count FROM repaired"""

REPAIR_COUNTS_BY_SERIES_SQL = f"""{_REPAIR_060}
SELECT CountryCode, area_code, count(*) AS rows,
       count(*) FILTER (WHERE Original_Value IS NULL OR Original_Value = 0) AS missing_rows,
       count(*) FILTER (WHERE is_flagged) AS flagged_rows,
       count(*) FILTER (WHERE is_changed) AS changed_rows,
       count(*) FILTER (WHERE Value IS NULL) AS unfilled_rows
FROM repaired WHERE __in GROUP BY CountryCode, area_code"""

REPAIR_COUNTS_BY_YEAR_SQL = f"""{_REPAIR_060}
SELECT CountryCode, area_code, CAST(year(DateUTC) AS INTEGER) AS year, count(*) AS rows,
       count(*) FILTER (WHERE Original_Value IS NULL OR Original_Value = 0) AS missing_rows,
       count(*) FILTER (WHERE is_flagged) AS flagged_rows,
       count(*) FILTER (WHERE is_changed) AS changed_rows,
       count(*) FILTER (WHERE Value IS NULL) AS unfilled_rows
FROM repaired WHERE __in GROUP BY CountryCode, area_code, year(DateUTC)"""

REPAIR_CORE_SQL = f"""{_REPAIR_060}
SELECT {_POINT}, Original_Value, rolling_median, Deviation, is_flagged, Value FROM repaired"""

ROLLING_MEDIAN_CENTERED_SQL = f"""{_REPAIR_060}
SELECT {_POINT}, Original_Value AS Value, rolling_median FROM repaired"""

RELATIVE_DEVIATION_SQL = f"""{_REPAIR_060}
SELECT {_POINT}, CASE WHEN Original_Value <> 0 THEN Original_Value END AS Value, rolling_median, Deviation
FROM repaired"""

FLAG_ANOMALIES_SQL = f"""{_REPAIR_060}
SELECT {_POINT}, Original_Value AS Value, rolling_median, Deviation FROM repaired WHERE is_flagged"""

MASK_ANOMALIES_SQL = f"""{_REPAIR_060}
SELECT {_POINT}, CASE WHEN __in AND NOT is_flagged AND Original_Value <> 0 THEN Original_Value END AS Value
FROM repaired"""

ZERO_TO_NULL_SQL = f"""SELECT {_POINT}, CASE WHEN Value <> 0 THEN Value END AS Value
FROM ({S.readings_source()})"""

SNAPSHOT_VALUE_SQL = f"""SELECT line_no, Value, Value AS Original_Value FROM ({S.readings_source()})"""

CALENDAR_YEAR_SQL = f"""SELECT line_no, DateUTC, CAST(year(DateUTC) AS INTEGER) AS year
FROM ({S.readings_source()})"""

SCAN_READINGS_SQL = S.readings_source()

NORMALIZE_TS_AUTO_SQL = "SELECT line_no, strptime(DateUTC, '%Y-%m-%d %H:%M:%S') AS DateUTC FROM load_readings"


def _fill_sql(method: str) -> str:
    return f"""WITH {S.fill_ctes(S.readings_source(), method).lstrip()}
SELECT {_POINT}, Value, Value_filled FROM filled"""


INTERPOLATE_LINEAR_SQL = _fill_sql("linear")
BACKWARD_FILL_SQL = _fill_sql("backward")
FORWARD_FILL_SQL = _fill_sql("forward")
FILL_GAPS_SQL = _fill_sql("gaps")

FIRST_CHANGES_SQL = f"""{_REPAIR_060}
SELECT line_no AS Original_Index, CountryCode, area_code, DateUTC, Original_Value,
       Value AS New_Interpolated_Value
FROM repaired WHERE is_changed
ORDER BY CountryCode ASC NULLS LAST, area_code ASC NULLS LAST, DateUTC ASC NULLS LAST, line_no ASC NULLS LAST
LIMIT 100"""
