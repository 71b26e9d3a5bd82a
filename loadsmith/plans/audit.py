"""The audit job: repair a cleaned extract again at a looser threshold and
report the rows that would still change.

Cleaning is not idempotent, so a second repair can change rows of correct
output.  The audit reads the cleaned extract, repairs it at 0.95 and reports
every changed row (``change_report``), the first 100 in series and time
order (``audit_series``), and the flagged and changed counts.  A change
between missing and any real value counts, including a real ``-9999``.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from loadsmith.operators import repair as R
from loadsmith.operators.strategy import repair_columns_at_scale
from loadsmith.plans import sqlparts as S
from loadsmith.plans.cleaning import changed_report, first_rows
from loadsmith.sources.tables import read_cleaned, table_path
from loadsmith.spec import DEFAULT_SPEC, SeriesSpec

log = logging.getLogger(__name__)


def audit_repair(df: DataFrame, spec: SeriesSpec = DEFAULT_SPEC, threshold: float = R.AUDIT_THRESHOLD) -> DataFrame:
    """``repair_columns`` at the audit threshold."""
    return repair_columns_at_scale(df, spec, threshold)


def audit_report(
    df: DataFrame,
    spec: SeriesSpec = DEFAULT_SPEC,
    threshold: float = R.AUDIT_THRESHOLD,
    limit: int | None = 100,
) -> tuple[DataFrame, Observation]:
    """Changed rows (the first ``limit`` in series and time order, or all).

    The flagged and changed counts over the whole input are observed on the
    same pass that produces the rows; read them from the returned
    ``Observation`` after an action on the report.
    """
    repaired = audit_repair(df, spec, threshold)
    obs = Observation("audit_counts")
    observed = repaired.observe(
        obs, F.count_if(F.col(R.FLAG)).alias("flagged_rows"), F.count_if(F.col(R.CHANGED)).alias("changed_rows")
    )
    report = changed_report(observed, spec)
    if limit is not None:
        report = first_rows(report, [*spec.keys, spec.time, "Original_Index"], limit)
    return report, obs


def _cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_cleaned(spark, table_path(data_dir, "load_cleaned"))


def _repaired(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit_repair(_cleaned(spark, data_dir))


def audit_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 100 rows of the cleaned extract that the 0.95 repair changes; logs the counts of all."""
    report, obs = audit_report(_cleaned(spark, data_dir))
    rows = report.collect()  # 100 at most; the counts are known once the report has run
    counts = obs.get
    log.info("the audit flagged %s rows and would change %s rows", counts["flagged_rows"], counts["changed_rows"])
    return spark.createDataFrame(rows, report.schema)


def change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row of the cleaned extract that the 0.95 repair changes."""
    report, _ = audit_report(_cleaned(spark, data_dir), limit=None)
    return report


def changed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full input rows the 0.95 repair changes, with the repaired value beside them."""
    cleaned = _cleaned(spark, data_dir)
    repaired = audit_repair(cleaned.withColumn("__input", F.col("Value")))
    return repaired.where(F.col(R.CHANGED)).select(
        *[F.col("__input").alias(c) if c == "Value" else F.col(c) for c in cleaned.columns],
        F.col("Value").alias("New_Interpolated_Value"),
    )


def changed_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of rows of the cleaned extract the 0.95 repair changes."""
    return _repaired(spark, data_dir).agg(F.count_if(F.col(R.CHANGED)).alias("changed_count"))


def audit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: rows flagged at 0.95 and rows the audit repair changes."""
    return R.summary_counts(_repaired(spark, data_dir))


def audit_counts_by_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-series rows, missing inputs, flags, changes and unfilled values at 0.95."""
    return R.counts_by_series(_repaired(spark, data_dir))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_REPAIR_095 = "WITH " + S.repair_ctes(S.readings_source("load_cleaned"), 0.95).lstrip()

_REPORT_COLUMNS = """line_no AS Original_Index, CountryCode, area_code, DateUTC, Original_Value,
       Value AS New_Interpolated_Value"""

CHANGE_REPORT_SQL = f"""{_REPAIR_095}
SELECT {_REPORT_COLUMNS} FROM repaired WHERE is_changed"""

AUDIT_SERIES_SQL = f"""{CHANGE_REPORT_SQL}
ORDER BY CountryCode ASC NULLS LAST, area_code ASC NULLS LAST, DateUTC ASC NULLS LAST, line_no ASC NULLS LAST
LIMIT 100"""

CHANGED_ROWS_SQL = f"""{_REPAIR_095}
SELECT line_no, DateUTC, CountryCode, area_code, Original_Value AS Value, measure_item, cov_ratio,
       created_utc, updated_utc, remark, year, Value AS New_Interpolated_Value
FROM repaired WHERE is_changed"""

CHANGED_COUNT_SQL = f"""{_REPAIR_095}
SELECT count(*) FILTER (WHERE is_changed) AS changed_count FROM repaired"""

AUDIT_SUMMARY_SQL = f"""{_REPAIR_095}
SELECT count(*) FILTER (WHERE is_flagged) AS flagged_rows, count(*) FILTER (WHERE is_changed) AS changed_rows
FROM repaired"""

AUDIT_COUNTS_BY_SERIES_SQL = f"""{_REPAIR_095}
SELECT CountryCode, area_code, count(*) AS rows,
       count(*) FILTER (WHERE Original_Value IS NULL OR Original_Value = 0) AS missing_rows,
       count(*) FILTER (WHERE is_flagged) AS flagged_rows,
       count(*) FILTER (WHERE is_changed) AS changed_rows,
       count(*) FILTER (WHERE Value IS NULL) AS unfilled_rows
FROM repaired WHERE __in GROUP BY CountryCode, area_code"""
