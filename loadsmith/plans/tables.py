"""Whole-table jobs: the orders the three jobs write in, the CSV sink round
trip, and the parse of the raw comma CSV extract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadsmith.operators.ordering import with_position
from loadsmith.plans import sqlparts as S
from loadsmith.session import new_run_folder
from loadsmith.sources.csv_lines import parse_raw_lines
from loadsmith.sources.sinks import read_csv_back, write_csv
from loadsmith.sources.tables import read_cleaned, read_csv_lines, read_readings, table_path

READINGS_COLUMNS = [
    "line_no", "DateUTC", "CountryCode", "area_code", "Value", "measure_item", "cov_ratio",
    "created_utc", "updated_utc", "remark",
]


def _ordered(df: DataFrame, order: list[str]) -> DataFrame:
    return with_position(df, order).select(*df.columns, "pos")


def sort_time_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw readings by time, then series, then line, with their 0-based position."""
    df = read_readings(spark, table_path(data_dir, "load_readings"))
    return _ordered(df, ["DateUTC", "CountryCode", "area_code", "line_no"])


def sort_key_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned extract by series, then time: the audit report's order."""
    df = read_cleaned(spark, table_path(data_dir, "load_cleaned"))
    return _ordered(df, ["CountryCode", "area_code", "DateUTC", "line_no"])


def sort_year_key_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned extract by year, series and time: the cleaned file's order."""
    df = read_cleaned(spark, table_path(data_dir, "load_cleaned"))
    return _ordered(df, ["year", "CountryCode", "area_code", "DateUTC", "line_no"])


def sink_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the typed readings as comma CSV, replacing the target, and read them back."""
    df = read_readings(spark, table_path(data_dir, "load_readings"))
    out = new_run_folder(spark, "sink_csv")
    write_csv(df, out, sep=",", mode="overwrite")
    return read_csv_back(spark, out, df.schema, sep=",")


def scan_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of the raw comma CSV extract held as text lines."""
    return parse_raw_lines(read_csv_lines(spark, table_path(data_dir, "load_csv_lines")))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_READINGS = S.readings_source("load_readings")
_CLEANED = S.readings_source("load_cleaned")


def _pos_sql(source: str, order: list[str]) -> str:
    keys = ", ".join(f"{c} ASC NULLS LAST" for c in order)
    return f"SELECT *, row_number() OVER (ORDER BY {keys}) - 1 AS pos FROM ({source})"


SORT_TIME_KEY_SQL = _pos_sql(_READINGS, ["DateUTC", "CountryCode", "area_code", "line_no"])
SORT_KEY_TIME_SQL = _pos_sql(_CLEANED, ["CountryCode", "area_code", "DateUTC", "line_no"])
SORT_YEAR_KEY_TIME_SQL = _pos_sql(_CLEANED, ["year", "CountryCode", "area_code", "DateUTC", "line_no"])
SINK_CSV_SQL = _READINGS


def _field(i: int) -> str:
    return f"__f[{i}]"


def _unquoted(i: int) -> str:
    f = _field(i)
    return (
        f"CASE WHEN len({f}) >= 2 AND starts_with({f}, '\"') AND ends_with({f}, '\"') "
        f"THEN replace({f}[2:-2], '\"\"', '\"') ELSE {f} END"
    )


def _token_null(expr: str) -> str:
    return f"CASE WHEN ({expr}) IN {S.MISSING_TOKENS_SQL} THEN NULL ELSE ({expr}) END"


# Comma CSV text split at commas outside quotes (regexp with an even number of
# quotes to the end of line is not available in DuckDB, so fields are matched).
_CSV_FIELDS = (
    "regexp_extract_all(line || ',', '(\"(?:[^\"]|\"\")*\"|[^,]*),', 1)"
)

SCAN_CSV_LINES_SQL = f"""WITH hdr AS (SELECT arg_min(line, line_no) AS h FROM load_csv_lines),
body AS (SELECT line_no, {_CSV_FIELDS} AS __f FROM load_csv_lines, hdr WHERE line <> '' AND line <> hdr.h)
SELECT line_no,
       strptime({_token_null(_unquoted(1))}, '%Y-%m-%d %H:%M:%S') AS DateUTC,
       {_token_null(_unquoted(2))} AS CountryCode,
       {_token_null(_unquoted(3))} AS area_code,
       CAST({_token_null(_unquoted(4))} AS DOUBLE) AS Value,
       {_token_null(_unquoted(5))} AS measure_item,
       CAST({_token_null(_unquoted(6))} AS DOUBLE) AS cov_ratio
FROM body"""
