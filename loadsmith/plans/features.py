"""The feature job: model-ready rows with calendar, lag and trailing-mean columns.

``build_features`` reads the semicolon text export, repairs its numbers (the
last dot is the decimal point) and day-first dates, derives the seven
feature columns per series in time order (ties in file order), keeps only
complete rows and writes them as semicolon CSV in time order.  The same
feature step runs on the typed cleaned extract (``feature_columns``,
``features_on_cleaned``) and after the cleaning repair (see
:mod:`loadsmith.plans.chains`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadsmith.functions import calendar as C
from loadsmith.functions.parsing import parse_dayfirst_ts, parse_multidot_number
from loadsmith.functions.tokens import null_if_missing
from loadsmith.operators.features import drop_incomplete, feature_columns as feature_names
from loadsmith.operators.strategy import add_history_at_scale
from loadsmith.operators.ordering import sort_keys, with_position
from loadsmith.plans import sqlparts as S
from loadsmith.session import new_run_folder
from loadsmith.sources.row_index import read_with_row_index
from loadsmith.sources.sinks import read_csv_back, write_csv
from loadsmith.sources.tables import EXPORT_SCHEMA, read_cleaned, read_export_text, table_path
from loadsmith.spec import DEFAULT_SPEC, EXPORT_SPEC, SeriesSpec

FEATURES = feature_names()
EXPORT_COLUMNS = EXPORT_SCHEMA.fieldNames()
CLEANED_FEATURE_COLUMNS = ["line_no", "CountryCode", "area_code", "DateUTC", "Value", "year", *FEATURES]


def parse_export(df: DataFrame) -> DataFrame:
    """Typed export rows: last-dot numbers and day-first zone-less timestamps."""
    return df.withColumn("Value", parse_multidot_number(F.col("Value"))).withColumn(
        "DateUTC", parse_dayfirst_ts(F.col("DateUTC"))
    )


def features_table(df: DataFrame, spec: SeriesSpec = EXPORT_SPEC) -> DataFrame:
    """Input columns plus the seven features, complete rows only."""
    out_cols = [c for c in df.columns if c != spec.tiebreak] + FEATURES
    featured = add_history_at_scale(C.add_calendar(df, spec.time), spec)
    return drop_incomplete(featured.select(*out_cols, spec.tiebreak), out_cols)


def run_build_features(df: DataFrame, out_path: str, spec: SeriesSpec = EXPORT_SPEC, mode: str = "errorifexists") -> DataFrame:
    """Write the complete-row feature table as semicolon CSV in time order and read it back."""
    table = features_table(df, spec)
    out_cols = [c for c in table.columns if c != spec.tiebreak]
    ordered = table.orderBy(*sort_keys([spec.time, spec.tiebreak])).select(*out_cols)
    write_csv(ordered, out_path, sep=";", mode=mode)
    return read_csv_back(df.sparkSession, out_path, ordered.schema, sep=";")


# ---------------------------------------------------------------- jobs over a data folder


def _export_indexed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_with_row_index(spark, table_path(data_dir, "load_export"), EXPORT_SCHEMA)


def _export_parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_export(_export_indexed(spark, data_dir))


def _cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_cleaned(spark, table_path(data_dir, "load_cleaned"))


def build_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature job over the text export, written as semicolon CSV and read back."""
    return run_build_features(_export_parsed(spark, data_dir), new_run_folder(spark, "build_features"), mode="overwrite")


def drop_incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed export rows with no null or NaN in any column."""
    parsed = parse_export(read_export_text(spark, table_path(data_dir, "load_export")))
    return drop_incomplete(parsed)


def normalize_ts_dayfirst(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day-first ``DateUTC`` text beside its zone-less timestamp."""
    raw = spark.read.schema(EXPORT_SCHEMA).parquet(table_path(data_dir, "load_export"))
    return raw.select(F.col("DateUTC").alias("DateUTC_text"), parse_dayfirst_ts(F.col("DateUTC")).alias("DateUTC"))


def normalize_multidot_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multi-dot ``Value`` text beside the number it stands for."""
    raw = spark.read.schema(EXPORT_SCHEMA).parquet(table_path(data_dir, "load_export"))
    return raw.select(F.col("Value").alias("Value_text"), parse_multidot_number(F.col("Value")).alias("Value"))


def scan_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The export as the feature job reads it: text kept, missing tokens null, file position."""
    indexed = _export_indexed(spark, data_dir)
    return read_export_text_columns(indexed)


def read_export_text_columns(indexed: DataFrame) -> DataFrame:
    """Missing tokens in the two text columns become null."""
    return indexed.withColumn("DateUTC", null_if_missing(F.col("DateUTC"))).withColumn(
        "Value", null_if_missing(F.col("Value"))
    )


def source_row_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every export row unchanged, with its 0-based position in the file."""
    return _export_indexed(spark, data_dir)


def sort_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed export rows in time order, file order breaking ties, with their position."""
    parsed = _export_parsed(spark, data_dir)
    placed = with_position(parsed, ["DateUTC", "row_index"])
    return placed.select("pos", "row_index", *EXPORT_COLUMNS)


def sink_csv_semicolon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the export as semicolon CSV, replacing the target, and read it back."""
    raw = spark.read.schema(EXPORT_SCHEMA).parquet(table_path(data_dir, "load_export"))
    out = new_run_folder(spark, "sink_csv_semicolon")
    write_csv(raw, out, sep=";", mode="overwrite")
    return read_csv_back(spark, out, EXPORT_SCHEMA, sep=";")


def feature_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """All seven features for every reading of the cleaned extract; no row dropped."""
    cleaned = C.add_calendar(_cleaned(spark, data_dir))
    return add_history_at_scale(cleaned, DEFAULT_SPEC).select(*CLEANED_FEATURE_COLUMNS)


def feature_columns_leak_free(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven features for every cleaned reading, with the trailing mean over
    the 24 readings before it (not itself), so a forecast of ``Value`` from
    these columns never sees its own target."""
    cleaned = C.add_calendar(_cleaned(spark, data_dir))
    featured = add_history_at_scale(cleaned, DEFAULT_SPEC, include_current=False)
    return featured.select(*CLEANED_FEATURE_COLUMNS)


def features_on_cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature job on the typed cleaned extract, complete rows only."""
    return drop_incomplete(feature_columns(spark, data_dir))


def _history(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    featured = add_history_at_scale(_cleaned(spark, data_dir), DEFAULT_SPEC)
    return featured.select("line_no", "CountryCode", "area_code", "DateUTC", "Value", column)


def lag_1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reading's series value one row earlier."""
    return _history(spark, data_dir, "Load_Lag_1h")


def lag_24(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reading's series value 24 rows earlier."""
    return _history(spark, data_dir, "Load_Lag_24h")


def rolling_mean_trailing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing 24-row mean of each reading's series, the reading included."""
    return _history(spark, data_dir, "Rolling_Mean_24h")


def _calendar(spark: SparkSession, data_dir: str, name: str, col) -> DataFrame:
    return _cleaned(spark, data_dir).select("line_no", "DateUTC", col(F.col("DateUTC")).alias(name))


def calendar_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour of day, 0 to 23, of each reading."""
    return _calendar(spark, data_dir, "Hour", C.hour_of)


def calendar_day_of_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day of week of each reading, Monday 0 to Sunday 6."""
    return _calendar(spark, data_dir, "DayOfWeek", C.day_of_week)


def calendar_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month, 1 to 12, of each reading."""
    return _calendar(spark, data_dir, "Month", C.month_of)


def calendar_is_weekend(spark: SparkSession, data_dir: str) -> DataFrame:
    """1 on Saturday and Sunday, else 0."""
    return _calendar(spark, data_dir, "IsWeekend", C.is_weekend)


# ---------------------------------------------------------------- reference SQL (DuckDB)

_CLEANED = S.readings_source("load_cleaned")
# File order of the export: DuckDB keeps a single file's row order in an
# un-ordered window over a plain scan.
_EXPORT_INDEXED = "SELECT row_number() OVER () - 1 AS row_index, * FROM load_export"

FEATURE_COLUMNS_SQL = f"""WITH {S.feature_ctes(_CLEANED, "line_no").lstrip()}
SELECT {", ".join(CLEANED_FEATURE_COLUMNS)} FROM featured"""

FEATURE_COLUMNS_LEAK_FREE_SQL = f"""WITH {S.feature_ctes(_CLEANED, "line_no", include_current=False).lstrip()}
SELECT {", ".join(CLEANED_FEATURE_COLUMNS)} FROM featured"""

FEATURES_ON_CLEANED_SQL = f"""SELECT * FROM ({FEATURE_COLUMNS_SQL})
WHERE {" AND ".join(f"{c} IS NOT NULL" for c in CLEANED_FEATURE_COLUMNS)}
  AND NOT isnan(Value) AND NOT isnan(Load_Lag_1h) AND NOT isnan(Load_Lag_24h) AND NOT isnan(Rolling_Mean_24h)"""

LAG_1_SQL = f"""WITH {S.feature_ctes(_CLEANED, "line_no").lstrip()}
SELECT line_no, CountryCode, area_code, DateUTC, Value, Load_Lag_1h FROM featured"""

LAG_24_SQL = f"""WITH {S.feature_ctes(_CLEANED, "line_no").lstrip()}
SELECT line_no, CountryCode, area_code, DateUTC, Value, Load_Lag_24h FROM featured"""

ROLLING_MEAN_TRAILING_SQL = f"""WITH {S.feature_ctes(_CLEANED, "line_no").lstrip()}
SELECT line_no, CountryCode, area_code, DateUTC, Value, Rolling_Mean_24h FROM featured"""

CALENDAR_HOUR_SQL = f"SELECT line_no, DateUTC, CAST(hour(DateUTC) AS INTEGER) AS Hour FROM ({_CLEANED})"
CALENDAR_DAY_OF_WEEK_SQL = f"SELECT line_no, DateUTC, CAST(isodow(DateUTC) - 1 AS INTEGER) AS DayOfWeek FROM ({_CLEANED})"
CALENDAR_MONTH_SQL = f"SELECT line_no, DateUTC, CAST(month(DateUTC) AS INTEGER) AS Month FROM ({_CLEANED})"
CALENDAR_IS_WEEKEND_SQL = (
    "SELECT line_no, DateUTC, CASE WHEN isodow(DateUTC) >= 6 THEN 1 ELSE 0 END AS IsWeekend "
    f"FROM ({_CLEANED})"
)

DROP_INCOMPLETE_ROWS_SQL = f"""SELECT * FROM ({S.export_source()})
WHERE {" AND ".join(f"{c} IS NOT NULL" for c in EXPORT_COLUMNS)} AND NOT isnan(Value) AND NOT isnan(cov_ratio)"""

NORMALIZE_TS_DAYFIRST_SQL = f"SELECT DateUTC AS DateUTC_text, {S.dayfirst_ts('DateUTC')} AS DateUTC FROM load_export"

NORMALIZE_MULTIDOT_NUMBER_SQL = f"SELECT Value AS Value_text, {S.multidot_number('Value')} AS Value FROM load_export"

SOURCE_ROW_INDEX_SQL = _EXPORT_INDEXED

SCAN_EXPORT_SQL = f"""SELECT row_index,
       CASE WHEN DateUTC IN {S.MISSING_TOKENS_SQL} THEN NULL ELSE DateUTC END AS DateUTC,
       CountryCode, area_code,
       CASE WHEN Value IN {S.MISSING_TOKENS_SQL} THEN NULL ELSE Value END AS Value,
       year, measure_item, cov_ratio
FROM ({_EXPORT_INDEXED})"""

_EXPORT_PARSED_INDEXED = f"""SELECT row_index, {S.dayfirst_ts('DateUTC')} AS DateUTC, CountryCode, area_code,
       {S.multidot_number('Value')} AS Value, year, measure_item, cov_ratio FROM ({_EXPORT_INDEXED})"""

SORT_TIME_SQL = f"""SELECT row_number() OVER (ORDER BY DateUTC ASC NULLS LAST, row_index) - 1 AS pos, *
FROM ({_EXPORT_PARSED_INDEXED})"""

_BUILD_OUT = [*EXPORT_COLUMNS, *FEATURES]

BUILD_FEATURES_SQL = f"""WITH {S.feature_ctes(_EXPORT_PARSED_INDEXED, "row_index").lstrip()}
SELECT {", ".join(_BUILD_OUT)} FROM featured
WHERE {" AND ".join(f"{c} IS NOT NULL" for c in _BUILD_OUT)}
  AND NOT isnan(Value) AND NOT isnan(cov_ratio) AND NOT isnan(Load_Lag_1h) AND NOT isnan(Load_Lag_24h)
  AND NOT isnan(Rolling_Mean_24h)"""

SINK_CSV_SEMICOLON_SQL = "SELECT * FROM load_export"
