"""Jobs that chain cleaning, auditing and feature building.

The stages pass typed DataFrames to each other instead of files whose
dialects disagree (the cleaning job writes commas and ISO times, the feature
job reads semicolons and day-first times).  Cleaning and features share one
series window, so the chain shuffles the raw rows once.  Where a chain's
purpose is the file hand-over itself (``clean_then_audit``), the cleaned table
is written as comma CSV and read back as the audit input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadsmith.functions.calendar import add_calendar, add_year
from loadsmith.operators import repair as R
from loadsmith.operators.features import add_features, drop_incomplete, feature_columns
from loadsmith.operators.strategy import add_history_at_scale, choose, repair_columns_at_scale
from loadsmith.plans import sqlparts as S
from loadsmith.plans.cleaning import CLEAN_SERIES_SQL, CLEAN_WRITE_ORDER, first_rows, run_clean
from loadsmith.plans.tables import SCAN_CSV_LINES_SQL
from loadsmith.session import new_run_folder
from loadsmith.sources.csv_lines import parse_raw_lines
from loadsmith.sources.row_index import read_with_row_index
from loadsmith.sources.sinks import read_csv_back, write_csv
from loadsmith.sources.tables import read_csv_lines, read_readings, table_path
from loadsmith.spec import DEFAULT_SPEC, SALT, SeriesSpec

FEATURES = feature_columns()
CHAIN_COLUMNS = ["line_no", "DateUTC", "CountryCode", "area_code", "Value", "year", *FEATURES]
CSV_CHAIN_COLUMNS = ["line_no", "CountryCode", "area_code", "DateUTC", "Value", "year", *FEATURES]


def clean_features(df: DataFrame, spec: SeriesSpec = DEFAULT_SPEC, threshold: float = R.CLEAN_THRESHOLD) -> DataFrame:
    """Repair every series, add ``year``, then the seven features of the repaired value.

    The salt column is added once and kept through both steps, so the
    repair's windows and the feature windows run on one exchange and sort.
    Series too long for one task run per time block instead.
    """
    if choose(df, spec) == "blocked":
        repaired = repair_columns_at_scale(df, spec, threshold, strategy="blocked").select(*df.columns)
        dated = add_calendar(add_year(repaired, spec.time), spec.time)
        return add_history_at_scale(dated, spec, strategy="blocked")
    salted = spec.with_salt(df)
    repaired = add_year(R.repair(salted, spec, threshold), spec.time)
    return add_features(repaired, spec).drop(SALT)


def clean_to_features_table(df: DataFrame, columns: list[str], spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    return drop_incomplete(clean_features(df, spec).select(*columns))


def clean_to_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw readings to complete feature rows, with no intermediate file."""
    readings = read_readings(spark, table_path(data_dir, "load_readings"))
    return clean_to_features_table(readings, CHAIN_COLUMNS)


def clean_then_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, write the cleaned CSV in export order, read it back and audit it at 0.95.

    ``Original_Index`` is each cleaned row's position in the written file.
    """
    readings = read_readings(spark, table_path(data_dir, "load_readings"))
    run = run_clean(readings, new_run_folder(spark, "clean_then_audit"))
    written = read_with_row_index(spark, run.path, run.table.schema, fmt="csv", sep=",", name="Original_Index")
    spec = DEFAULT_SPEC.with_tiebreak("Original_Index")
    # The written rows have the series of the input, so its plan choice holds.
    repaired = repair_columns_at_scale(written, spec, R.AUDIT_THRESHOLD, strategy=run.strategy)
    report = repaired.where(F.col(R.CHANGED)).select(
        "Original_Index",
        "line_no",
        "CountryCode",
        "area_code",
        "DateUTC",
        R.ORIGINAL,
        F.col("Value").alias("New_Interpolated_Value"),
    )
    return first_rows(report, ["CountryCode", "area_code", "DateUTC", "Original_Index"])


def clean_csv_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw CSV text lines parsed, repaired per series, written as comma CSV, read back."""
    rows = parse_raw_lines(read_csv_lines(spark, table_path(data_dir, "load_csv_lines")))
    return run_clean(rows, new_run_folder(spark, "clean_csv_extract"), mode="overwrite").table


def clean_csv_to_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw CSV text lines to the complete-row feature table, written as semicolon CSV."""
    rows = parse_raw_lines(read_csv_lines(spark, table_path(data_dir, "load_csv_lines")))
    table = clean_to_features_table(rows, CSV_CHAIN_COLUMNS)
    out = new_run_folder(spark, "clean_csv_to_features")
    # No order is asked of this file, so the rows are written as the series
    # windows leave them, without a global sort.
    write_csv(table, out, sep=";", mode="overwrite")
    return read_csv_back(spark, out, table.schema, sep=";")


# ---------------------------------------------------------------- reference SQL (DuckDB)


def _complete(columns: list[str]) -> str:
    nulls = " AND ".join(f"{c} IS NOT NULL" for c in columns)
    nans = " AND ".join(f"NOT isnan({c})" for c in ("Value", "Load_Lag_1h", "Load_Lag_24h", "Rolling_Mean_24h"))
    return f"{nulls} AND {nans}"


def _clean_features_sql(cleaned_sql: str, columns: list[str]) -> str:
    return f"""WITH {S.feature_ctes(f"SELECT * EXCLUDE (__in, __salt) FROM ({cleaned_sql})", "line_no").lstrip()}
SELECT {", ".join(columns)} FROM featured WHERE {_complete(columns)}"""


_CLEANED_WITH_HELPERS = CLEAN_SERIES_SQL.replace(
    "CAST(year(DateUTC) AS INTEGER) AS year\nFROM repaired",
    "CAST(year(DateUTC) AS INTEGER) AS year, __in, __salt\nFROM repaired",
)

CLEAN_TO_FEATURES_SQL = _clean_features_sql(_CLEANED_WITH_HELPERS, CHAIN_COLUMNS)

_CSV_REPAIR = "WITH " + S.repair_ctes(SCAN_CSV_LINES_SQL, 0.60).lstrip()

CLEAN_CSV_EXTRACT_SQL = f"""{_CSV_REPAIR}
SELECT line_no, DateUTC, CountryCode, area_code, Value, measure_item, cov_ratio,
       CAST(year(DateUTC) AS INTEGER) AS year
FROM repaired"""

CLEAN_CSV_TO_FEATURES_SQL = _clean_features_sql(
    f"""{_CSV_REPAIR}
SELECT line_no, DateUTC, CountryCode, area_code, Value, measure_item, cov_ratio,
       CAST(year(DateUTC) AS INTEGER) AS year, __in, __salt
FROM repaired""",
    CSV_CHAIN_COLUMNS,
)

_WRITTEN_ORDER = ", ".join(f"{c} ASC NULLS LAST" for c in CLEAN_WRITE_ORDER)
_AUDIT_INPUT = f"SELECT row_number() OVER (ORDER BY {_WRITTEN_ORDER}) - 1 AS Original_Index, * FROM ({CLEAN_SERIES_SQL})"

CLEAN_THEN_AUDIT_SQL = f"""WITH {S.repair_ctes(_AUDIT_INPUT, 0.95, "Original_Index").lstrip()}
SELECT Original_Index, line_no, CountryCode, area_code, DateUTC, Original_Value, Value AS New_Interpolated_Value
FROM repaired WHERE is_changed
ORDER BY CountryCode ASC NULLS LAST, area_code ASC NULLS LAST, DateUTC ASC NULLS LAST, Original_Index
LIMIT 100"""

