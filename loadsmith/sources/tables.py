"""Typed readers of the load tables, with declared schemas (never inferred).

* readings: raw hourly readings as the cleaning job gets them
* cleaned: an earlier cleaned extract (readings plus ``year``)
* export: the semicolon export the feature job gets, every field as text

Parquet and comma/semicolon CSV copies of the same tables are read with the
same schema; ``DateUTC`` text becomes ``TIMESTAMP_NTZ`` (independent of the
session time zone) and NaN values become null.  Unreadable timestamps fail
the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadsmith.functions.parsing import parse_iso_ts, parse_ts_auto
from loadsmith.functions.tokens import nan_to_null, null_if_missing

READINGS_SCHEMA = T.StructType(
    [
        T.StructField("line_no", T.LongType()),
        T.StructField("DateUTC", T.StringType()),
        T.StructField("CountryCode", T.StringType()),
        T.StructField("area_code", T.StringType()),
        T.StructField("Value", T.DoubleType()),
        T.StructField("measure_item", T.StringType()),
        T.StructField("cov_ratio", T.DoubleType()),
        T.StructField("created_utc", T.TimestampNTZType()),
        T.StructField("updated_utc", T.TimestampNTZType()),
        T.StructField("remark", T.StringType()),
    ]
)

HISTORY_SCHEMA = T.StructType(READINGS_SCHEMA.fields[:5])

CLEANED_SCHEMA = T.StructType([*READINGS_SCHEMA.fields, T.StructField("year", T.IntegerType())])

EXPORT_SCHEMA = T.StructType(
    [
        T.StructField("DateUTC", T.StringType()),
        T.StructField("CountryCode", T.StringType()),
        T.StructField("area_code", T.StringType()),
        T.StructField("Value", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("measure_item", T.StringType()),
        T.StructField("cov_ratio", T.DoubleType()),
    ]
)

CSV_LINES_SCHEMA = T.StructType([T.StructField("line_no", T.LongType()), T.StructField("line", T.StringType())])


def table_path(data_dir: str, name: str) -> str:
    """Location of a table stored as ``<data_dir>/<name>.parquet``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet", sep: str = ",") -> DataFrame:
    """Read a table with a declared schema from Parquet or headed CSV."""
    reader = spark.read.schema(schema)
    if fmt == "parquet":
        return reader.parquet(path)
    if fmt == "csv":
        return reader.options(**csv_read_options(sep)).csv(path)
    raise ValueError(f"unsupported format {fmt!r}")


def csv_read_options(sep: str = ",") -> dict[str, str]:
    """Reader options matching :func:`loadsmith.sources.sinks.csv_write_options`."""
    return {
        "header": "true",
        "sep": sep,
        "quote": '"',
        "escape": '"',
        "multiLine": "true",
        "enforceSchema": "false",
        "mode": "FAILFAST",
        "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "encoding": "UTF-8",
    }


# Stands for a quoted empty field while reading back written CSV, so that empty
# text and null (an unquoted empty field) stay apart; mapped back to "".
EMPTY_SENTINEL = "\u0001"


def read_written_csv(spark: SparkSession, path: str, schema: T.StructType, sep: str = ",") -> DataFrame:
    """Raw reader of files written by the CSV sink; quoted empty text kept as the sentinel."""
    return spark.read.schema(schema).options(**csv_read_options(sep)).option("emptyValue", EMPTY_SENTINEL).csv(path)


def restore_empty_text(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Turn the quoted-empty sentinel back into empty text in string columns."""
    cols = [
        F.when(F.col(f.name) == EMPTY_SENTINEL, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, T.StringType)
        else F.col(f.name)
        for f in schema.fields
    ]
    others = [c for c in df.columns if c not in schema.fieldNames()]
    return df.select(*others, *cols)


def type_readings(df: DataFrame, any_iso: bool = False) -> DataFrame:
    """``DateUTC`` text to a zone-less timestamp and NaN values to null.

    ``any_iso`` also accepts ISO text with a fraction or a ``T`` separator,
    as written by this library's CSV sink.
    """
    parse = parse_ts_auto if any_iso else parse_iso_ts
    return df.withColumn("DateUTC", parse(F.col("DateUTC"))).withColumn("Value", nan_to_null(F.col("Value")))


def read_readings(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return type_readings(read_table(spark, path, READINGS_SCHEMA, fmt), any_iso=fmt == "csv")


def read_cleaned(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return type_readings(read_table(spark, path, CLEANED_SCHEMA, fmt), any_iso=fmt == "csv")


def read_export_text(spark: SparkSession, path: str, fmt: str = "parquet", sep: str = ";") -> DataFrame:
    """The export as the feature job gets it: ``DateUTC`` and ``Value`` stay text,
    with missing tokens turned into null; other columns typed."""
    df = read_table(spark, path, EXPORT_SCHEMA, fmt, sep)
    return df.withColumn("DateUTC", null_if_missing(F.col("DateUTC"))).withColumn(
        "Value", null_if_missing(F.col("Value"))
    )


def read_csv_lines(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, CSV_LINES_SCHEMA)
