"""Read ordinary CSV extracts by the names in their header line.

Extracts differ in column order, leave out optional columns and bring others along.
Columns are matched by name; missing tokens become null in every column; a column
that an extract lacks is null, and one that the schema lacks is passed through as text.
Large files are read by many tasks, whether or not their fields hold line breaks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadsmith.functions.parsing import is_decimal, is_integer, is_ts, parse_decimal, parse_integer, parse_ts_auto
from loadsmith.functions.tokens import fail_if, null_if_missing
from loadsmith.session import new_run_folder
from loadsmith.sources.csv_lines import raw_fields, unquote
from loadsmith.sources.csv_records import read_csv_records

REQUIRED = ("DateUTC", "CountryCode", "area_code", "Value")


@dataclass
class HeadedRecords:
    """The data records of an extract and the names in its header."""

    rows: DataFrame
    names: list[str]
    folders: list[str]

    def text(self, name: str) -> Column:
        """A column's text, null for missing tokens; all null if the extract lacks the column."""
        if name in self.folders:
            return F.col(name).cast("string")
        if name not in self.names:
            return F.lit(None).cast("string")
        return F.get("fields", F.lit(self.names.index(name)))

    def others(self, schema: T.StructType) -> list[str]:
        return [c for c in [*self.names, *self.folders] if c not in schema.fieldNames()]


def headed_records(spark: SparkSession, path: str, sep: str = ",", position: str = "position") -> HeadedRecords:
    """Records as arrays of the texts of their ``fields``, null for missing tokens, with their text and their 0-based ``position`` over all files.

    All files share one header, which must have the required columns.
    """
    records = read_csv_records(spark, path)
    folders = [c for c in records.columns if c not in ("record", "file", "place")]
    headers = [r["record"] for r in records.where("place = 0").select("record").distinct().limit(2).collect()]
    if len(headers) != 1:
        raise ValueError(f"the files of {path} have {'different headers' if headers else 'no header'}")
    # a header that ends in a carriage return marks a file whose lines all do
    end = "\r" if headers[0].endswith("\r") else ""
    header = headers[0].removeprefix("\ufeff").removesuffix(end)
    names = spark.range(1).select(F.transform(raw_fields(F.lit(header), sep), unquote).alias("n")).first()["n"]
    lacking = [c for c in REQUIRED if c not in names]
    if lacking:
        raise ValueError(f"the header of {path} lacks {', '.join(lacking)}")
    if len(set(names)) < len(names):
        raise ValueError(f"the header of {path} repeats a name")
    # one row per file: records of the files before, headers left out
    sizes = records.groupBy("file").agg(F.max("place").alias("n"))
    before = F.coalesce(F.sum("n").over(Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    rows = records.where("place > 0").join(F.broadcast(sizes.select("file", before.alias("before"))), "file")
    text = F.regexp_replace("record", "\r$", "") if end else F.col("record")
    rows = rows.select(text.alias("record"), (F.col("before") + F.col("place") - 1).alias(position), *folders)
    # unquoted here, once: a column's text is used by each of its checks
    fields = F.transform(raw_fields(F.col("record"), sep), lambda field: null_if_missing(unquote(field)))
    return HeadedRecords(rows.withColumn("fields", fields), names, folders)


def typed(text: Column, kind: T.DataType) -> Column:
    """Text to the declared type; text that does not parse fails the job."""
    if isinstance(kind, T.TimestampNTZType):
        return parse_ts_auto(text)
    if isinstance(kind, T.DoubleType):
        return parse_decimal(text)
    return text if isinstance(kind, T.StringType) else parse_integer(text).cast(kind)


def parses(text: Column, kind: T.DataType) -> Column:
    """Whether :func:`typed` reads the text."""
    if isinstance(kind, T.TimestampNTZType):
        return is_ts(text)
    if isinstance(kind, T.DoubleType):
        return is_decimal(text)
    return F.lit(True) if isinstance(kind, T.StringType) else is_integer(text)


def _parsed_once(rows: DataFrame) -> DataFrame:
    """``rows`` as stored in the checkpoint folder: jobs read their input several times, and filters
    on a parsed column would otherwise parse it once more for each use."""
    folder = new_run_folder(rows.sparkSession, "csv-rows")
    rows.write.parquet(f"{folder}/rows")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/rows")


def read_headed_csv(spark: SparkSession, path: str, schema: T.StructType, sep: str = ",", position: str | None = None) -> DataFrame:
    """Read ``path`` with the columns of ``schema`` first, then the extract's other columns as text.

    ``position`` names a column that gets the row's position in the files unless the extract
    has it.  A record with more or fewer fields than the header fails the job.
    """
    extract = headed_records(spark, path, sep, "__position")
    wrong = F.size("fields") != len(extract.names)
    rows = extract.rows.withColumn("fields", fail_if(wrong, f"a record has not the {len(extract.names)} fields of its header", F.col("fields")))
    counted = position if position not in [*extract.names, *extract.folders] else None
    columns = [F.col("__position").alias(f.name) if f.name == counted else typed(extract.text(f.name), f.dataType).alias(f.name) for f in schema]
    if counted and counted not in schema.fieldNames():
        columns.append(F.col("__position").alias(counted))
    return _parsed_once(rows.select(*columns, *(extract.text(c).alias(c) for c in extract.others(schema))))


def read_sound_records(spark: SparkSession, path: str, schema: T.StructType, sep: str = ",", position: str = "position") -> tuple[DataFrame, DataFrame]:
    """The records of ``path`` that can be read, typed by ``schema``, and the others with a ``reason``.

    The reason is ``fields`` if their number is not that of the header, else the name of the
    first column, required ones first, whose text does not parse.  Bad records keep their
    whole text as ``record`` and their first field as ``first_field``.
    """
    extract = headed_records(spark, path, sep, position)
    reason = F.when(F.size("fields") != len(extract.names), "fields")
    for field in sorted(schema, key=lambda f: REQUIRED.index(f.name) if f.name in REQUIRED else len(REQUIRED)):
        if field.name in extract.names and not isinstance(field.dataType, T.StringType):
            text = extract.text(field.name)
            reason = reason.when(text.isNotNull() & ~parses(text, field.dataType), field.name)
    names = [f.name for f in schema if f.name != position]
    rows = extract.rows.withColumn("reason", reason)
    rows = rows.select(
        position, "reason",
        F.when(F.col("reason").isNotNull(), F.col("record")).alias("record"),
        F.get("fields", F.lit(0)).alias("first_field"),
        *(F.when(F.col("reason").isNull(), typed(extract.text(c), schema[c].dataType)).alias(c) for c in names),
    )
    rows = _parsed_once(rows)
    return rows.where("reason is null").select(position, *names), rows.where("reason is not null").select(position, "reason", "first_field", "record")
