"""Clean CSV extracts as they are delivered: headed files, several layouts, bad records.

``clean_extracts`` reads extracts whose columns differ in order and choice as one table.
``clean_with_quarantine`` keeps going when records cannot be read: they are written to a
table of their own with the reason, and the others are cleaned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadsmith.plans.cleaning import run_clean
from loadsmith.sources.headed_csv import read_headed_csv, read_sound_records
from loadsmith.sources.tables import READINGS_SCHEMA
from loadsmith.spec import DEFAULT_SPEC

POSITION = "Original_Index"
FIELDS = {f.name: f for f in READINGS_SCHEMA} | {"DateUTC": T.StructField("DateUTC", T.TimestampNTZType())}
EXTRACT_SCHEMA = T.StructType(
    [T.StructField(POSITION, T.LongType()), *(FIELDS[c] for c in ("DateUTC", "CountryCode", "area_code", "Value", "measure_item", "cov_ratio", "remark"))]
)
NUMBERED_SCHEMA = T.StructType([FIELDS[c] for c in ("line_no", "DateUTC", "CountryCode", "area_code", "Value", "remark")])


def clean_extracts(spark: SparkSession, extracts: dict[str, str], out_path: str, mode: str = "errorifexists") -> DataFrame:
    """Clean several extracts as one table, write it as comma CSV to ``out_path`` and return it.

    ``extracts`` maps a name for each extract, kept as column ``extract``, to its path.  Columns
    are matched by header name; those that only some extracts have are null for the others.
    Rows of equal series and time count in the order of the names, then of their position in
    the extract, ``Original_Index``.
    """
    table = None
    for name, path in extracts.items():
        rows = read_headed_csv(spark, path, EXTRACT_SCHEMA, position=POSITION).select(F.lit(name).alias("extract"), "*")
        table = rows if table is None else table.unionByName(rows, allowMissingColumns=True)
    return run_clean(table, out_path, DEFAULT_SPEC.with_tiebreak(("extract", POSITION)), mode=mode).table


def clean_with_quarantine(spark: SparkSession, path: str, out_path: str, quarantine_path: str, mode: str = "errorifexists") -> DataFrame:
    """Clean the records of ``path`` that can be read and set the others aside.

    Bad records are written to ``quarantine_path`` (Parquet) with their position, reason and
    whole text, the cleaned ones to ``out_path`` (comma CSV).  The result has one row per record:
    bad ones only with their ``line_no``, if it can be read, and the ``reason``.
    """
    good, bad = read_sound_records(spark, path, NUMBERED_SCHEMA)
    bad.write.mode(mode).parquet(quarantine_path)
    cleaned = run_clean(good.drop("position"), out_path, mode=mode).table
    line_no = F.col("first_field").try_cast("long").alias("line_no")
    aside = spark.read.schema(bad.schema).parquet(quarantine_path).select(line_no, "reason")
    return cleaned.unionByName(aside, allowMissingColumns=True)
