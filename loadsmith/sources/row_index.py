"""0-based position of each row in its input files, counted over the whole input.

The feature job breaks ties between rows of equal series and time by file
order, and the audit report shows each row's position.  Spark does not keep
row order, so the position is computed explicitly:

* Parquet exposes ``_metadata.row_index``, the row's index within its file.
* CSV has no row index; each split is numbered from
  ``monotonically_increasing_id()`` taken directly on the scan, and placed by
  the running row count of the splits before it (grouped by file path and
  ``_metadata.file_block_start``).

Files are taken in folder order, then by part number, and a
running total of their row counts turns file-local indexes into one global,
consecutive index.  The per-file (or per-split) table is usually small; Spark
broadcasts it when its measured size allows and joins with a shuffle otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadsmith.sources.tables import read_written_csv, restore_empty_text

_FILE = "__file"
_ORDER = "_file_order"
_BLOCK = "__block"
_LOCAL = "__local"
_MID = "__mid"


def file_order(path_col):
    """Files in folder order, then by part number, then by name."""
    folder = F.regexp_extract(path_col, r"^(.*)/[^/]*$", 1)
    part = F.regexp_extract(path_col, r"part-(\d+)[^/]*$", 1)
    number = F.when(part == "", F.lit(None)).otherwise(part.cast("long"))
    return F.struct(folder.alias("folder"), number.alias("part"), path_col.alias("path"))


def _attach_offsets(df: DataFrame, split_cols: list[str], local: str, name: str) -> DataFrame:
    """``name = offset of the split + local index``; offsets from a running count."""
    stats = df.groupBy(*split_cols).agg(F.count(F.lit(1)).alias("__n"), F.min(local).alias("__min"))
    running = Window.orderBy(*split_cols).rowsBetween(Window.unboundedPreceding, -1)
    offsets = stats.withColumn("__off", F.coalesce(F.sum("__n").over(running), F.lit(0)))
    offsets = offsets.select(*split_cols, "__off", "__min")
    joined = df.join(offsets, on=split_cols, how="inner")
    return joined.withColumn(name, (F.col("__off") + F.col(local) - F.col("__min")).cast("long")).drop(
        "__off", "__min"
    )


def with_text_position(scan: DataFrame, name: str) -> DataFrame:
    """Add the global 0-based row position to a scan of text files, taken directly on the scan."""
    df = scan.select(
        "*",
        F.col("_metadata.file_path").alias(_FILE),
        F.col("_metadata.file_block_start").alias(_BLOCK),
        F.monotonically_increasing_id().alias(_MID),
    )
    df = df.withColumn(_ORDER, file_order(F.col(_FILE))).drop(_FILE)
    return _attach_offsets(df, [_ORDER, _BLOCK], _MID, name).drop(_ORDER, _BLOCK, _MID)


def read_with_row_index(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    fmt: str = "parquet",
    sep: str = ",",
    name: str = "row_index",
) -> DataFrame:
    """Read ``path`` with a declared schema and add its global 0-based row index."""
    reader = spark.read.schema(schema)
    if fmt == "parquet":
        raw = reader.parquet(path)
        df = raw.select("*", F.col("_metadata.file_path").alias(_FILE), F.col("_metadata.row_index").alias(_LOCAL))
        df = df.withColumn(_ORDER, file_order(F.col(_FILE))).drop(_FILE)
        out = _attach_offsets(df, [_ORDER], _LOCAL, name)
        return out.drop(_ORDER, _LOCAL).select(name, *schema.fieldNames())
    if fmt == "csv":
        out = with_text_position(read_written_csv(spark, path, schema, sep), name)
        return restore_empty_text(out.select(name, *schema.fieldNames()), schema)
    raise ValueError(f"unsupported format {fmt!r}")
