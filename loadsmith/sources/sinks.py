"""Delimited-text sinks that round-trip exactly through the typed readers.

Spark writes one part file per partition, each with its own header line.
Options are chosen so that reading the files back with the same schema gives
the same values: whitespace is never trimmed, quotes are escaped by doubling,
null is written as an empty field and empty text as ``""`` (told apart again
on reading through a sentinel for quoted empty fields), zone-less
timestamps keep their microseconds, and doubles are printed in their
shortest exact form.  The decimal mark is always ``.``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from loadsmith.sources.tables import read_written_csv, restore_empty_text

NTZ_WRITE_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
#: Quoted fields may hold line breaks, so one task reads a whole file: longer parts go on in further files.
ROWS_PER_FILE = 1_000_000


def csv_write_options(sep: str = ",") -> dict[str, str]:
    return {
        "header": "true",
        "sep": sep,
        "quote": '"',
        "escape": '"',
        "nullValue": "",
        "timestampNTZFormat": NTZ_WRITE_FORMAT,
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "encoding": "UTF-8",
        "lineSep": "\n",
        "maxRecordsPerFile": str(ROWS_PER_FILE),
    }


def write_csv(
    df: DataFrame,
    path: str,
    sep: str = ",",
    mode: str = "errorifexists",
    partition_by: list[str] | None = None,
    compression: str = "none",
) -> None:
    """Write ``df`` as headed delimited text at ``path``.

    ``mode="overwrite"`` replaces whatever is at the target; the default
    refuses to touch an existing path.  ``partition_by`` writes one folder per
    value (``name=value``); reading the root folder back restores the column.
    ``compression`` is that of the files, such as ``gzip``.
    """
    writer = df.write.mode(mode).options(**csv_write_options(sep), compression=compression)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def read_csv_back(spark: SparkSession, path: str, schema: T.StructType, sep: str = ",") -> DataFrame:
    """Read files written by :func:`write_csv` with the schema they were written with."""
    return restore_empty_text(read_written_csv(spark, path, schema, sep), schema)
