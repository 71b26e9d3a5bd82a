"""Published CSV tables that stay readable while they are replaced.

Overwriting a folder deletes the old table before the new one is complete.  Here every
version is written to a folder of its own below the table's, and only a complete one is
entered in the list of versions, which is a single small file that appears at once.  A job
that fails leaves the version before as the current one.  Older versions stay until
someone removes them, so the files are compressed with gzip.
"""

from __future__ import annotations

import json
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import types as T

from loadsmith.sources.sinks import read_csv_back, write_csv

VERSIONS = "version long, folder string, schema string"


def _latest(spark: SparkSession, root: str) -> Row | None:
    try:
        versions = spark.read.schema(VERSIONS).parquet(f"{root}/versions")
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
    return versions.orderBy("version", "folder", ascending=False).first()


def publish_csv(df: DataFrame, root: str, sep: str = ",") -> int:
    """Write ``df`` as headed text and make it the current version of the table at ``root``.

    Returns the version's number, from 1.  ``df`` may read the version that it replaces.
    """
    spark, folder = df.sparkSession, f"data-{uuid.uuid4().hex}"
    write_csv(df, f"{root}/{folder}", sep, compression="gzip")
    latest = _latest(spark, root)
    number = latest["version"] + 1 if latest else 1
    entry = spark.createDataFrame([(number, folder, df.schema.json())], VERSIONS)
    entry.coalesce(1).write.mode("append").parquet(f"{root}/versions")
    return number


def read_published(spark: SparkSession, root: str, sep: str = ",") -> DataFrame:
    """The current version of the table at ``root``, with the types that it was written with."""
    latest = _latest(spark, root)
    if latest is None:
        raise FileNotFoundError(f"no table is published at {root}")
    return read_csv_back(spark, f"{root}/{latest['folder']}", T.StructType.fromJson(json.loads(latest["schema"])), sep)
