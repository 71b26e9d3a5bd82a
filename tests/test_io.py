"""CSV sinks round-trip exactly; file positions are consecutive over splits."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadsmith.sources.row_index import read_with_row_index
from loadsmith.sources.sinks import read_csv_back, write_csv

SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("x", T.DoubleType()),
    ]
)

# Invented values with the characters that break naive CSV writers.
TRICKY = [
    (1, "plain", dt.datetime(2019, 1, 1, 0, 0), 1.0),
    (2, "comma, inside", dt.datetime(2019, 1, 1, 1, 0, 0, 123456), 12345678.9),
    (3, 'quote " inside', None, -0.5),
    (4, " leading and trailing ", dt.datetime(2020, 2, 29, 23, 59, 59), 1e-300),
    (5, "", dt.datetime(2019, 1, 1), None),
    (6, None, dt.datetime(2019, 1, 1), 0.1 + 0.2),
    (7, "line\nbreak", dt.datetime(2019, 1, 1), 3.0),
    (8, "Netzlast obciążenie réseau; semi", dt.datetime(2019, 1, 1), 1.7976931348623157e308),
    (9, "NA", dt.datetime(2019, 1, 1), float("nan")),
]


def _round_trip(spark, sep):
    df = spark.createDataFrame(TRICKY, SCHEMA).repartition(3)
    out = os.path.join(tempfile.mkdtemp(prefix="run-"), "out")
    write_csv(df, out, sep=sep, mode="overwrite")
    back = read_csv_back(spark, out, SCHEMA, sep=sep)
    return sorted(back.collect(), key=lambda r: r["id"])


def _same(rows):
    for got, want in zip(rows, TRICKY):
        assert got["id"] == want[0]
        assert got["text"] == want[1]
        assert got["ts"] == want[2]
        if want[3] is not None and want[3] != want[3]:
            assert got["x"] != got["x"]
        else:
            assert got["x"] == want[3]
    assert len(rows) == len(TRICKY)


def test_comma_round_trip(spark):
    _same(_round_trip(spark, ","))


def test_semicolon_round_trip(spark):
    _same(_round_trip(spark, ";"))


def test_row_index_over_many_files_and_splits(spark):
    folder = os.path.join(tempfile.mkdtemp(prefix="run-"), "t")
    rows = [(i, f"r{i}", None, float(i)) for i in range(5000)]
    spark.createDataFrame(rows, SCHEMA).coalesce(1).sortWithinPartitions("id").repartitionByRange(4, "id").sortWithinPartitions("id").write.parquet(folder)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        indexed = read_with_row_index(spark, folder, SCHEMA)
        got = sorted((r["row_index"], r["id"]) for r in indexed.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert got == [(i, i) for i in range(5000)]


def test_row_index_of_written_csv(spark):
    folder = os.path.join(tempfile.mkdtemp(prefix="run-"), "c")
    df = spark.createDataFrame([(i, f"r{i}", None, float(i)) for i in range(3000)], SCHEMA)
    write_csv(df.repartitionByRange(5, "id").sortWithinPartitions("id"), folder, mode="overwrite")
    got = sorted((r["row_index"], r["id"]) for r in read_with_row_index(spark, folder, SCHEMA, fmt="csv").collect())
    assert got == [(i, i) for i in range(3000)]


def test_long_parts_are_written_as_several_files(spark, tmp_path):
    rows = spark.range(0, 1_500_000, 1, 1)
    write_csv(rows, str(tmp_path / "out"))
    assert len(list((tmp_path / "out").glob("part-*.csv"))) == 2
    assert read_csv_back(spark, str(tmp_path / "out"), rows.schema).agg(F.count("*"), F.sum("id")).first()[:] == (1_500_000, 1_500_000 * 1_499_999 // 2)
