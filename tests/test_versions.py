"""Published tables and deliveries."""

from __future__ import annotations

import datetime as dt
import gzip
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from loadsmith.plans.deliveries import apply_delivery, publish_hours
from loadsmith.plans.hourly import repaired_hours
from loadsmith.sources.tables import read_readings, table_path
from loadsmith.sources.versions import publish_csv, read_published


def new_root() -> str:
    return os.path.join(tempfile.mkdtemp(prefix="run-"), "table")


def test_failed_job_leaves_the_table_readable(spark):
    root = new_root()
    with pytest.raises(FileNotFoundError):
        read_published(spark, root)
    rows = spark.createDataFrame([(1, "a\nb", None), (2, "", dt.datetime(2020, 1, 1))], "x long, y string, z timestamp_ntz")
    assert publish_csv(rows, root) == 1
    before = sorted(read_published(spark, root).collect())
    assert before == sorted(rows.collect())
    with pytest.raises(Exception, match="stopped half-way"):
        failing = F.when(F.col("id") == 900, F.raise_error(F.lit("stopped half-way"))).otherwise(F.col("id"))
        publish_csv(spark.range(1000).repartition(8, "id").select(failing.cast("long").alias("x")), root)
    assert sorted(read_published(spark, root).collect()) == before
    assert publish_csv(read_published(spark, root).where("x = 2"), root) == 2
    assert [r.x for r in read_published(spark, root).collect()] == [2]


def test_published_files_are_compressed(spark):
    root = new_root()
    publish_csv(spark.range(1000).selectExpr("id", "'the same remark' as remark"), root)
    parts = [os.path.join(folder, f) for folder, _, files in os.walk(root) for f in files if f.startswith("part-") and ".csv" in f]
    assert parts and all(f.endswith(".csv.gz") for f in parts)
    with gzip.open(parts[0], "rt") as lines:
        assert next(lines) == "id,remark\n"
    assert read_published(spark, root).count() == 1000


def test_table_after_a_delivery_equals_the_table_of_all_readings(spark, odd_dir):
    readings = read_readings(spark, table_path(odd_dir, "load_readings"))
    first, root = F.greatest("created_utc", "updated_utc") < F.lit("2025-07-01"), new_root()
    publish_hours(readings.where(first), root)
    old = {tuple(r)[:3]: r.Value for r in read_published(spark, root).collect()}
    changes = apply_delivery(readings.where(first), readings.where(~first), root).collect()
    expected = repaired_hours(readings).collect()
    assert sorted(map(str, read_published(spark, root).collect())) == sorted(map(str, expected))
    changed = {tuple(r)[:3]: ("revised" if tuple(r)[:3] in old else "added", old.get(tuple(r)[:3]), r.Value) for r in expected if old.get(tuple(r)[:3], "new") != r.Value}
    assert {tuple(r)[:3]: tuple(r)[3:] for r in changes} == changed
    assert {r.change for r in changes} == {"added", "revised"}
