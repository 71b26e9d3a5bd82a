"""The cleaning job's files hold the rows in the promised order, and CSV extracts are read by name."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from loadsmith.__main__ import main
from loadsmith.plans.cleaning import long_series_clean, run_clean
from loadsmith.sources.headed_csv import read_headed_csv
from loadsmith.sources.row_index import read_with_row_index
from loadsmith.sources.tables import READINGS_SCHEMA, read_readings, table_path


def _key(row):
    values = (row["year"], row["CountryCode"], row["area_code"], row["DateUTC"], row["line_no"])
    return tuple((v is None, v if v is not None else 0) for v in values)


@pytest.mark.parametrize("strategy", ["series", "blocked"])
@pytest.mark.parametrize("partitions", ["8", "60"])
def test_files_are_in_order(spark, odd_dir, strategy, partitions):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    readings = read_readings(spark, table_path(odd_dir, "load_readings"))
    # many rows without a country, with times that run against the line numbers
    loose = spark.range(300).selectExpr(
        "90000000 - id as line_no", "timestamp_ntz'2020-01-01 00:00:00' + make_interval(0,0,0,0,id) as DateUTC", "double(5) as Value"
    )
    readings = readings.unionByName(loose, allowMissingColumns=True)
    try:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        spark.conf.set("spark.loadsmith.seriesStrategy", strategy)
        run = run_clean(readings, os.path.join(tempfile.mkdtemp(prefix="run-"), "out"))
        rows = read_with_row_index(spark, run.path, run.table.schema, fmt="csv", name="at").collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.unset("spark.loadsmith.seriesStrategy")
    keys = [_key(r) for r in sorted(rows, key=lambda r: r["at"])]
    assert len(keys) == readings.count()
    assert keys == sorted(keys)


def _write(text: str) -> str:
    path = os.path.join(tempfile.mkdtemp(prefix="run-"), "extract.csv")
    with open(path, "w") as file:
        file.write(text)
    return path


def test_columns_are_matched_by_name(spark):
    path = _write("Value,note,area_code,DateUTC,CountryCode\n5.5,a,DE-1,2019-01-01 00:00:00,DE\nNA,b,DE-1,2019-01-01 01:00:00,DE\n")
    rows = read_headed_csv(spark, path, READINGS_SCHEMA, position="line_no").orderBy("line_no").collect()
    assert [(r.line_no, r.CountryCode, r.area_code, r.Value, r.remark, r.note) for r in rows] == [
        (0, "DE", "DE-1", 5.5, None, "a"),
        (1, "DE", "DE-1", None, None, "b"),
    ]
    with pytest.raises(ValueError, match="lacks Value"):
        read_headed_csv(spark, _write("DateUTC,CountryCode,area_code\n"), READINGS_SCHEMA)


def test_whole_audit_report_is_written(spark, capsys):
    hours = [dt.datetime(2019, 1, 1) + dt.timedelta(hours=h) for h in range(300)]
    text = "\n".join(f"{t},DE,DE-1,{0 if i % 2 else 7}" for i, t in enumerate(hours))
    out = os.path.join(tempfile.mkdtemp(prefix="run-"), "report")
    assert main(["audit", "--input", _write(f"DateUTC,CountryCode,area_code,Value\n{text}\n"), "--limit", "0", "--output", out]) == 0
    assert "changed rows: 150" in capsys.readouterr().out
    assert spark.read.option("header", "true").csv(out).count() == 150


def test_long_series_give_the_same_rows_under_either_plan(spark, small_dir):
    rows = []
    for strategy in ("series", "blocked"):
        spark.conf.set("spark.loadsmith.seriesStrategy", strategy)
        rows.append(sorted(map(str, long_series_clean(spark, small_dir).collect())))
    spark.conf.unset("spark.loadsmith.seriesStrategy")
    assert rows[0] == rows[1] and rows[0]
