"""Hourly series: revisions, absent hours, outages, monthly loads and the next day's forecast."""

from __future__ import annotations

import datetime as dt
import math
import re

import pytest
from pyspark.sql import functions as F

from loadsmith.plans import hourly as H
from loadsmith.sources.tables import read_readings, table_path
from loadsmith.spec import ROWS_PER_TASK
from tests.compare import assert_same_rows

COLUMNS = "line_no long, DateUTC timestamp_ntz, CountryCode string, area_code string, Value double, created_utc timestamp_ntz, updated_utc timestamp_ntz"


def at(hour: int, minute: int = 0) -> dt.datetime:
    return dt.datetime(2024, 3, 30, 22) + dt.timedelta(hours=hour, minutes=minute)


# Readings made up for the test.
READINGS = [
    (1, at(0), "DE", "DE-1", 10.0, at(0), None),
    (2, at(0, 30), "de ", "DE-1", 12.0, at(0), at(9)),  # a later revision of the first hour
    (3, at(1), "DE", "DE-1", 0.0, at(1), None),
    (4, at(4), "DE", "DE-1", 16.0, at(4), None),
    (5, at(5), None, "DE-1", 99.0, at(5), None),
    (6, at(5), "FR", "FR-1", None, at(5), None),
]


def test_hours_are_revised_added_and_repaired(spark):
    rows = H.repaired_hours(spark.createDataFrame(READINGS, COLUMNS)).orderBy("CountryCode", "DateUTC").collect()
    assert [tuple(r) for r in rows] == [
        ("DE", "DE-1", at(0), 12.0, 12.0, False),
        ("DE", "DE-1", at(1), 0.0, 13.0, False),
        ("DE", "DE-1", at(2), None, 14.0, True),
        ("DE", "DE-1", at(3), None, 15.0, True),
        ("DE", "DE-1", at(4), 16.0, 16.0, False),
        ("FR", "FR-1", at(5), None, None, False),
    ]


def test_outages_count_absent_hours(spark):
    rows = H.outages(spark.createDataFrame(READINGS, COLUMNS)).orderBy("CountryCode").collect()
    assert [tuple(r) for r in rows] == [("DE", "DE-1", at(1), at(3), 3, 2), ("FR", "FR-1", at(5), at(5), 1, 0)]


def test_monthly_load_equals_sql(spark, odd_dir, duck_odd):
    assert_same_rows(H.country_monthly_load(spark, odd_dir), duck_odd, H.COUNTRY_MONTHS_SQL, digits=3)


@pytest.mark.parametrize("rows,known", [(READINGS, 1), ([], 0)])
def test_short_series_get_forecasts(spark, tmp_path, rows, known):
    hours = H.repaired_hours(spark.createDataFrame(rows, COLUMNS))
    found = H.next_day(hours, str(tmp_path / "table")).collect()
    assert len(found) == 24 * known and all(math.isfinite(r.Load_Forecast) for r in found)


def test_infinite_readings_do_not_stop_the_forecast(spark, tmp_path):
    # Readings made up for the test.
    rows = [(h, at(h), "DE", f"DE-{k}", math.inf if k or h % 50 == 0 else 10.0 + h % 24, at(h), None) for h in range(240) for k in (0, 1)]
    found = H.next_day(H.repaired_hours(spark.createDataFrame(rows, COLUMNS)), str(tmp_path / "table")).collect()
    assert len(found) == 24 and all(r.area_code == "DE-0" and math.isfinite(r.Load_Forecast) for r in found)


def test_forecast_beats_the_day_before(spark, small_dir, tmp_path):
    readings = read_readings(spark, table_path(small_dir, "load_readings"))
    full = H.repaired_hours(readings).cache()
    ends = full.groupBy("CountryCode", "area_code").agg(F.max("DateUTC").alias("end"), F.count("*").alias("n"))
    keyed = readings.withColumn("code", F.upper(F.trim("CountryCode")))
    ends_of = ends.select(F.col("CountryCode").alias("code"), "area_code", "end")
    earlier = keyed.join(ends_of, ["code", "area_code"]).where(F.expr("date_trunc('hour', DateUTC) <= end - INTERVAL 24 HOURS"))
    forecast = H.next_day(H.repaired_hours(earlier.select(readings.columns)), str(tmp_path / "table"))
    before = full.select("CountryCode", "area_code", F.expr("DateUTC + INTERVAL 24 HOURS").alias("DateUTC"), F.col("Value").alias("before"))
    keys = ["CountryCode", "area_code", "DateUTC"]
    both = forecast.join(full, keys).join(before, keys).join(ends.where("n >= 48"), keys[:2])
    model, naive, n = both.agg(F.avg(F.abs(F.col("Load_Forecast") - F.col("Value"))), F.avg(F.abs(F.col("before") - F.col("Value"))), F.count("*")).first()
    assert n > 0 and model <= naive, (model, naive, n)


def test_level_faults_equal_reference_sql(spark, odd_dir, duck_odd):
    faults = H.level_fault_report(spark, odd_dir)
    assert faults.where("hours > 1 and missed_hours > 0").count() > 0
    assert_same_rows(faults, duck_odd, H.LEVEL_FAULT_ROWS_SQL, digits=6)


def test_plateau_of_wrong_readings_is_one_fault(spark):
    # Readings made up for the test: a plateau that the five-row median accepts.
    rows = [(h, at(h), "DE", "DE-1", 30.0 if 100 <= h < 110 else 10.0, at(h), None) for h in range(300)]
    (fault,) = H.level_faults(spark.createDataFrame(rows, COLUMNS)).collect()
    assert tuple(fault) == ("DE", "DE-1", at(100), at(109), 10, 10, 30.0, 10.0)


YEARS = 60_000


def long_hours(spark):
    """Forty series of 60,000 hours, of which only the first and last are read; made up for the test."""
    rows = [(h, at(h), "DE", f"DE-{k}", 10.0 + k, at(h), None) for h in (0, YEARS - 1) for k in range(40)]
    return H.repaired_hours(spark.createDataFrame(rows, COLUMNS))


def test_a_task_gets_a_bounded_number_of_hours(spark):
    tasks = long_hours(spark).groupBy(F.spark_partition_id()).count().agg(F.max("count"), F.sum("count")).first()
    assert tasks[0] <= ROWS_PER_TASK + YEARS and tasks[1] == 40 * YEARS


def test_the_forecast_keeps_series_in_such_tasks(spark, tmp_path):
    assert H.next_day(long_hours(spark), str(tmp_path / "table")).count() == 40 * 24
    files = spark.read.parquet(str(tmp_path / "table")).groupBy(F.input_file_name()).count()
    assert files.agg(F.max("count")).first()[0] <= ROWS_PER_TASK + YEARS


def test_revisions_are_sorted_by_tasks_of_bounded_size(spark, monkeypatch):
    # Readings made up for the test: every hour is read twice.
    rows = [(2 * h + k, at(h), "DE", "DE-1", 10.0 + k, at(h + k), None) for h in range(500) for k in (0, 1)]
    readings = spark.createDataFrame(rows, COLUMNS).coalesce(1)
    usual = H.hourly(readings)
    monkeypatch.setattr("loadsmith.spec.ROWS_PER_TASK", 50)
    dealt = H.hourly(readings)
    plan = dealt._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"hashpartitioning\(CountryCode#\d+, area_code#\d+, DateUTC#\d+, 20\), REPARTITION_BY_NUM", plan)
    assert dealt.count() == 500 and dealt.exceptAll(usual).isEmpty() and dealt.where("Value != 11").isEmpty()
