"""Day shapes, yearly trends, estimates of outages and the restored export."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from loadsmith.plans import demand as D
from loadsmith.plans import hourly as H
from loadsmith.plans import restored
from loadsmith.sources.tables import read_readings, table_path
from tests.compare import assert_same_rows
from tests.conftest import data_dir

KEYS = ["CountryCode", "area_code", "DateUTC"]


@pytest.mark.parametrize("folder,duck", [("small_dir", "duck_small"), ("odd_dir", "duck_odd")])
@pytest.mark.parametrize(
    "job,sql",
    [(D.typical_day, D.DAY_SHAPES_SQL), (D.demand_trend, D.YEARLY_TREND_SQL), (restored.restore_export, restored.RESTORE_EXPORT_SQL)],
    ids=["typical_day", "demand_trend", "restore_export"],
)
def test_equals_reference_sql(spark, request, folder, duck, job, sql):
    assert_same_rows(job(spark, request.getfixturevalue(folder)), request.getfixturevalue(duck), sql, digits=6)


def test_dots_are_read_by_the_scale_of_the_series(spark):
    # Readings made up for the test.
    day = "01.02.2019 03:00"
    rows = [(0, day, "DE", "a", "45000.5"), (1, day, "de ", "a", "45.123"), (2, day, "DE", "a", "1.045.123"), (3, day, "DE", "b", "45.123"), (4, day, None, "a", "45.123"), (5, day, "DE", "a", "NA")]
    found = restored.restore_values(spark.createDataFrame(rows, "row_index long, DateUTC string, CountryCode string, area_code string, Value string"))
    assert [r.Value for r in found.orderBy("row_index").collect()] == [45000.5, 45123.0, 1045123.0, 45.123, 45.123, None]


def test_estimates_halve_the_error_of_straight_lines(spark):
    readings = read_readings(spark, table_path(data_dir("sf0.01"), "load_readings"))
    full = H.repaired_hours(readings).checkpoint()
    spans = full.groupBy(*KEYS[:2]).agg(F.min("DateUTC").alias("first"), F.count("*").alias("n")).where("n >= 672")
    spans = spans.select(*KEYS[:2], F.expr("first + make_dt_interval(0, CAST(n div 2 AS INT))").alias("from"))
    spans = spans.withColumn("to", F.expr("from + INTERVAL 72 HOURS"))
    cut = F.broadcast(spans.withColumnsRenamed({"CountryCode": "code", "area_code": "area"}))
    removed = (F.upper(F.trim("CountryCode")) == F.col("code")) & (F.col("area_code") == F.col("area")) & F.expr("DateUTC >= from AND DateUTC < to")
    lines = H.repaired_hours(readings.join(cut, removed, "left_anti")).checkpoint()
    both = D.estimate_outages(lines).select(*KEYS, F.col("Value").alias("estimate"), "is_estimated").join(lines.select(*KEYS, F.col("Value").alias("line")), KEYS)
    truth = full.where(~D.is_dark()).join(spans, KEYS[:2]).where("DateUTC >= from AND DateUTC < to")
    errors = both.join(truth, KEYS).agg(F.count("*"), F.avg(F.expr("abs(estimate - Value)")), F.avg(F.expr("abs(line - Value)"))).first()
    assert errors[0] > 0 and errors[1] <= 0.5 * errors[2], errors


@pytest.mark.parametrize("values,expected", [([None, None], [None, None]), ([math.inf, None], [math.inf, 0.0]), ([5.0, None], [5.0, 5.0]), ([], [])])
def test_outages_without_a_week_around_them(spark, values, expected):
    # Readings made up for the test.
    start = dt.datetime(2024, 1, 1)
    rows = [("DE", "a", start + dt.timedelta(hours=i), v, i, start, None) for i, v in enumerate(values)]
    readings = spark.createDataFrame(rows, "CountryCode string, area_code string, DateUTC timestamp_ntz, Value double, line_no long, created_utc timestamp_ntz, updated_utc timestamp_ntz")
    found = D.estimate_outages(H.repaired_hours(readings)).orderBy("DateUTC").collect()
    assert [r.Value for r in found] == expected
