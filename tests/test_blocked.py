"""Per-block execution of the series windows gives the same results as per-series."""

from __future__ import annotations

import pytest

from pyspark.sql import functions as F

from loadsmith.operators import blocked as B
from loadsmith.operators import features as FT
from loadsmith.operators import repair as R
from loadsmith.operators import strategy
from loadsmith.operators.fill import fill
from loadsmith.plans import audit, chains, cleaning, features, forecast, iterate
from loadsmith.sources.tables import read_readings, table_path
from loadsmith.spec import DEFAULT_SPEC
from tests.compare import assert_same_rows

JOBS = [
    (cleaning.repair_core, cleaning.REPAIR_CORE_SQL),
    (cleaning.clean_summary, cleaning.CLEAN_SUMMARY_SQL),
    (cleaning.repair_counts_by_series, cleaning.REPAIR_COUNTS_BY_SERIES_SQL),
    (cleaning.clean_series, cleaning.CLEAN_SERIES_SQL),
    (cleaning.mask_anomalies, cleaning.MASK_ANOMALIES_SQL),
    (cleaning.interpolate_linear, cleaning.INTERPOLATE_LINEAR_SQL),
    (cleaning.backward_fill, cleaning.BACKWARD_FILL_SQL),
    (cleaning.forward_fill, cleaning.FORWARD_FILL_SQL),
    (cleaning.fill_gaps, cleaning.FILL_GAPS_SQL),
    (audit.change_report, audit.CHANGE_REPORT_SQL),
    (features.feature_columns, features.FEATURE_COLUMNS_SQL),
    (features.feature_columns_leak_free, features.FEATURE_COLUMNS_LEAK_FREE_SQL),
    (cleaning.repair_counts_by_year, cleaning.REPAIR_COUNTS_BY_YEAR_SQL),
    (features.build_features, features.BUILD_FEATURES_SQL),
    (chains.clean_to_features, chains.CLEAN_TO_FEATURES_SQL),
    (chains.clean_then_audit, chains.CLEAN_THEN_AUDIT_SQL),
]


@pytest.fixture
def blocked(spark):
    spark.conf.set(strategy.STRATEGY_CONF, "blocked")
    yield
    spark.conf.unset(strategy.STRATEGY_CONF)
    spark.conf.unset(strategy.BLOCK_HOURS_CONF)


@pytest.mark.parametrize("hours", ["2", "168"])
@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_blocked_equals_reference(spark, odd_dir, duck_odd, blocked, hours, job, sql):
    spark.conf.set(strategy.BLOCK_HOURS_CONF, hours)
    assert_same_rows(job(spark, odd_dir), duck_odd, sql)


def test_auto_switches_on_long_series(spark, small_dir):
    df = read_readings(spark, table_path(small_dir, "load_readings"))
    longest = strategy.longest_series(df)
    assert strategy.choose(df) == "series"
    spark.conf.set(strategy.MAX_SERIES_ROWS_CONF, str(longest - 1))
    try:
        assert strategy.choose(df) == "blocked"
    finally:
        spark.conf.unset(strategy.MAX_SERIES_ROWS_CONF)


def test_blocked_plan_partitions_by_block(spark, small_dir, blocked):
    df = cleaning.repair_core(spark, small_dir)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "__block" in text
    assert "unboundedfollowing" not in text.lower()


def test_blocked_until_stable_equals_per_series(spark, odd_dir, blocked):
    spark.conf.set(strategy.BLOCK_HOURS_CONF, "3")
    got = {r["line_no"]: (r["Value"], r["passes"]) for r in iterate.clean_until_stable(spark, odd_dir).collect()}
    spark.conf.set(strategy.STRATEGY_CONF, "series")
    want = {r["line_no"]: (r["Value"], r["passes"]) for r in iterate.clean_until_stable(spark, odd_dir).collect()}
    assert got == want


def test_blocked_forecast_table_equals_per_series(spark, small_dir, blocked):
    spark.conf.set(strategy.BLOCK_HOURS_CONF, "5")
    parsed = forecast._export_parsed(spark, small_dir)
    cols = ["CountryCode", "area_code", "DateUTC", "Value", "Load_Lag_24h", "__scale"]
    got = sorted(tuple(r) for r in forecast.model_table(parsed).select(*cols).collect())
    spark.conf.set(strategy.STRATEGY_CONF, "series")
    want = sorted(tuple(r) for r in forecast.model_table(parsed).select(*cols).collect())
    assert got == want and len(got) > 0


@pytest.mark.parametrize("limit", [1, 40])
def test_copies_of_one_hour_are_split(spark, monkeypatch, limit):
    # Readings made up for the test: half of a series lies in one hour, some rows have no time.
    monkeypatch.setattr(B, "MAX_BLOCK_ROWS", limit)
    hour = F.when(F.col("id") % 2 == 0, 500).when(F.col("id") % 97 != 0, F.col("id"))
    value = F.when(F.col("id") % 7 == 0, 0.0).when(F.col("id") % 31 == 0, 900.0).otherwise(100.0 + F.col("id") % 13)
    rows = spark.range(1, 1201).select(
        F.col("id").alias("line_no"),
        hour.alias("h"),
        F.when(F.col("id") % 101 != 0, "DE").alias("CountryCode"),
        F.lit("DE-1").alias("area_code"),
        value.alias("Value"),
    )
    rows = rows.withColumn("DateUTC", F.expr("timestampadd(HOUR, h, timestamp_ntz'2024-01-01')")).drop("h")
    same = lambda a, b: sorted(map(str, a.select(b.columns).collect())) == sorted(map(str, b.collect()))
    assert same(B.repair_columns_blocked(rows), R.repair_columns(rows))
    assert same(B.fill_blocked(rows, "gaps"), fill(rows, "gaps"))
    assert same(B.add_history_blocked(rows), FT.add_history(rows))
    inside = rows.where(DEFAULT_SPEC.in_series())
    blocks = B.with_blocks(inside, DEFAULT_SPEC, B.DEFAULT_BLOCK_HOURS).groupBy(B.BLOCK).count()
    assert blocks.agg(F.max("count")).first()[0] <= max(1, limit)
