"""Jobs without reference SQL: the iterative repair and the forecast model and its per-series errors."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from loadsmith.operators import repair as R
from loadsmith.plans import forecast, iterate
from loadsmith.sources.tables import read_readings, table_path


def _brute_force_until_stable(spark, data_dir, max_passes=20):
    points = read_readings(spark, table_path(data_dir, "load_readings")).select(
        "line_no", "CountryCode", "area_code", "DateUTC", "Value"
    )
    return _repeated_repair(points, max_passes)


def _repeated_repair(points, max_passes):
    current = points
    for passes in range(1, max_passes + 1):
        step = R.repair_columns(current).checkpoint(eager=True)
        changed = step.agg(F.count_if(F.col(R.CHANGED))).first()[0]
        current = step.select(*points.columns)
        if changed == 0:
            break
    return {r["line_no"]: r["Value"] for r in current.collect()}, passes


def test_until_stable_equals_full_repeated_repair(spark, odd_dir):
    result = iterate.clean_until_stable(spark, odd_dir).collect()
    expected, passes = _brute_force_until_stable(spark, odd_dir)
    assert {r["line_no"]: r["Value"] for r in result} == expected
    assert {r["passes"] for r in result} == {passes}
    assert len(result) == len(expected)


@pytest.mark.parametrize("max_passes", [3, 20])
def test_later_passes_repair_only_what_can_still_change(spark, tmp_path, monkeypatch, max_passes):
    # Readings made up for the test: calm series with a few wild stretches, whose repair takes several passes.
    rng, start, rows = random.Random(11), dt.datetime(2020, 1, 1), []
    for area, n in (("a", 3000), ("b", 700), ("c", 5), (None, 4)):
        wild = {i for at in (0, n // 3, n - 9) for i in range(at, at + 30)}
        values = [rng.choice([None, -1, 1]) and rng.choice([-1, 1]) * 2.0 ** rng.randint(0, 4) if i in wild else 50 + rng.random() for i in range(n)]
        rows += [(len(rows) + i, "DE", area, start + dt.timedelta(hours=i), v) for i, v in enumerate(values)]
    points = spark.createDataFrame(rows, "line_no long, CountryCode string, area_code string, DateUTC timestamp_ntz, Value double")
    read = []
    changes = iterate._changes
    monkeypatch.setattr(iterate, "_changes", lambda current, passes: read.append(current.count()) or changes(current, passes))
    table, passes = iterate.clean_until_stable_table(points, str(tmp_path), max_passes=max_passes)
    expected, expected_passes = _repeated_repair(points, max_passes)
    assert {r.line_no: r.Value for r in table.collect()} == expected and passes == expected_passes > 2
    assert table.count() == len(rows) and all(n < len(rows) / 3 for n in read[1:])


def test_until_stable_respects_pass_limit(spark, small_dir):
    points = read_readings(spark, table_path(small_dir, "load_readings")).select(
        "line_no", "CountryCode", "area_code", "DateUTC", "Value"
    )
    table, passes = iterate.clean_until_stable_table(points, f"{spark.conf.get('spark.checkpoint.dir')}/limit-test", max_passes=1)
    rows = table.collect()
    assert passes == 1 and len(rows) == points.count()


def test_forecast_beats_persistence_on_held_out_hours(spark):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    metrics = {(r["model"], r["split"]): r for r in forecast.train_load_forecast(spark, data).collect()}
    model, naive = metrics[("linear_regression", "test")], metrics[("persistence", "test")]
    assert model["rows"] == naive["rows"] > 0
    assert model["rmse"] < naive["rmse"]
    assert model["r2"] > 0.5


def test_errors_by_series_add_up_to_the_held_out_metrics(spark):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    table = forecast.model_table(forecast._export_parsed(spark, data))
    _, scored = forecast.score_forecast(table)
    scored = scored.checkpoint(eager=True)
    per_series = forecast.errors_by_series(scored).collect()
    _, metrics = forecast.train_forecast(table)
    overall = {r["model"]: r for r in metrics.collect() if r["split"] == "test"}
    for model in ("linear_regression", "persistence"):
        rows = [r for r in per_series if r["model"] == model]
        n = sum(r["rows"] for r in rows)
        sse = sum(r["rmse"] ** 2 * r["rows"] for r in rows)
        assert n == overall[model]["rows"]
        assert (sse / n) ** 0.5 == pytest.approx(overall[model]["rmse"], rel=1e-9)
