"""Medians over wide windows, in small blocks, equal those of the plain definition."""

from __future__ import annotations

import datetime as dt
import random
from statistics import median

import pytest

from loadsmith.operators import blocked as B
from loadsmith.operators import repair as R
from loadsmith.operators import wide_median as M

COLUMNS = "line_no long, DateUTC timestamp_ntz, CountryCode string, area_code string, Value double, note string"


@pytest.fixture
def series():
    rng = random.Random(3)
    start = dt.datetime(2019, 1, 1)
    rows = []
    for area, n in (("a", 400), ("b", 37), ("c", 1), (None, 20)):
        # many rows of series "a" share one hour
        hours = [5 if area == "a" and i < 250 else rng.randint(0, 900) for i in range(n)]
        rows += [(start + dt.timedelta(hours=h), "DE", area, rng.choice([None, 0.0, -3.0, float("inf"), rng.uniform(1, 100), rng.uniform(1, 100)])) for h in hours]
    return [(i, *row, f"note {i}") for i, row in enumerate(rows)]


def expected(rows, half):
    """The median of each row's neighbours by the plain definition; none outside a series."""
    found = {}
    for area in {r[3] for r in rows}:
        own = sorted((r for r in rows if r[3] == area), key=lambda r: (r[1], r[0]))
        for i, row in enumerate(own):
            near = [r[4] for r in own[max(0, i - half) : i + half + 1] if r[4] and abs(r[4]) < float("inf")]
            found[row[0]] = median(near) if near and area else None
    return found


@pytest.mark.parametrize("window", [27, 101, 1001])
@pytest.mark.parametrize("repair", [R.repair_columns, B.repair_columns_blocked])
def test_equals_plain_definition(spark, series, monkeypatch, window, repair):
    monkeypatch.setattr(M, "BLOCK_ROWS", 60)
    found = repair(spark.createDataFrame(series, COLUMNS), window=window).collect()
    medians = {r.line_no: r.rolling_median for r in found}
    assert len(found) == len(series) and medians == expected(series, window // 2)
    assert {r.line_no: r.note for r in found} == {r[0]: r[5] for r in series}


def test_narrow_and_wide_ways_agree(spark, series, monkeypatch):
    rows = spark.createDataFrame(series, COLUMNS)
    narrow = R.repair_columns(rows, window=9).collect()
    monkeypatch.setattr(R, "NARROW_ROWS", 5)
    assert sorted(map(str, R.repair_columns(rows, window=9).collect())) == sorted(map(str, narrow))
    masked = {r.line_no: r.Value for r in R.masked_values(rows, window=9).collect()}
    assert masked == {r.line_no: r.Original_Value if not r.is_flagged and r.Original_Value and r.area_code else None for r in narrow}
