"""Worked repair, audit and feature cases on small series built in the test."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from loadsmith.operators import repair as R
from loadsmith.operators.features import add_features
from loadsmith.plans.cleaning import clean

START = dt.datetime(2019, 1, 1)
SCHEMA = "line_no long, DateUTC timestamp_ntz, CountryCode string, area_code string, Value double"


def series(spark, values, start=START, hours=None, key=("AA", "AA-000001")):
    hours = hours or list(range(len(values)))
    rows = [(i, start + dt.timedelta(hours=h), key[0], key[1], v) for i, (h, v) in enumerate(zip(hours, values))]
    return spark.createDataFrame(rows, SCHEMA)


def repaired(spark, values, threshold, **kw):
    out = R.repair_columns(series(spark, values, **kw), threshold=threshold).orderBy("line_no").collect()
    return [r["Value"] for r in out], [i for i, r in enumerate(out) if r[R.FLAG]], out


_ = None
CASES = [
    ("zero dropout", [100, 110, 0, 130, 140], [], [100, 110, 120, 130, 140], [100, 110, 120, 130, 140]),
    ("spike", [100, 100, 500, 100, 100], [2], [100] * 5, [100] * 5),
    ("dip", [100, 100, 10, 100, 100], [2], [100] * 5, [100, 100, 10, 100, 100]),
    ("on the threshold", [100, 100, 160, 100, 100], [], [100, 100, 160, 100, 100], [100, 100, 160, 100, 100]),
    ("just over it", [100, 100, 161, 100, 100], [2], [100] * 5, [100, 100, 161, 100, 100]),
    ("gaps at both ends", [_, 0, 50, 60, _], [], [50, 50, 50, 60, 60], [50, 50, 50, 60, 60]),
    ("long gap", [100, _, _, _, 140], [], [100, 110, 120, 130, 140], [100, 110, 120, 130, 140]),
    ("nothing known", [0, 0, _], [], [_, _, _], [_, _, _]),
    ("one row", [42], [], [42], [42]),
    ("even-count median", [10, 100], [0, 1], [_, _], [10, 100]),
    ("zero median", [-5, 5], [0, 1], [_, _], [_, _]),
    ("plateau survives", [100, 100, 100, 500, 500, 500, 100, 100, 100], [],
     [100, 100, 100, 500, 500, 500, 100, 100, 100], [100, 100, 100, 500, 500, 500, 100, 100, 100]),
    ("spikes at an edge", [100, 500, 500, 100, 100, 100], [0, 1, 2], [100] * 6, [100, 500, 300, 100, 100, 100]),
]


def _floats(xs):
    return [None if x is None else float(x) for x in xs]


@pytest.mark.parametrize("name,values,flags,at60,at95", CASES, ids=[c[0] for c in CASES])
def test_repair_cases(spark, name, values, flags, at60, at95):
    vals = _floats(values)
    got60, flagged60, _rows = repaired(spark, vals, 0.60)
    assert got60 == _floats(at60)
    assert flagged60 == flags
    got95, _f, _r = repaired(spark, vals, 0.95)
    assert got95 == _floats(at95)


def test_zero_dropout_medians(spark):
    _v, _f, rows = repaired(spark, [100.0, 110.0, 0.0, 130.0, 140.0], 0.60)
    assert [r[R.MEDIAN] for r in rows] == [105.0, 110.0, 120.0, 130.0, 135.0]


def test_zero_median_deviation_is_signed_infinity(spark):
    _v, _f, rows = repaired(spark, [-5.0, 5.0], 0.60)
    assert [r[R.DEVIATION] for r in rows] == [float("-inf"), float("inf")]


def test_nan_is_missing_and_not_flagged(spark):
    vals, flags, rows = repaired(spark, [100.0, float("nan"), 120.0], 0.60)
    assert vals == [100.0, 110.0, 120.0]
    assert flags == []
    assert rows[1][R.ORIGINAL] is None


def test_audit_changes_cleaned_output(spark):
    cleaned = R.repair(series(spark, [1000.0, 400.0, 0.0, 400.0, 0.0, 400.0]), threshold=0.60)
    assert [r["Value"] for r in cleaned.orderBy("line_no").collect()] == [1000.0, 400.0, 400.0, 400.0, 400.0, 400.0]
    audited = R.repair_columns(cleaned, threshold=0.95)
    counts = R.summary_counts(audited).first()
    assert (counts["flagged_rows"], counts["changed_rows"]) == (1, 1)
    changed = audited.where(F.col(R.CHANGED)).collect()
    assert [(r["line_no"], r[R.ORIGINAL], r["Value"]) for r in changed] == [(0, 1000.0, 400.0)]


def test_uneven_spacing_counts_rows_not_hours(spark):
    out = R.repair(series(spark, [100.0, None, 130.0], hours=[0, 1, 10])).orderBy("line_no").collect()
    assert out[1]["Value"] == 115.0


def test_year_boundary(spark):
    df = series(spark, [100.0, None, 120.0], start=dt.datetime(2019, 12, 31, 23))
    out = clean(df).orderBy("line_no").collect()
    assert (out[1]["Value"], out[1]["year"]) == (110.0, 2020)


def test_rows_without_key_get_null_and_do_not_join_a_series(spark):
    rows = [
        (0, START, None, "AA-1", 100.0),
        (1, START, None, "AA-1", 500.0),
        (2, START, "AA", None, 0.0),
        (3, START, "AA", "AA-1", 100.0),
    ]
    out = R.repair_columns(spark.createDataFrame(rows, SCHEMA)).orderBy("line_no").collect()
    assert [r["Value"] for r in out] == [None, None, None, 100.0]
    assert [r[R.FLAG] for r in out] == [False] * 4
    assert [r[R.CHANGED] for r in out] == [True, True, True, False]


def test_duplicate_time_rows_are_kept_in_tiebreak_order(spark):
    rows = [(5, START, "AA", "AA-1", 100.0), (3, START, "AA", "AA-1", None), (7, START + dt.timedelta(hours=1), "AA", "AA-1", 200.0)]
    out = R.repair(spark.createDataFrame(rows, SCHEMA)).orderBy("line_no").collect()
    # Order is line 3, 5, 7: line 3 is a leading gap and takes the next value.
    assert [(r["line_no"], r["Value"]) for r in out] == [(3, 100.0), (5, 100.0), (7, 200.0)]


def test_case_only_clash_is_refused(spark):
    df = series(spark, [1.0, 2.0]).withColumn("Year", F.lit(1))
    with pytest.raises(ValueError, match="differs only by case"):
        clean(df)


def _features(spark, values, start):
    df = series(spark, values, start=start)
    return add_features(df).orderBy("line_no").collect()


def test_feature_case_three_rows_survive(spark):
    rows = _features(spark, [float(v) for v in range(1, 28)], dt.datetime(2019, 1, 4, 23))
    complete = [r for r in rows if all(r[c] is not None for c in ("Load_Lag_1h", "Load_Lag_24h", "Rolling_Mean_24h"))]
    got = [
        (r["DateUTC"], r["Value"], r["Hour"], r["DayOfWeek"], r["Month"], r["IsWeekend"], r["Load_Lag_1h"],
         r["Load_Lag_24h"], r["Rolling_Mean_24h"])
        for r in complete
    ]
    assert got == [
        (dt.datetime(2019, 1, 5, 23), 25.0, 23, 5, 1, 1, 24.0, 1.0, 13.5),
        (dt.datetime(2019, 1, 6, 0), 26.0, 0, 6, 1, 1, 25.0, 2.0, 14.5),
        (dt.datetime(2019, 1, 6, 1), 27.0, 1, 6, 1, 1, 26.0, 3.0, 15.5),
    ]


def test_feature_case_with_gaps(spark):
    values = [float(v) for v in range(1, 31)]
    values[2] = None
    values[27] = None
    rows = _features(spark, values, dt.datetime(2019, 1, 4, 23))
    cols = ("Value", "Load_Lag_1h", "Load_Lag_24h", "Rolling_Mean_24h")
    keep = [i for i, r in enumerate(rows) if all(r[c] is not None for c in cols)]
    assert keep == [24, 25, 29]
    means = [rows[i]["Rolling_Mean_24h"] for i in keep]
    assert means == pytest.approx([321 / 23, 15.0, 416 / 23], rel=1e-12)
