"""Properties of the repair on random series built in the test."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from loadsmith.operators import repair as R

SCHEMA = "line_no long, DateUTC timestamp_ntz, CountryCode string, area_code string, Value double"
START = dt.datetime(2019, 1, 1)

values = st.one_of(st.none(), st.just(0.0), st.floats(min_value=-50, max_value=5000, allow_nan=False))
series_values = st.lists(values, min_size=1, max_size=40)


def frame(spark, groups, partitions=3):
    rows = []
    line = 0
    for g, vals in enumerate(groups):
        for h, v in enumerate(vals):
            rows.append((line, START + dt.timedelta(hours=h), "C", f"A-{g}", v))
            line += 1
    return spark.createDataFrame(rows, SCHEMA).repartition(partitions)


def by_line(df):
    return {r["line_no"]: r for r in df.collect()}


PROFILE = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@PROFILE
@given(st.lists(series_values, min_size=1, max_size=3))
def test_rows_kept_and_unflagged_values_unchanged(spark, groups):
    df = frame(spark, groups)
    out = by_line(R.repair_columns(df))
    assert len(out) == sum(len(g) for g in groups)
    for r in out.values():
        v = r[R.ORIGINAL]
        if v is not None and v != 0 and not r[R.FLAG]:
            assert r["Value"] == v


@PROFILE
@given(series_values)
def test_filled_values_lie_between_known_neighbours(spark, vals):
    out = sorted(R.repair_columns(frame(spark, [vals])).collect(), key=lambda r: r["line_no"])
    known = [(i, r["Value"]) for i, r in enumerate(out) if r[R.ORIGINAL] not in (None, 0.0) and not r[R.FLAG]]
    for i, r in enumerate(out):
        before = [v for j, v in known if j < i]
        after = [v for j, v in known if j > i]
        if (i, r["Value"]) in known or not before or not after:
            continue
        lo, hi = min(before[-1], after[0]), max(before[-1], after[0])
        assert lo - 1e-9 <= r["Value"] <= hi + 1e-9


@PROFILE
@given(series_values, series_values)
def test_series_do_not_affect_each_other(spark, a, b):
    both = by_line(R.repair(frame(spark, [a, b])))
    alone = by_line(R.repair(frame(spark, [a])))
    for line, r in alone.items():
        assert both[line]["Value"] == r["Value"]


@PROFILE
@given(st.lists(series_values, min_size=1, max_size=3))
def test_partitioning_does_not_matter(spark, groups):
    one = by_line(R.repair(frame(spark, groups, partitions=1)))
    many = by_line(R.repair(frame(spark, groups, partitions=7)))
    assert {k: r["Value"] for k, r in one.items()} == {k: r["Value"] for k, r in many.items()}
