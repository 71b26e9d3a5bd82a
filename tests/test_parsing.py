"""Normalisation of text numbers and timestamps, and the raw CSV line parser."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from loadsmith.sources.csv_lines import split_csv_fields
from loadsmith.functions.parsing import parse_dayfirst_ts, parse_iso_ts, parse_multidot_number, parse_ts_auto
from loadsmith.sources.csv_lines import parse_raw_lines


def _one(spark, expr, text):
    return spark.createDataFrame([(text,)], "t string").select(expr(F.col("t")).alias("x")).first()["x"]


@pytest.mark.parametrize(
    "text,expected",
    [
        ("1.234.567", 1234.567),
        ("12.345.678.9", 12345678.9),
        ("1.234", 1.234),
        ("-1.234.5", -1234.5),
        ("1..5", 1.5),
        ("45123", 45123.0),
        ("nan", None),
        ("NA", None),
        ("", None),
        (None, None),
    ],
)
def test_multidot_number(spark, text, expected):
    assert _one(spark, parse_multidot_number, text) == expected


@pytest.mark.parametrize("text", ["1.234,5", "1d", "12a"])
def test_multidot_number_rejects(spark, text):
    with pytest.raises(Exception):
        _one(spark, parse_multidot_number, text)


@pytest.mark.parametrize("text", ["01.02.2019 03:00", "1.2.2019 3:00"])
def test_dayfirst(spark, text):
    assert _one(spark, parse_dayfirst_ts, text) == dt.datetime(2019, 2, 1, 3, 0)


def test_dayfirst_ignores_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        assert _one(spark, parse_dayfirst_ts, "31.03.2019 02:00") == dt.datetime(2019, 3, 31, 2, 0)
        assert _one(spark, parse_iso_ts, "2019-03-31 02:00:00") == dt.datetime(2019, 3, 31, 2, 0)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


@pytest.mark.parametrize("text", ["31.02.2019 00:00", "01.02.2019 03:00:00", "2019-02-01 03:00"])
def test_dayfirst_rejects(spark, text):
    with pytest.raises(Exception):
        _one(spark, parse_dayfirst_ts, text)


@pytest.mark.parametrize("text", ["2019-02-31 00:00:00", "01.02.2019 03:00", "2019-01-01T00:00:00+02:00"])
def test_iso_rejects(spark, text):
    with pytest.raises(Exception):
        _one(spark, parse_iso_ts, text)


def test_written_timestamps_are_read_back_with_any_iso_separator(spark):
    assert _one(spark, parse_ts_auto, "2019-01-01T05:00:00") == dt.datetime(2019, 1, 1, 5)


HEADER = "DateUTC,CountryCode,area_code,Value,measure_item,cov_ratio"


def _lines(spark, lines):
    return spark.createDataFrame(list(enumerate(lines)), "line_no long, line string")


def test_csv_lines(spark):
    # Invented extract lines covering quotes, tokens, blank, short and repeated header lines.
    lines = [
        HEADER,
        '2019-01-01 00:00:00,DE,DE-1,2444.57,"Total load, estimated",100',
        "",
        HEADER,
        "2019-01-01 01:00:00,DE ,DE-1,NA,Total load,#N/A",
        ",DE,DE-1,0",
        '2019-01-01 02:00:00,de,DE-1,1e3,"say ""hi""",50.5',
    ]
    rows = parse_raw_lines(_lines(spark, lines)).orderBy("line_no").collect()
    assert [tuple(r) for r in rows] == [
        (1, dt.datetime(2019, 1, 1, 0), "DE", "DE-1", 2444.57, "Total load, estimated", 100.0),
        (4, dt.datetime(2019, 1, 1, 1), "DE ", "DE-1", None, "Total load", None),
        (5, None, "DE", "DE-1", 0.0, None, None),
        (6, dt.datetime(2019, 1, 1, 2), "de", "DE-1", 1000.0, 'say "hi"', 50.5),
    ]


@pytest.mark.parametrize("bad", ["2019-01-01 00:00:00,DE,DE-1,1,x,100,extra", "2019-01-01 00:00:00,DE,DE-1,12x,y,1"])
def test_csv_lines_reject(spark, bad):
    with pytest.raises(Exception):
        parse_raw_lines(_lines(spark, [HEADER, bad])).collect()


def test_long_quoted_field(spark):
    # Made up for the test: a field far longer than any real one.
    field = 'a""' * 50_000
    row = split_csv_fields(_lines(spark, [f'2019-01-01 00:00:00,DE,"{field}",1,x,1'])).first()
    assert row["area_code"] == field.replace('""', '"')
