"""CSV files cut into records by many tasks."""

from __future__ import annotations

import csv
import io
import os
import random
import tempfile

import pytest

from loadsmith.plans.extracts import NUMBERED_SCHEMA
from loadsmith.sources import headed_csv
from loadsmith.sources.csv_lines import split_csv_fields
from loadsmith.sources.csv_records import read_csv_records
from loadsmith.sources.headed_csv import read_headed_csv, read_sound_records
from loadsmith.sources.tables import READINGS_SCHEMA


def write_files(*texts: str) -> str:
    folder = tempfile.mkdtemp(prefix="run-")
    for i, text in enumerate(texts):
        with open(os.path.join(folder, f"part-{i:05d}.csv"), "w", newline="", encoding="utf-8") as file:
            file.write(text)
    return folder


def as_csv(rows, end="\n") -> str:
    text = io.StringIO()
    csv.writer(text, lineterminator=end).writerows(rows)
    return text.getvalue()


@pytest.fixture
def small_splits(spark):
    """Splits of about 200 bytes, so that records cross them in every way."""
    names = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")
    before = {n: spark.conf.get(n) for n in names}
    for name, size in zip(names, ("200b", "1b")):
        spark.conf.set(name, size)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


@pytest.mark.parametrize("seed", range(2))
def test_records_equal_those_of_one_reader(spark, small_splits, seed):
    rng = random.Random(seed)
    pieces = ["a", 'say "so"', "\n", "\n\n", ",", '"', "\r\n", "ü\u2028\x85", "", " ", '""\n', "long " * 30]
    files = [[["".join(rng.choices(pieces, k=rng.randint(0, 4))), str(i), rng.choice(pieces)] for i in range(rng.choice([1, 30]))] for _ in range(3)]
    found = read_csv_records(spark, write_files(*map(as_csv, files), "\n\n")).collect()
    assert len(found) == sum(map(len, files))
    for r in found:
        assert list(csv.reader(io.StringIO(r["record"], newline=""))) == [files[r["file"]][r["place"]]]


def test_large_file_is_read_by_many_tasks(spark, small_splits):
    rows = [["2019-01-01 00:00:00", "DE", f"DE-{i}", str(i), "two\nlines" * (i % 3)] for i in range(150)]
    path = write_files(as_csv([["DateUTC", "CountryCode", "area_code", "Value", "remark"], *rows]))
    assert spark.read.text(path).rdd.getNumPartitions() > 20
    found = read_headed_csv(spark, path, READINGS_SCHEMA, position="line_no").orderBy("line_no").collect()
    assert [(r.line_no, r.area_code, r.Value, r.remark or "") for r in found] == [(i, r[2], float(r[3]), r[4]) for i, r in enumerate(rows)]


def test_missing_tokens_in_numbers_carriage_returns_and_folders(spark):
    rows = [["DateUTC", "CountryCode", "Value", "area_code", "line_no", "extra"], ["NA", "DE", "-inf", "x", "NA", " a\r"], ["2019-01-01T05:00", "", "1e3", "y\r\nz", "7", "NULL"]]
    folder = os.path.join(write_files(), "year=2020")
    os.rename(write_files(as_csv(rows, "\r\n")), folder)
    found = read_headed_csv(spark, os.path.dirname(folder), READINGS_SCHEMA).orderBy("Value").collect()
    assert [(r.Value, r.area_code, r.line_no, r.extra, r.year, r.CountryCode) for r in found] == [(float("-inf"), "x", None, " a\r", "2020", "DE"), (1000.0, "y\r\nz", 7, None, "2020", None)]


@pytest.mark.parametrize("texts, message", [([""], "no header"), (["DateUTC,Value\n"], "lacks CountryCode, area_code"), (["a\n", "b\n"], "different headers")])
def test_unusable_headers(spark, texts, message):
    with pytest.raises(ValueError, match=message):
        read_headed_csv(spark, write_files(*texts), READINGS_SCHEMA)


@pytest.mark.parametrize("record", ["2019-01-01 00:00:00,DE,x", "2019-01-01 00:00:00,DE,x,1,2", "2019-13-01 00:00:00,DE,x,1", "2019-01-01 00:00:00,DE,x,1 MW"])
def test_bad_records_fail_the_job_or_are_set_aside(spark, record):
    header, good = "DateUTC,CountryCode,area_code,Value\n", "2019-01-01 00:00:00,DE,x,5\n"
    path = write_files(header + good + record + "\n")
    with pytest.raises(Exception, match="unparseable|invalid|fields|CAST"):
        read_headed_csv(spark, path, NUMBERED_SCHEMA).collect()
    sound, bad = read_sound_records(spark, path, NUMBERED_SCHEMA)
    assert [r.Value for r in sound.collect()] == [5.0]
    reason = "DateUTC" if "-13-" in record else "Value" if "MW" in record else "fields"
    assert [(r.position, r.reason, r.record) for r in bad.collect()] == [(1, reason, record)]


def test_checks_and_types_share_the_unquoted_fields(spark, monkeypatch):
    plans, store = [], headed_csv._parsed_once
    monkeypatch.setattr(headed_csv, "_parsed_once", lambda rows: plans.append(rows._jdf.queryExecution().optimizedPlan().toString()) or store(rows))
    read_sound_records(spark, write_files('DateUTC,CountryCode,area_code,Value\n2019-01-01 00:00:00,DE,"x",5\n'), NUMBERED_SCHEMA)
    assert 1 <= plans[0].count("StartsWith(") <= 2


def test_quoted_fields_of_text_lines_keep_every_character(spark):
    lines = spark.createDataFrame([('"a\u2028b, ""c""\x85\r",x\u2028',)], "line string")
    assert tuple(split_csv_fields(lines, ("one", "two")).first()) == ('a\u2028b, "c"\x85\r', "x\u2028")
