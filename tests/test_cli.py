"""The command-line runner: clean, audit of the cleaned folder, features."""

from __future__ import annotations

import os
import tempfile

from loadsmith.__main__ import main
from loadsmith.plans import cleaning, features
from loadsmith.sources.sinks import read_csv_back
from loadsmith.sources.tables import read_cleaned, table_path
from tests.compare import assert_same_rows


def test_clean_then_audit_the_written_folder(spark, small_dir, duck_small, capsys):
    cleaned = os.path.join(tempfile.mkdtemp(prefix="run-"), "cleaned")
    source = table_path(small_dir, "load_readings")
    assert main(["clean", "--input", source, "--format", "parquet", "--output", cleaned]) == 0
    assert "flagged rows: 13, changed rows: 74" in capsys.readouterr().out
    assert "year=2019" in os.listdir(cleaned)
    assert_same_rows(read_cleaned(spark, cleaned, "csv"), duck_small, cleaning.CLEAN_SERIES_SQL)

    assert main(["audit", "--input", cleaned, "--format", "csv", "--limit", "5"]) == 0
    assert "flagged rows: 0, changed rows: 0" in capsys.readouterr().out


def test_features(spark, small_dir, duck_small):
    out = os.path.join(tempfile.mkdtemp(prefix="run-"), "features")
    export = table_path(small_dir, "load_export")
    assert main(["features", "--input", export, "--format", "parquet", "--output", out]) == 0
    schema = features.features_table(features._export_parsed(spark, small_dir)).drop("row_index").schema
    assert_same_rows(read_csv_back(spark, out, schema, sep=";"), duck_small, features.BUILD_FEATURES_SQL)
