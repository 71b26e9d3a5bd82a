"""Command-line runner for the three production jobs.

    spark-submit -m loadsmith clean    --input raw.csv      --output cleaned/  [--format csv|parquet]
    spark-submit -m loadsmith audit    --input cleaned/     [--format csv|parquet] [--limit 100] [--output report/]
    spark-submit -m loadsmith features --input export.csv   --output features/ [--format csv|parquet]

``clean`` writes comma CSV in year, series and time order and prints the
flagged and changed counts; ``audit`` prints the counts and the first changed
rows, or writes all of them as comma CSV with ``--limit 0``; ``features`` writes the complete-row feature
table as semicolon CSV in time order.  Inputs use the column names of the
hourly load extracts (``DateUTC``, ``CountryCode``, ``area_code``, ``Value``).
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from loadsmith.plans.audit import audit_report
from loadsmith.plans.cleaning import run_clean
from loadsmith.plans.features import parse_export, run_build_features
from loadsmith.sources.row_index import read_with_row_index
from loadsmith.sources.headed_csv import read_headed_csv
from loadsmith.sources.sinks import write_csv
from loadsmith.sources.tables import CLEANED_SCHEMA, EXPORT_SCHEMA, READINGS_SCHEMA, read_cleaned, read_readings, type_readings


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="loadsmith")
    parser.add_argument("job", choices=["clean", "audit", "features"])
    parser.add_argument("--input", required=True)
    parser.add_argument("--output")
    parser.add_argument("--format", default="csv", choices=["csv", "parquet"])
    parser.add_argument("--limit", type=int, default=100)
    parser.add_argument("--overwrite", action="store_true", help="replace an existing output folder")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"loadsmith-{args.job}").getOrCreate()
    mode = "overwrite" if args.overwrite else "errorifexists"
    if args.job == "clean":
        if not args.output:
            parser.error("clean needs --output")
        if args.format == "csv":
            raw = type_readings(read_headed_csv(spark, args.input, READINGS_SCHEMA, position="line_no"), any_iso=True)
        else:
            raw = read_readings(spark, args.input)
        run = run_clean(raw, args.output, mode=mode)
        print(f"flagged rows: {run.flagged_rows}, changed rows: {run.changed_rows}")
    elif args.job == "audit":
        if args.format == "csv":
            cleaned = type_readings(read_headed_csv(spark, args.input, CLEANED_SCHEMA, position="line_no"), any_iso=True)
        else:
            cleaned = read_cleaned(spark, args.input)
        report, obs = audit_report(cleaned, limit=args.limit or None)
        if args.limit:
            report.show(args.limit, truncate=False)
        elif args.output:
            write_csv(report, args.output, mode=mode)
        else:
            parser.error("audit --limit 0 writes the whole report and needs --output")
        print(f"flagged rows: {obs.get['flagged_rows']}, changed rows: {obs.get['changed_rows']}")
    else:
        if not args.output:
            parser.error("features needs --output")
        if args.format == "csv":
            indexed = read_headed_csv(spark, args.input, EXPORT_SCHEMA, sep=";", position="row_index")
        else:
            indexed = read_with_row_index(spark, args.input, EXPORT_SCHEMA)
        run_build_features(parse_export(indexed), args.output, mode=mode)
    return 0


if __name__ == "__main__":
    sys.exit(main())

