"""Physical plan shape: one exchange per series job, no Python, no quadratic frames."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from loadsmith.plans import chains, cleaning, features, tables
from loadsmith.sources.tables import read_readings, table_path


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def exchanges(text: str) -> list[str]:
    return re.findall(r"Exchange (\w+)", text)


def test_repair_core_has_one_hash_exchange(spark, small_dir):
    text = plan_text(cleaning.repair_core(spark, small_dir))
    assert exchanges(text) == ["hashpartitioning"]
    assert text.count("Sort [") == 1


def test_clean_then_features_share_the_exchange(spark, small_dir):
    text = plan_text(chains.clean_to_features(spark, small_dir))
    assert exchanges(text) == ["hashpartitioning"]
    assert text.count("Sort [") == 1


def test_feature_columns_have_one_exchange(spark, small_dir):
    assert exchanges(plan_text(features.feature_columns(spark, small_dir))) == ["hashpartitioning"]


def test_no_python_and_no_unbounded_following(spark, small_dir):
    for job in (cleaning.repair_core, cleaning.fill_gaps, features.feature_columns, chains.clean_to_features):
        text = plan_text(job(spark, small_dir))
        assert "EvalPython" not in text and "PythonUDF" not in text
        assert "unboundedfollowing" not in text.lower()


def test_scan_reads_only_needed_columns(spark, small_dir):
    df = cleaning.repair_core(spark, small_dir)
    text = df._jdf.queryExecution().executedPlan().toString()
    schema = re.search(r"ReadSchema: struct<([^>]*)>", text).group(1)
    assert "remark" not in schema and "created_utc" not in schema


def test_key_filter_reaches_the_scan(spark, small_dir):
    df = cleaning.repair_core(spark, small_dir).where(F.col("CountryCode") == "DE")
    text = plan_text(df)
    assert "PushedFilters: [IsNotNull(CountryCode), EqualTo(CountryCode,DE)]" in text


def test_positions_are_parallel(spark, small_dir):
    df = tables.sort_time_key(spark, small_dir)
    text = plan_text(df)
    # Rows keep the range partitioning; only the per-partition counts (one
    # row per partition) meet in a single partition, on the broadcast side.
    assert df.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert text.count("SinglePartition") == 1
    single = text.index("SinglePartition")
    assert text.rfind("BroadcastExchange", 0, single) != -1


def test_first_changes_is_a_top_k(spark, small_dir):
    text = plan_text(cleaning.first_changes(spark, small_dir))
    assert "TakeOrderedAndProject" in text


def test_cleaning_write_shuffles_once(spark, small_dir):
    readings = read_readings(spark, table_path(small_dir, "load_readings"))
    final, _ = cleaning.clean_for_writing(readings)
    text = plan_text(final)
    assert exchanges(text) == ["rangepartitioning"]
