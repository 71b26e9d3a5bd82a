"""Turn the text export back into one sound load series.

The export writes ``45.123`` both for 45.123 and, where dots separate thousands, for 45123.
Which one is meant shows from the rest of the series: the value whose ratio to the
median of the unambiguous ones is nearer to 1 is taken.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadsmith.functions.calendar import year_of
from loadsmith.functions.parsing import parse_decimal, parse_dayfirst_ts, parse_multidot_number
from loadsmith.functions.tokens import null_if_missing
from loadsmith.operators import repair as R
from loadsmith.operators.strategy import repair_columns_at_scale
from loadsmith.plans import features
from loadsmith.plans import sqlparts as S
from loadsmith.session import new_run_folder
from loadsmith.sources.sinks import read_csv_back, write_csv
from loadsmith.spec import SeriesSpec

SPEC = SeriesSpec(keys=("__country", "area_code"), tiebreak="row_index")
_THREE_DECIMALS = r"\.[0-9]{3}$"


def series_medians(df: DataFrame, value: str, spec: SeriesSpec) -> DataFrame:
    """Exact median of the known values of every series, as ``median``.

    Equal values are counted first, and ranks come from running counts, so that
    no task holds the values of a series in memory.
    """
    in_order = Window.partitionBy(*spec.keys).orderBy(value)
    counts = df.where(spec.in_series() & F.col(value).isNotNull()).groupBy(*spec.keys, value).agg(F.count("*").alias("__n"))
    totals = counts.groupBy(*spec.keys).agg(F.sum("__n").alias("__all"))
    ranked = counts.withColumn("__upto", F.sum("__n").over(in_order)).join(totals, list(spec.keys))
    holds = [(F.col("__upto") - F.col("__n") <= rank) & (rank < F.col("__upto")) for rank in (F.expr("(__all - 1) div 2"), F.expr("__all div 2"))]
    low, high = (F.max(F.when(held, F.col(value))) for held in holds)
    return ranked.groupBy(*spec.keys).agg((0.5 * low + 0.5 * high).alias("median"))


def restore_values(export: DataFrame) -> DataFrame:
    """Export rows with ``DateUTC`` parsed, ``Value`` on the scale of its series, and the series' country.

    Country codes are compared without case and outer spaces.  Text that is no number or date fails the job.
    """
    text = null_if_missing(F.col("Value"))
    read = export.select(
        "row_index",
        parse_dayfirst_ts(F.col("DateUTC")).alias("DateUTC"),
        "CountryCode",
        "area_code",
        F.upper(F.trim("CountryCode")).alias("__country"),
        parse_multidot_number(F.col("Value")).alias("__small"),
        F.when(text.rlike(_THREE_DECIMALS), parse_decimal(F.replace(text, F.lit("."), F.lit("")))).alias("__large"),
    )
    certain = read.withColumn("__certain", F.when(F.col("__large").isNull(), F.col("__small")))
    medians = series_medians(certain, "__certain", SPEC)
    large, small = F.col("__large"), F.col("__small")
    nearer = large * small < F.col("median") * F.col("median")
    value = F.when(nearer, large).otherwise(small)
    return read.join(medians, list(SPEC.keys), "left").select("row_index", "DateUTC", "CountryCode", "area_code", "__country", value.alias("Value"))


def run_restore(export: DataFrame, out_path: str, mode: str = "errorifexists") -> DataFrame:
    """Restore and repair the export, write it as comma CSV and read it back."""
    repaired = repair_columns_at_scale(restore_values(export), SPEC)
    table = repaired.select("row_index", "DateUTC", "CountryCode", "area_code", R.ORIGINAL, "Value", year_of(F.col("DateUTC")).alias("year"))
    write_csv(table, out_path, mode=mode)
    return read_csv_back(export.sparkSession, out_path, table.schema)


def restore_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The text export as one repaired load series on a single scale."""
    return run_restore(features.source_row_index(spark, data_dir), new_run_folder(spark, "restore_export"), mode="overwrite")


_READ = f"""SELECT row_index, {S.dayfirst_ts("DateUTC")} AS DateUTC, CountryCode AS country_text,
       upper(trim(CountryCode, ' ')) AS CountryCode, area_code, {S.multidot_number("Value")} AS small,
       CASE WHEN regexp_matches(Value, '\\.[0-9]{{3}}$') THEN CAST(replace(Value, '.', '') AS DOUBLE) END AS large
FROM ({features.SOURCE_ROW_INDEX_SQL})"""

_RESTORED = f"""SELECT e.* EXCLUDE (small, large), CASE WHEN large * small < m * m THEN large ELSE small END AS Value
FROM ({_READ}) e LEFT JOIN (
    SELECT CountryCode, area_code, median(small) AS m FROM ({_READ}) WHERE large IS NULL GROUP BY ALL) USING (CountryCode, area_code)"""

RESTORE_EXPORT_SQL = f"""WITH {S.repair_ctes(_RESTORED, R.CLEAN_THRESHOLD, "row_index").lstrip()}
SELECT row_index, DateUTC, country_text AS CountryCode, area_code, Original_Value, Value, CAST(year(DateUTC) AS INTEGER) AS year
FROM repaired"""
