"""Gap-free hourly series, and the reports and forecast that count in hours.

Raw readings repeat hours, revise them later and leave hours out.  ``hourly``
keeps the latest revision of each hour and adds the absent ones, so that
positions are hours; ``repaired_hours`` then repairs the values as the cleaning
job does.  An hour is one row however often it was read, so a series is never
longer than its time span and fits in one task.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadsmith.functions.tokens import finite_or_null, nan_to_null
from loadsmith.operators import repair as R
from loadsmith.operators import windows as W
from loadsmith.operators.wide_median import add_wide_median
from loadsmith.plans import sqlparts as S
from loadsmith.session import new_run_folder
from loadsmith.sources.tables import read_readings, table_path
from loadsmith.spec import SeriesSpec, in_small_tasks

HOURLY_SPEC = SeriesSpec(tiebreak="DateUTC")
KEYS = list(HOURLY_SPEC.keys)
HORIZON = 24
WEEK_HOURS = 169
#: Same hour of the seven days before: all known when the next day is forecast.
DAILY_LAGS = [24 * day for day in range(1, 8)]


def _hour(time: str) -> Column:
    return F.expr(f"{time} - make_dt_interval(0, 0, minute({time}), extract(SECOND FROM {time}))")


def _later(time: str, hours: str) -> Column:
    return F.expr(f"{time} + make_dt_interval(0, {hours})")


def hourly(readings: DataFrame) -> DataFrame:
    """One row per series and hour from its first to its last: ``Value`` as read, and ``is_absent``.

    Country codes are compared without case and outer spaces.  Of several readings of an
    hour the one updated last counts, then the one created last, then the last line, also
    if its value is missing.  Rows without country, area or time are left out.
    """
    known = readings.dropna(subset=[*KEYS, "DateUTC"]).select(
        F.upper(F.trim("CountryCode")).alias("CountryCode"),
        "area_code",
        _hour("DateUTC").alias("DateUTC"),
        F.struct("updated_utc", "created_utc", "line_no").alias("revision"),
        nan_to_null(F.col("Value")).alias("Value"),
    )
    spans = known.groupBy(*KEYS).agg(
        F.expr("timestampdiff(HOUR, min(DateUTC), max(DateUTC)) + 1").alias("hours"), F.count("*").alias("rows")
    )
    hours, rows = (n or 0 for n in spans.agg(F.sum("hours"), F.sum("rows")).first())
    # the latest revision is found by sorting, so no task may get too many readings
    latest = in_small_tasks(known, rows, *KEYS, "DateUTC").groupBy(*KEYS, "DateUTC").agg(F.max_by("Value", "revision").alias("Value"))
    latest = HOURLY_SPEC.in_tasks(latest, hours)
    following = F.lead("DateUTC").over(Window.partitionBy(*KEYS).orderBy("DateUTC"))
    latest = latest.withColumn("__gap", following - F.col("DateUTC"))
    until_next = F.expr("CAST(coalesce(24 * extract(DAY FROM __gap) + extract(HOUR FROM __gap), 1) AS INT)")
    steps = latest.withColumn("__until_next", until_next).withColumn("__step", F.explode(F.expr("sequence(0, __until_next - 1)")))
    return steps.select(
        *KEYS,
        _later("DateUTC", "__step").alias("DateUTC"),
        F.when(F.col("__step") == 0, F.col("Value")).alias("Value"),
        (F.col("__step") > 0).alias("is_absent"),
    )


def repaired_hours(readings: DataFrame) -> DataFrame:
    """``hourly`` with ``Value`` repaired and the kept reading as ``Original_Value``."""
    repaired = R.repair_columns(hourly(readings), HOURLY_SPEC)
    return repaired.select(*KEYS, "DateUTC", R.ORIGINAL, "Value", "is_absent")


def outages(readings: DataFrame) -> DataFrame:
    """Longest runs of hours without a real reading: absent, missing or zero.

    Within a run the time less the count of dark hours so far stays the same.
    """
    dark = hourly(readings).where(R.zero_to_null(F.col("Value")).isNull())
    count = F.row_number().over(Window.partitionBy(*KEYS).orderBy("DateUTC"))
    runs = dark.withColumn("__n", -count).withColumn("__run", _later("DateUTC", "__n"))
    return (
        runs.groupBy(*KEYS, "__run")
        .agg(
            F.min("DateUTC").alias("start_utc"),
            F.max("DateUTC").alias("end_utc"),
            F.count("*").alias("hours"),
            F.count_if("is_absent").alias("absent_hours"),
        )
        .drop("__run")
    )


def level_faults(readings: DataFrame) -> DataFrame:
    """Longest runs of hours whose value is far from the median of the week around them.

    The cleaning job compares a value with two readings on each side and so accepts a plateau
    of wrong ones.  ``missed_hours`` counts the hours that it does not flag.
    """
    hours = R.repair_columns(hourly(readings), HOURLY_SPEC).withColumn("__known", finite_or_null(R.zero_to_null(F.col(R.ORIGINAL))))
    hours = hours.select(*KEYS, "DateUTC", "__known", R.FLAG, F.expr("timestampdiff(HOUR, timestamp_ntz'1970-01-01', DateUTC)").alias("__hour"))
    hours = add_wide_median(hours, "__known", "__hour", "__usual", WEEK_HOURS // 2, HOURLY_SPEC)
    off = hours.where(W.anomaly_flag(F.col("__known"), F.col("__usual"), R.CLEAN_THRESHOLD))
    count = F.row_number().over(Window.partitionBy(*KEYS).orderBy("__hour"))
    return (
        off.withColumn("__run", F.col("__hour") - count)
        .groupBy(*KEYS, "__run")
        .agg(
            F.min("DateUTC").alias("start_utc"),
            F.max("DateUTC").alias("end_utc"),
            F.count("*").alias("hours"),
            F.count_if(~F.col(R.FLAG)).alias("missed_hours"),
            F.avg("__known").alias("mean_value"),
            F.avg("__usual").alias("mean_usual"),
        )
        .drop("__run")
    )


def monthly_load(hours: DataFrame) -> DataFrame:
    """Energy, mean and peak load per country and month from ``repaired_hours``."""
    load = hours.where("Value IS NOT NULL").groupBy("CountryCode", "DateUTC").agg(F.sum("Value").alias("load"))
    return load.groupBy("CountryCode", F.year("DateUTC").alias("year"), F.month("DateUTC").alias("month")).agg(
        F.count("*").alias("hours"),
        F.sum("load").alias("energy_mwh"),
        F.avg("load").alias("mean_mw"),
        F.max("load").alias("peak_mw"),
        F.min_by("DateUTC", F.struct(-F.col("load"), "DateUTC")).alias("peak_utc"),
    )


def next_day(hours: DataFrame, work_dir: str) -> DataFrame:
    """Forecast of the 24 hours after the last one of every series with a known value.

    A linear model, trained on all hours of all series, weighs the same hour of the
    seven days before, relative to their mean size.  Where a series is too short for
    one of them, the day before stands in, else the last known value.  Infinite
    values count as unknown.
    """
    spark = hours.sparkSession
    hours = hours.withColumn("Value", finite_or_null(F.col("Value")))
    window = Window.partitionBy(*KEYS).orderBy("DateUTC")
    # the last hour of a series brings the hours ahead along, so that they stay in its task
    steps = F.when(F.lead("DateUTC").over(window).isNull(), F.sequence(F.lit(0), F.lit(HORIZON))).otherwise(F.array(F.lit(0)))
    table = hours.select(*KEYS, "DateUTC", "Value", steps.alias("__steps")).withColumn("__step", F.explode("__steps"))
    table = table.select(
        *KEYS,
        _later("DateUTC", "__step").alias("DateUTC"),
        F.when(F.col("__step") == 0, F.col("Value")).alias("Value"),
        (F.col("__step") > 0).alias("ahead"),
    )
    lags = {f"lag_{k}": F.lag("Value", k).over(window) for k in DAILY_LAGS}
    table = table.withColumns({**lags, "last_known": F.last("Value", ignorenulls=True).over(window)}).where("last_known IS NOT NULL")
    complete = F.col(f"lag_{DAILY_LAGS[-1]}").isNotNull()
    table = table.where(F.col("ahead") | (complete & F.col("Value").isNotNull()))
    table = table.withColumn("day_before", F.coalesce("lag_24", "last_known"))
    table = table.withColumns({name: F.coalesce(name, "day_before") for name in lags})
    size = sum((F.abs(name) for name in lags), F.lit(0.0)) / len(lags)
    table = table.withColumn("size", F.when(size > 0, size).otherwise(1.0)).withColumns({name: F.col(name) / F.col("size") for name in lags})
    table.withColumn("target", F.col("Value") / F.col("size")).write.parquet(work_dir)
    table = VectorAssembler(inputCols=list(lags), outputCol="features").transform(spark.read.parquet(work_dir))

    training, wanted = table.where("NOT ahead"), table.where("ahead")
    if training.isEmpty():
        forecast = F.col("day_before")
    else:
        model = LinearRegression(labelCol="target", solver="normal", regParam=1e-6).fit(training)
        wanted = model.transform(wanted)
        forecast = F.col("prediction") * F.col("size")
    return wanted.select(*KEYS, "DateUTC", forecast.alias("Load_Forecast"))


# ---------------------------------------------------------------- jobs over a data folder


def _readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_readings(spark, table_path(data_dir, "load_readings"))


def hourly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-free, repaired hourly series of the raw readings."""
    return repaired_hours(_readings(spark, data_dir))


def outage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stretch of hours whose cleaned values are only interpolated."""
    return outages(_readings(spark, data_dir))


def level_fault_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stretches in which a series runs far off its usual level for the week."""
    return level_faults(_readings(spark, data_dir))


def country_monthly_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly energy, mean load and peak hour of every country."""
    return monthly_load(hourly_series(spark, data_dir))


def forecast_next_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load of the next 24 hours of every series."""
    return next_day(hourly_series(spark, data_dir), f"{new_run_folder(spark, 'forecast_next_day')}/table")


# ---------------------------------------------------------------- reference SQL (DuckDB)

_HOURS = f"""
kept AS (SELECT upper(trim(CountryCode, ' ')) AS CountryCode, area_code, date_trunc('hour', DateUTC) AS DateUTC, Value
         FROM ({S.readings_source()})
         WHERE CountryCode IS NOT NULL AND area_code IS NOT NULL AND DateUTC IS NOT NULL
         QUALIFY row_number() OVER (
             PARTITION BY upper(trim(CountryCode, ' ')), area_code, date_trunc('hour', DateUTC)
             ORDER BY updated_utc DESC NULLS LAST, created_utc DESC NULLS LAST, line_no DESC) = 1),
spans AS (SELECT CountryCode, area_code,
                 unnest(generate_series(min(DateUTC), max(DateUTC), INTERVAL 1 HOUR)) AS DateUTC
          FROM kept GROUP BY CountryCode, area_code),
hours AS (SELECT s.CountryCode, s.area_code, s.DateUTC, k.Value, k.DateUTC IS NULL AS is_absent
          FROM spans s LEFT JOIN kept k USING (CountryCode, area_code, DateUTC))"""

REPAIRED_HOURS = f"WITH {_HOURS.lstrip()}, {S.repair_ctes('SELECT * FROM hours', 0.60, 'DateUTC').lstrip()}"

HOURLY_SERIES_SQL = f"""{REPAIRED_HOURS}
SELECT CountryCode, area_code, DateUTC, Original_Value, Value, is_absent FROM repaired"""

OUTAGE_REPORT_SQL = f"""WITH {_HOURS.lstrip()},
marked AS (SELECT *, Value IS NULL OR Value = 0 AS dark FROM hours),
numbered AS (SELECT *, count(*) FILTER (WHERE NOT dark) OVER (
                 PARTITION BY CountryCode, area_code ORDER BY DateUTC) AS run FROM marked)
SELECT CountryCode, area_code, min(DateUTC) AS start_utc, max(DateUTC) AS end_utc, count(*) AS hours,
       count(*) FILTER (WHERE is_absent) AS absent_hours
FROM numbered WHERE dark GROUP BY CountryCode, area_code, run"""


COUNTRY_MONTHS_SQL = f"""{REPAIRED_HOURS},
loads AS (SELECT CountryCode, DateUTC, sum(Value) AS load FROM repaired WHERE Value IS NOT NULL GROUP BY ALL)
SELECT CountryCode, CAST(year(DateUTC) AS INTEGER) AS year, CAST(month(DateUTC) AS INTEGER) AS month, count(*) AS hours,
       sum(load) AS energy_mwh, avg(load) AS mean_mw, max(load) AS peak_mw,
       arg_max(DateUTC, (load, -epoch(DateUTC))) AS peak_utc
FROM loads GROUP BY CountryCode, year(DateUTC), month(DateUTC)"""

LEVEL_FAULT_ROWS_SQL = f"""{REPAIRED_HOURS},
known AS (SELECT *, CASE WHEN isfinite(Original_Value) AND Original_Value <> 0 THEN Original_Value END AS v FROM repaired),
usual AS (SELECT *, median(v) OVER (PARTITION BY CountryCode, area_code ORDER BY DateUTC
                                    ROWS BETWEEN 84 PRECEDING AND 84 FOLLOWING) AS m FROM known),
marked AS (SELECT *, coalesce(abs(v - m) > 0.6 * abs(m), false) AS off_level FROM usual),
numbered AS (SELECT *, count(*) FILTER (WHERE NOT off_level) OVER (
                 PARTITION BY CountryCode, area_code ORDER BY DateUTC) AS run FROM marked)
SELECT CountryCode, area_code, min(DateUTC) AS start_utc, max(DateUTC) AS end_utc, count(*) AS hours,
       count(*) FILTER (WHERE NOT is_flagged) AS missed_hours, avg(v) AS mean_value, avg(m) AS mean_usual
FROM numbered WHERE off_level GROUP BY CountryCode, area_code, run"""
