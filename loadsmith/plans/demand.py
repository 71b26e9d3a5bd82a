"""What load normally looks like: the shape of a day, the trend over years, and estimates for outages.

All three count real readings only.  A value that the repair drew as a line between its
neighbours would flatten the very shape that is looked for.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadsmith.functions import calendar as C
from loadsmith.functions.parsing import parse_iso_ts
from loadsmith.functions.tokens import finite_or_null
from loadsmith.operators import repair as R
from loadsmith.operators.strategy import repair_columns_at_scale
from loadsmith.plans import sqlparts as S
from loadsmith.plans.hourly import REPAIRED_HOURS, KEYS, hourly_series
from loadsmith.sources.tables import HISTORY_SCHEMA, read_table, table_path
from loadsmith.spec import DEFAULT_SPEC

#: Weeks on either side of an outage whose same hours make up an estimate.
SHAPE_WEEKS = 3
#: Hours next to an outage that tell how its level differs from that of the weeks around it.
LEVEL_HOURS = 24


def is_dark() -> Column:
    """Whether an hour of the hourly series has no real reading: absent, missing or zero."""
    return R.zero_to_null(F.col(R.ORIGINAL)).isNull()


def estimate_outages(hours: DataFrame) -> DataFrame:
    """Hourly series with dark hours estimated from the shape of the weeks around them.

    ``hours`` is the result of :func:`loadsmith.plans.hourly.repaired_hours`.  An estimate is the
    mean of the nearest real values at the same hour of the week, moved by how far the day
    before and the day after the outage lie off their own such means.  Where a series
    has none, the repaired value stays, or 0 if that is infinite.
    """
    in_time = Window.partitionBy(*KEYS).orderBy("DateUTC")
    same_hour = Window.partitionBy(*KEYS, "__slot").orderBy("DateUTC")
    number = F.expr("timestampdiff(HOUR, timestamp_ntz'1970-01-01', DateUTC)")
    known = hours.withColumns(
        {"is_estimated": is_dark(), "__hour": number, "__slot": F.pmod(number, F.lit(168)), "__real": F.when(~is_dark(), finite_or_null(F.col("Value")))}
    )
    # Rows of one hour of the week are weeks apart.  A long outage has no real value that near, so the next ones count.
    others = [F.avg("__real").over(same_hour.rowsBetween(low, high)) for low, high in ((-SHAPE_WEEKS, -1), (1, SHAPE_WEEKS))]
    last = F.last("__real", ignorenulls=True).over(same_hour.rowsBetween(Window.unboundedPreceding, -1))
    following = F.expr("lead(__real) IGNORE NULLS").over(same_hour)
    known = known.withColumns({"__before": F.coalesce(others[0], last), "__after": F.coalesce(others[1], following)})
    usual = F.coalesce((F.col("__before") + F.col("__after")) / 2, "__before", "__after")
    known = known.withColumn("__usual", usual).withColumn("__off", F.col("__real") - F.col("__usual"))

    # How far real hours lie off their usual value, over the day that ends or starts at each hour.
    known = known.withColumns(
        {
            "__off_before": F.when(F.col("__real").isNotNull(), F.struct("__hour", F.avg("__off").over(in_time.rowsBetween(1 - LEVEL_HOURS, 0)).alias("off"))),
            "__off_after": F.when(F.col("__real").isNotNull(), F.struct("__hour", F.avg("__off").over(in_time.rowsBetween(0, LEVEL_HOURS - 1)).alias("off"))),
        }
    )
    known = known.withColumns(
        {
            "__left": F.last("__off_before", ignorenulls=True).over(in_time.rowsBetween(Window.unboundedPreceding, 0)),
            "__right": F.expr("lead(__off_after) IGNORE NULLS").over(in_time),
        }
    )
    left, right = F.col("__left"), F.col("__right")
    share = (F.col("__hour") - left["__hour"]) / (right["__hour"] - left["__hour"])
    level = F.coalesce(left["off"] + share * (right["off"] - left["off"]), left["off"], right["off"], F.lit(0.0))
    estimate = F.coalesce(finite_or_null(F.col("__usual") + level), finite_or_null(F.col("__usual")), finite_or_null(F.col("Value")), F.lit(0.0))
    value = F.when(F.col("is_estimated") & F.col("Value").isNotNull(), estimate).otherwise(F.col("Value"))
    return known.select(*KEYS, "DateUTC", R.ORIGINAL, value.alias("Value"), "is_estimated")


def day_shapes(hours: DataFrame) -> DataFrame:
    """Typical share of each hour in its day's mean load per country, month and kind of day.

    Days count when all 24 hours have a real reading and a finite repaired value, and their
    mean is above zero.  A group holds at most one value per series and day, so exact percentiles fit.
    """
    finite = finite_or_null(F.col("Value"))
    days = hours.groupBy(*KEYS, F.to_date("DateUTC").alias("__day")).agg(
        F.count_if(~is_dark() & finite.isNotNull()).alias("__real"),
        F.avg(finite).alias("__mean"),
        F.collect_list(F.struct(C.hour_of(F.col("DateUTC")).alias("Hour"), "Value")).alias("__hours"),
    )
    factors = days.where("__real = 24 AND __mean > 0").select(
        "CountryCode",
        C.month_of(F.col("__day")).alias("Month"),
        C.is_weekend(F.col("__day")).alias("IsWeekend"),
        "__mean",
        F.inline("__hours"),
    )
    found = factors.groupBy("CountryCode", "Month", "IsWeekend", "Hour").agg(
        F.count("*").alias("days"), F.percentile(F.col("Value") / F.col("__mean"), [0.5, 0.1, 0.9]).alias("__p")
    )
    names = ("median_factor", "low_factor", "high_factor")
    return found.select("CountryCode", "Month", "IsWeekend", "Hour", "days", *(F.col("__p")[i].alias(n) for i, n in enumerate(names)))


def yearly_trend(readings: DataFrame) -> DataFrame:
    """Mean load per series and year beside the year before, over the months that both have.

    Months are compared by the mean of their real readings: finite, not zero and not
    flagged by the cleaning repair.  Rows without country, area or time are left out.
    """
    known = readings.dropna(subset=[*KEYS, "DateUTC"]).withColumn("CountryCode", F.upper(F.trim("CountryCode")))
    repaired = repair_columns_at_scale(known.select("line_no", *KEYS, "DateUTC", "Value"), DEFAULT_SPEC)
    real = repaired.where(finite_or_null(R.zero_to_null(F.col(R.ORIGINAL))).isNotNull() & ~F.col(R.FLAG))
    months = real.groupBy(*KEYS, C.year_of(F.col("DateUTC")).alias("year"), C.month_of(F.col("DateUTC")).alias("month")).agg(
        F.avg(R.ORIGINAL).alias("mean")
    )
    # A year earlier is the row before among those of the same month, if that year has any.
    same_month = Window.partitionBy(*KEYS, "month").orderBy("year")
    before = F.when(F.lag("year").over(same_month) == F.col("year") - 1, F.lag("mean").over(same_month))
    both = months.withColumn("previous", before).where("previous IS NOT NULL")
    years = both.groupBy(*KEYS, "year").agg(F.count("*").alias("months"), F.avg("mean").alias("mean_mw"), F.avg("previous").alias("previous_mw"))
    return years.withColumn("ratio", F.when(F.col("previous_mw") != 0, F.col("mean_mw") / F.col("previous_mw")))


# ---------------------------------------------------------------- jobs over a data folder


def fill_long_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly series whose outages follow the daily and weekly shape of the load."""
    return estimate_outages(hourly_series(spark, data_dir))


def typical_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typical shape of a day's load and its spread."""
    return day_shapes(hourly_series(spark, data_dir))


def demand_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Growth of demand from year to year over decades of readings."""
    history = read_table(spark, table_path(data_dir, "load_history"), HISTORY_SCHEMA)
    return yearly_trend(history.withColumn("DateUTC", parse_iso_ts(F.col("DateUTC"))))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_HISTORY = f"""SELECT * REPLACE (upper(trim(CountryCode, ' ')) AS CountryCode) FROM ({S.readings_source("load_history")})
WHERE CountryCode IS NOT NULL AND area_code IS NOT NULL AND DateUTC IS NOT NULL"""

YEARLY_TREND_SQL = f"""WITH {S.repair_ctes(_HISTORY, R.CLEAN_THRESHOLD).lstrip()},
months AS (SELECT CountryCode, area_code, year(DateUTC) AS y, month(DateUTC) AS m, avg(Original_Value) AS mean FROM repaired
           WHERE isfinite(Original_Value) AND Original_Value <> 0 AND NOT is_flagged GROUP BY ALL),
years AS (SELECT a.CountryCode, a.area_code, CAST(a.y AS INTEGER) AS year, count(*) AS months, avg(a.mean) AS mean_mw,
                 avg(b.mean) AS previous_mw
          FROM months a JOIN months b ON a.CountryCode = b.CountryCode AND a.area_code = b.area_code AND a.m = b.m AND a.y = b.y + 1
          GROUP BY a.CountryCode, a.area_code, a.y)
SELECT *, CASE WHEN previous_mw <> 0 THEN mean_mw / previous_mw END AS ratio FROM years"""

DAY_SHAPES_SQL = f"""{REPAIRED_HOURS},
days AS (SELECT CountryCode, area_code, CAST(DateUTC AS DATE) AS d, avg(Value) AS mean FROM repaired
         WHERE isfinite(Value) AND Original_Value <> 0 GROUP BY ALL HAVING count(*) = 24 AND avg(Value) > 0),
factors AS (SELECT CountryCode, CAST(month(d) AS INTEGER) AS Month, CASE WHEN isodow(d) >= 6 THEN 1 ELSE 0 END AS IsWeekend,
                   CAST(hour(DateUTC) AS INTEGER) AS Hour, Value / mean AS f
            FROM repaired JOIN days USING (CountryCode, area_code) WHERE CAST(DateUTC AS DATE) = d)
SELECT CountryCode, Month, IsWeekend, Hour, count(*) AS days, quantile_cont(f, 0.5) AS median_factor,
       quantile_cont(f, 0.1) AS low_factor, quantile_cont(f, 0.9) AS high_factor
FROM factors GROUP BY ALL"""
