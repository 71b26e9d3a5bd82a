"""Keep a published hourly table current as readings are delivered.

A late or revised reading moves the medians around it, and with them flags and filled
values of other hours in its series, at any distance within a gap.  Series do not affect
each other, so a delivery redoes the series that it has readings of and takes all others
from the published table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadsmith.plans.hourly import KEYS, repaired_hours
from loadsmith.sources.versions import publish_csv, read_published

#: Values nearer than this, relative to their size, count as equal.
TOLERANCE = 1e-9


def _series(readings: DataFrame) -> DataFrame:
    """Keys of all series with readings that count, as the hourly table has them."""
    known = readings.dropna(subset=[*KEYS, "DateUTC"])
    return known.select(F.upper(F.trim("CountryCode")).alias("CountryCode"), "area_code").distinct()


def publish_hours(readings: DataFrame, root: str) -> int:
    """Publish the repaired hourly series of ``readings`` at ``root``."""
    return publish_csv(repaired_hours(readings), root)


def apply_delivery(earlier: DataFrame, delivery: DataFrame, root: str) -> DataFrame:
    """Bring the table at ``root`` up to date and return every hour that this adds or revises.

    ``earlier`` holds all readings that the published table was made from.  Afterwards the
    table equals the hourly series of both together.  Result: the series, ``DateUTC``, ``change``
    (``added`` or ``revised``), ``Old_Value`` and ``New_Value``.
    """
    spark = delivery.sparkSession
    before = read_published(spark, root)
    touched = _series(delivery)
    in_touched = earlier.withColumn("__country", F.upper(F.trim("CountryCode"))).join(
        touched.select(F.col("CountryCode").alias("__country"), "area_code"), ["__country", "area_code"], "left_semi"
    )
    redone = repaired_hours(in_touched.select(*earlier.columns).unionByName(delivery))
    publish_csv(before.join(touched, KEYS, "left_anti").unionByName(redone), root)

    now = read_published(spark, root).join(touched, KEYS, "left_semi")
    old = before.select(*KEYS, "DateUTC", F.col("Value").alias("Old_Value"), F.lit(True).alias("__was"))
    both = now.select(*KEYS, "DateUTC", F.col("Value").alias("New_Value")).join(old, [*KEYS, "DateUTC"], "left")
    near = F.abs(F.col("New_Value") - F.col("Old_Value")) <= TOLERANCE * F.greatest(F.abs("New_Value"), F.abs("Old_Value"))
    same = F.col("New_Value").eqNullSafe(F.col("Old_Value")) | F.coalesce(near, F.lit(False))
    change = F.when(F.col("__was").isNull(), "added").when(~same, "revised")
    return both.withColumn("change", change).where("change is not null").select(*KEYS, "DateUTC", "change", "Old_Value", "New_Value")
