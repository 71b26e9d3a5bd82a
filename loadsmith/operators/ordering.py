"""Total orders with an explicit 0-based position column, computed in parallel.

A global ``row_number()`` without ``partitionBy`` moves every row into one
task.  Instead the rows are range-partitioned on the sort key into a fixed
number of partitions and sorted within each; every row's position is then
the running row count of the partitions before it plus its index inside its
own partition.  ``monotonically_increasing_id()`` carries both the partition
index (upper bits) and that index (lower 33 bits).  The per-partition counts
form a table of at most ``partitions`` rows, so broadcasting it is bounded.
The sorted rows are checkpointed once to the session's reliable checkpoint
folder, so the counts and the rows come from the same partitions: two
separate range exchanges would sample their bounds independently (column
pruning makes the counting branch a different plan), and the checkpoint also
survives the loss of executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadsmith.session import checkpoint_root

_MID = "__mid"
_PART = "__part"
_OFF = "__off"
_LOW_BITS = (1 << 33) - 1


def sort_keys(names: list[str]) -> list[Column]:
    """Ascending, nulls last, strings by code point (Spark's binary order)."""
    return [F.col(n).asc_nulls_last() for n in names]


def default_partitions(df: DataFrame) -> int:
    spark = df.sparkSession
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "200")))


def with_position(df: DataFrame, order: list[str], name: str = "pos", partitions: int | None = None) -> DataFrame:
    """``df`` sorted by ``order`` with ``name`` = 0-based position in that order."""
    n = partitions or default_partitions(df)
    keys = sort_keys(order)
    ranged = df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
    checkpoint_root(df.sparkSession)
    marked = ranged.withColumn(_MID, F.monotonically_increasing_id()).checkpoint(eager=True)
    counts = marked.groupBy(F.shiftright(F.col(_MID), 33).alias(_PART)).agg(F.count(F.lit(1)).alias("__n"))
    running = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(_PART, F.coalesce(F.sum("__n").over(running), F.lit(0)).alias(_OFF))
    joined = marked.join(F.broadcast(offsets), F.shiftright(F.col(_MID), 33) == F.col(_PART), "inner")
    pos = (F.col(_OFF) + F.col(_MID).bitwiseAND(F.lit(_LOW_BITS))).cast("long")
    return joined.withColumn(name, pos).drop(_MID, _PART, _OFF).sortWithinPartitions(*keys)
