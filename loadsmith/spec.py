"""Series description shared by every window operator.

A series is one combination of key values (by default ``CountryCode`` and
``area_code``), compared exactly, with none of them null.  Rows are ordered by
the time column (nulls last) and then by a tie-break column, and every window
counts rows, not hours.

Rows with a null key belong to no series.  Spark would otherwise put all of
them into one window partition (a single hot task at scale), so the window's
partition key carries a salt that is null for real series and the time and
tie-break for key-less rows.  Each key-less row then sits alone in its own window
partition and the hash exchange spreads them evenly; their window results are
masked to null by :meth:`SeriesSpec.in_series`.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


SALT = "__series_salt"
#: Rows that a task gets at most, beside the rest of its last series.
ROWS_PER_TASK = 250_000


def in_small_tasks(df: DataFrame, rows: int, *by: str, in_order: bool = False) -> DataFrame:
    """``df``, which has ``rows`` rows, dealt out by the columns ``by`` if it has too many for the usual tasks.

    Spark cuts its input by compressed size, and what a task sorts can be a hundred times larger.
    With ``in_order`` every task gets a range of ``by`` instead of a share of its hashes.
    """
    if rows <= ROWS_PER_TASK * df.sparkSession.sparkContext.defaultParallelism:
        return df
    return (df.repartitionByRange if in_order else df.repartition)(-(-rows // ROWS_PER_TASK), *by)


@dataclass(frozen=True)
class SeriesSpec:
    """Names of the key, time, value and tie-break columns of a long table.

    Several tie-break columns count in their order.
    """

    keys: tuple[str, ...] = ("CountryCode", "area_code")
    time: str = "DateUTC"
    value: str = "Value"
    tiebreak: str | tuple[str, ...] = "line_no"

    @property
    def tiebreaks(self) -> tuple[str, ...]:
        return (self.tiebreak,) if isinstance(self.tiebreak, str) else self.tiebreak

    def with_tiebreak(self, name: str | tuple[str, ...]) -> "SeriesSpec":
        return SeriesSpec(self.keys, self.time, self.value, name)

    def in_series(self) -> Column:
        """True when the row belongs to a series (no key column is null)."""
        cond = F.lit(True)
        for k in self.keys:
            cond = cond & F.col(k).isNotNull()
        return cond

    def salt(self) -> Column:
        """Partition salt: null inside series; outside, a value that sorts by time (nulls last) and tie-break."""
        time = F.col(self.time)
        return F.when(~self.in_series(), F.struct(time.isNull(), time, *self.tiebreaks))

    def partition_cols(self) -> list[Column]:
        return [F.col(k) for k in self.keys] + [F.col(SALT)]

    def with_salt(self, df: DataFrame) -> DataFrame:
        """Add the partition salt once, so that every window shares one exchange.

        Windows must partition by the same attribute; an expression in
        ``partitionBy`` would get a fresh id per window and a new shuffle.
        """
        if SALT in df.columns:
            return df
        return df.withColumn(SALT, self.salt())

    def in_tasks(self, df: DataFrame, rows: int) -> DataFrame:
        """``df``, which has about ``rows`` rows, dealt out to as many tasks as these need.

        Every series stays whole, so its windows need no further exchange.  By itself Spark
        fills tasks by the compressed size of their input, and series compress so well that
        the sorts of one task would take gigabytes.
        """
        tasks = max(df.sparkSession.sparkContext.defaultParallelism, -(-rows // ROWS_PER_TASK))
        by = [*self.keys, *([SALT] if SALT in df.columns else [])]
        return df.repartitionByRange(tasks, *(F.col(c).asc_nulls_last() for c in by))

    def order_cols(self) -> list[Column]:
        return [F.col(c).asc_nulls_last() for c in (self.time, *self.tiebreaks)]

    def window(self) -> WindowSpec:
        """Per-series window in series order; one hash exchange, one sort.

        Needs the salt column of :meth:`with_salt`.
        """
        return Window.partitionBy(*self.partition_cols()).orderBy(*self.order_cols())

    def series_window(self) -> WindowSpec:
        """Whole-series frame (no order), on the same partitioning."""
        return Window.partitionBy(*self.partition_cols())


DEFAULT_SPEC = SeriesSpec()
EXPORT_SPEC = SeriesSpec(tiebreak="row_index")


def check_new_column(df: DataFrame, name: str) -> None:
    """Refuse a column that differs from an existing one only by case.

    Spark resolves names without case, so adding ``year`` would silently
    replace an input column ``Year``; an exact name is replaced on purpose.
    """
    for existing in df.columns:
        if existing != name and existing.lower() == name.lower():
            raise ValueError(
                f"column {name!r} clashes with input column {existing!r}, which differs "
                "only by case; rename one of them first"
            )


def with_checked_column(df: DataFrame, name: str, col: Column) -> DataFrame:
    check_new_column(df, name)
    return df.withColumn(name, col)
