"""The repair for series too long for one task: time blocks with halo rows.

Partitioning by series puts each series into one task.  That is right while
series stay bounded, but one series holding a large share of all rows would
become a single hot task.  Here a series is cut into blocks of ``block_hours``
hours of time (rows without a time form the last block), and every window runs
per ``(series, block)``.  Blocks that would still hold too many rows, such as
copies of one hour, are cut further at sampled rows (:func:`with_blocks`).

* **Median.** Each block also receives, as halo rows, the last 2 rows of the 2
  blocks before it and the first 2 rows of the 2 blocks after it; with them
  the ``lag``/``lead`` neighbours of every row are exact, even when blocks hold
  a single row.  The halo rows come from ``row_number() <= 2`` filters, which
  Spark limits per group before shuffling, so they cost a tiny exchange.
* **Fill.** Gaps have no length limit.  Each block is reduced to a few numbers
  (row count, first and last known value with their positions); a window over
  that small per-block table carries the last known value forward and the next
  known value backward across any number of blocks, and running row counts
  turn block-local positions into series positions.
* Rows without a key belong to no series and skip all windows.
* The per-block rows after the median step are checkpointed once, so the
  summary and the fill share them.

The result equals :func:`loadsmith.operators.repair.repair_columns` row for
row.  The per-block tables hold one row per block, bounded by the time span
divided by ``block_hours`` per series.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadsmith.functions.tokens import finite_or_null, nan_to_null
from loadsmith.operators import repair as R
from loadsmith.operators import windows as W
from loadsmith.operators.fill import filled_value
from loadsmith.operators.wide_median import NARROW_ROWS
from loadsmith.session import checkpoint_root
from loadsmith.spec import DEFAULT_SPEC, SeriesSpec

BLOCK = "__block"
HALO = "__halo"
DEFAULT_BLOCK_HOURS = 24 * 7
_NULL_TIME_BLOCK = 1 << 62
#: Time blocks with more rows than this are cut further.
MAX_BLOCK_ROWS = 1_000_000
#: Cuts per ``MAX_BLOCK_ROWS`` rows; being sampled, they leave parts of uneven size.
_CUTS_PER_BLOCK = 8

_I = "__i"
_N = "__n"
_V0 = "__v0"
_MASKED = "__masked"
_A = "__anchor"
_FIRST = "__first"
_LAST = "__last"
_OFFSET = "__offset"
_PREV = "__carry_prev"
_NEXT = "__carry_next"
_POS = "__pos"
_LEFT = "__left"
_RIGHT = "__right"
_CUTS = "__cuts"


def block_of(time_col: Column, block_hours: int) -> Column:
    """Block number from the wall-clock hour count (zone-free, monotone in time)."""
    hours = F.datediff(F.to_date(time_col), F.lit("1970-01-01")).cast("long") * 24 + F.hour(time_col)
    return F.coalesce(F.floor(hours / F.lit(block_hours)).cast("long"), F.lit(_NULL_TIME_BLOCK))


def with_blocks(inside: DataFrame, spec: SeriesSpec, block_hours: int) -> DataFrame:
    """Add the block of every row; ``inside`` has only rows that belong to a series.

    Blocks follow time.  One with more than ``MAX_BLOCK_ROWS`` rows is cut at rows
    sampled by a hash of their place, so that its parts hold about an eighth of that
    each, even where all rows share one hour.  There are at most as many such blocks
    as all rows hold ``MAX_BLOCK_ROWS``, and eight cuts for each of these, so the cuts
    are small enough to go to every task.
    """
    rows = inside.withColumn(BLOCK, block_of(F.col(spec.time), block_hours))
    on = [*spec.keys, BLOCK]
    crowded = rows.groupBy(*on).count().where(F.col("count") > MAX_BLOCK_ROWS).select(*on)
    if crowded.isEmpty():
        return rows
    checkpoint_root(rows.sparkSession)
    order = (spec.time, *spec.tiebreaks)
    place = F.struct(*(part for i, c in enumerate(order) for part in (F.col(c).isNull().alias(f"n{i}"), F.col(c).alias(f"v{i}"))))
    sampled = F.pmod(F.xxhash64(*order), F.lit(max(1, MAX_BLOCK_ROWS // _CUTS_PER_BLOCK))) == 0
    cuts = rows.where(sampled).join(F.broadcast(crowded.checkpoint()), on)
    cuts = cuts.groupBy(*on).agg(F.sort_array(F.collect_set(place)).alias(_CUTS)).checkpoint()

    # cuts up to the row, found by halving: 2^30 exceeds the length of any array
    def add(passed: Column, step: Column) -> Column:
        return F.when(F.get(_CUTS, passed + step - 1) <= place, passed + step).otherwise(passed)

    passed = F.aggregate(F.array(*(F.lit(1 << k) for k in range(29, -1, -1))), F.lit(0), add)
    part = F.when(F.col(_CUTS).isNotNull(), passed).otherwise(0)
    block = F.struct(F.col(BLOCK).alias("time"), part.alias("part")).alias(BLOCK)
    return rows.join(F.broadcast(cuts), on, "left").select(*inside.columns, block)


def _block_window(spec: SeriesSpec):
    return Window.partitionBy(*spec.keys, BLOCK).orderBy(*spec.order_cols())


def _series_blocks(spec: SeriesSpec):
    return Window.partitionBy(*spec.keys).orderBy(BLOCK)


def _halos(x: DataFrame, spec: SeriesSpec, blocks: DataFrame, reach: int) -> DataFrame:
    """Copies of the first and last ``reach`` rows of every block, addressed to
    the ``reach`` blocks after (for last rows) and before (for first rows)."""
    wb = _block_window(spec)
    wdesc = Window.partitionBy(*spec.keys, BLOCK).orderBy(*(F.col(c).desc_nulls_first() for c in (spec.time, *spec.tiebreaks)))
    cols = x.columns
    last_rows = x.withColumn("__r", F.row_number().over(wdesc)).where(F.col("__r") <= reach).select(*cols)
    first_rows = x.withColumn("__r", F.row_number().over(wb)).where(F.col("__r") <= reach).select(*cols)
    sb = _series_blocks(spec)
    neighbours = blocks.select(
        *spec.keys,
        BLOCK,
        F.array(*[F.lead(BLOCK, j).over(sb) for j in range(1, reach + 1)]).alias("__after"),
        F.array(*[F.lag(BLOCK, j).over(sb) for j in range(1, reach + 1)]).alias("__before"),
    )
    on = [*spec.keys, BLOCK]
    to_after = last_rows.join(neighbours.select(*on, "__after"), on).select(
        *[c for c in cols if c != BLOCK], F.explode("__after").alias(BLOCK)
    )
    to_before = first_rows.join(neighbours.select(*on, "__before"), on).select(
        *[c for c in cols if c != BLOCK], F.explode("__before").alias(BLOCK)
    )
    halos = to_after.unionByName(to_before).where(F.col(BLOCK).isNotNull())
    return halos.withColumn(HALO, F.lit(True)).select(*cols, HALO)


def with_series_rows(df: DataFrame, spec: SeriesSpec, name: str, block_hours: int = DEFAULT_BLOCK_HOURS) -> DataFrame:
    """Add ``name``: the row's number in its series from 0, and 0 for rows outside any series."""
    inside = with_blocks(df.where(spec.in_series()), spec, block_hours)
    blocks = inside.groupBy(*spec.keys, BLOCK).agg(F.count(F.lit(1)).alias(_N))
    so_far = _series_blocks(spec).rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select(*spec.keys, BLOCK, F.coalesce(F.sum(_N).over(so_far), F.lit(0)).alias(_OFFSET))
    numbered = inside.withColumn(_I, F.row_number().over(_block_window(spec)) - 1).join(offsets, [*spec.keys, BLOCK])
    outside = df.where(~spec.in_series()).withColumn(name, F.lit(0).cast("long"))
    return numbered.withColumn(name, F.col(_I) + F.col(_OFFSET)).select(*df.columns, name).unionByName(outside)


def _with_anchors(own: DataFrame, spec: SeriesSpec) -> DataFrame:
    """Add each row's position in its series and the known values next to it, in whichever block they are.

    ``own`` has the row's number in its block and the value, null where it is to be filled.
    """
    # Materialised once in the reliable checkpoint folder: both the per-block
    # summary and the fill read these rows, which keep their block
    # partitioning and order, instead of recomputing the shuffle twice.
    checkpoint_root(own.sparkSession)
    own = own.checkpoint(eager=True)

    # Per-block summary: size, first and last known value; carried across blocks.
    known_i = F.when(F.col(_MASKED).isNotNull(), F.col(_I))
    pair = F.struct(F.col(_I).alias("p"), F.col(_MASKED).alias("v"))
    summary = own.groupBy(*spec.keys, BLOCK).agg(
        F.count(F.lit(1)).alias(_N),
        F.min_by(pair, known_i).alias(_FIRST),
        F.max_by(pair, known_i).alias(_LAST),
    )
    sb = _series_blocks(spec)
    before = sb.rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.withColumn(_OFFSET, F.coalesce(F.sum(_N).over(before), F.lit(0)).cast("long"))

    def globalise(a: str) -> Column:
        return F.when(
            F.col(a).isNotNull(), F.struct((F.col(a)["p"] + F.col(_OFFSET)).alias("p"), F.col(a)["v"].alias("v"))
        )

    summary = summary.withColumn(_FIRST, globalise(_FIRST)).withColumn(_LAST, globalise(_LAST))
    summary = summary.withColumn(_PREV, F.last(_LAST, ignorenulls=True).over(before)).withColumn(
        _NEXT, F.expr(f"lead(`{_FIRST}`) IGNORE NULLS").over(sb)
    )
    carried = summary.select(*spec.keys, BLOCK, _OFFSET, _PREV, _NEXT)
    joined = own.join(carried, [*spec.keys, BLOCK], "inner")

    wb = _block_window(spec)
    placed = joined.withColumn(_POS, F.col(_I) + F.col(_OFFSET)).withColumn(_A, W.anchor(F.col(_POS), F.col(_MASKED)))
    placed = placed.withColumn(_LEFT, F.coalesce(W.previous_anchor(F.col(_A), wb), F.col(_PREV)))
    return placed.withColumn(_RIGHT, F.coalesce(W.next_anchor(_A, wb), F.col(_NEXT)))


def fill_blocked(
    df: DataFrame, method: str, spec: SeriesSpec = DEFAULT_SPEC, output: str = "Value_filled", block_hours: int = DEFAULT_BLOCK_HOURS
) -> DataFrame:
    """Same columns and values as ``fill``, computed per time block."""
    df = df.withColumn(spec.value, nan_to_null(F.col(spec.value)))
    inside = with_blocks(df.where(spec.in_series()), spec, block_hours)
    own = inside.withColumn(_MASKED, F.col(spec.value)).withColumn(_I, F.row_number().over(_block_window(spec)) - 1)
    filled = filled_value(method, F.col(_MASKED), F.col(_POS), F.col(_LEFT), F.col(_RIGHT))
    result = _with_anchors(own, spec).select(*df.columns, filled.alias(output))
    return result.unionByName(df.where(~spec.in_series()).withColumn(output, F.lit(None).cast("double")))


def repair_columns_blocked(
    df: DataFrame,
    spec: SeriesSpec = DEFAULT_SPEC,
    threshold: float = R.CLEAN_THRESHOLD,
    window: int = R.MEDIAN_WINDOW,
    block_hours: int = DEFAULT_BLOCK_HOURS,
) -> DataFrame:
    """Same columns and values as ``repair_columns``, computed per time block."""
    if window < 1 or window % 2 == 0:
        raise ValueError("the median window must be an odd number of rows")
    half = window // 2
    cols = df.columns
    v = F.col(spec.value)
    base = df.withColumn(R.ORIGINAL, nan_to_null(v))
    inside = base.where(spec.in_series())
    outside = base.where(~spec.in_series()).select(
        *cols,
        R.ORIGINAL,
        F.lit(None).cast("double").alias(R.MEDIAN),
        F.lit(None).cast("double").alias(R.DEVIATION),
        F.lit(False).alias(R.FLAG),
    ).withColumn(spec.value, F.lit(None).cast("double"))

    x = with_blocks(inside, spec, block_hours).withColumn(_V0, R.zero_to_null(v))
    blocks = x.groupBy(*spec.keys, BLOCK).agg(F.count(F.lit(1)).alias(_N))

    # Median over each block plus its halo rows.
    wb = _block_window(spec)
    if window <= NARROW_ROWS:
        u = x.withColumn(HALO, F.lit(False)).unionByName(_halos(x, spec, blocks, half))
        u = W.add_centered_median(u, finite_or_null(F.col(_V0)), wb, R.MEDIAN, half)
        own = u.where(~F.col(HALO)).drop(HALO)
    else:
        so_far = _series_blocks(spec).rowsBetween(Window.unboundedPreceding, -1)
        offsets = blocks.select(*spec.keys, BLOCK, F.coalesce(F.sum(_N).over(so_far), F.lit(0)).alias(_OFFSET))
        placed = x.withColumn(_I, F.row_number().over(wb)).join(offsets, [*spec.keys, BLOCK])
        own = R.add_median(placed.withColumn(_I, F.col(_I) + F.col(_OFFSET)), spec, wb, window, _I).drop(_I, _OFFSET)
    own = (
        own.withColumn(R.DEVIATION, W.relative_deviation(F.col(_V0), F.col(R.MEDIAN)))
        .withColumn(R.FLAG, W.anomaly_flag(F.col(_V0), F.col(R.MEDIAN), threshold))
        .withColumn(_MASKED, F.when(~F.col(R.FLAG), F.col(_V0)))
        .withColumn(_I, F.row_number().over(wb) - 1)
    )
    filled = _with_anchors(own, spec)
    filled = filled.withColumn(
        spec.value, R.fill_expression(F.col(_MASKED), F.col(_POS), F.col(_LEFT), F.col(_RIGHT))
    )
    result = filled.select(*cols, R.ORIGINAL, R.MEDIAN, R.DEVIATION, R.FLAG)
    both = result.unionByName(outside.select(*cols, R.ORIGINAL, R.MEDIAN, R.DEVIATION, R.FLAG))
    return both.withColumn(R.CHANGED, ~F.col(R.ORIGINAL).eqNullSafe(F.col(spec.value)))


def add_history_blocked(
    df: DataFrame,
    spec: SeriesSpec = DEFAULT_SPEC,
    lags=(1, 24),
    mean_rows: int = 24,
    block_hours: int = DEFAULT_BLOCK_HOURS,
    include_current: bool = True,
    extra: dict | None = None,
) -> DataFrame:
    """Lags and the trailing mean as in ``add_history``, computed per time block.

    Each block receives copies of the rows within ``reach`` positions before
    it (the last ``reach`` rows of earlier blocks, sent only to blocks that
    fewer than ``reach`` rows separate from them).  ``extra`` maps further
    column names to functions of the block window giving a window expression
    that looks no further back than ``reach`` rows; they are null outside
    any series.
    """
    from loadsmith.operators.features import lag_name, mean_name

    reach = max(max(lags), mean_rows - 1 if include_current else mean_rows)
    cols = df.columns
    value = nan_to_null(F.col(spec.value))
    inside = with_blocks(df.where(spec.in_series()), spec, block_hours)
    outside = df.where(~spec.in_series())
    for k in lags:
        outside = outside.withColumn(lag_name(k), F.lit(None).cast("double"))
    outside = outside.withColumn(mean_name(mean_rows), F.lit(None).cast("double"))

    sb = _series_blocks(spec)
    blocks = inside.groupBy(*spec.keys, BLOCK).agg(F.count(F.lit(1)).alias(_N))
    blocks = blocks.withColumn(_OFFSET, F.coalesce(F.sum(_N).over(sb.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    end = F.col(_OFFSET) + F.col(_N)
    targets = F.array(
        *[
            F.struct(F.lead(BLOCK, j).over(sb).alias("b"), (F.lead(_OFFSET, j).over(sb) - end).alias("gap"))
            for j in range(1, reach + 1)
        ]
    )
    neighbours = blocks.select(*spec.keys, BLOCK, targets.alias("__t"))

    wdesc = Window.partitionBy(*spec.keys, BLOCK).orderBy(*(F.col(c).desc_nulls_first() for c in (spec.time, *spec.tiebreaks)))
    xcols = inside.columns
    last_rows = inside.withColumn("__r", F.row_number().over(wdesc)).where(F.col("__r") <= reach)
    on = [*spec.keys, BLOCK]
    sent = last_rows.join(neighbours, on).select(
        *[c for c in xcols if c != BLOCK], "__r", F.explode("__t").alias("__to")
    )
    # Row r (1 = last of its block) is within reach of a block ``gap`` rows further on.
    halos = sent.where(F.col("__to.b").isNotNull() & (F.col("__to.gap") + F.col("__r") <= reach)).select(
        *[c for c in xcols if c != BLOCK], F.col("__to.b").alias(BLOCK)
    )
    u = inside.withColumn(HALO, F.lit(False)).unionByName(halos.withColumn(HALO, F.lit(True)))
    wb = _block_window(spec)
    for k in lags:
        u = u.withColumn(lag_name(k), W.lag_value(value, wb, k))
    u = u.withColumn(mean_name(mean_rows), W.trailing_mean(value, wb, mean_rows, include_current))
    extra = extra or {}
    for name, make in extra.items():
        u = u.withColumn(name, make(wb))
        outside = outside.withColumn(name, F.lit(None))
    own = u.where(~F.col(HALO)).drop(HALO, BLOCK)
    added = [*[lag_name(k) for k in lags], mean_name(mean_rows), *extra]
    return own.unionByName(outside).select(*cols, *added)
