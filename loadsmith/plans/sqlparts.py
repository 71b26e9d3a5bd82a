"""DuckDB statements that restate what the jobs compute, used as test oracles.

Each job module keeps its reference SQL as a top-level constant built from
these parts.  The SQL states the same rules in a second engine over the same
tables (registered as views under their table names); arithmetic follows the
same order of operations as the Spark expressions, so results agree bit for
bit: the median of an even count is ``0.5 * a + 0.5 * b``, interpolation is
``slope * (p - pL) + L``, and the trailing mean adds the values oldest first.
"""

from __future__ import annotations

MISSING_TOKENS_SQL = (
    "('', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None', "
    "'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')"
)


def series_window(tiebreak: str, frame: str = "") -> str:
    return (
        "PARTITION BY CountryCode, area_code, __salt "
        f"ORDER BY DateUTC ASC NULLS LAST, {tiebreak} ASC NULLS LAST {frame}"
    )


def readings_source(table: str = "load_readings") -> str:
    """Typed readings: ISO text to TIMESTAMP, NaN to NULL."""
    return (
        "SELECT * REPLACE (strptime(DateUTC, '%Y-%m-%d %H:%M:%S') AS DateUTC, "
        f"CASE WHEN isnan(Value) THEN NULL ELSE Value END AS Value) FROM {table}"
    )


def salted(source: str, tiebreak: str) -> str:
    return (
        "SELECT *, (CountryCode IS NOT NULL AND area_code IS NOT NULL) AS __in, "
        f"CASE WHEN CountryCode IS NULL OR area_code IS NULL THEN {tiebreak} END AS __salt "
        f"FROM ({source})"
    )


def repair_ctes(source: str, threshold: float, tiebreak: str = "line_no") -> str:
    """CTEs ending in ``repaired``: source columns with ``Value`` repaired, plus
    ``Original_Value``, ``rolling_median``, ``Deviation``, ``is_flagged``,
    ``is_changed`` and the helper columns ``__in`` and ``__salt``."""
    w = series_window(tiebreak)
    w5 = series_window(tiebreak, "ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING")
    wl = series_window(tiebreak, "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW")
    wr = series_window(tiebreak, "ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING")
    t = float(threshold)
    return f"""
r0 AS ({salted(source, tiebreak)}),
r1 AS (SELECT *, Value AS Original_Value,
          CASE WHEN __in AND Value <> 0 THEN Value END AS __v0 FROM r0),
r2 AS (SELECT *, row_number() OVER ({w}) AS __p,
          list_sort(list(__v0) FILTER (WHERE abs(__v0) < 'Infinity'::DOUBLE) OVER ({w5})) AS __nb
       FROM r1),
r3 AS (SELECT *, CASE WHEN NOT __in OR len(__nb) = 0 THEN NULL
                      WHEN len(__nb) % 2 = 1 THEN __nb[(len(__nb) + 1) // 2]
                      ELSE 0.5 * __nb[len(__nb) // 2] + 0.5 * __nb[len(__nb) // 2 + 1] END AS rolling_median
       FROM r2),
r4 AS (SELECT *,
          CASE WHEN __v0 IS NULL OR rolling_median IS NULL THEN NULL
               WHEN rolling_median = 0 THEN CASE WHEN __v0 > 0 THEN 'Infinity'::DOUBLE ELSE '-Infinity'::DOUBLE END
               ELSE (__v0 - rolling_median) / rolling_median END AS Deviation,
          COALESCE(rolling_median IS NOT NULL AND __v0 IS NOT NULL AND (rolling_median = 0
               OR abs(__v0 - rolling_median) > CAST({t!r} AS DOUBLE) * abs(rolling_median)), false) AS is_flagged
       FROM r3),
r5 AS (SELECT *, CASE WHEN NOT is_flagged THEN __v0 END AS __m FROM r4),
r6 AS (SELECT *,
          last_value(CASE WHEN __m IS NOT NULL THEN {{'p': __p, 'v': __m}} END IGNORE NULLS) OVER ({wl}) AS __L,
          first_value(CASE WHEN __m IS NOT NULL THEN {{'p': __p, 'v': __m}} END IGNORE NULLS) OVER ({wr}) AS __R
       FROM r5),
repaired AS (
  SELECT * EXCLUDE (__v0, __p, __nb, __m, __L, __R) REPLACE (
      COALESCE(__m,
               CASE WHEN __L IS NOT NULL AND __R IS NOT NULL
                    THEN (__R.v - __L.v) / CAST(__R.p - __L.p AS DOUBLE) * CAST(__p - __L.p AS DOUBLE) + __L.v END,
               __R.v, __L.v) AS Value),
    Original_Value IS DISTINCT FROM COALESCE(__m,
               CASE WHEN __L IS NOT NULL AND __R IS NOT NULL
                    THEN (__R.v - __L.v) / CAST(__R.p - __L.p AS DOUBLE) * CAST(__p - __L.p AS DOUBLE) + __L.v END,
               __R.v, __L.v) AS is_changed
  FROM r6)"""


def fill_ctes(source: str, method: str, tiebreak: str = "line_no") -> str:
    """CTEs ending in ``filled``: source columns plus ``Value_filled``."""
    w = series_window(tiebreak)
    wl = series_window(tiebreak, "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW")
    wr = series_window(tiebreak, "ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING")
    interp = (
        "CASE WHEN __L IS NOT NULL AND __R IS NOT NULL "
        "THEN (__R.v - __L.v) / CAST(__R.p - __L.p AS DOUBLE) * CAST(__p - __L.p AS DOUBLE) + __L.v END"
    )
    known = "CASE WHEN __in THEN Value END"
    parts = {
        "linear": f"COALESCE({known}, {interp}, __L.v)",
        "backward": f"COALESCE({known}, __R.v)",
        "forward": f"COALESCE({known}, __L.v)",
        "gaps": f"COALESCE({known}, {interp}, __R.v, __L.v)",
    }
    return f"""
f0 AS ({salted(source, tiebreak)}),
f1 AS (SELECT *, row_number() OVER ({w}) AS __p FROM f0),
f2 AS (SELECT *,
          last_value(CASE WHEN __in AND Value IS NOT NULL THEN {{'p': __p, 'v': Value}} END IGNORE NULLS) OVER ({wl}) AS __L,
          first_value(CASE WHEN __in AND Value IS NOT NULL THEN {{'p': __p, 'v': Value}} END IGNORE NULLS) OVER ({wr}) AS __R
       FROM f1),
filled AS (SELECT * EXCLUDE (__p, __L, __R), {parts[method]} AS Value_filled FROM f2)"""


def feature_ctes(source: str, tiebreak: str, lags=(1, 24), mean_rows: int = 24, include_current: bool = True) -> str:
    """CTEs ending in ``featured``: source columns plus the seven feature columns.

    The trailing mean adds the known finite values oldest first, as Spark's
    sliding frame does, then divides by their count.
    """
    w = series_window(tiebreak)
    fin = "CASE WHEN abs(Value) < 'Infinity'::DOUBLE THEN Value END"
    if include_current:
        terms = [f"lag({fin}, {k}) OVER ({w})" for k in range(mean_rows - 1, 0, -1)] + [fin]
    else:
        terms = [f"lag({fin}, {k}) OVER ({w})" for k in range(mean_rows, 0, -1)]
    total = "CAST(0.0 AS DOUBLE)"
    for term in terms:
        total = f"({total} + COALESCE({term}, 0.0))"
    count = " + ".join(f"CASE WHEN {term} IS NULL THEN 0 ELSE 1 END" for term in terms)
    lag_cols = ",\n          ".join(
        f"CASE WHEN __in THEN lag(Value, {k}) OVER ({w}) END AS Load_Lag_{k}h" for k in lags
    )
    return f"""
g0 AS ({salted(source, tiebreak)}),
g1 AS (SELECT *,
          CAST(hour(DateUTC) AS INTEGER) AS Hour,
          CAST(isodow(DateUTC) - 1 AS INTEGER) AS DayOfWeek,
          CAST(month(DateUTC) AS INTEGER) AS Month,
          CASE WHEN isodow(DateUTC) >= 6 THEN 1 ELSE 0 END AS IsWeekend,
          {lag_cols},
          {total} AS __sum,
          {count} AS __cnt
       FROM g0),
featured AS (SELECT * EXCLUDE (__sum, __cnt),
          CASE WHEN __in AND __cnt > 0 THEN __sum / __cnt END AS Rolling_Mean_{mean_rows}h
       FROM g1)"""


def multidot_number(col: str) -> str:
    """Every dot but the last removed (no lookahead in DuckDB's regex engine)."""
    return (
        f"CASE WHEN {col} IS NULL OR {col} IN {MISSING_TOKENS_SQL} THEN NULL ELSE CAST("
        f"CASE WHEN strpos({col}, '.') = 0 THEN {col} ELSE "
        f"replace(regexp_extract({col}, '^(.*)\\.', 1), '.', '') || regexp_extract({col}, '(\\.[^.]*)$', 1) END "
        "AS DOUBLE) END"
    )


def dayfirst_ts(col: str) -> str:
    return (
        f"CASE WHEN {col} IS NULL OR {col} IN {MISSING_TOKENS_SQL} THEN NULL "
        f"ELSE strptime({col}, '%d.%m.%Y %H:%M') END"
    )


def export_source(table: str = "load_export") -> str:
    """Parsed export: day-first timestamps and last-dot numbers."""
    return (
        f"SELECT {dayfirst_ts('DateUTC')} AS DateUTC, CountryCode, area_code, "
        f"{multidot_number('Value')} AS Value, year, measure_item, cov_ratio FROM {table}"
    )
