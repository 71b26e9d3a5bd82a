"""Parse a raw comma CSV extract held as one text line per row.

Each line is split at commas outside double quotes; a quoted field loses its
quotes (a doubled quote inside stands for one quote) and keeps inner commas.
The header line (the file's first line) is skipped wherever it recurs, as
are blank lines.  Short lines give nulls for their missing trailing fields, a
line with too many fields fails the job, and every field that is a missing
token becomes null before typing.  Everything runs as built-in expressions on
the executors; only the header text (one value) reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadsmith.functions.parsing import parse_decimal, parse_iso_ts
from loadsmith.functions.tokens import fail_if, null_if_missing

RAW_FIELDS = ("DateUTC", "CountryCode", "area_code", "Value", "measure_item", "cov_ratio")

# One field and its closing separator: a quoted field (doubled quotes inside) or
# plain text up to the next separator.  Matched left to right in linear time.
# The possessive repeat keeps long quoted fields from exhausting the stack.
_FIELD = r'("(?:[^"]++|"")*+"|[^{sep}]*){sep}'


def raw_fields(text: Column, sep: str = ",") -> Column:
    """The fields of one record as an array, quotes included."""
    return F.regexp_extract_all(F.concat(text, F.lit(sep)), F.lit(_FIELD.format(sep=sep)), 1)


def unquote(field: Column) -> Column:
    """A quoted field's text; any other field as it is."""
    quoted = F.startswith(field, F.lit('"')) & F.endswith(field, F.lit('"')) & (F.length(field) >= 2)
    inner = F.replace(field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
    return F.when(quoted, inner).otherwise(field)


def split_csv_fields(lines: DataFrame, fields: tuple[str, ...] = RAW_FIELDS, line_col: str = "line") -> DataFrame:
    """Split ``line_col`` into string columns named ``fields``, tokens as null."""
    parts = raw_fields(F.col(line_col))
    width = F.size(parts)
    checked = fail_if(width > len(fields), f"a line has more than {len(fields)} fields", parts)
    x = lines.withColumn("__parts", checked)
    cols = [null_if_missing(unquote(F.get(F.col("__parts"), i))).alias(name) for i, name in enumerate(fields)]
    keep = [c for c in lines.columns if c != line_col]
    return x.select(*keep, *cols)


def header_text(lines: DataFrame, line_col: str = "line", order_col: str = "line_no") -> str | None:
    """Text of the first line.

    The smallest line number comes from the narrow number column alone; the
    line itself is then a point lookup that the Parquet reader answers from
    one row group (the filter is pushed to the scan).
    """
    first = lines.agg(F.min(order_col).alias("m")).first()["m"]
    if first is None:
        return None
    row = lines.where(F.col(order_col) == F.lit(first)).select(line_col).first()
    return None if row is None else row[line_col]


def drop_header_and_blank(lines: DataFrame, line_col: str = "line", order_col: str = "line_no") -> DataFrame:
    """Remove blank lines and every copy of the header (the first line's text)."""
    header = header_text(lines, line_col, order_col)
    keep = F.col(line_col) != ""
    if header is not None:
        keep = keep & (F.col(line_col) != F.lit(header))
    return lines.where(keep)


def parse_raw_lines(lines: DataFrame) -> DataFrame:
    """Typed rows of the raw extract: ``line_no`` plus the six fields."""
    body = drop_header_and_blank(lines)
    split = split_csv_fields(body)
    return split.select(
        "line_no",
        parse_iso_ts(F.col("DateUTC")).alias("DateUTC"),
        "CountryCode",
        "area_code",
        parse_decimal(F.col("Value")).cast(T.DoubleType()).alias("Value"),
        "measure_item",
        parse_decimal(F.col("cov_ratio")).cast(T.DoubleType()).alias("cov_ratio"),
    )
