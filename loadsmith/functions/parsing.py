"""Whole-column normalisation of timestamps and numbers, on built-in expressions.

Every parser fails the job on text it cannot read (rather than producing a
silent null), whatever the session's ANSI mode, and yields zone-less
``TIMESTAMP_NTZ`` values so that the result never depends on the session
time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from loadsmith.functions.tokens import MISSING_TOKENS, fail_if, null_if_missing

ISO_FORMAT = "yyyy-MM-dd HH:mm:ss"
DAYFIRST_FORMAT = "d.M.yyyy H:mm"

# ISO date-time text: date, a space or 'T', hours and minutes, optional seconds
# and fraction; no zone offset (a zone would be silently dropped by an NTZ cast).
_ISO_AUTO = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?$"
# Day-first text such as 01.02.2019 03:00 or 1.2.2019 3:00.
_DAYFIRST = r"^\d{1,2}\.\d{1,2}\.\d{4} \d{1,2}:\d{2}$"
# A plain decimal number with an optional sign, as the extracts write them.
_DECIMAL = r"^[+-]?(\d+(\.\d*)?|\.\d+)$"
_DECIMAL_OR_EXP = r"^[+-]?((\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?|(?i:inf|infinity))$"
_INTEGER = r"^[+-]?\d{1,18}$"


def _strict_ntz(text: Column, pattern: Column | None, shape: str, what: str) -> Column:
    # Text already checked against ``shape`` is ISO, so the fast cast parser
    # reads it; other layouts need the pattern-based formatter.
    parsed = text.cast("timestamp_ntz") if pattern is None else F.to_timestamp_ntz(text, pattern)
    # An impossible date of the right shape (31.02.) gives null without ANSI mode.
    invalid = F.when(text.isNotNull(), F.raise_error(F.lit(f"invalid {what} timestamp"))).cast("timestamp_ntz")
    bad_shape = text.isNotNull() & ~text.rlike(shape)
    return fail_if(bad_shape, f"unparseable {what} timestamp text", F.coalesce(parsed, invalid))


def parse_iso_ts(text: Column) -> Column:
    """ISO ``yyyy-MM-dd HH:mm:ss`` text to ``TIMESTAMP_NTZ``; null stays null."""
    return _strict_ntz(text, None, r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$", "ISO")


def parse_ts_auto(text: Column) -> Column:
    """ISO-8601 date-time text of any precision, read with no given format."""
    return _strict_ntz(text, None, _ISO_AUTO, "ISO")


def parse_dayfirst_ts(text: Column, tokens: tuple[str, ...] = MISSING_TOKENS) -> Column:
    """Day-first ``d.M.yyyy H:mm`` text (leading zeros optional) to ``TIMESTAMP_NTZ``.

    Missing tokens give null; seconds, impossible dates and other layouts fail.
    """
    return _strict_ntz(null_if_missing(text, tokens), F.lit(DAYFIRST_FORMAT), _DAYFIRST, "day-first")


def parse_decimal(text: Column, allow_exponent: bool = True) -> Column:
    """Decimal text to double; text that is not a number fails the job.

    Spark's cast alone would accept Java suffixes such as ``1d``.
    """
    shape = _DECIMAL_OR_EXP if allow_exponent else _DECIMAL
    bad = text.isNotNull() & ~text.rlike(shape)
    return fail_if(bad, "unparseable number text", text.cast("double"))


def parse_integer(text: Column) -> Column:
    """Whole-number text to long; other text fails the job."""
    return fail_if(text.isNotNull() & ~text.rlike(_INTEGER), "unparseable integer text", text.cast("long"))


def is_ts(text: Column) -> Column:
    """Whether :func:`parse_ts_auto` reads the text."""
    return text.rlike(_ISO_AUTO) & text.try_cast("timestamp_ntz").isNotNull()


def is_decimal(text: Column) -> Column:
    """Whether :func:`parse_decimal` reads the text."""
    return text.rlike(_DECIMAL_OR_EXP)


def is_integer(text: Column) -> Column:
    """Whether :func:`parse_integer` reads the text."""
    return text.rlike(_INTEGER)


def drop_all_but_last_dot(text: Column) -> Column:
    """Remove every dot that has another dot after it: ``1.234.567`` -> ``1234.567``."""
    return F.regexp_replace(text, r"\.(?=.*\.)", "")


def parse_multidot_number(text: Column, tokens: tuple[str, ...] = MISSING_TOKENS) -> Column:
    """Export numbers where only the last dot is the decimal point.

    Missing tokens give null.  The rule is applied as written, so ``1.234``
    stays 1.234; a decimal comma or a letter suffix fails the job.
    """
    return parse_decimal(drop_all_but_last_dot(null_if_missing(text, tokens)), allow_exponent=False)
