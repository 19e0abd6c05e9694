"""Lenient parsing of text extracts that stays correct with ANSI mode on.

The extracts are exported column by column as text. Bad values must become
null rather than fail the job, so every parse is a ``try_`` form guarded by a
pattern check.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space stripped around numbers before they are read.
_WHITESPACE = " \t\n\r\f\u000b"
# A plain decimal number: optional sign, digits with an optional point.
_DECIMAL = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"
_ISO_DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
INT_MIN, INT_MAX = -(2 ** 31), 2 ** 31 - 1

NULL_SENTINEL = "NULL"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: str | Column) -> Column:
    """Remove leading and trailing U+0020 only; tabs, case and accents stay."""
    return F.trim(col_(c))


def strip_whitespace(c: str | Column) -> Column:
    return F.btrim(col_(c), F.lit(_WHITESPACE))


def parse_iso_day(c: str | Column) -> Column:
    """Date when the text is exactly ``yyyy-MM-dd`` and a real date, else null."""
    c = col_(c)
    return F.when(c.rlike(_ISO_DAY), F.try_to_date(c, "yyyy-MM-dd"))


def _decimal_text(c: Column) -> tuple[Column, Column]:
    s = strip_whitespace(c)
    return s, s.rlike(_DECIMAL)


def parse_int_part(c: str | Column) -> Column:
    """Integer part (toward zero) of a plain decimal number that fits in 32 bits."""
    s, ok = _decimal_text(col_(c))
    value = s.try_cast("double")
    return F.when(ok & (value >= F.lit(INT_MIN)) & (value < F.lit(INT_MAX + 1.0)),
                  value.try_cast("int"))


def parse_count(c: str | Column, sentinel_is_zero: bool = True) -> Column:
    """Read a count. The exact text ``NULL`` is 0 in absence columns, else null."""
    c = col_(c)
    parsed = parse_int_part(c)
    if sentinel_is_zero:
        return F.when(c == F.lit(NULL_SENTINEL), F.lit(0)).otherwise(parsed)
    return parsed


def is_fractional(c: str | Column) -> Column:
    """True for a plain decimal number with a non-zero fractional part."""
    s, ok = _decimal_text(col_(c))
    value = s.try_cast("double")
    return F.coalesce(ok & (F.abs(value) != F.floor(F.abs(value))), F.lit(False))


def parse_amount(c: str | Column) -> Column:
    """A finite decimal amount with a point as separator; a decimal comma is null."""
    s, ok = _decimal_text(col_(c))
    return F.when(ok, s.try_cast("double"))


def is_finite(c: str | Column) -> Column:
    c = col_(c)
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def null_if_nonfinite(c: str | Column) -> Column:
    c = col_(c)
    return F.when(is_finite(c), c)
