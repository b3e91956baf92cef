"""Strict numeric parsing of JSON scalar text and exact half-up decimal rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_LONG_MIN = -(2**63)
_LONG_MAX = 2**63 - 1


# A number as JSON writes it; casts alone would also take "NaN", "Infinity" and "7f".
NUMBER = r"^\s*-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\s*$"
# The usual way to write a whole number. All of these fit 64 bits, so they need no decimal arithmetic.
SHORT_WHOLE = r"^-?(0|[1-9][0-9]{0,17})$"


def strict_double(text: Column) -> Column:
    """Text of a JSON number or numeric string as a double; NULL for NULL or non-numeric."""
    return F.when(text.rlike(NUMBER), text.try_cast("double"))


def strict_long(text: Column) -> Column:
    """Whole-valued text (4, 4.0, "4") as a long; NULL for NULL, fractional or non-numeric."""
    d = F.when(text.rlike(NUMBER), text.try_cast("decimal(38,18)"))
    whole = d.isNotNull() & (d == F.floor(d)) & (d >= F.lit(_LONG_MIN)) & (d <= F.lit(_LONG_MAX))
    return F.when(text.rlike(SHORT_WHOLE), text.try_cast("long")).when(whole, d.cast("long"))


def breaks_double(text: Column) -> Column:
    """True when text is present but not a number."""
    return text.isNotNull() & ~text.rlike(NUMBER)


def breaks_long(text: Column) -> Column:
    """True when text is present but not a whole number within 64 bits."""
    return text.isNotNull() & strict_long(text).isNull()


def to_decimal(x: Column, precision: int, scale: int) -> Column:
    """Round a number half away from zero at its shortest decimal text, then fit the type.

    Going through the text keeps 1.005 as 1.005 (a binary cast would see 1.00499...), so the
    result is 1.01. Returns NULL when the value does not fit ``decimal(precision, scale)``.
    """
    exact = x.cast("string").try_cast("decimal(38,18)")
    return F.round(exact, scale).try_cast(f"decimal({precision},{scale})")


def half_up(x: Column, scale: int = 2) -> Column:
    """Round a decimal half away from zero."""
    return F.round(x, scale)


def money(x: Column) -> Column:
    """A double amount as decimal(18,2), half away from zero at its shortest text."""
    return to_decimal(x, 18, 2)
