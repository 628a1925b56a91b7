"""Column expressions for delimited text.

Spark's ``split`` keeps trailing empty fields (limit -1), unlike the JVM's
``String.split``; every parser here relies on that so that a line with a
trailing separator counts as having one more (empty) field.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Plain decimal number: optional minus, digits, optional point with one or two digits.
MONEY_PATTERN = r"^-?[0-9]+(\.[0-9]{1,2})?$"

# Decimal number: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent. Used for numeric feature fields.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def split_all(text: Column, sep: str) -> Column:
    """Split on a literal separator, keeping every field including trailing empties."""
    return F.split(text, _regex_quote(sep), -1)


# White space removed around fields: space, tab, LF, CR, FF, VT.
WHITE_SPACE = " \t\n\r\f\u000b"


def strip_ws(text: Column) -> Column:
    """Remove surrounding white space (space, tab, LF, CR, FF, VT)."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def is_money(text: Column) -> Column:
    return text.rlike(MONEY_PATTERN)


def is_number(text: Column) -> Column:
    return text.rlike(NUMBER_PATTERN)


def _regex_quote(sep: str) -> str:
    special = set("\\^$.|?*+()[]{}")
    return "".join("\\" + ch if ch in special else ch for ch in sep)
