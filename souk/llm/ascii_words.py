"""Lower-casing and word splitting that only treat ASCII characters specially."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z and nothing else; pure ASCII texts take the faster built-in."""
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(F.translate(text, CAPITALS, SMALL))


def words_of(text: Column) -> Column:
    """The words of a text: runs of ASCII letters, ASCII digits and any non-ASCII characters."""
    return F.array_remove(F.split(lower_ascii(text), BETWEEN_WORDS, -1), "")
