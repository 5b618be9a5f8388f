"""Conversions between strings and UTF-8 bytes, as stored in wide-column cells."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utf8_bytes(text: Column) -> Column:
    """The UTF-8 encoding of a string; null stays null, '' gives empty bytes."""
    return F.encode(text, "UTF-8")


def utf8_text(data: Column) -> Column:
    """Bytes decoded as UTF-8, each invalid sequence replaced by U+FFFD."""
    return F.make_valid_utf8(data.cast("string"))


def decimal_key(number: Column) -> Column:
    """The decimal text of an integer as UTF-8 bytes, as row keys store ids."""
    return utf8_bytes(number.cast("string"))
