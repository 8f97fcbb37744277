"""Message decoding and blank-line detection."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def decode_utf8(value: Column) -> Column:
    """Decode message bytes as UTF-8; each maximal invalid byte sequence becomes one U+FFFD.

    Valid bytes pass through unchanged and a null value stays null.
    """
    return F.make_valid_utf8(value.cast("string"))


def is_blank(line: Column) -> Column:
    """True for a line that carries no message: null, empty, or only spaces, tabs, CR and LF."""
    return line.isNull() | line.rlike(r"\A[ \t\r\n]*\z")
