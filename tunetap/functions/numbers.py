"""Strict integer parsing."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def parse_int_strict(text: Column, default: int = 0) -> Column:
    """An optional sign and ASCII digits only, within 32-bit range; ``default`` otherwise.

    ``'+7'`` gives 7 and ``'007'`` gives 7; ``' 215'``, ``'215\\n'``, ``'215.0'``, ``''``, null and
    out-of-range values give ``default``.
    """
    strict = F.when(text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast("int"))
    return F.coalesce(strict, F.lit(default).cast("int"))
