"""Device (client app) name from a post's ``source`` anchor."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def device_name(source: Column) -> Column:
    """The text between the first ``">`` and the first ``</a`` of ``source``.

    With ``a`` and ``b`` the 1-based positions of those two markers (0 when absent) the result is
    the substring starting at ``a + 2`` of length ``b - a - 2`` when ``b >= a + 2``, else null.
    Nothing is decoded or trimmed, so ``xweb</a>`` gives ``web`` and a bare ``web`` gives null.
    """
    a = F.instr(source, '">')
    b = F.instr(source, "</a")
    return F.when(b >= a + 2, source.substr(a + 2, b - a - 2))


def device_name_sql(source: str) -> str:
    """SQL text of :func:`device_name` over the SQL expression ``source``."""
    a = f"instr({source}, '\">')"
    b = f"instr({source}, '</a')"
    return f"CASE WHEN {b} >= {a} + 2 THEN substring({source}, {a} + 2, {b} - {a} - 2) END"
