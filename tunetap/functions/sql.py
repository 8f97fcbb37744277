"""Building Spark SQL expression text."""

from __future__ import annotations


def quote(text: str) -> str:
    """A Spark SQL string literal holding exactly ``text``."""
    if "'" not in text and not text.endswith("\\"):
        return "r'" + text + "'"
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def ident(name: str) -> str:
    """A quoted column name."""
    return "`" + name.replace("`", "``") + "`"
