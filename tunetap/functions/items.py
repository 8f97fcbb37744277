"""What a music link names: a track, an album, a playlist or an artist."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from tunetap.config import DEFAULT_HOST
from tunetap.functions.links import _literal

KINDS = ("track", "album", "playlist", "artist")


def item_pattern(host: str = DEFAULT_HOST) -> str:
    """Java regex of a link that names an item; groups 1 and 2 are its kind and id.

    A language prefix may stand before the kind, and whatever follows the id (a share token, say) is
    left out, so all links to one item name the same id.
    """
    return rf"\Ahttps://{_literal(host)}/(?:intl-[^/]*/)?({'|'.join(KINDS)})/([A-Za-z0-9]+)"


def item_kind(url: Column, host: str = DEFAULT_HOST) -> Column:
    """The kind of item that ``url`` names; null when it names none."""
    return F.nullif(F.regexp_extract(url, item_pattern(host), 1), F.lit(""))


def item_id(url: Column, host: str = DEFAULT_HOST) -> Column:
    """The id of the item that ``url`` names; null when it names none."""
    return F.nullif(F.regexp_extract(url, item_pattern(host), 2), F.lit(""))


def track_id(url: Column, host: str = DEFAULT_HOST) -> Column:
    """The id of the track that ``url`` names; null for other items and other links."""
    return F.when(item_kind(url, host) == "track", item_id(url, host))
