"""Reading a track page: its title and the content of selected ``<meta property=...>`` tags.

This is the one per-row Python helper of the engine.  It runs inside Arrow batches (see
``tunetap.operators.pages``), parses each page once with the standard library's HTML tokenizer and
returns plain strings.

Rules, following how browsers tokenize HTML:

* The title is the text of the first ``<title>`` element.  Its content is raw text up to
  ``</title>`` (tags inside it are text), character references are decoded, runs of white space
  collapse to one space and the ends are trimmed.  No title element gives ``''``.
* A property value is the ``content`` attribute, decoded, of the first ``<meta>`` whose
  ``property`` attribute equals the property ignoring ASCII case and surrounding white space.
  A match without ``content`` gives ``''``; no match gives None.  ``name=`` never matches.
* Tag and attribute names ignore case; quoting and attribute order do not matter; the first of
  repeated attributes counts.  Comments and the text of ``<script>``, ``<style>`` and the elements in
  ``TEXT_ELEMENTS`` are not markup; ``<![`` starts a comment that ends at the next ``>``.
"""

from __future__ import annotations

import html
import re
from html.parser import HTMLParser

# Elements whose content is text up to their end tag.
TEXT_ELEMENTS = {"textarea", "xmp", "iframe", "noembed", "noframes"}

_WS = re.compile(r"[ \t\n\f\r]+")
_ASCII_WS = " \t\n\f\r"


def _ascii_fold(text: str) -> str:
    return text.strip(_ASCII_WS).translate(_UPPER_TO_LOWER)


_UPPER_TO_LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


class _PageReader(HTMLParser):
    def __init__(self, properties: dict[str, int]):
        super().__init__(convert_charrefs=True)
        self._wanted = properties
        self.values: list[str | None] = [None] * len(set(properties.values()))
        self._left = len(self.values)
        self.title: str | None = None
        self._in_title = False
        self._title_parts: list[str] = []

    def handle_starttag(self, tag, attrs):
        if self._in_title:
            return
        if tag == "title" and self.title is None:
            self._in_title = True
            self._title_parts = []
            # Title content is raw text until </title>, like <script> text.
            self.set_cdata_mode("title")
        elif tag == "meta" and self._left:
            self._meta(attrs)
        elif tag in TEXT_ELEMENTS:
            self.set_cdata_mode(tag)

    def parse_marked_section(self, i, report=1):
        end = self.rawdata.find(">", i)
        return end + 1 if end >= 0 else len(self.rawdata)

    handle_startendtag = handle_starttag

    def _meta(self, attrs):
        prop = content = None
        seen_prop = seen_content = False
        for name, value in attrs:
            if name == "property" and not seen_prop:
                prop, seen_prop = value, True
            elif name == "content" and not seen_content:
                content, seen_content = value, True
        if prop is None:
            return
        slot = self._wanted.get(_ascii_fold(prop))
        if slot is not None and self.values[slot] is None:
            self.values[slot] = content if content is not None else ""
            self._left -= 1

    def handle_data(self, data):
        if self._in_title:
            self._title_parts.append(data)

    def handle_endtag(self, tag):
        if self._in_title and tag == "title":
            self._close_title()

    def _close_title(self):
        raw = "".join(self._title_parts)
        self.title = _WS.sub(" ", html.unescape(raw)).strip(" ")
        self._in_title = False

    def finish(self):
        self.close()
        if self._in_title:
            self._title_parts.append(self.rawdata)  # what an unclosed title leaves unread
            self._close_title()
        if self.title is None:
            self.title = ""


def read_page(page: str | None, properties: list[str]) -> tuple[str, list[str | None]]:
    """Title and one value per property (None when absent) of an HTML page.

    An empty or missing body gives ``''`` and no values.
    """
    slots: dict[str, int] = {}
    order: list[int] = []
    for p in properties:
        key = _ascii_fold(p)
        order.append(slots.setdefault(key, len(slots)))
    if not page:
        return "", [None] * len(properties)
    reader = _PageReader(slots)
    reader.feed(page)
    reader.finish()
    return reader.title or "", [reader.values[i] for i in order]
