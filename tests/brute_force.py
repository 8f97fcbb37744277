"""Brute-force, row-at-a-time versions of the engine's rules, written independently of it.

They use Python's json module with duplicate-key detection, plain regular expressions and a
regex-based page reader, and serve only to check the Spark jobs on small tables.
"""

from __future__ import annotations

import html
import json
import re
from decimal import Decimal

import regex

HOST = "open.soundshelf.example"
ARTIST = "audio:artist_name"
JAVA_WS = " \t\n\x0b\f\r"
LINE_BREAKS = "\n\r\u0085\u2028\u2029"


class _Bad(ValueError):
    pass


def _pairs(kv):
    keys = [k for k, _ in kv]
    if len(keys) != len(set(keys)):
        raise _Bad("repeated key")
    return dict(kv)


def _const(_):
    raise _Bad("constant")


def strict_object(message):
    if message is None:
        return None
    try:
        doc = json.loads(message, object_pairs_hook=_pairs, parse_constant=_const, parse_float=Decimal)
    except (ValueError, RecursionError):
        return None
    return doc if isinstance(doc, dict) else None


ORDER = ["id_str", "lang", "text", "timestamp_ms", "source", "user", "user.screen_name", "user.id_str",
         "user.followers_count", "user.location"]


def _follower(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, int):
        n = v
    elif isinstance(v, Decimal):
        if not v.is_finite():
            return None
        n = int(v)
    elif isinstance(v, str):
        m = re.fullmatch(r"[ \t\n\x0b\f\r]*([+-]?[0-9]+)[ \t\n\x0b\f\r]*", v)
        if not m:
            return None
        n = int(m.group(1))
    else:
        return None
    return n if -(2**31) <= n <= 2**31 - 1 else None


def device(s):
    if s is None:
        return None
    a = s.find('">') + 1
    b = s.find("</a") + 1
    if b >= a + 2:
        start = a + 2 - 1
        return s[start:start + (b - a - 2)]
    return None


def post_fields(message):
    """dict of the nine JSON-derived columns plus first_bad, good_fields and source."""
    out = {k: None for k in ["tweet_id", "language", "text_status", "timestamp_ms", "device", "user",
                             "user_id", "location", "source"]}
    out["follower"] = 0
    doc = strict_object(message)
    if doc is None:
        out.update(first_bad="json", good_fields=0)
        return out
    if isinstance(doc.get("source"), str):
        out["source"] = doc["source"]
    user = doc.get("user")
    getters = [
        lambda: doc.get("id_str"), lambda: doc.get("lang"), lambda: doc.get("text"),
        lambda: doc.get("timestamp_ms"), lambda: doc.get("source"), lambda: user,
        lambda: user.get("screen_name"), lambda: user.get("id_str"),
        lambda: user.get("followers_count"), lambda: user.get("location"),
    ]
    values = []
    first_bad = None
    for i, (name, get) in enumerate(zip(ORDER, getters)):
        v = get()
        if name == "user":
            good = isinstance(v, dict)
        elif name == "user.followers_count":
            v = _follower(v)
            good = v is not None
        else:
            good = isinstance(v, str)
        if not good:
            first_bad = name
            break
        values.append(v)
    n = len(values)
    names = ["tweet_id", "language", "text_status", "timestamp_ms", "source_raw", "user_obj", "user",
             "user_id", "follower", "location"]
    for name, v in zip(names, values):
        if name == "source_raw":
            out["device"] = device(v)
        elif name != "user_obj":
            out[name] = v
    out["first_bad"] = first_bad
    out["good_fields"] = n
    return out


_DOT = f"[^{LINE_BREAKS}]"
_CAND = re.compile("(" + _DOT.join(re.escape(p) for p in HOST.split(".")) + f"{_DOT}*?)\"")


def candidates(message):
    if message is None:
        return []
    return [m.replace("\\", "") for m in _CAND.findall(message)]


def longest(message):
    best = None
    for c in candidates(message):
        if best is None or len(c) > len(best):
            best = c
    return None if best is None else "https://" + best


def strict_int(text):
    if text is None or not re.fullmatch(r"[+-]?[0-9]+", text):
        return 0
    n = int(text)
    return n if -(2**31) <= n <= 2**31 - 1 else 0


def fetch_ok(status, content_type, body):
    if status != 200 or body is None or content_type is None:
        return False
    base = content_type.split(";")[0].strip().lower()
    return (base.startswith("text/") or base in ("application/xml", "application/xhtml+xml")
            or bool(re.fullmatch(r"[^/\s]+/[^/\s]*\+xml", base)))


_SKIP = re.compile(r"(?is)<!--.*?(?:-->|\Z)|<script\b[^>]*>.*?(?:</script\s*>|\Z)|<style\b[^>]*>.*?(?:</style\s*>|\Z)")
_TITLE = re.compile(r"(?is)<title\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*>(.*?)(?:</title\s*>|\Z)")
_META = re.compile(r"(?is)<meta\b((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>")
_ATTR = re.compile(r"""([^\s=/>"']+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?""")


def read_page(page, props):
    if not page:
        return "", [None] * len(props)
    # Blank out comments and script text first, keeping the title scan on the rest.
    text = _SKIP.sub(" ", page)
    m = _TITLE.search(text)
    title = "" if m is None else re.sub(r"[ \t\n\f\r]+", " ", html.unescape(m.group(1))).strip(" ")
    found = {}
    for tag in _META.finditer(_TITLE.sub(" ", text, count=1) if m else text):
        attrs = {}
        for a in _ATTR.finditer(tag.group(1)):
            name = a.group(1).lower()
            if name in attrs:
                continue
            val = a.group(2) if a.group(2) is not None else a.group(3) if a.group(3) is not None else a.group(4)
            attrs[name] = html.unescape(val or "")
        prop = attrs.get("property")
        if prop is None:
            continue
        key = prop.strip(" \t\n\f\r").lower()
        if key not in found:
            found[key] = attrs.get("content") if attrs.get("content") is not None else ""
    return title, [found.get(p.lower()) for p in props]


def term_regex(term):
    return regex.compile(r"(?<![\p{L}\p{N}_])" + regex.escape(term) + r"(?![\p{L}\p{N}_])",
                         regex.IGNORECASE | regex.V0)
