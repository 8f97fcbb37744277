"""Post and author fields of a message, read under the fail-stop rule.

A message is valid when it is exactly one strict JSON object (no single quotes, bare keys,
trailing commas, repeated keys in any object, or trailing content).  Fields are read in a fixed
order; the first field that is missing, JSON null or of the wrong type takes its default, and so
does every later field.  An invalid or null message defaults every field.  Only top-level keys of
the post count, so reposts, quoted posts and extended texts are ignored.

Read order and the type each field needs:

    id_str, lang, text, timestamp_ms, source            JSON strings
    user                                                JSON object
    user.screen_name, user.id_str                       JSON strings
    user.followers_count                                number or integer string, in int range
    user.location                                       JSON string

Everything is built from Spark's variant functions, so the whole extraction stays in the JVM and
the message is parsed once per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tunetap.functions.device import device_name_sql
from tunetap.functions.sql import ident, quote

# Names of the read-order fields, as reported by fail_stop_fields.
FIELD_ORDER = [
    "id_str",
    "lang",
    "text",
    "timestamp_ms",
    "source",
    "user",
    "user.screen_name",
    "user.id_str",
    "user.followers_count",
    "user.location",
]

# An object may follow the white space that JSON allows: space, tab, line feed, carriage return.
JSON_OBJECT_START = r"\A[ \t\r\n]*\{"

_PATHS = ["$.id_str", "$.lang", "$.text", "$.timestamp_ms", "$.source", "$.user", "$.user.screen_name",
          "$.user.id_str", "$.user.followers_count", "$.user.location"]


def strict_object_sql(message: str) -> str:
    """SQL text for ``message`` as a variant when it is exactly one strict JSON object, else null.

    ``try_parse_json`` rejects malformed documents and repeated keys but stops after the first
    value; the two wrapped forms fail (or count more than one item) whenever anything but white
    space follows that value, so together they reject trailing content.
    """
    single = (
        f"{message} RLIKE {quote(JSON_OBJECT_START)} AND json_array_length(concat('[', {message}, ']')) = 1 "
        f"AND size(json_object_keys(concat('{{\"k\":', {message}, '}}'))) = 1"
    )
    return f"CASE WHEN {single} THEN try_parse_json({message}) END"


def _get(path: str, kind: str = "variant") -> str:
    return f"variant_get(__v, {quote(path)}, '{kind}')"


def _string_ok(path: str) -> str:
    return f"coalesce(schema_of_variant({_get(path)}) = 'STRING', false)"


def string_sql(path: str) -> str:
    """SQL text of the JSON string at ``path`` of the parsed message; null for a value of another type."""
    return f"CASE WHEN {_string_ok(path)} THEN try_variant_get({_get(path)}, '$', 'string') END"


def follower_sql(path: str = "$.user.followers_count") -> str:
    """SQL text of the follower count at ``path``: a number or integer string in int range, else null."""
    v = _get(path)
    kind = f"schema_of_variant({v})"
    digits = f"regexp_extract(try_variant_get({v}, '$', 'string'), {quote(r'\A\s*([+-]?[0-9]+)\s*\z')}, 1)"
    number = f"({kind} IN ('TINYINT', 'SMALLINT', 'INT', 'BIGINT', 'FLOAT', 'DOUBLE') OR {kind} LIKE 'DECIMAL%')"
    return (
        f"CASE WHEN {number} THEN try_variant_get({v}, '$', 'int') "
        f"WHEN {kind} = 'STRING' AND {digits} != '' THEN try_cast({digits} AS INT) END"
    )


def with_post_fields(df: DataFrame, message: str = "message", keep_source: bool = False) -> DataFrame:
    """Add the nine JSON-derived clean columns plus ``first_bad`` and ``good_fields``.

    Columns added: tweet_id, language, text_status, timestamp_ms, device, user, user_id,
    follower (never null), location; first_bad is 'json' for an invalid message, else the name of
    the first bad field or null; good_fields counts the fields before it.  With ``keep_source``
    the raw ``source`` string (when it is a JSON string) is added as ``source``.

    Three projections, written as Spark SQL: parse the message once; find the first failing
    field; pick each output by it.
    """
    base = [ident(c) for c in df.columns]
    parsed = df.selectExpr(*base, f"{strict_object_sql(ident(message))} AS __v")

    checks = [_string_ok(p) for p in _PATHS[:5]] + [
        f"try_variant_get({_get('$.user')}, '$', 'struct<>') IS NOT NULL",
        _string_ok(_PATHS[6]),
        _string_ok(_PATHS[7]),
        "__fc IS NOT NULL",
        _string_ok(_PATHS[9]),
    ]
    good = "CASE WHEN __v IS NULL THEN 0 " + " ".join(
        f"WHEN NOT ({c}) THEN {i}" for i, c in enumerate(checks)
    ) + f" ELSE {len(checks)} END"
    with_fc = parsed.selectExpr(*base, "__v", f"{follower_sql()} AS __fc")
    ranked = with_fc.selectExpr(*base, "__v", "__fc", f"CAST({good} AS INT) AS good_fields")

    def s(i: int, name: str) -> str:
        return f"CASE WHEN good_fields > {i} THEN try_variant_get({_get(_PATHS[i])}, '$', 'string') END AS {name}"

    first_bad = "CASE WHEN __v IS NULL THEN 'json' " + " ".join(
        f"WHEN good_fields = {i} THEN {quote(name)}" for i, name in enumerate(FIELD_ORDER)
    ) + " END"
    source = f"try_variant_get({_get('$.source')}, '$', 'string')"
    out = [
        s(0, "tweet_id"),
        s(1, "language"),
        s(2, "text_status"),
        s(3, "timestamp_ms"),
        f"CASE WHEN good_fields > 4 THEN {device_name_sql(source)} END AS device",
        s(6, "user"),
        s(7, "user_id"),
        "coalesce(CASE WHEN good_fields > 8 THEN __fc END, 0) AS follower",
        s(9, "location"),
        f"{first_bad} AS first_bad",
        "good_fields",
    ]
    if keep_source:
        out.append(f"CASE WHEN __v IS NOT NULL AND {_string_ok('$.source')} THEN {source} END AS source")
    return ranked.selectExpr(*base, *out)


def with_strings(df: DataFrame, paths: dict[str, str], message: str = "message") -> DataFrame:
    """Add a column for each name in ``paths``: the JSON string at that path of a valid message, else null.

    Fields are read on their own, without the fail-stop rule; the message is parsed once.
    """
    base = [ident(c) for c in df.columns]
    parsed = df.selectExpr(*base, f"{strict_object_sql(ident(message))} AS __v")
    return parsed.selectExpr(*base, *(f"{string_sql(path)} AS {ident(name)}" for name, path in paths.items()))
