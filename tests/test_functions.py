import pytest
from pyspark.sql import functions as F

from tunetap.functions import device_name, decode_utf8, is_blank, link_candidates, longest_link, parse_int_strict
from tunetap.functions.links import link_host


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"x {dtype}")


DEVICE_CASES = [
    ('<a href="h" rel="nofollow">App One</a>', "App One"),
    ('<a href="h">A &amp; B</a>', "A &amp; B"),
    ('<a href="h"></a>', ""),
    ("xweb</a>", "web"),
    ("web", None),
    ('<a href="h">open', None),
    ("</a>", None),
    ('</a><a href="h">x', None),
    (None, None),
]


def test_device_name(spark):
    df = one_col(spark, [c for c, _ in DEVICE_CASES]).select(device_name(F.col("x")).alias("d"))
    assert [r.d for r in df.collect()] == [e for _, e in DEVICE_CASES]


LINK_CASES = [
    ('{"e":"https:\\/\\/open.soundshelf.example\\/track\\/abc123?si=x"}', "https://open.soundshelf.example/track/abc123?si=x"),
    ('{"a":"open.soundshelf.example/aa","b":"open.soundshelf.example/bb"}', "https://open.soundshelf.example/aa"),
    ('{"a":"open.soundshelf.example/ab","d":"open.soundshelf.example/a\\u2026"}', "https://open.soundshelf.example/au2026"),
    ('{"t":"see open.soundshelf.example/x now ok"}', "https://open.soundshelf.example/x now ok"),
    ('{"t":"openXsoundshelfYexample/z"}', "https://openXsoundshelfYexample/z"),
    ('{"t":"OPEN.SOUNDSHELF.EXAMPLE/z"}', None),
    ("open.soundshelf.example/noquote", None),
    ('{"t":"open.soundshelf.example/a\nb"}', None),
    (None, None),
]


def test_longest_link(spark):
    df = one_col(spark, [c for c, _ in LINK_CASES]).select(longest_link(link_candidates(F.col("x"))).alias("u"))
    assert [r.u for r in df.collect()] == [e for _, e in LINK_CASES]


def test_link_candidates_order_and_unescape(spark):
    msg = '{"a":"open.soundshelf.example\\/t\\/1","b":"x open.soundshelf.example/2"}'
    got = one_col(spark, [msg]).select(link_candidates(F.col("x")).alias("c")).first().c
    assert got == ["open.soundshelf.example/t/1", "open.soundshelf.example/2"]


def test_link_host(spark):
    vals = ["https://Open.SoundShelf.example/t?x", "https://open-soundshelf-example/t", "https://a.b#c", "http://x/y"]
    got = [r.h for r in one_col(spark, vals).select(link_host(F.col("x")).alias("h")).collect()]
    assert got == ["open.soundshelf.example", "open-soundshelf-example", "a.b", None]


DURATION_CASES = [("215", 215), ("+7", 7), ("-7", -7), ("007", 7), (" 215", 0), ("215\n", 0), ("215.0", 0),
                  ("2147483648", 0), ("2147483647", 2147483647), ("", 0), (None, 0), ("n/a", 0), ("٣", 0)]


def test_parse_int_strict(spark):
    got = [r.d for r in one_col(spark, [c for c, _ in DURATION_CASES]).select(parse_int_strict(F.col("x")).alias("d")).collect()]
    assert got == [e for _, e in DURATION_CASES]


def test_is_blank(spark):
    vals = [None, "", " ", "\r", " \t\r\n ", "x", " {} "]
    got = [r.b for r in one_col(spark, vals).select(is_blank(F.col("x")).alias("b")).collect()]
    assert got == [True, True, True, True, True, False, False]


def test_decode_utf8(spark):
    raw = [b"plain", "café \U0001f3b5".encode(), b"bad \xff\xfe end", b"cut \xe2\x82", None]
    df = spark.createDataFrame([(v,) for v in raw], "x binary").select(decode_utf8(F.col("x")).alias("m"))
    got = [r.m for r in df.collect()]
    assert got == [None if v is None else v.decode("utf-8", "replace") for v in raw]
