"""Properties on generated inputs, checked against the brute-force versions."""

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from tunetap.functions import device_name, link_candidates, longest_link
from tests import brute_force as ref

PIECES = st.sampled_from([
    "open.soundshelf.example", "open.soundshelf.example/track/", "openXsoundshelfYexample/", '"', "\\", "\\/",
    "\\u2026", " ", "\n", "\r", "a", "é", "🎵", '">', "</a", "<a href=\"h\">", "x", "?si=1",
])
TEXT = st.lists(PIECES, max_size=14).map("".join)


@settings(max_examples=60, deadline=None)
@given(st.lists(st.one_of(st.none(), TEXT), min_size=1, max_size=10))
def test_links_match_brute_force(spark, messages):
    df = spark.createDataFrame([(m,) for m in messages], "m string")
    got = df.select(link_candidates(F.col("m")).alias("c"), longest_link(link_candidates(F.col("m"))).alias("u")).collect()
    for m, r in zip(messages, got):
        assert (r.c or []) == ref.candidates(m)
        assert r.u == ref.longest(m)
        if r.u is not None:
            assert r.u[len("https://"):] in ref.candidates(m)


@settings(max_examples=60, deadline=None)
@given(st.lists(st.one_of(st.none(), TEXT), min_size=1, max_size=10))
def test_device_matches_brute_force(spark, sources):
    df = spark.createDataFrame([(s,) for s in sources], "s string")
    got = [r.d for r in df.select(device_name(F.col("s")).alias("d")).collect()]
    assert got == [ref.device(s) for s in sources]
