"""Inputs at the edge of what messages, pages, terms and event times can be."""

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from tunetap.functions.html_meta import read_page
from tunetap.operators.joins import left_join_unique
from tunetap.operators.posts import with_post_fields
from tunetap.plans.insights import _event_day


def test_json_white_space_before_the_object(spark):
    good = [w + '{"id_str":"7"}' for w in ("", " ", "\t", "\r\n", "\n \t")]
    bad = ["\x0b{}", "\u00a0{}", "[{}]", "x{}"]
    df = spark.createDataFrame([(m,) for m in good + bad], "message string")
    found = {r["message"]: r["first_bad"] for r in with_post_fields(df).collect()}
    assert all(found[m] == "lang" for m in good)
    assert all(found[m] == "json" for m in bad)


def test_odd_markup():
    meta = '<meta property="og:type" content="a">'
    assert read_page(f"<![foo bar]><title>x</title>{meta}", ["og:type"]) == ("x", ["a"])
    assert read_page(f"<textarea><title>no</title>{meta}</textarea><title>yes</title>", ["og:type"]) == ("yes", [None])
    assert read_page("<title>never  closed", []) == ("never closed", [])


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(["<", ">", "!", "[", "]", "--", "title", "/", "meta ", "a", "&", "#", "x", '"', "=", "?", "textarea", "CDATA[", " "])))
def test_no_page_raises(parts):
    title, values = read_page("".join(parts), ["og:type"])
    assert isinstance(title, str) and len(values) == 1


def test_event_times_out_of_range_have_no_day(spark):
    df = spark.createDataFrame([("1777852800000",), ("999999999999999999",), ("9" * 30,), ("x",), (None,)], "timestamp_ms string")
    assert [str(r[0]) for r in df.select(_event_day()).collect()] == ["2026-05-04", "None", "None", "None", "None"]


def test_rows_without_a_key_are_spread(spark):
    left = spark.range(2000).select("id", F.lit(None).cast("string").alias("url"))
    right = spark.createDataFrame([("a", 1)], "url string, n int")
    key = "spark.sql.adaptive.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        joined = left_join_unique(left, right, "url", salt_by=["id"], broadcast_max_rows=0)
        tasks = joined.groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.set(key, before)
    assert sum(r["count"] for r in tasks) == 2000
    assert len(tasks) > 4
