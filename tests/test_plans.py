"""Plan shape: the post transform stays in the JVM, parses each message once and reads only the
columns it needs; HTML is never shuffled."""

import os

from tunetap.plans import links, pages, records


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_clean_posts_plan(spark, data_root):
    text = plan(records.clean_posts(spark, os.path.join(data_root, "sf0.01")))
    assert "EvalPython" not in text and "MapInPandas" not in text and "PythonUDF" not in text
    assert text.count("parseJson") == 1
    scan = [line for line in text.split("\n") if "FileScan parquet" in line and "topic_records" in line]
    assert len(scan) == 1
    assert "[partition#" in scan[0] and "value#" in scan[0] and "timestamp" not in scan[0].split("Batched")[0]
    assert "BroadcastHashJoin" in text


def exchange_inputs(df):
    """The input columns of every Exchange in the formatted plan."""
    text = df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    sections = text.split("\n\n")
    return [s for s in sections if ") Exchange" in s.split("\n")[0]]


def test_page_reduction_moves_no_html(spark, data_root):
    df = pages.page_metadata(spark, os.path.join(data_root, "sf0.01"))
    shuffles = exchange_inputs(df)
    assert shuffles
    hash_shuffles = [s for s in shuffles if "hashpartitioning" in s]
    assert hash_shuffles and all("html" not in s for s in hash_shuffles)
    assert "partial_max" in plan(df)


def test_link_counts_combine_before_the_shuffle(spark, data_root):
    text = plan(links.links_to_fetch(spark, os.path.join(data_root, "sf0.01")))
    assert "partial_count" in text
