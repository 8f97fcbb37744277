import collections

from pyspark.sql import functions as F

from tunetap.operators.joins import hot_keys, left_join_unique


def build(spark):
    left_rows = []
    for i in range(3000):
        if i % 3 == 0:
            key = "hot"  # a third of all rows on one key
        elif i % 7 == 0:
            key = None
        else:
            key = f"k{i % 50}"
        left_rows.append((i, key))
    left = spark.createDataFrame(left_rows, "id long, url string")
    right = spark.createDataFrame([("hot", "H")] + [(f"k{i}", f"v{i}") for i in range(0, 50, 2)], "url string, v string")
    return left, right


def rows(df):
    return collections.Counter(tuple(r) for r in df.select("id", "url", "v").collect())


def test_salted_path_matches_broadcast_path(spark):
    left, right = build(spark)
    broadcast = left_join_unique(left, right, "url")
    salted = left_join_unique(left, right, "url", hot=["hot"], salt_by=["id"], broadcast_max_rows=0, salt_buckets=8)
    plain = left_join_unique(left, right, "url", hot=[], broadcast_max_rows=0)
    want = rows(broadcast)
    assert sum(want.values()) == 3000
    assert rows(salted) == want
    assert rows(plain) == want
    assert "BroadcastHashJoin" not in salted._jdf.queryExecution().executedPlan().toString()


def test_salted_path_spreads_the_hot_key(spark):
    left, right = build(spark)
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        salted = left_join_unique(left, right, "url", hot=["hot"], salt_by=["id"], broadcast_max_rows=0, salt_buckets=8)
        tagged = salted.select("url", F.spark_partition_id().alias("task"))
        per_task = tagged.where(F.col("url") == "hot").groupBy("task").count().collect()
    finally:
        spark.conf.set(key, before)
    assert len(per_task) > 1


def test_hot_keys_from_sample(spark):
    left, _ = build(spark)
    assert hot_keys(left, "url", min_share=0.2) == ["hot"]
    assert hot_keys(left.where(F.col("url") != "hot"), "url", min_share=0.2) == []


def test_lazy_hot_keys_are_not_computed_for_broadcast(spark):
    left, right = build(spark)
    calls = []

    def hot():
        calls.append(1)
        return ["hot"]

    left_join_unique(left, right, "url", hot=hot).count()
    assert calls == []
    left_join_unique(left, right, "url", hot=hot, broadcast_max_rows=0).count()
    assert calls == [1]
