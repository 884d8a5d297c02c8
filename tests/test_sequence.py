"""Window neighbours with hot-group splitting, and whole-table numbering."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from strata.operators.ranking import number_rows
from strata.operators.sequence import has_hot_groups, neighbors


def skewed(spark):
    # One hot key with 3,000 rows, ten small keys; timestamps one second apart.
    base = dt.datetime(2026, 3, 2)
    rows = [("hot", base + dt.timedelta(seconds=i), i % 7) for i in range(3000)]
    rows += [(f"k{j}", base + dt.timedelta(seconds=i), (i * j) % 3) for j in range(10) for i in range(20)]
    return spark.createDataFrame(rows, "key string, ts timestamp_ntz, v int")


def test_split_equals_plain(spark):
    df = skewed(spark)
    plain = neighbors(df, ["key"], ["ts"], prev=["v"], next=["v"], number="n", split=False)
    spark.conf.set("spark.strata.hotGroupRows", "500")
    try:
        assert has_hot_groups(df, ["key"])
        split = neighbors(df, ["key"], ["ts"], prev=["v"], next=["v"], number="n", split=True)
        a = sorted(tuple(r) for r in plain.collect())
        b = sorted(tuple(r) for r in split.select(*plain.columns).collect())
    finally:
        spark.conf.unset("spark.strata.hotGroupRows")
    assert a == b


def test_no_hot_groups_by_default(spark):
    assert not has_hot_groups(skewed(spark), ["key"])


def test_number_rows_is_a_total_ranking(spark):
    df = spark.range(0, 5000).withColumn("k", (F.col("id") * 7919) % 5000)
    got = number_rows(df, ["k"], "pos").select("k", "pos").collect()
    assert sorted((r.k, r.pos) for r in got) == [(k, k + 1) for k in range(5000)]


def test_as_of_with_hot_key_split_equals_plain(spark):
    from strata.operators import reading

    base = dt.datetime(2026, 3, 2)
    # Right side: readings every 10 s for one hot key, a few for others; left side: lookups in between.
    right = [("hot", base + dt.timedelta(seconds=10 * i), i) for i in range(600)]
    right += [("k1", base + dt.timedelta(seconds=100), 7), ("k1", base + dt.timedelta(seconds=100), 8)]
    left = [("hot", base + dt.timedelta(seconds=7 * i + 3), i) for i in range(900)]
    left += [("k1", base + dt.timedelta(seconds=50), -1), ("k1", base + dt.timedelta(seconds=100), -2),
             ("k2", base, -3)]
    r = spark.createDataFrame(right, "key string, ts timestamp_ntz, qty int").withColumn("tie", F.col("qty"))
    l = spark.createDataFrame(left, "key string, at timestamp_ntz, id int")
    plain = reading.as_of(l, r, ["key"], "at", "ts", {"qty_then": "qty"}, right_order=["tie"])
    expected = sorted(tuple(x) for x in plain.collect())
    spark.conf.set("spark.strata.hotGroupRows", "200")
    try:
        split = sorted(tuple(x) for x in reading.as_of(l, r, ["key"], "at", "ts", {"qty_then": "qty"},
                                                        right_order=["tie"]).collect())
    finally:
        spark.conf.unset("spark.strata.hotGroupRows")
    assert split == expected
    got = {x.id: x.qty_then for x in plain.collect()}
    assert got[-1] is None and got[-2] == 8 and got[-3] is None and got[0] == 0 and got[1] == 1


def test_segments_of_a_hot_group_lie_in_several_tasks(spark):
    from strata.operators.sequence import _as_number, _segment

    df = skewed(spark)
    df = df.union(df.where("key = 'hot'").withColumn("key", F.lit(None).cast("string")))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        tagged = _segment(df, ["key"], _as_number(df, "ts"), 300)
        sizes = tagged.where("_hot").groupBy("key", "_seg").count().collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    for key in ("hot", None):
        own = [r["count"] for r in sizes if r["key"] == key]
        assert sum(own) == 3000 and len(own) >= 9 and max(own) <= 600
    plan = tagged._jdf.queryExecution().optimizedPlan().toString()
    assert plan.lstrip().startswith("RepartitionByExpression [key") and "_seg" in plan.splitlines()[0]
