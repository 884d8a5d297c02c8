"""Operators that the shop jobs do not all exercise, on rows built here."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata import spec
from strata.functions import add_change_hash, hex_keys
from strata.operators import history, stage, star, tracking, vault
from strata.sources import append_rows, conform, replace_rows, scan, virtual_layer

T1, T2, T3, T4 = (dt.datetime(2026, 3, d) for d in (1, 2, 3, 4))
RUN = dt.datetime(2026, 5, 1, 6)


def test_lookup_between_takes_the_version_in_force(spark):
    facts = spark.createDataFrame([("A", T2), ("A", T4), ("B", T2)], "code string, at timestamp_ntz")
    dim = spark.createDataFrame(
        [(1, "A", T1, T3 - dt.timedelta(microseconds=1)), (2, "A", T3, spec.MAX_TS)],
        "key long, code string, valid_from timestamp_ntz, valid_to timestamp_ntz",
    )
    got = stage.lookup_keys_between(facts, dim, {"code": "code"}, "at", "key", "dim_key")
    assert sorted((r.code, r.at, r.dim_key) for r in got.collect()) == [("A", T2, 1), ("A", T4, 2), ("B", T2, -1)]


def test_expire_versions_and_change_tests(spark):
    hist = spark.createDataFrame(
        [("A", 1, T1, spec.MAX_TS, True, T1, "h1", RUN, RUN), ("B", 1, T1, spec.MAX_TS, True, T1, "h2", RUN, RUN)],
        "key string, version int, valid_from timestamp_ntz, valid_to timestamp_ntz, is_current boolean, "
        "load_ts timestamp_ntz, change_hash string, created_at timestamp_ntz, updated_at timestamp_ntz",
    )
    batch = spark.createDataFrame([("A", T3, "h9"), ("B", T3, "h2")], "key string, load_ts timestamp_ntz, change_hash string")
    later = dt.datetime(2026, 6, 1)
    expired = history.expire_versions(batch, hist, ["key"], later).collect()
    assert [(r.key, r.valid_to, r.is_current, r.updated_at) for r in expired] == [
        ("A", T3 - dt.timedelta(microseconds=1), False, later)
    ]
    assert [r.key for r in history.differs_from_current(batch, hist, ["key"]).collect()] == ["A"]
    assert [r.key for r in star.changed_by_hash(batch, hist, ["key"]).collect()] == ["A"]
    assert sorted(r.key for r in star.changed_by_load_time(batch, hist, ["key"]).collect()) == ["A", "B"]


def test_latest_versions_and_hub_from_many(spark):
    sat = spark.createDataFrame([("A", 1, T1), ("A", 2, T2)], "key string, version int, valid_from timestamp_ntz")
    rows = spark.createDataFrame([("A",), ("C",)], "key string")
    got = {r.key: (r.stored_version, r.stored_valid_from) for r in vault.latest_versions(rows, sat, ["key"], True).collect()}
    assert got == {"A": (2, T2), "C": (None, None)}
    s1 = spark.createDataFrame([("hA", "A", T2, "shop")], "hub string, key string, load_ts timestamp_ntz, record_source string")
    s2 = spark.createDataFrame([("hA", "A", T1, "erp")], "hub string, key string, load_ts timestamp_ntz, record_source string")
    hub = vault.load_hub_from_many([s1, s2], None, "hub", ["key"], RUN).collect()
    assert [(r.key, r.load_ts, r.record_source) for r in hub] == [("A", T1, "erp")]
    stored = spark.createDataFrame([("hA", T3, "crm", RUN, RUN)],
                                   "hub string, load_ts timestamp_ntz, record_source string, created_at timestamp_ntz, "
                                   "updated_at timestamp_ntz")
    back = vault.backdate_first_seen(s1, stored, "hub", RUN).collect()
    assert [(r.hub, r.load_ts, r.record_source) for r in back] == [("hA", T2, "shop")]


def test_condense_by_driving_key_keeps_the_return(spark):
    rows = [("X", "P", T1, T1), ("Y", "P", T2, T2), ("X", "P", T3, T3), ("X", "P", T4, T4)]
    df = spark.createDataFrame(rows, "link string, product string, event_ts timestamp_ntz, load_ts timestamp_ntz")
    got = vault.condense_by_driving_key(df, "link", "product").where("_keep").select("load_ts").collect()
    assert sorted(r[0] for r in got) == [T1, T2, T3]


def test_track_present_keys(spark):
    delivery = spark.createDataFrame([("A", T1), ("A", T1)], "key string, d timestamp_ntz")
    got = tracking.track_present_keys(delivery, "key", "d", True).collect()
    assert [(r.key, r.load_ts, r.is_active, r.is_full) for r in got] == [("A", T1, True, True)]


def test_keep_first_union_and_hex(spark):
    a = spark.createDataFrame([("A", T2, 1), ("A", T1, 2)], "key string, load_ts timestamp_ntz, seq_no int")
    b = spark.createDataFrame([("B", T3)], "key string, load_ts timestamp_ntz")
    both = stage.union_sources([a, b])
    assert both.count() == 3 and both.where("key = 'B'").first().seq_no is None
    assert [r.load_ts for r in stage.keep_first(a, ["key"]).collect()] == [T1]
    h = add_change_hash(a, ["seq_no"])
    assert hex_keys(h, ["change_hash"]).first().change_hash.isupper()


def test_conform_and_writers(spark, scratch):
    schema = T.StructType([T.StructField("id", T.LongType(), False), T.StructField("name", T.StringType(), True)])
    df = spark.createDataFrame([(1, "a"), (None, "b")], "id int, name string")
    assert conform(df, schema).schema["id"].dataType == T.LongType()
    with pytest.raises(Exception):
        conform(df, schema, strict=True).collect()
    path = f"{scratch}/table"
    replace_rows(conform(df, schema).where("id is not null"), path)
    append_rows(conform(df, schema).where("id is not null"), path)
    assert scan(spark, path).count() == 2
    replace_rows(conform(df, schema).where("id is not null"), path)
    assert scan(spark, path).count() == 1


def test_virtual_layer_registers_a_view(spark):
    rows = spark.createDataFrame([("hA", "A", T1, "src")], "hub string, key string, load_ts timestamp_ntz, record_source string")
    view = virtual_layer(lambda s: vault.load_hub(s, None, "hub", ["key"], RUN), "hub_view", rows)
    assert "action" not in view.columns
    assert spark.table("hub_view").count() == 1
