"""Hand-worked cases for each loader rule, on rows built here."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from strata import spec
from strata.functions import add_change_hash, minus_tick
from strata.operators import history, reading, star, tracking, vault
from strata.operators.stage import StageSpec, load_stage

T = {i: dt.datetime(2026, 3, i) for i in range(1, 10)}
E = {i: dt.datetime(2026, 2, i) for i in range(1, 10)}
RUN = dt.datetime(2026, 5, 1, 6)


def hashed(df, cols=("payload",)):
    return add_change_hash(df, list(cols))


def sat_frame(spark, rows, schema="key string, load_ts timestamp_ntz, payload string"):
    df = spark.createDataFrame(rows, schema).withColumn(spec.RECORD_SOURCE, F.lit("src"))
    return hashed(df)


def test_stage_delta_and_newest_row(spark):
    rows = [("A", T[2], 1, "x"), ("A", T[3], 1, "y"), ("A", T[4], 1, "z"), ("B", T[1], 1, "p")]
    src = spark.createDataFrame(
        rows, "key string, dss_load_datetime timestamp_ntz, dss_sequence_no int, payload string"
    ).withColumn("dss_record_source", F.lit("src"))
    s = StageSpec(business_key=("key",), hash_keys={"hub": ("key",)}, change_hash=("payload",), sequence=False)
    got = load_stage(src, s, RUN, mark=T[2]).select("key", "load_ts", "payload").collect()
    assert [tuple(r) for r in got] == [("A", T[4], "z")]


def test_hub_backdates_and_inserts(spark):
    hub = spark.createDataFrame([("hA", "A", T[5], "crm", RUN, RUN)],
                                "hub string, key string, load_ts timestamp_ntz, record_source string, "
                                "created_at timestamp_ntz, updated_at timestamp_ntz")
    stage = spark.createDataFrame([("hA", "A", T[3], "shop"), ("hB", "B", T[4], "shop"), ("hB", "B", T[2], "erp")],
                                  "hub string, key string, load_ts timestamp_ntz, record_source string")
    later = dt.datetime(2026, 6, 1)
    got = {r["key"]: r for r in vault.load_hub(stage, hub, "hub", ["key"], later).collect()}
    assert (got["A"]["load_ts"], got["A"]["record_source"], got["A"]["action"]) == (T[3], "shop", "update")
    assert got["A"]["created_at"] == RUN and got["A"]["updated_at"] == later
    assert (got["B"]["load_ts"], got["B"]["record_source"], got["B"]["action"]) == (T[2], "erp", "insert")


def test_versioned_satellite_numbers_on(spark):
    stored = sat_frame(spark, [("A", T[1], "x")]).withColumns({spec.VALID_FROM: F.col("load_ts"), spec.VERSION: F.lit(1)})
    stage = sat_frame(spark, [("A", T[2], "x"), ("A", T[3], "y"), ("B", T[1], "p"), ("B", T[2], "p"), ("B", T[3], "q")])
    got = vault.load_versioned_satellite(stage, stored, "key", ["payload"]).select("key", "load_ts", "payload", "version")
    assert sorted(tuple(r) for r in got.collect()) == [
        ("A", T[3], "y", 2), ("B", T[1], "p", 1), ("B", T[3], "q", 2)
    ]


def test_two_axes_keep_changes_on_either(spark):
    rows = [("K", T[1], E[1], "x"), ("K", T[2], E[3], "y"), ("K", T[3], E[2], "y"), ("K", T[4], E[4], "y")]
    stage = sat_frame(spark, rows, "key string, load_ts timestamp_ntz, event_ts timestamp_ntz, payload string")
    got = vault.load_satellite(stage, None, "key", ["payload"]).select("load_ts").collect()
    assert sorted(r[0] for r in got) == [T[1], T[2], T[3]]


def test_tied_load_times_keep_the_later_sequence(spark):
    rows = [("K", T[1], 1, "x"), ("K", T[2], 1, "y"), ("K", T[2], 2, "z"), ("K", T[3], 1, "z")]
    stage = sat_frame(spark, rows, "key string, load_ts timestamp_ntz, seq_no int, payload string")
    got = vault.load_satellite(stage, None, "key", ["payload"]).select("load_ts", "payload").collect()
    assert sorted(tuple(r) for r in got) == [(T[1], "x"), (T[2], "z")]


def test_satellite_rerun_stores_nothing(spark):
    stage = sat_frame(spark, [("K", T[1], "a"), ("K", T[2], "a"), ("K", T[3], "b"), ("K", T[4], "a")])
    first = vault.load_satellite(stage.where(F.col("load_ts") < T[3]), None, "key", ["payload"])
    first = spark.createDataFrame(first.collect(), first.schema)
    second = vault.load_satellite(stage, first, "key", ["payload"])
    second = spark.createDataFrame(second.collect(), second.schema)
    both = first.unionByName(second)
    assert sorted((r.load_ts, r.payload) for r in both.collect()) == [(T[1], "a"), (T[3], "b"), (T[4], "a")]
    assert vault.load_satellite(stage, both, "key", ["payload"]).count() == 0


def test_history_versions_and_intervals(spark):
    stage = sat_frame(spark, [("A", T[1], "x"), ("A", T[2], "x"), ("A", T[3], "y"), ("A", T[4], "x")])
    got = history.load_history(stage, None, ["key"], ["payload"], RUN).orderBy("version").collect()
    assert [(r.version, r.payload, r.valid_from, r.valid_to, r.is_current) for r in got] == [
        (1, "x", spec.MIN_TS, T[3] - dt.timedelta(microseconds=1), False),
        (2, "y", T[3], T[4] - dt.timedelta(microseconds=1), False),
        (3, "x", T[4], spec.MAX_TS, True),
    ]


def test_history_in_two_loads_equals_one(spark):
    rows = [("A", T[1], "x"), ("A", T[2], "x"), ("A", T[3], "y"), ("A", T[4], "x"), ("B", T[2], "p"), ("B", T[5], "q")]
    stage = sat_frame(spark, rows)
    once = history.load_history(stage, None, ["key"], ["payload"], RUN).drop("action", "created_at", "updated_at")
    first = history.load_history(stage.where(F.col("load_ts") < T[3]), None, ["key"], ["payload"], RUN).drop("action")
    first = spark.createDataFrame(first.collect(), first.schema)
    second = history.load_history(stage, first, ["key"], ["payload"], RUN).drop("action")
    second = spark.createDataFrame(second.collect(), second.schema)
    third = history.load_history(stage, second, ["key"], ["payload"], RUN)
    assert third.where(F.col("action") != "keep").count() == 0
    key = lambda r: (r.key, r.version)
    assert sorted(once.collect(), key=key) == sorted(second.drop("created_at", "updated_at").collect(), key=key)


def test_effectivity_timeline(spark):
    sat = spark.createDataFrame(
        [("X", "D", E[1], T[1], True), ("Y", "D", E[2], T[2], True), ("Y", "D", E[3], T[3], False)],
        "link string, driving string, event_ts timestamp_ntz, load_ts timestamp_ntz, is_active boolean",
    )
    got = reading.effectivity_timeline(sat, "driving").orderBy("event_ts").collect()
    tick = dt.timedelta(microseconds=1)
    assert [(r.valid_from, r.valid_to) for r in got] == [(spec.MIN_TS, E[2] - tick), (E[2], E[3] - tick), (E[3], E[3])]


def test_current_drops_deleted_keys(spark):
    sat = spark.createDataFrame([("A", T[1], True), ("A", T[2], False), ("B", T[1], True)],
                                "key string, valid_from timestamp_ntz, is_active boolean")
    got = reading.satellite_current(sat, "key", version=None).collect()
    assert [r.key for r in got] == ["B"]


def test_placeholder_keeps_its_key_when_filled(spark):
    schema = ("product_key bigint, sku string, name string, load_ts timestamp_ntz, change_hash string, "
              "created_at timestamp_ntz, updated_at timestamp_ntz")
    dim = spark.createDataFrame([(-1, "-1", None, spec.MIN_TS, spec.ZERO_HASH, RUN, RUN),
                                 (1, "A", "a", T[1], "h", RUN, RUN)], schema)
    facts = spark.createDataFrame([("A",), ("B",), ("B",)], "sku string").withColumn("product_key", F.lit(-1).cast("long"))
    new = star.infer_members(facts, dim, ["sku"], "product_key", RUN)
    dim2 = dim.unionByName(new)
    keyed = star.resolve_missing_keys(facts.drop("product_key").join(dim.select("sku", "product_key"), "sku", "left")
                                      .fillna({"product_key": -1}), dim2, {"sku": "sku"}, "product_key", "product_key", RUN)
    assert sorted(r.product_key for r in keyed.collect()) == [1, 2, 2]
    stage = spark.createDataFrame([("B", "b", T[5], "hb")], "sku string, name string, load_ts timestamp_ntz, change_hash string")
    nxt = star.load_dimension(stage, dim2, ["sku"], "product_key", ["name"], RUN)
    b = nxt.where("sku = 'B'").first()
    assert (b.product_key, b.name, b.action) == (2, "b", "update")


def test_fact_upsert_and_replace(spark):
    schema = "id int, v string, change_hash string, created_at timestamp_ntz, updated_at timestamp_ntz"
    early = dt.datetime(2026, 4, 1)
    fact = spark.createDataFrame([(1, "x", "hx", early, early), (2, "y", "hy", early, early)], schema)
    stage = spark.createDataFrame([(2, "z", "hz"), (3, "w", "hw")], "id int, v string, change_hash string")
    up = {r.id: r for r in star.upsert_fact(stage, fact, ["id"], ["v"], RUN).collect()}
    rep = {r.id: r for r in star.replace_changed_facts(stage, fact, ["id"], ["v"], RUN).collect()}
    assert {k: r.v for k, r in up.items()} == {1: "x", 2: "z", 3: "w"}
    assert up[2].created_at == early and rep[2].created_at == RUN
    assert up[2].updated_at == RUN == rep[2].updated_at and up[1].updated_at == early


def test_deleted_keys_tracked(spark):
    known = spark.createDataFrame([("A", T[1], True, True), ("B", T[1], True, True)],
                                  "key string, load_ts timestamp_ntz, is_active boolean, is_full boolean")
    delivery = spark.createDataFrame([("A",)], "key string")
    gone = tracking.track_deleted_keys(known, delivery, "key", RUN).collect()
    assert [(r.key, r.load_ts, r.is_active) for r in gone] == [("B", RUN, False)]


def test_record_tracking_in_one_pass(spark):
    # Deliveries: d1 full (A, B), d2 delta (B), d3 full (A), d4 delta (B), d5 full (A, B).
    rows = [("A", T[1], True), ("B", T[1], True), ("B", T[2], False), ("A", T[3], True), ("B", T[4], False),
            ("A", T[5], True), ("B", T[5], True)]
    df = spark.createDataFrame(rows, "key string, d timestamp_ntz, full boolean")
    got = tracking.record_tracking(df, "key", "d", "full").orderBy("key", "load_ts").collect()
    assert [(r.key, r.load_ts, r.is_active) for r in got] == [
        ("A", T[1], True), ("B", T[1], True), ("B", T[3], False), ("B", T[4], True),
    ]


def test_minus_tick(spark):
    got = spark.range(1).select(minus_tick(F.lit("2026-03-02 00:00:00").cast("timestamp_ntz"))).first()[0]
    assert got == dt.datetime(2026, 3, 1, 23, 59, 59, 999999)
