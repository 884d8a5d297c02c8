"""Loads move their rows once, stages deal rows out before sorting them, and streams take a backlog in few batches."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from strata.operators import vault
from strata.operators.stage import load_stage
from strata.plans import marts, shop
from strata.plans.shop import keyed_rows
from strata.sources.landing import landing_path
from strata.sources.workspace import Workspace


def plan_of(df) -> str:
    """The physical plan before it runs, top first."""
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


def landed_apart(spark, base: str, folder: str, table: str, files: int) -> str:
    """The table as delivery files that do not stand in the order of their load times."""
    rows = spark.read.parquet(landing_path(base, table))
    for i in range(files):
        part = rows.where(F.pmod(F.xxhash64("dss_load_datetime", "dss_sequence_no"), F.lit(files)) == i)
        part.coalesce(1).write.parquet(os.path.join(folder, f"{table}_{i}.parquet"))
    return folder


def test_a_satellite_load_shuffles_rows_once(spark, small, scratch):
    rows = keyed_rows(spark, small, "web_requests")
    vault.load_satellite(rows, None, "hub_request", list(shop.REQUEST_PAYLOAD)).write.parquet(f"{scratch}/sat")
    again = vault.load_satellite(rows, spark.read.parquet(f"{scratch}/sat"), "hub_request", list(shop.REQUEST_PAYLOAD))
    assert plan_of(again).count("Exchange") == 1
    assert again.count() == 0


def test_keys_that_are_no_hashes_stay_as_they_are(spark):
    at = [dt.datetime(2026, 1, day) for day in (1, 2)]
    keys = ["ab", "AB", "k1", "", None]
    stage = spark.createDataFrame([(k, t, "test", "x") for k in keys for t in at], "key string, load_ts timestamp_ntz, record_source string, payload string")
    found = vault.load_satellite(stage, None, "key", ["payload"]).select("key", "load_ts").collect()
    assert {tuple(r) for r in found} == {(k, at[0]) for k in keys} and len(found) == len(keys)


def test_the_loader_adds_a_missing_change_hash(spark, small):
    rows, payload = keyed_rows(spark, small, "web_requests"), list(shop.REQUEST_PAYLOAD)
    given = vault.load_satellite(rows, None, "hub_request", payload)
    added = vault.load_satellite(rows.drop("change_hash"), None, "hub_request", payload)
    assert added.exceptAll(given).isEmpty() and given.exceptAll(added).isEmpty()


def test_stored_requests_move_each_table_once(spark, small):
    # Tables of this size would be broadcast.
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert plan_of(marts.stored_requests(spark, small)).count("Exchange") == 2
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_a_stage_deals_rows_out_before_it_sorts_them(spark, small):
    rows = spark.read.parquet(landing_path(small, "web_requests"))
    plan = plan_of(load_stage(rows, shop.WEB_REQUESTS, shop.RUN_2))
    assert plan.rindex("Exchange") > plan.rindex("Sort ")
