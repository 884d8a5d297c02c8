"""A stream of delivery files gives the batch job's history, and replays change nothing."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from strata import spec
from strata.operators import history as hist_ops
from strata.plans import shop
from strata.plans.shop import keyed
from strata.sources.landing import landing_path
from strata.sources.workspace import Workspace


def test_replayed_batch_changes_nothing(spark, small):
    rows = keyed(spark.read.parquet(landing_path(small, "order_headers")), shop.ORDER_HEADERS)
    hist = hist_ops.load_history(rows, None, ["order_id"], list(shop.ORDER_PAYLOAD), shop.RUN_1).drop(spec.ACTION)
    hist = spark.createDataFrame(hist.collect(), hist.schema)
    again = hist_ops.load_history(rows, hist, ["order_id"], list(shop.ORDER_PAYLOAD), shop.RUN_2)
    assert again.where(F.col(spec.ACTION) != spec.KEEP).count() == 0


def test_a_retried_batch_replaces_its_own_output(spark, scratch):
    from strata.streaming import BatchTable

    table = BatchTable(spark, f"{scratch}/table")
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "id int, v string")
    table.write(rows, 0)
    table.write(rows.where("id = 2"), 1)
    table.write(rows.where("id = 2"), 1)
    assert sorted(tuple(r) for r in table.read().collect()) == [(1, "a"), (2, "b"), (2, "b")]
    assert table.read_before(1).count() == 2
    assert [tuple(r) for r in table.read_latest_before(5).collect()] == [(2, "b")]
    latest = table.latest_per_key_before(5, ["id"])
    assert sorted(tuple(r) for r in latest.collect()) == [(1, "a"), (2, "b")]
