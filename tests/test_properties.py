"""Properties of the loaders on small random inputs built here.

Loading in time-ordered slices equals loading at once, and repeating the
last load changes nothing: for history, insert-only satellites, versioned
satellites and hubs.
"""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from strata import spec
from strata.functions import add_change_hash
from strata.operators import history, vault

BASE = dt.datetime(2026, 3, 1)
RUN = dt.datetime(2026, 5, 1)

rows_strategy = st.lists(
    st.tuples(st.sampled_from(["A", "B", "C"]), st.integers(0, 9), st.sampled_from(["x", "y", None])),
    min_size=1, max_size=14,
    unique_by=lambda r: (r[0], r[1]),
)
cut_strategy = st.integers(1, 9)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def frame(spark, rows):
    data = [(k, BASE + dt.timedelta(hours=t), t, p) for k, t, p in rows]
    df = spark.createDataFrame(data, "key string, load_ts timestamp_ntz, seq_no int, payload string")
    return add_change_hash(df.withColumn(spec.RECORD_SOURCE, F.lit("src")), ["payload"])


def settle(spark, df):
    return spark.createDataFrame(df.collect(), df.schema)


def tuples(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


@SETTINGS
@given(rows=rows_strategy, cut=cut_strategy)
def test_history_sliced_equals_once(spark, rows, cut):
    stage = frame(spark, rows)
    cols = ["key", "version", "valid_from", "valid_to", "is_current", "load_ts", "payload"]
    once = history.load_history(stage, None, ["key"], ["payload"], RUN)
    first = settle(spark, history.load_history(stage.where(F.col("load_ts") < BASE + dt.timedelta(hours=cut)),
                                               None, ["key"], ["payload"], RUN).drop("action"))
    second = settle(spark, history.load_history(stage, first, ["key"], ["payload"], RUN).drop("action"))
    assert tuples(second, cols) == tuples(once, cols)
    again = history.load_history(stage, second, ["key"], ["payload"], RUN)
    assert again.where(F.col("action") != "keep").count() == 0


@SETTINGS
@given(rows=rows_strategy, cut=cut_strategy)
def test_satellite_sliced_equals_once(spark, rows, cut):
    stage = frame(spark, rows)
    cols = ["key", "load_ts", "change_hash"]
    once = vault.load_satellite(stage, None, "key", ["payload"])
    first = settle(spark, vault.load_satellite(stage.where(F.col("load_ts") < BASE + dt.timedelta(hours=cut)), None,
                                               "key", ["payload"]))
    both = first.unionByName(settle(spark, vault.load_satellite(stage, first, "key", ["payload"])))
    assert tuples(both, cols) == tuples(once, cols)
    assert vault.load_satellite(stage, both, "key", ["payload"]).count() == 0


@SETTINGS
@given(rows=rows_strategy, cut=cut_strategy)
def test_versioned_satellite_sliced_equals_once(spark, rows, cut):
    stage = frame(spark, rows)
    cols = ["key", "load_ts", "version", "change_hash"]
    once = vault.load_versioned_satellite(stage, None, "key", ["payload"])
    early = stage.where(F.col("load_ts") < BASE + dt.timedelta(hours=cut))
    first = settle(spark, vault.load_versioned_satellite(early, None, "key", ["payload"]))
    both = first.unionByName(settle(spark, vault.load_versioned_satellite(stage, first, "key", ["payload"])))
    assert tuples(both, cols) == tuples(once, cols)


@SETTINGS
@given(rows=rows_strategy, cut=cut_strategy)
def test_hub_sliced_equals_once(spark, rows, cut):
    stage = frame(spark, rows).withColumn("hub", F.col("key"))
    cols = ["hub", "key", "load_ts", "record_source"]
    once = vault.load_hub(stage, None, "hub", ["key"], RUN)
    late = stage.where(F.col("load_ts") >= BASE + dt.timedelta(hours=cut))
    first = settle(spark, vault.load_hub(late, None, "hub", ["key"], RUN).drop("action"))
    # Loading the later slice first and the earlier one next back-dates keys.
    second = vault.load_hub(stage, first, "hub", ["key"], RUN)
    assert tuples(second, cols) == tuples(once, cols)
