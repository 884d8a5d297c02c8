"""Stages over several sources, and timelines made of several, on hand-worked rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from strata import spec
from strata.operators.reading import combine_timelines
from strata.operators.stage import StageSource, load_joined_stage
from strata.operators.star import declare, ensure_unknown_member


def day(n: int) -> dt.datetime:
    return dt.datetime(2026, 1, n)


def test_only_changed_groups_are_built_anew_from_all_their_rows(spark):
    heads = spark.createDataFrame([(1, "new", day(1)), (1, "paid", day(2)), (2, "new", day(1)), (3, "new", day(1))],
                                  "id long, status string, load_ts timestamp_ntz")
    lines = spark.createDataFrame([(1, 1, 5, day(1)), (2, 1, 7, day(1)), (2, 2, 1, day(4)), (2, 1, 8, day(5)), (9, 1, 1, day(6))],
                                  "id long, line int, units int, load_ts timestamp_ntz")
    sources = [StageSource(heads, ("id",)), StageSource(lines, ("id", "line"))]
    wanted = {"status": F.first("status"), "units": F.sum("units")}
    every = {r.id: (r.status, r.units, r.load_ts) for r in load_joined_stage(sources, ["id"], wanted).collect()}
    assert every == {1: ("paid", 5, day(2)), 2: ("new", 9, day(5)), 3: ("new", None, day(1))}
    # Order 2 changed by a line alone; orders 1 and 3 did not change.
    changed = load_joined_stage(sources, ["id"], wanted, mark=day(3)).collect()
    assert [(r.id, r.status, r.units, r.load_ts) for r in changed] == [(2, "new", 9, day(5))]


def test_timelines_split_only_where_a_value_changes(spark):
    price = [("a", spec.MIN_TS, 1), ("a", day(2), 2), ("a", day(3), 2), ("a", day(5), 1), ("b", spec.MIN_TS, 1)]
    cost = [("a", spec.MIN_TS, None), ("a", day(4), 9), ("a", day(5), None)]
    tables = [spark.createDataFrame(rows, f"key string, valid_from timestamp_ntz, {name} int") for rows, name in ((price, "price"), (cost, "cost"))]
    found = combine_timelines([(tables[0], ["price"]), (tables[1], ["cost"])], "key").orderBy(spec.VALID_FROM).collect()
    tick = dt.timedelta(microseconds=1)
    # The first price returns on day 5 and gets a row of its own.
    assert [tuple(r) for r in found] == [
        ("a", spec.MIN_TS, day(2) - tick, 1, None), ("a", day(2), day(4) - tick, 2, None), ("a", day(4), day(5) - tick, 2, 9),
        ("a", day(5), spec.MAX_TS, 1, None),
    ]


def test_the_unknown_member_takes_declared_values(spark, scratch):
    empty = spark.createDataFrame([], "dim_key long, code string, name string, blocked boolean, note string, load_ts timestamp_ntz")
    declare(empty, {"name": "unknown", "blocked": False}).write.parquet(f"{scratch}/dim")
    (row,) = ensure_unknown_member(spark.read.parquet(f"{scratch}/dim"), "dim_key", ["code"], day(1)).collect()
    assert (row.dim_key, row.code, row.name, row.blocked, row.note) == (-1, "-1", "unknown", False, None)
