"""Reading history: current rows, virtual end dates, combined timelines, as-of lookups."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata import spec
from strata.functions.times import minus_tick, ts_lit
from strata.operators.sequence import carry_forward, neighbors


def satellite_current(sat: DataFrame, key: str, valid_from: str = spec.VALID_FROM,
                      version: str | None = spec.VERSION, active: str | None = spec.IS_ACTIVE) -> DataFrame:
    """Rows at the key's greatest start (and greatest version); ties all survive.

    When the satellite tracks deletion, keys whose current row is inactive are
    dropped after the current rows are chosen.
    """
    aggs = [F.max(valid_from).alias("_max_from")]
    if version and version in sat.columns:
        aggs.append(F.max(version).alias("_max_version"))
    newest = sat.groupBy(key).agg(*aggs)
    cond = F.col(valid_from) == F.col("_max_from")
    if version and version in sat.columns:
        cond = cond & (F.col(version) == F.col("_max_version"))
    out = sat.join(newest, key).where(cond).drop("_max_from", "_max_version")
    if active and active in sat.columns:
        out = out.where(F.col(active))
    return out


def satellite_timeline(sat: DataFrame, key: str, first_from: _dt.datetime = spec.MIN_TS,
                       order: Sequence[str] = (spec.LOAD_TS,), split: bool | None = None) -> DataFrame:
    """Virtual end-dating in load time.

    ``valid_from`` is `first_from` for a key's first row, else its load time;
    ``valid_to`` is one tick before the next row's load time, else the open
    end; ``is_current`` marks the last row.
    """
    n = neighbors(sat, [key], list(order), next=[spec.LOAD_TS], number="_n", next_prefix="_next_", split=split)
    nxt = F.col(f"_next_{spec.LOAD_TS}")
    return n.withColumns(
        {
            spec.VALID_FROM: F.when(F.col("_n") == 1, ts_lit(first_from)).otherwise(F.col(spec.LOAD_TS)),
            spec.VALID_TO: F.coalesce(minus_tick(nxt), ts_lit(spec.MAX_TS)),
            spec.IS_CURRENT: nxt.isNull(),
        }
    ).drop("_n", f"_next_{spec.LOAD_TS}")


def effectivity_timeline(sat: DataFrame, driving_key: str, first_from: _dt.datetime = spec.MIN_TS,
                         active: str | None = spec.IS_ACTIVE) -> DataFrame:
    """Virtual end-dating in business time, per driving key.

    Ordered by (event time, load time): ``valid_from`` is `first_from` for the
    first row, else the event time; ``valid_to`` is one tick before the next
    row's event time, else the open end. A row tied in event time with the
    next gets an empty interval. An inactive row ends at its own event time.
    """
    n = neighbors(sat, [driving_key], [spec.EVENT_TS, spec.LOAD_TS], next=[spec.EVENT_TS], number="_n",
                  next_prefix="_next_")
    nxt = F.col(f"_next_{spec.EVENT_TS}")
    valid_to = F.coalesce(minus_tick(nxt), ts_lit(spec.MAX_TS))
    if active and active in sat.columns:
        valid_to = F.when(~F.col(active), F.col(spec.EVENT_TS)).otherwise(valid_to)
    return n.withColumns(
        {
            spec.VALID_FROM: F.when(F.col("_n") == 1, ts_lit(first_from)).otherwise(F.col(spec.EVENT_TS)),
            spec.VALID_TO: valid_to,
        }
    ).drop("_n", f"_next_{spec.EVENT_TS}")


def combine_timelines(timelines: Sequence[tuple[DataFrame, Sequence[str]]], key: str) -> DataFrame:
    """One timeline per key with the values of several, split only where one of these values changes.

    Each timeline gives rows (`key`, ``valid_from``, values) that hold until
    the key's next row; starts differ within a key. The result has the longest
    intervals over which all values stay the same (null is a value like any
    other), from the time on that every timeline covers; keys that one of them
    lacks are left out. Starts are merged into one series per key and values
    carried forward, so no interval is paired with another.
    """
    sides = [f"_side_{i}" for i in range(len(timelines))]
    starts = None
    for side, (rows, values) in zip(sides, timelines, strict=True):
        own = rows.select(key, spec.VALID_FROM, F.struct(*values).alias(side))
        starts = own if starts is None else starts.unionByName(own, allowMissingColumns=True)
    starts = starts.groupBy(key, spec.VALID_FROM).agg(*[F.first(s, ignorenulls=True).alias(s) for s in sides])
    held = carry_forward(starts, [key], [spec.VALID_FROM], sides)
    for side in sides:
        held = held.where(F.col(side).isNotNull())
    held = held.select(key, spec.VALID_FROM, F.struct(*sides).alias("_state"))
    changed = neighbors(held, [key], [spec.VALID_FROM], prev=["_state"], prev_prefix="_before")
    changed = changed.where(~F.col("_state").eqNullSafe(F.col("_before_state"))).drop("_before_state")
    ended = neighbors(changed, [key], [spec.VALID_FROM], next=[spec.VALID_FROM], next_prefix="_next_")
    return ended.select(
        key, spec.VALID_FROM, F.coalesce(minus_tick(F.col(f"_next_{spec.VALID_FROM}")), ts_lit(spec.MAX_TS)).alias(spec.VALID_TO),
        *[F.col(f"_state.{side}.{v}").alias(v) for side, (_, values) in zip(sides, timelines, strict=True) for v in values],
    )


def as_of(left: DataFrame, right: DataFrame, by: Sequence[str], left_time: str, right_time: str,
          values: dict[str, str], right_order: Sequence[str] = ()) -> DataFrame:
    """As-of join: each left row gets `values` of the latest right row of the same
    key at or before its time (null if none).

    Right rows with equal times are ordered by `right_order`; the last wins.
    Left and right rows are merged into one time-ordered stream per key and
    the last right value is carried forward, so the cost is one sort, not a
    join of every pair, and hot keys are split (see
    :func:`strata.operators.sequence.carry_forward`).
    """
    by = list(by)
    right_order = list(right_order)
    l = left.withColumns({"_t": F.col(left_time), "_side": F.lit(1)})
    r = right.select(*by, F.col(right_time).alias("_t"), *[F.col(c).alias(f"_ro{i}") for i, c in enumerate(right_order)],
                     *[F.col(src).alias(dst) for dst, src in values.items()])
    r = r.withColumn("_side", F.lit(0)).withColumn("_present", F.lit(True))
    merged = l.unionByName(r, allowMissingColumns=True)
    order = ["_t", "_side", *[f"_ro{i}" for i in range(len(right_order))]]
    # A marker struct carries a right row's values together, nulls included.
    merged = merged.withColumn("_row", F.when(F.col("_side") == 0, F.struct(*[F.col(d) for d in values])))
    carried = carry_forward(merged, by, order, ["_row"])
    carried = carried.where(F.col("_side") == 1)
    return carried.withColumns({d: F.col("_row")[d] for d in values}).drop(
        "_t", "_side", "_present", "_row", *[f"_ro{i}" for i in range(len(right_order))]
    )
