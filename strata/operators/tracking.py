"""Record tracking: which keys a source still delivers.

A full delivery names every key still present; a delta delivery names only
changed keys. Keys in a delivery get an active row; a full delivery without a
key that is currently active gives that key an inactive row. The tracking
satellite stores only changes of the active flag.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata import spec
from strata.functions.times import ts_lit
from strata.operators.sequence import has_hot_groups, neighbors


def track_present_keys(delivery: DataFrame, key: str, load_col: str, is_full: bool | str) -> DataFrame:
    """An active row for each key in the delivery."""
    full = F.col(is_full) if isinstance(is_full, str) else F.lit(is_full)
    return delivery.select(
        key,
        F.col(load_col).alias(spec.LOAD_TS),
        F.lit(True).alias(spec.IS_ACTIVE),
        full.alias(spec.IS_FULL),
    ).distinct()


def track_deleted_keys(known: DataFrame, delivery: DataFrame, key: str, run_ts: _dt.datetime) -> DataFrame:
    """An inactive row, at `run_ts`, for each currently active key a full delivery lacks.

    `known` is the tracking satellite; only a key's newest row counts.
    """
    w = Window.partitionBy(key).orderBy(F.col(spec.LOAD_TS).desc())
    active = (
        known.withColumn("_r", F.row_number().over(w))
        .where((F.col("_r") == 1) & F.col(spec.IS_ACTIVE))
        .select(key)
    )
    return active.join(delivery.select(key), key, "left_anti").select(
        key,
        ts_lit(run_ts).alias(spec.LOAD_TS),
        F.lit(False).alias(spec.IS_ACTIVE),
        F.lit(True).alias(spec.IS_FULL),
    )


def record_tracking(rows: DataFrame, key: str, delivery_col: str, full_col: str) -> DataFrame:
    """Tracking satellite over many deliveries, in one pass.

    `rows` names, per delivered row, its key, its delivery time and whether
    the delivery was full. A key goes inactive at the first full delivery
    after one of its appearances that comes before its next appearance.
    Returns changes only: per key in time order, the first row and each row
    whose active flag differs from the previous row's.
    """
    seen = rows.select(key, F.col(delivery_col).alias("_d"), F.col(full_col).alias("_full")).distinct()
    # One row per delivery: bounded by the number of deliveries, not by rows.
    deliveries = seen.groupBy("_d").agg(F.max("_full").alias("_dfull"))
    # Newest first, the next full delivery is the least one met so far: one pass.
    nxt_full = F.min(F.when(F.col("_dfull"), F.col("_d"))).over(
        Window.orderBy(F.col("_d").desc()).rowsBetween(Window.unboundedPreceding, -1)
    )
    deliveries = deliveries.withColumn("_next_full", nxt_full).select("_d", "_next_full")
    split = has_hot_groups(rows, [key])
    appear = neighbors(seen, [key], ["_d"], next=["_d"], next_prefix="_n", split=split)
    appear = appear.join(deliveries, "_d")
    gone = appear.where(
        F.col("_next_full").isNotNull() & (F.col("_n_d").isNull() | (F.col("_next_full") < F.col("_n_d")))
    ).select(key, F.col("_next_full").alias(spec.LOAD_TS), F.lit(False).alias(spec.IS_ACTIVE), F.lit(True).alias(spec.IS_FULL))
    present = seen.select(key, F.col("_d").alias(spec.LOAD_TS), F.lit(True).alias(spec.IS_ACTIVE), F.col("_full").alias(spec.IS_FULL))
    both = present.unionByName(gone)
    flagged = neighbors(both, [key], [spec.LOAD_TS], prev=[spec.IS_ACTIVE], number="_k", prev_prefix="_p_",
                        split=split)
    changed = (F.col("_k") == 1) | (F.col(spec.IS_ACTIVE) != F.col(f"_p_{spec.IS_ACTIVE}"))
    return flagged.where(changed).select(key, spec.LOAD_TS, spec.IS_ACTIVE, spec.IS_FULL)


def latest_state(tracking: DataFrame, key: str) -> DataFrame:
    """Each key's newest tracking row."""
    newest = tracking.groupBy(key).agg(F.max(spec.LOAD_TS).alias("_m"))
    return tracking.join(newest, key).where(F.col(spec.LOAD_TS) == F.col("_m")).drop("_m")


def present_keys(tracking: DataFrame, key: str) -> DataFrame:
    """Keys whose newest tracking row is active."""
    return latest_state(tracking, key).where(F.col(spec.IS_ACTIVE))


__all__: Sequence[str] = [
    "track_present_keys",
    "track_deleted_keys",
    "record_tracking",
    "latest_state",
    "present_keys",
]
