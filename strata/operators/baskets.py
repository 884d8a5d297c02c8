"""Multi-active satellites: a parent's whole set of rows is stored anew whenever any of them changes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata import spec
from strata.operators.sequence import latest_per_group, neighbors

SET_NO = "set_no"


def load_multi_active_satellite(stage: DataFrame, sat: DataFrame | None, key: str, member: str, payload: Sequence[str],
                                delivery_col: str = spec.SRC_LOAD) -> DataFrame:
    """The sets to append to a multi-active satellite: `key`, ``set_no``, `member`, ``load_ts`` and `payload`.

    `stage` holds rows of a parent's members with their load time and delivery.
    After each delivery a parent has the newest row of every member seen so
    far. This set is stored, whole and under the next number, if a member is
    new or differs in its payload (null equals null) from the set before.
    Deliveries up to a parent's newest stored one are ignored. A member's state
    is spread over the sets that it lasts for, so sets are never compared or joined whole.
    """
    payload = list(payload)
    rows = latest_per_group(stage, [key, member, delivery_col], [F.col(spec.LOAD_TS).desc()])
    rows = rows.select(key, member, F.col(delivery_col).alias("_delivery"), F.struct(*payload).alias("_state"))
    if sat is None:
        rows = rows.withColumn("_base", F.lit(0))
    else:
        last = sat.groupBy(key).agg(F.max(SET_NO).alias("_base"), F.max(spec.LOAD_TS).alias("_stored"))
        touched = last.join(rows.select(key).distinct(), key, "left_semi")
        seeds = sat.join(touched, key).where(F.col(SET_NO) == F.col("_base"))
        seeds = seeds.select(key, member, F.col(spec.LOAD_TS).alias("_delivery"), F.struct(*payload).alias("_state"), "_base")
        news = rows.join(touched, key, "left").where(F.col("_stored").isNull() | (F.col("_delivery") > F.col("_stored")))
        rows = seeds.unionByName(news.select(key, member, "_delivery", "_state", F.coalesce("_base", F.lit(0)).alias("_base")))
    changed = neighbors(rows, [key, member], ["_delivery"], prev=["_state"], number="_n", prev_prefix="_before")
    changed = changed.where((F.col("_n") == 1) | ~F.col("_state").eqNullSafe(F.col("_before_state")))
    lasting = neighbors(changed.drop("_n", "_before_state"), [key, member], ["_delivery"], next=["_delivery"], next_prefix="_next")
    # A parent's stored set, if it has one, keeps its number; later ones count on from it.
    order = Window.partitionBy(key).orderBy("_delivery")
    sets = changed.groupBy(key, "_delivery").agg(F.max("_base").alias("_base"))
    number = F.row_number().over(order) + F.greatest(F.col("_base"), F.lit(1)) - 1
    sets = sets.withColumn(SET_NO, number.cast("int"))
    last_no = sets.groupBy(key).agg(F.max(SET_NO).alias("_last"))
    begins = sets.select(key, "_delivery", F.col(SET_NO).alias("_from"))
    ends = sets.select(key, F.col("_delivery").alias("_next_delivery"), F.col(SET_NO).alias("_until"))
    held = lasting.join(begins, [key, "_delivery"]).join(ends, [key, "_next_delivery"], "left").join(last_no, key)
    first_new = F.greatest(F.col("_from"), F.col("_base") + 1)
    until = F.coalesce(F.col("_until") - 1, F.col("_last"))
    held = held.where(first_new <= until).withColumn(SET_NO, F.explode(F.sequence(first_new, until)))
    times = sets.select(key, SET_NO, F.col("_delivery").alias(spec.LOAD_TS))
    return held.select(key, SET_NO, member, "_state.*").join(times, [key, SET_NO]).select(key, SET_NO, member, spec.LOAD_TS, *payload)
