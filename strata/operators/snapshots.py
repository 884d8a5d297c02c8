"""Tables read at the instants of a snapshot calendar, however long it is.

A calendar is kept as a table, never as a list that every task carries. Time is
cut into stretches of equal length with a few dozen snapshots each, so a row
finds the snapshot that follows it by an equality join on its stretch.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata import spec
from strata.functions.times import ts_lit
from strata.operators.ranking import number_rows

#: Snapshots that a stretch of time holds on average.
PER_STRETCH = 32


@dataclass(frozen=True)
class Calendar:
    """Distinct snapshots: `instants` (`_pos` from 0, `_snapshot`), and `stretches` with the snapshots that rows in them may precede."""

    instants: DataFrame
    stretches: DataFrame
    size: int
    first: Column
    last: Column
    micros: int

    def stretch(self, t: Column) -> Column:
        return F.floor(F.timestamp_diff("MICROSECOND", self.first, t) / F.lit(self.micros)).cast("long")


def snapshot_calendar(snapshots: DataFrame, snapshot_col: str) -> Calendar:
    """The calendar of a column's distinct instants; nulls are no snapshots."""
    distinct = snapshots.select(F.col(snapshot_col).alias("_snapshot")).where(F.col("_snapshot").isNotNull()).distinct()
    instants = number_rows(distinct, ["_snapshot"], "_pos", start=0)
    size, first, last = instants.agg(F.count(F.lit(1)), F.min("_snapshot"), F.max("_snapshot")).first()
    first, last = first or spec.MIN_TS, last or spec.MIN_TS
    span = last - first
    micros = max(1, (span.days * 86_400_000_000 + span.seconds * 1_000_000 + span.microseconds) * PER_STRETCH // max(size, 1))
    calendar = Calendar(instants, instants, size, ts_lit(first), ts_lit(last), micros)
    before = instants.select((F.col("_pos") + 1).alias("_pos"), F.col("_snapshot").alias("_before"))
    # A snapshot follows every time since the one before it, in whichever stretch that lies.
    reach = F.sequence(calendar.stretch(F.col("_before")), calendar.stretch(F.col("_snapshot")))
    stretches = (
        instants.join(before, "_pos").select(F.explode(reach).alias("_stretch"), F.struct("_snapshot", "_pos").alias("_next"))
        .groupBy("_stretch").agg(F.sort_array(F.collect_list("_next")).alias("_follow"))
    )
    return replace(calendar, stretches=stretches)


def snapshots_before(df: DataFrame, calendar: Calendar, time_col: str, name: str, inclusive: bool = False) -> DataFrame:
    """Add `name`: the number of snapshots before a row's time (or at or before it, when inclusive)."""
    t = F.col(time_col)
    inside = (t > calendar.first) & (t <= calendar.last)
    # Rows outside the calendar need no stretch; spread out, they do not gather in one task.
    stretch = F.when(inside, calendar.stretch(t)).otherwise(-1 - F.pmod(F.xxhash64(*df.columns), F.lit(4096)))
    joined = df.withColumn("_stretch", stretch).join(calendar.stretches, "_stretch", "left")
    follows = F.filter("_follow", lambda s: s["_snapshot"] >= t)[0]
    position = F.when(inside, follows["_pos"]).when(t > calendar.last, F.lit(calendar.size)).otherwise(0)
    if inclusive:
        hit = F.when(inside, follows["_snapshot"] == t).otherwise(t == calendar.first)
        position = position + hit.cast("int")
    return joined.withColumn(name, position.cast("int")).drop("_stretch", "_follow")


def newest_at_snapshots(series: dict[str, tuple[DataFrame, str, Column]], by: Sequence[str], snapshots: DataFrame,
                        snapshot_col: str, groups: DataFrame | None = None) -> DataFrame:
    """Per group and snapshot, the greatest value of each series among its rows at or before the snapshot.

    `series` gives rows, their time column and the value to compare, such as a
    struct that begins with a time. Values are null as long as a series has no
    row. With `groups`, these groups have a row for every snapshot and others
    none; without, a group starts with its first value. Rows are reduced to one
    per group and snapshot before they are ordered, and spread over the
    snapshots last.
    """
    by = list(by)
    calendar = snapshot_calendar(snapshots, snapshot_col)
    changes = None if groups is None else groups.select(*by).distinct().withColumns({"_pos": F.lit(0), "_listed": F.lit(True)})
    for name, (rows, time_col, value) in series.items():
        placed = snapshots_before(rows.select(*by, F.col(time_col).alias("_t"), value.alias(name)), calendar, "_t", "_pos")
        placed = placed.groupBy(*by, "_pos").agg(F.max(name).alias(name))
        changes = placed if changes is None else changes.unionByName(placed, allowMissingColumns=True)
    values = [*series] if groups is None else [*series, "_listed"]
    changes = changes.where(F.col("_pos") < calendar.size).groupBy(*by, "_pos").agg(*[F.max(v).alias(v) for v in values])
    order = Window.partitionBy(*by).orderBy("_pos")
    held = changes.withColumns({v: F.max(v).over(order.rowsBetween(Window.unboundedPreceding, 0)) for v in values})
    held = held.withColumn("_until", F.coalesce(F.lead("_pos").over(order), F.lit(calendar.size)) - 1)
    if groups is not None:
        held = held.where("_listed")
    held = held.withColumn("_pos", F.explode(F.sequence("_pos", "_until")))
    return held.join(calendar.instants, "_pos").select(*by, F.col("_snapshot").alias(snapshot_col), *series)


def point_in_time(hub: DataFrame, key: str, snapshots: DataFrame, snapshot_col: str,
                  satellites: dict[str, DataFrame], time_col: str = spec.LOAD_TS) -> DataFrame:
    """Point-in-time table: per hub key and snapshot, each satellite's newest
    load time at or before the snapshot (null if none)."""
    series = {name: (sat, time_col, F.col(time_col)) for name, sat in satellites.items()}
    return newest_at_snapshots(series, [key], snapshots, snapshot_col, groups=hub)


def count_in_force(versions: DataFrame, group_cols: Sequence[str], snapshots: DataFrame, snapshot_col: str,
                   valid_from: str = spec.VALID_FROM, valid_to: str = spec.VALID_TO,
                   measures: dict[str, str] | None = None) -> DataFrame:
    """Number of versions per group whose [valid_from, valid_to] holds each snapshot.

    Each version adds +1 at the first snapshot it holds and -1 after its last,
    so the cost is linear in the versions: no version is paired with every
    snapshot. A running sum per group over the positions gives the counts.
    Groups with no version at a snapshot are left out. `measures` (output
    name -> column) are summed the same way over the versions in force, nulls
    counting as zero.
    """
    measures = measures or {}
    calendar = snapshot_calendar(snapshots, snapshot_col)
    group_cols = list(group_cols)
    m_cols = [f"_m_{dst}" for dst in measures]
    values = [F.coalesce(F.col(src), F.lit(0)).alias(f"_m_{dst}") for dst, src in measures.items()]
    spans = versions.select(*group_cols, F.col(valid_from).alias("_from"), F.col(valid_to).alias("_to"), *values)
    spans = snapshots_before(spans, calendar, "_from", "_first")
    spans = snapshots_before(spans, calendar, "_to", "_stop", inclusive=True).where(F.col("_stop") > F.col("_first"))
    steps = F.array(
        F.struct(F.col("_first").alias("_pos"), F.lit(1).alias("_d"), *m_cols),
        F.struct(F.col("_stop").alias("_pos"), F.lit(-1).alias("_d"), *[(-F.col(m)).alias(m) for m in m_cols]),
    )
    per_pos = spans.select(*group_cols, F.inline(steps)).groupBy(*group_cols, "_pos").agg(
        F.sum("_d").alias("_d"), *[F.sum(m).alias(m) for m in m_cols]
    )
    order = Window.partitionBy(*group_cols).orderBy("_pos")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    running = per_pos.withColumns({"_count": F.sum("_d").over(so_far), **{m: F.sum(m).over(so_far) for m in m_cols}})
    # Each step row holds from its position up to the next step of its group.
    ranges = running.withColumn("_next", F.coalesce(F.lead("_pos").over(order), F.lit(calendar.size))).where(F.col("_count") > 0)
    held = ranges.withColumn("_pos", F.explode(F.sequence(F.col("_pos"), F.col("_next") - 1)))
    return held.join(calendar.instants, "_pos").select(
        F.col("_snapshot").alias(snapshot_col), *group_cols, F.col("_count").cast("long").alias("count"),
        *[F.col(f"_m_{dst}").alias(dst) for dst in measures],
    )
