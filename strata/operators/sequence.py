"""Ordered neighbours within groups: previous and next values and row numbers.

Condensing, version numbering and virtual end-dating all look at a row's
neighbour inside its key, in time order. Plain window functions put every key
in one task, so one hot key (a monitoring session, the ``-1`` key of all null
keys) would make one task sort a third of a table. :func:`neighbors` therefore
splits *hot groups* into time segments:

1. count rows per group (partial aggregation, skew-proof);
2. for groups above the threshold only, sample time quantiles of the leading
   order column with ``percentile_approx`` and give each row a segment number;
3. run the window per (group, segment), so no task holds more than about the
   threshold of one group;
4. repair the first and last row of each segment from a small per-segment
   table (last values, first values and running row counts).

Groups at or below the threshold keep segment 0 and need no repair. The
threshold is the ``spark.strata.hotGroupRows`` setting (default 4,000,000
rows); 0 turns splitting off.

Whether a frame has hot groups is checked once (a narrow aggregation) by
:func:`has_hot_groups`; operators that chain several windows on one key check
their input once and pass the answer on. Only when hot groups exist is the
input stored (``checkpoint``) and split, so the common case costs one
aggregation and plain windows.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

HOT_GROUP_ROWS_CONF = "spark.strata.hotGroupRows"
DEFAULT_HOT_GROUP_ROWS = 4_000_000
#: Groups are first counted together, in so many buckets; only those of large buckets are then counted one by one.
GROUP_BUCKETS = 1 << 16


def hot_group_rows(df: DataFrame) -> int:
    value = df.sparkSession.conf.get(HOT_GROUP_ROWS_CONF, None)
    return DEFAULT_HOT_GROUP_ROWS if value in (None, "") else int(value)


def _as_number(df: DataFrame, name: str) -> Column | None:
    dtype = df.schema[name].dataType
    c = F.col(name)
    if isinstance(dtype, T.TimestampNTZType):
        return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), c).cast("double")
    if isinstance(dtype, T.TimestampType):
        return F.unix_micros(c).cast("double")
    if isinstance(dtype, T.DateType):
        return F.unix_date(c).cast("double")
    if isinstance(dtype, T.NumericType):
        return c.cast("double")
    return None


def has_hot_groups(df: DataFrame, by: Sequence[str] | Sequence[Sequence[str]], threshold: int | None = None) -> bool:
    """Whether any group of `by` holds more rows than the threshold.

    `by` may also be several groupings (a list of column lists), checked in
    one job. Check the cheapest frame that holds the rows to be windowed, such
    as the stage a loader reads: its groups are at least as large.
    """
    threshold = hot_group_rows(df) if threshold is None else threshold
    if threshold <= 0:
        return False
    groupings = [list(by)] if not by or isinstance(by[0], str) else [list(g) for g in by]
    large = lambda rows, by: rows.groupBy(*by).agg(F.count(F.lit(1)).alias("_grp_rows")).where(F.col("_grp_rows") > threshold)
    # No group is larger than its bucket, so most frames are settled without shuffling their keys.
    bucket = [F.pmod(F.xxhash64(*g), F.lit(GROUP_BUCKETS)).cast("int") for g in groupings]
    found = [large(df, [b.alias("_bucket")]).select(F.lit(i).alias("_by"), "_bucket") for i, b in enumerate(bucket)]
    buckets = reduce(DataFrame.unionByName, found).collect()
    checks = [
        large(df.where(bucket[i].isin([r["_bucket"] for r in buckets if r["_by"] == i])), g).select(F.lit(1).alias("_hot"))
        for i, g in enumerate(groupings) if any(r["_by"] == i for r in buckets)
    ]
    return bool(checks) and bool(reduce(DataFrame.unionByName, checks).limit(1).count())


def neighbors(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    *,
    prev: Sequence[str] = (),
    next: Sequence[str] = (),
    number: str | None = None,
    prev_prefix: str = "prev_",
    next_prefix: str = "next_",
    split: bool | None = None,
) -> DataFrame:
    """Add each row's previous and next values and its row number in its group.

    Rows are grouped by `by` and ordered ascending by `order`, which should be
    a total order within a group. Adds ``prev_<c>`` for each `prev` column
    (null on a group's first row), ``next_<c>`` for each `next` column (null
    on its last row) and, if `number` is given, the row number from 1.

    `split` says whether hot groups must be split; None checks the frame.
    """
    by, order, prev, next = list(by), list(order), list(prev), list(next)
    t = _as_number(df, order[0]) if order else None
    if split is None:
        split = t is not None and has_hot_groups(df, by)
    if not split or t is None:
        return _plain(df, by, order, prev, next, number, prev_prefix, next_prefix)
    fixed = df.checkpoint(eager=True)
    return _split(fixed, by, order, prev, next, number, prev_prefix, next_prefix, hot_group_rows(df),
                  _as_number(fixed, order[0]))


def _plain(df, by, order, prev, next, number, pp, np_):
    w = Window.partitionBy(*by).orderBy(*order)
    cols = {f"{pp}{c}": F.lag(c).over(w) for c in prev}
    cols.update({f"{np_}{c}": F.lead(c).over(w) for c in next})
    if number:
        cols[number] = F.row_number().over(w)
    return df.withColumns(cols)


def _join_groups(df: DataFrame, other: DataFrame, by: list[str], how: str = "inner") -> DataFrame:
    """Join on `by`, where null equals null, keeping the columns of `df` once."""
    other = other.withColumnsRenamed({c: f"_by_{c}" for c in by})
    same = [F.col(c).eqNullSafe(F.col(f"_by_{c}")) for c in by]
    return df.join(other, same, how).drop(*[f"_by_{c}" for c in by])


def _segment(df: DataFrame, by: list[str], t: Column, threshold: int) -> DataFrame:
    """Tag rows with ``_seg`` (time segment of a hot group, else 0) and ``_hot``, dealt out by group and segment.

    The join may leave all rows of a group in one task. Dealing them out anew
    gives each segment a task of its own, which the windows then keep.
    """
    hot = (
        df.groupBy(*by)
        .agg(F.count(F.lit(1)).alias("_grp_rows"))
        .where(F.col("_grp_rows") > threshold)
    )
    # As many quantiles as the largest group needs; smaller ones use fewer.
    grid = max(2, -(-(hot.agg(F.max("_grp_rows")).first()[0] or 0) // threshold))
    # Segments per hot group grow with its size, so the per-segment table
    # stays within about twice the table's rows divided by the threshold.
    segments = F.ceil(F.col("_grp_rows") / F.lit(threshold)).cast("int")
    bounds = (
        _join_groups(df.withColumn("_t", t), hot, by)
        .groupBy(*by)
        .agg(
            F.percentile_approx("_t", [i / grid for i in range(1, grid)], 10 * grid).alias("_bounds"),
            F.first(segments).alias("_segs"),
        )
    )
    position = F.size(F.filter(F.col("_bounds"), lambda b: b <= t))
    return (
        _join_groups(df, bounds, by, "left")
        .withColumn("_seg", F.coalesce(F.floor(position * F.col("_segs") / F.lit(grid)), F.lit(0)).cast("int"))
        .withColumn("_hot", F.col("_bounds").isNotNull())
        .drop("_bounds", "_segs")
        .repartition(*by, "_seg")
    )


def _split(df, by, order, prev, next, number, pp, np_, threshold, t):
    tagged = _segment(df, by, t, threshold)
    w = Window.partitionBy(*by, "_seg").orderBy(*order)
    local = {f"_lp_{c}": F.lag(c).over(w) for c in prev}
    local.update({f"_ln_{c}": F.lead(c).over(w) for c in next})
    local["_rn"] = F.row_number().over(w)
    tagged = tagged.withColumns(local)

    ordering = F.struct(*order)
    aggs = [F.count(F.lit(1)).alias("_seg_rows")]
    if prev:
        aggs.append(F.max_by(F.struct(*prev), ordering).alias("_last"))
    if next:
        aggs.append(F.min_by(F.struct(*next), ordering).alias("_first"))
    ws = Window.partitionBy(*by).orderBy("_seg")
    stats = tagged.where("_hot").groupBy(*by, "_seg").agg(*aggs)
    fixes = {"_offset": F.coalesce(F.sum("_seg_rows").over(ws.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))}
    if prev:
        fixes["_prev_last"] = F.lag("_last").over(ws)
    if next:
        fixes["_next_first"] = F.lead("_first").over(ws)
    stats = stats.withColumns(fixes).drop("_last", "_first")

    out = _join_groups(tagged, stats, by + ["_seg"], "left")
    cols = {}
    for c in prev:
        cols[f"{pp}{c}"] = F.when(F.col("_rn") == 1, F.col("_prev_last")[c]).otherwise(F.col(f"_lp_{c}"))
    for c in next:
        cols[f"{np_}{c}"] = F.when(F.col("_rn") == F.col("_seg_rows"), F.col("_next_first")[c]).otherwise(
            F.col(f"_ln_{c}")
        )
    if number:
        cols[number] = (F.col("_rn") + F.coalesce(F.col("_offset"), F.lit(0))).cast("int")
    helper = [f"_lp_{c}" for c in prev] + [f"_ln_{c}" for c in next]
    helper += ["_rn", "_seg", "_hot", "_seg_rows", "_offset"]
    helper += ["_prev_last"] if prev else []
    helper += ["_next_first"] if next else []
    return out.withColumns(cols).drop(*helper)


def latest_per_group(df: DataFrame, by: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per group: the first by `order` (give descending columns for the newest).

    Planned as a window limit, which Spark applies on both sides of the
    shuffle, so a hot group is cut to one row per input partition before it
    moves.
    """
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn("_pick", F.row_number().over(w)).where(F.col("_pick") == 1).drop("_pick")


def carry_forward(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    cols: Sequence[str],
    *,
    split: bool | None = None,
) -> DataFrame:
    """Replace each of `cols` by its last non-null value at or before the row.

    Rows are grouped by `by` and ordered ascending by `order`. Hot groups are
    split into time segments like :func:`neighbors`; a segment that starts
    without a value takes the last value of the segments before it from a
    small per-segment table.
    """
    by, order, cols = list(by), list(order), list(cols)
    t = _as_number(df, order[0])
    if split is None:
        split = t is not None and has_hot_groups(df, by)
    if not split or t is None:
        w = Window.partitionBy(*by).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
        return df.withColumns({c: F.last(c, ignorenulls=True).over(w) for c in cols})
    fixed = df.checkpoint(eager=True)
    tagged = _segment(fixed, by, _as_number(fixed, order[0]), hot_group_rows(df))
    w = Window.partitionBy(*by, "_seg").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = tagged.withColumns({f"_cf_{c}": F.last(c, ignorenulls=True).over(w) for c in cols})
    ordering = F.struct(*order)
    stats = tagged.where("_hot").groupBy(*by, "_seg").agg(
        *[F.max_by(F.col(c), F.when(F.col(c).isNotNull(), ordering)).alias(f"_sl_{c}") for c in cols]
    )
    ws = Window.partitionBy(*by).orderBy("_seg").rowsBetween(Window.unboundedPreceding, -1)
    stats = stats.select(*by, "_seg", *[F.last(f"_sl_{c}", ignorenulls=True).over(ws).alias(f"_pv_{c}") for c in cols])
    out = _join_groups(local, stats, by + ["_seg"], "left")
    out = out.withColumns({c: F.coalesce(F.col(f"_cf_{c}"), F.col(f"_pv_{c}")) for c in cols})
    return out.drop("_seg", "_hot", *[f"_cf_{c}" for c in cols], *[f"_pv_{c}" for c in cols])
