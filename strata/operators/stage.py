"""Staging: extract, delta, clean, hash, de-duplicate, look up and stamp.

A stage holds one run's prepared rows. :func:`load_stage` chains the steps in
a fixed order, each of which is also usable on its own:

extract (join, filter, group, map, sequence the load time) -> delta since the
target's mark -> clean business keys -> hash keys and change hash -> keep the
newest row per business key -> look up dimension keys -> stamp audit columns ->
optional DISTINCT.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata import spec
from strata.functions.keys import add_change_hash, add_hash_key, clean_keys
from strata.functions.times import plus_micros, ts_lit
from strata.operators.sequence import has_hot_groups, latest_per_group


@dataclass(frozen=True)
class Lookup:
    """A dimension lookup: stage columns `on` matched to dimension columns.

    The dimension's surrogate `key` is added to the stage as `out`; a miss
    gives `zero_key`. With `between`, the stage time column must fall inside
    the dimension row's validity interval (both ends inclusive).
    """

    dim: DataFrame
    on: dict[str, str]
    key: str
    out: str
    zero_key: int = spec.ZERO_KEY
    between: tuple[str, str, str] | None = None


@dataclass(frozen=True)
class StageSpec:
    """What a stage load computes.

    mapping: output column -> source column name, Column or SQL text; None
        keeps the source columns. System columns are added from the source.
    business_key: columns (after mapping) that identify a row; the newest row
        per key is kept. Empty keeps every row.
    hash_keys: hash column -> key columns, in declared order (hubs and links).
    change_hash: payload columns of the change hash.
    """

    mapping: dict[str, Column | str] | None = None
    business_key: tuple[str, ...] = ()
    hash_keys: dict[str, tuple[str, ...]] = field(default_factory=dict)
    change_hash: tuple[str, ...] = ()
    where: Column | str | None = None
    group_by: tuple[str, ...] = ()
    aggregations: dict[str, Column] | None = None
    lookups: tuple[Lookup, ...] = ()
    distinct: bool = False
    sequence: bool = True
    event_col: str | None = None
    load_col: str = spec.SRC_LOAD
    seq_col: str = spec.SRC_SEQ
    source_col: str = spec.SRC_SOURCE


# --- extraction --------------------------------------------------------------------


def filter_source(df: DataFrame, predicate: Column | str | None) -> DataFrame:
    """The user's WHERE clause, applied during extraction."""
    return df if predicate is None else df.where(predicate)


def aggregate_stage(df: DataFrame, by: Sequence[str], aggregations: dict[str, Column]) -> DataFrame:
    """The user's GROUP BY: partial aggregation before the shuffle, final after."""
    return df.groupBy(*by).agg(*[c.alias(n) for n, c in aggregations.items()])


def map_columns(df: DataFrame, mapping: dict[str, Column | str], keep: Sequence[str] = ()) -> DataFrame:
    """Project each output from its transform (Column or SQL text) or source column."""
    cols = []
    for name, source in mapping.items():
        if isinstance(source, Column):
            cols.append(source.alias(name))
        elif source in df.columns:
            cols.append(F.col(source).alias(name))
        else:
            cols.append(F.expr(source).alias(name))
    cols += [F.col(k) for k in keep if k not in mapping]
    return df.select(*cols)


def latest_load_time(cols: Sequence[str | Column]) -> Column:
    """The newest of several load times, skipping nulls."""
    cols = [F.col(c) if isinstance(c, str) else c for c in cols]
    return cols[0] if len(cols) == 1 else F.greatest(*cols)


def with_system_columns(df: DataFrame, s: StageSpec) -> DataFrame:
    """Add `load_ts` (sequenced within the delivery), `seq_no` and `record_source`."""
    load = plus_micros(s.load_col, F.coalesce(F.col(s.seq_col), F.lit(0))) if s.sequence else F.col(s.load_col)
    cols = {spec.LOAD_TS: load, spec.RECORD_SOURCE: F.col(s.source_col)}
    if s.seq_col in df.columns:
        cols[spec.SEQ_NO] = F.col(s.seq_col)
    if s.event_col:
        cols[spec.EVENT_TS] = F.col(s.event_col)
    return df.withColumns(cols)


# --- delta -----------------------------------------------------------------------------


def target_mark(target: DataFrame | None, col: str = spec.LOAD_TS) -> _dt.datetime:
    """Newest load time stored in `target`, or the lowest timestamp if empty."""
    if target is None:
        return spec.MIN_TS
    value = target.agg(F.max(col)).first()[0]
    return spec.MIN_TS if value is None else value


# Largest shift a sequence number can add to a delivery's load time (an int of microseconds).
MAX_SEQUENCE_SHIFT = _dt.timedelta(microseconds=2**31)


def delta_since(df: DataFrame, mark: _dt.datetime | DataFrame | None, col: str = spec.LOAD_TS) -> DataFrame:
    """Rows loaded strictly after the mark (a timestamp or a stored target).

    The mark is a literal, so Parquet row groups below it are skipped.
    """
    if isinstance(mark, DataFrame) or mark is None:
        mark = target_mark(mark, col)
    return df.where(F.col(col) > ts_lit(mark))


def raw_delta_bound(df: DataFrame, mark: _dt.datetime, s: "StageSpec") -> DataFrame:
    """A filter on the delivered load time that the Parquet scan can apply.

    The sequenced load time is the delivered one plus at most
    :data:`MAX_SEQUENCE_SHIFT`, so rows delivered before ``mark - shift``
    cannot pass the delta and are skipped at the scan; the exact test on the
    sequenced time follows.
    """
    if s.load_col not in df.columns or mark <= spec.MIN_TS + MAX_SEQUENCE_SHIFT:
        return df
    bound = mark - MAX_SEQUENCE_SHIFT if s.sequence else mark
    return df.where(F.col(s.load_col) > ts_lit(bound))


# --- keys and de-duplication ------------------------------------------------------------


def hash_source_columns(s: StageSpec) -> list[str]:
    cols: list[str] = []
    for keys in s.hash_keys.values():
        cols += [k for k in keys if k not in cols]
    return cols


def keep_latest(df: DataFrame, keys: Sequence[str], order: Sequence[str] = (spec.LOAD_TS, spec.SEQ_NO)) -> DataFrame:
    """The newest row per business key (by load time, then sequence number)."""
    if not keys:
        return df
    present = [o for o in order if o in df.columns]
    return latest_per_group(df, keys, [F.col(o).desc_nulls_last() for o in present])


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str] = (spec.LOAD_TS,)) -> DataFrame:
    """The earliest row per key."""
    present = [o for o in order if o in df.columns]
    return latest_per_group(df, keys, [F.col(o).asc_nulls_last() for o in present])


def distinct_rows(df: DataFrame) -> DataFrame:
    return df.distinct()


# --- lookups ---------------------------------------------------------------------------


def lookup_keys(df: DataFrame, lookups: Sequence[Lookup]) -> DataFrame:
    """One left join per dimension; a miss gives the dimension's zero key."""
    for lk in lookups:
        dim = lk.dim.select(
            *[F.col(d).alias(f"_lk_{s}") for s, d in lk.on.items()],
            F.col(lk.key).alias(f"_lk_{lk.out}"),
            *([F.col(lk.between[1]).alias("_lk_from"), F.col(lk.between[2]).alias("_lk_to")] if lk.between else []),
        )
        cond = [F.col(s) == F.col(f"_lk_{s}") for s in lk.on]
        if lk.between:
            t = F.col(lk.between[0])
            cond.append((t >= F.col("_lk_from")) & (t <= F.col("_lk_to")))
        joined = df.join(dim, cond, "left")
        df = joined.withColumn(lk.out, F.coalesce(F.col(f"_lk_{lk.out}"), F.lit(lk.zero_key).cast("long"))).drop(
            *[c for c in dim.columns]
        )
    return df


def lookup_keys_between(df: DataFrame, dim: DataFrame, on: dict[str, str], ts: str, key: str, out: str,
                        valid_from: str = spec.VALID_FROM, valid_to: str = spec.VALID_TO,
                        zero_key: int = spec.ZERO_KEY) -> DataFrame:
    """Look up the dimension row whose validity interval contains `ts`."""
    return lookup_keys(df, [Lookup(dim, on, key, out, zero_key, (ts, valid_from, valid_to))])


# --- audit stamps ----------------------------------------------------------------------


def stamp_audit(df: DataFrame, run_ts: _dt.datetime, cols: Sequence[str] = (spec.CREATED_AT, spec.UPDATED_AT)) -> DataFrame:
    """Set the run's timestamp on the audit columns, unless mapped from a source."""
    return df.withColumns({c: ts_lit(run_ts) for c in cols if c not in df.columns})


# --- the stage loads ---------------------------------------------------------------------


def extract(source: DataFrame, s: StageSpec) -> DataFrame:
    """Filter, group and map one source, adding the system columns."""
    df = filter_source(source, s.where)
    if s.group_by:
        aggregations = dict(s.aggregations or {})
        if s.load_col in df.columns:  # a group is as new as its newest row
            df = with_system_columns(df, s)
            aggregations.setdefault(spec.LOAD_TS, F.max(spec.LOAD_TS))
        return aggregate_stage(df, s.group_by, aggregations)
    df = with_system_columns(df, s)
    if s.mapping is not None:
        system = [spec.LOAD_TS, spec.RECORD_SOURCE] + [c for c in (spec.SEQ_NO, spec.EVENT_TS) if c in df.columns]
        df = map_columns(df, s.mapping, keep=system)
    return df


def prepare(df: DataFrame, s: StageSpec) -> DataFrame:
    """Clean the hash-key sources, then add hash keys and the change hash."""
    df = clean_keys(df, hash_source_columns(s))
    for name, keys in s.hash_keys.items():
        df = add_hash_key(df, name, keys)
    if s.change_hash:
        df = add_change_hash(df, s.change_hash)
    return df


def load_stage(
    source: DataFrame,
    s: StageSpec,
    run_ts: _dt.datetime,
    mark: _dt.datetime | DataFrame | None = None,
) -> DataFrame:
    """One stage run: the rows of `source` newer than `mark`, prepared for loading.

    A grouped stage takes the groups whose own load time is newer; they are
    built from all of their rows.
    """
    if isinstance(mark, DataFrame) or mark is None:
        mark = target_mark(mark)
    if not s.group_by:
        source = raw_delta_bound(source, mark, s)
    df = extract(source, s)
    if spec.LOAD_TS in df.columns:
        df = delta_since(df, mark)
    df = prepare(df, s)
    if s.business_key:
        df = clean_keys(df, s.business_key)
        if not has_hot_groups(df, s.business_key):
            # Dealt out first, or each task would sort all that it has scanned before it moves a row.
            df = df.repartition(*s.business_key)
        df = keep_latest(df, s.business_key)
    if s.lookups:
        df = lookup_keys(df, s.lookups)
    df = stamp_audit(df, run_ts)
    return distinct_rows(df) if s.distinct else df


@dataclass(frozen=True)
class StageSource:
    """One source of a joined stage.

    rows: keyed rows with a load time and the columns that the stage groups by.
    latest: columns of which the newest row counts; empty keeps every row.
    how: how the source is joined to those before it (not used by the first).
    """

    rows: DataFrame
    latest: tuple[str, ...] = ()
    how: str = "left"


def touched_groups(sources: Sequence[StageSource], by: Sequence[str], mark: _dt.datetime) -> DataFrame:
    """The groups of which any source has a row loaded after the mark."""
    new = [delta_since(s.rows, mark).select(*by) for s in sources]
    return union_sources(new).distinct()


def load_joined_stage(
    sources: Sequence[StageSource],
    by: Sequence[str],
    aggregations: dict[str, Column],
    mark: _dt.datetime | DataFrame | None = None,
) -> DataFrame:
    """Join sources and group them, for the groups that changed since the mark.

    A change in any source touches its group, which is then built anew from
    all of its rows, old ones included; groups without a change are left out
    before anything is joined. Sources are joined on the columns `by`. Where
    names clash, aggregations find a later source's columns by its position,
    as in `load_ts_1`. `load_ts` is the newest of all joined rows.
    """
    by = list(by)
    if isinstance(mark, DataFrame) or mark is None:
        mark = target_mark(mark)
    touched = touched_groups(sources, by, mark) if mark > spec.MIN_TS else None
    joined, times = None, []
    for i, s in enumerate(sources):
        rows = s.rows if touched is None else s.rows.join(touched, by, "left_semi")
        rows = keep_latest(rows, s.latest)
        if joined is None:
            joined, times = rows, [spec.LOAD_TS]
            continue
        clashing = {c: f"{c}_{i}" for c in rows.columns if c in joined.columns and c not in by}
        joined = joined.join(rows.withColumnsRenamed(clashing), by, s.how)
        times.append(clashing.get(spec.LOAD_TS, spec.LOAD_TS))
    newest = {spec.LOAD_TS: F.max(latest_load_time(times))}
    return aggregate_stage(joined, by, {**newest, **aggregations})


def union_sources(dfs: Sequence[DataFrame]) -> DataFrame:
    """UNION ALL of sources that share column names."""
    out = dfs[0]
    for other in dfs[1:]:
        out = out.unionByName(other, allowMissingColumns=True)
    return out


def load_merged_stage(
    sources: Sequence[tuple[DataFrame, StageSpec]],
    run_ts: _dt.datetime,
    mark: _dt.datetime | DataFrame | None = None,
) -> DataFrame:
    """Stage several sources under one mapping and append them.

    Each source is filtered, delta-limited and de-duplicated on its own, so a
    key can appear once per source.
    """
    if isinstance(mark, DataFrame):
        mark = target_mark(mark)
    return union_sources([load_stage(df, s, run_ts, mark) for df, s in sources])


def cube_projection(dim: DataFrame, defaults: dict[str, object], types: dict[str, str] | None = None) -> DataFrame:
    """Reporting view of a dimension: nulls show the given default, then cast."""
    types = types or {}
    cols = {}
    for name, default in defaults.items():
        c = F.coalesce(F.col(name), F.lit(default).cast(dim.schema[name].dataType))
        cols[name] = c.cast(types[name]) if name in types else c
    return dim.withColumns(cols)

