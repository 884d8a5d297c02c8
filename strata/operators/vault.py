"""Data Vault loads: hubs, links and satellites.

Loaders take the stage and the stored target and return either the rows to
append (satellites, hubs without back-dating) or the target's next state with
an ``action`` column (hubs and links with back-dating). Callers store the
result; see :class:`strata.sources.Workspace`.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata import spec
from strata.functions.keys import add_change_hash, change_hash_of
from strata.functions.times import ts_lit
from strata.operators.sequence import has_hot_groups, hot_group_rows, latest_per_group, neighbors

# --- hubs and links ---------------------------------------------------------------------


def first_seen(stage: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """The earliest row per hub or link key: its load time and record source.

    Ties in load time go to the lowest record source, so the result does not
    depend on partitioning.
    """
    cols = list(key_cols) + [spec.LOAD_TS, spec.RECORD_SOURCE]
    return latest_per_group(
        stage.select(*cols), list(key_cols), [F.col(spec.LOAD_TS).asc(), F.col(spec.RECORD_SOURCE).asc()]
    )


def first_seen_steps(deliveries: DataFrame, key: str, delivery_col: str) -> DataFrame:
    """The deliveries that changed when a key was first seen: the one that brought it, then each with an earlier time.

    `deliveries` holds the key, the delivery's order column, load time and
    record source, in any number of rows. Steps of parts of the deliveries,
    put together and reduced again, are the steps of all: the result depends
    neither on how deliveries are grouped nor on whether one is given twice.
    """
    first = F.min(F.struct(spec.LOAD_TS, spec.RECORD_SOURCE)).alias("_first")
    rows = deliveries.groupBy(key, delivery_col).agg(first)
    before = Window.partitionBy(key).orderBy(delivery_col).rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_known", F.min(F.col("_first")[spec.LOAD_TS]).over(before))
    steps = rows.where(F.col("_known").isNull() | (F.col("_first")[spec.LOAD_TS] < F.col("_known")))
    return steps.select(key, delivery_col, "_first.*")


def new_keys(df: DataFrame, target: DataFrame | None, keys: Sequence[str]) -> DataFrame:
    """Rows whose key is not stored in `target` (null keys never match)."""
    if target is None:
        return df
    return df.join(target.select(*keys), list(keys), "left_anti")


def load_hub(
    stage: DataFrame,
    hub: DataFrame | None,
    key: str,
    business_keys: Sequence[str],
    run_ts: _dt.datetime,
    *,
    backdate: bool = True,
) -> DataFrame:
    """Next state of a hub (or link) with an ``action`` column.

    Unseen keys are inserted with the load time and source of their earliest
    stage row. With `backdate`, a stored key whose earliest incoming load time
    is strictly earlier takes that time and source, and `updated_at`.
    The same function loads links: pass the link hash as `key` and the hub
    hashes and/or business keys as `business_keys`.
    """
    cols = [key, *business_keys]
    incoming = first_seen(stage, cols)
    run = ts_lit(run_ts)
    if hub is None:
        return incoming.withColumns({spec.CREATED_AT: run, spec.UPDATED_AT: run, spec.ACTION: F.lit(spec.INSERT)})
    if not backdate:
        inserted = new_keys(incoming, hub, [key]).withColumns(
            {spec.CREATED_AT: run, spec.UPDATED_AT: run, spec.ACTION: F.lit(spec.INSERT)}
        )
        kept = hub.select(*cols, spec.LOAD_TS, spec.RECORD_SOURCE, spec.CREATED_AT, spec.UPDATED_AT).withColumn(
            spec.ACTION, F.lit(spec.KEEP)
        )
        return kept.unionByName(inserted)
    h = hub.select(*cols, spec.LOAD_TS, spec.RECORD_SOURCE, spec.CREATED_AT, spec.UPDATED_AT).alias("h")
    i = incoming.alias("i")
    j = h.join(i, F.col(f"h.{key}") == F.col(f"i.{key}"), "full_outer")
    is_new = F.col(f"h.{key}").isNull()
    earlier = F.col(f"i.{spec.LOAD_TS}") < F.col(f"h.{spec.LOAD_TS}")
    action = F.when(is_new, F.lit(spec.INSERT)).when(earlier, F.lit(spec.UPDATE)).otherwise(F.lit(spec.KEEP))
    take_incoming = is_new | earlier
    out = [F.coalesce(F.col(f"h.{c}"), F.col(f"i.{c}")).alias(c) for c in cols]
    out += [
        F.when(take_incoming, F.col(f"i.{spec.LOAD_TS}")).otherwise(F.col(f"h.{spec.LOAD_TS}")).alias(spec.LOAD_TS),
        F.when(take_incoming, F.col(f"i.{spec.RECORD_SOURCE}"))
        .otherwise(F.col(f"h.{spec.RECORD_SOURCE}"))
        .alias(spec.RECORD_SOURCE),
        F.when(is_new, run).otherwise(F.col(f"h.{spec.CREATED_AT}")).alias(spec.CREATED_AT),
        F.when(take_incoming, run).otherwise(F.col(f"h.{spec.UPDATED_AT}")).alias(spec.UPDATED_AT),
        action.alias(spec.ACTION),
    ]
    return j.select(*out)


def load_link(stage, link, key, hub_or_business_keys, run_ts, *, backdate=True) -> DataFrame:
    """Next state of a link: :func:`load_hub` on the link hash."""
    return load_hub(stage, link, key, hub_or_business_keys, run_ts, backdate=backdate)


def load_hub_from_many(stages: Sequence[DataFrame], hub, key, business_keys, run_ts, *, backdate=True) -> DataFrame:
    """Feed one hub from several stages at once (their rows are appended)."""
    out = stages[0]
    for s in stages[1:]:
        out = out.unionByName(s, allowMissingColumns=True)
    return load_hub(out, hub, key, business_keys, run_ts, backdate=backdate)


def backdate_first_seen(stage: DataFrame, target: DataFrame, key: str, run_ts: _dt.datetime) -> DataFrame:
    """Stored keys that the stage saw strictly earlier, with their new first-seen columns."""
    nxt = load_hub(stage, target, key, [], run_ts)
    return nxt.where(F.col(spec.ACTION) == spec.UPDATE)


# --- satellites -------------------------------------------------------------------------


def satellite_rows(stage: DataFrame, key: str, order: Sequence[str] = (spec.LOAD_TS,)) -> DataFrame:
    """One row per (parent key, load time, event time if any): repeats collapse.

    The newest by sequence number wins, a stable tie-break for rows that share
    a load time.
    """
    grain = [key, *order]
    tie = [F.col(spec.SEQ_NO).desc_nulls_last()] if spec.SEQ_NO in stage.columns else []
    if spec.CHANGE_HASH in stage.columns:
        tie.append(F.col(spec.CHANGE_HASH).desc())
    if not tie:
        return stage.dropDuplicates(grain)
    return latest_per_group(stage, grain, tie)


def unseen_satellite_rows(df: DataFrame, sat: DataFrame | None, key: str) -> DataFrame:
    """Drop rows whose (parent key, load time) is already stored."""
    if sat is None:
        return df
    return df.join(sat.select(key, spec.LOAD_TS), [key, spec.LOAD_TS], "left_anti")


def newer_satellite_rows(df: DataFrame, sat: DataFrame | None, key: str) -> DataFrame:
    """Keep rows strictly newer than every stored row of their key."""
    if sat is None:
        return df
    newest = sat.groupBy(key).agg(F.max(spec.LOAD_TS).alias("_stored_max"))
    return (
        df.join(newest, key, "left")
        .where(F.col("_stored_max").isNull() | (F.col(spec.LOAD_TS) > F.col("_stored_max")))
        .drop("_stored_max")
    )


def stored_context(sat: DataFrame, incoming: DataFrame, key: str, cols: Sequence[str]) -> DataFrame:
    """Stored rows an incoming row can be compared with.

    For every key in `incoming`: the stored row just before the key's earliest
    incoming row, and every stored row after it. Older stored rows cannot be
    anyone's predecessor and are not read into the window.
    """
    first_in = incoming.groupBy(key).agg(F.min(spec.LOAD_TS).alias("_first_in"))
    stored = sat.select(key, *[c for c in cols if c != key]).join(first_in, key, "inner")
    anchor = (
        stored.where(F.col(spec.LOAD_TS) < F.col("_first_in"))
        .groupBy(key)
        .agg(F.max(spec.LOAD_TS).alias("_anchor"))
    )
    return (
        stored.join(anchor, key, "left")
        .where(F.col("_anchor").isNull() | (F.col(spec.LOAD_TS) >= F.col("_anchor")))
        .drop("_first_in", "_anchor")
    )


def _changed(cur: str, prev: str) -> F.Column:
    return F.col(prev).isNull() | (F.col(cur) != F.col(prev))


def condense_by_load(df: DataFrame, key: str | Sequence[str], hash_col: str = spec.CHANGE_HASH, flag: str = "_keep",
                     order: Sequence[str] = (spec.LOAD_TS,), split: bool | None = None) -> DataFrame:
    """Flag rows whose change hash differs from the previous row's by load time.

    A, A, B, A keeps A, B, A. Load times are unique within a key, so this is
    the test "both time and hash differ from the previous row". Extra `order`
    columns after the load time break ties.
    """
    by = [key] if isinstance(key, str) else list(key)
    n = neighbors(df, by, list(order), prev=[hash_col], prev_prefix="_prev_", split=split)
    return n.withColumn(flag, _changed(hash_col, f"_prev_{hash_col}")).drop(f"_prev_{hash_col}")


def condense_bitemporal(
    df: DataFrame,
    key: str,
    hash_col: str = spec.CHANGE_HASH,
    event_key: str | None = None,
    event_value: str | None = None,
    flag: str = "_keep",
    split: bool | None = None,
) -> DataFrame:
    """Flag rows that are a change on the load axis or on the event axis.

    Load axis: ordered by load time per `key`, first or the hash differs.
    Event axis: ordered by (event time, load time) per `event_key` (default
    `key`), first, or both the event time and `event_value` (default the hash)
    differ from the previous row's. Both tests see every row before any is
    dropped.
    """
    event_key = event_key or key
    event_value = event_value or hash_col
    if split is None:
        split = has_hot_groups(df, [[key], [event_key]])
    a = neighbors(df, [key], [spec.LOAD_TS], prev=[hash_col], prev_prefix="_pl_", split=split)
    b = neighbors(a, [event_key], [spec.EVENT_TS, spec.LOAD_TS], prev=[event_value, spec.EVENT_TS], prev_prefix="_pe_",
                  split=split)
    first_event = F.col(f"_pe_{spec.EVENT_TS}").isNull()
    event_change = first_event | (
        (F.col(spec.EVENT_TS) != F.col(f"_pe_{spec.EVENT_TS}"))
        & ~F.col(event_value).eqNullSafe(F.col(f"_pe_{event_value}"))
    )
    load_change = _changed(hash_col, f"_pl_{hash_col}")
    return b.withColumn(flag, load_change | event_change).drop(
        f"_pl_{hash_col}", f"_pe_{event_value}", f"_pe_{spec.EVENT_TS}"
    )


def _window_is_hot(stage: DataFrame, sat: DataFrame | None, groupings: list[list[str]]) -> bool:
    """Whether stage rows plus stored rows of a key can exceed the hot-group threshold.

    Each side is checked against half the threshold, so a key below both
    halves stays below the threshold once its stored rows join the window.
    """
    half = max(hot_group_rows(stage) // 2, 1) if hot_group_rows(stage) > 0 else 0
    if half == 0:
        return False
    if has_hot_groups(stage, groupings, half):
        return True
    if sat is None:
        return False
    stored = [g for g in groupings if all(c in sat.columns for c in g)]
    return bool(stored) and has_hot_groups(sat, stored, half)


def _with_context(incoming: DataFrame, sat: DataFrame | None, key: str, cols: Sequence[str], compare: bool, whole_keys: bool):
    inc = incoming.select(*cols).withColumn("_stored", F.lit(False))
    if sat is None or not compare:
        return inc
    if whole_keys:
        ctx = sat.select(*cols).join(incoming.select(key).distinct(), key, "left_semi")
    else:
        ctx = stored_context(sat, incoming, key, cols)
    return inc.unionByName(ctx.select(*cols).withColumn("_stored", F.lit(True)))


def _hash_bytes(name: str) -> Column:
    """A hash key as bytes, half as long as its text; null for any other text."""
    raw = F.unhex(name)
    return F.when(F.lower(F.hex(raw)) == F.col(name), raw)


def _condensed_by_key(stage: DataFrame, sat: DataFrame | None, key: str, payload: Sequence[str], compare: bool) -> DataFrame:
    """Incoming rows that are changes on the load axis, found with one shuffle of stage and stored rows by key.

    Of the stored rows only key, load time and change hash move, and hash keys
    move as bytes. A change hash that the stage lacks is computed after the
    shuffle.
    """
    cols = [key, spec.LOAD_TS, spec.RECORD_SOURCE, *payload]
    hashed = spec.CHANGE_HASH in stage.columns
    extra = [c for c in (spec.SEQ_NO, spec.CHANGE_HASH) if c in stage.columns]
    rows = stage.select(*cols, *extra).withColumn("_stored", F.lit(False))
    if sat is not None:
        known = sat.where(F.col(key).isNotNull()).select(key, spec.LOAD_TS, spec.CHANGE_HASH, F.lit(True).alias("_stored"))
        rows = rows.unionByName(known, allowMissingColumns=True)
    by = ["_key_bytes", "_key_other"]
    text = F.col(key).cast("string")
    rows = rows.withColumn("_key_text", text).withColumn("_key_bytes", _hash_bytes("_key_text"))
    rows = rows.withColumn("_key_other", F.when(F.col("_key_bytes").isNull(), F.col(key))).drop(key, "_key_text").repartition(*by)
    if not hashed:
        fresh = change_hash_of(rows, payload)
        rows = rows.withColumn(spec.CHANGE_HASH, fresh if sat is None else F.coalesce(spec.CHANGE_HASH, fresh))
    newest = [F.col(spec.SEQ_NO).desc_nulls_last()] if spec.SEQ_NO in rows.columns else []
    # A stored row stands before all incoming rows of its load time, which are thereby skipped.
    rows = latest_per_group(rows, [*by, spec.LOAD_TS], [F.col("_stored").desc(), *newest, F.col(spec.CHANGE_HASH).desc()])
    if not compare:
        rows = rows.where(~F.col("_stored"))
    found = condense_by_load(rows, by, split=False)
    whole = F.coalesce(F.lower(F.hex("_key_bytes")).cast(stage.schema[key].dataType), "_key_other").alias(key)
    return found.select(whole, *cols[1:3], spec.CHANGE_HASH, *payload, "_stored", "_keep")


def load_satellite(
    stage: DataFrame,
    sat: DataFrame | None,
    key: str,
    payload: Sequence[str],
    *,
    compare_with_target: bool = True,
    dedupe: bool = True,
) -> DataFrame:
    """Rows to append to an insert-only satellite.

    Rows whose (key, load time) is stored are skipped; late rows are admitted.
    Incoming rows are condensed in load-time order together with the key's
    stored neighbours, so an unchanged re-delivery is not stored again. With
    an ``event_ts`` column the event axis is tested too. Pass
    ``dedupe=False`` for a stage that already holds one row per (key, load
    time), such as one written by :func:`satellite_rows`. A stage without a
    change hash gets one over the payload.
    """
    bitemporal = spec.EVENT_TS in stage.columns
    order = [spec.LOAD_TS]
    split = _window_is_hot(stage, sat if compare_with_target else None, [[key]])
    if dedupe and not bitemporal and not split:
        flagged = _condensed_by_key(stage, sat, key, payload, compare_with_target)
        return flagged.where(F.col("_keep") & ~F.col("_stored")).drop("_keep", "_stored")
    if spec.CHANGE_HASH not in stage.columns:
        stage = add_change_hash(stage, payload)
    rows = satellite_rows(stage, key, order) if dedupe else stage
    rows = unseen_satellite_rows(rows, sat, key)
    cols = [key, spec.LOAD_TS, spec.RECORD_SOURCE, spec.CHANGE_HASH, *payload]
    if bitemporal:
        cols.insert(2, spec.EVENT_TS)
    both = _with_context(rows, sat, key, cols, compare_with_target, whole_keys=bitemporal)
    if bitemporal:
        flagged = condense_bitemporal(both, key, split=split)
    else:
        flagged = condense_by_load(both, key, split=split)
    return flagged.where(F.col("_keep") & ~F.col("_stored")).drop("_keep", "_stored")


def load_versioned_satellite(
    stage: DataFrame,
    sat: DataFrame | None,
    key: str,
    payload: Sequence[str],
    *,
    dedupe: bool = True,
) -> DataFrame:
    """Rows to append to a versioned satellite.

    Rows not strictly newer than the key's stored rows are rejected; the rest
    are condensed against the stored newest row and numbered on from the
    stored highest version. ``valid_from`` is the load time.
    """
    split = has_hot_groups(stage, [key])
    rows = satellite_rows(stage, key, [spec.LOAD_TS]) if dedupe else stage
    cols = [key, spec.LOAD_TS, spec.RECORD_SOURCE, spec.CHANGE_HASH, *payload]
    rows = rows.select(*cols)
    if sat is not None:
        stored = sat.groupBy(key).agg(
            F.max(spec.LOAD_TS).alias("_stored_max"),
            F.max(spec.VERSION).alias("_base"),
            F.max_by(spec.CHANGE_HASH, spec.LOAD_TS).alias("_last_hash"),
        )
        rows = rows.join(stored, key, "left").where(
            F.col("_stored_max").isNull() | (F.col(spec.LOAD_TS) > F.col("_stored_max"))
        )
    else:
        rows = rows.withColumns(
            {"_stored_max": F.lit(None), "_base": F.lit(None).cast("int"), "_last_hash": F.lit(None).cast("string")}
        )
    n = neighbors(rows, [key], [spec.LOAD_TS], prev=[spec.CHANGE_HASH], number="_i", prev_prefix="_p_", split=split)
    prev = F.when(F.col("_i") == 1, F.col("_last_hash")).otherwise(F.col(f"_p_{spec.CHANGE_HASH}"))
    kept = n.withColumn("_prev", prev).where(_changed(spec.CHANGE_HASH, "_prev"))
    numbered = neighbors(kept, [key], [spec.LOAD_TS], number="_k", split=split)
    return numbered.withColumns(
        {
            spec.VALID_FROM: F.col(spec.LOAD_TS),
            spec.VERSION: (F.coalesce(F.col("_base"), F.lit(0)) + F.col("_k")).cast("int"),
        }
    ).select(key, spec.LOAD_TS, spec.VALID_FROM, spec.VERSION, spec.RECORD_SOURCE, spec.CHANGE_HASH, *payload)


def number_versions(df: DataFrame, key: str, sat: DataFrame | None = None,
                    order: Sequence[str] = (spec.LOAD_TS,), split: bool | None = None) -> DataFrame:
    """Number rows per key by load time, continuing from the stored highest version."""
    n = neighbors(df, [key], list(order), number="_k", split=split)
    if sat is None:
        return n.withColumn(spec.VERSION, F.col("_k").cast("int")).drop("_k")
    base = sat.groupBy(key).agg(F.max(spec.VERSION).alias("_base"))
    return (
        n.join(base, key, "left")
        .withColumn(spec.VERSION, (F.coalesce(F.col("_base"), F.lit(0)) + F.col("_k")).cast("int"))
        .drop("_k", "_base")
    )


def load_effectivity_satellite(
    stage: DataFrame,
    sat: DataFrame | None,
    link_key: str,
    driving_key: str,
    payload: Sequence[str] = (),
) -> DataFrame:
    """Rows to append to the effectivity satellite of a link with a driving key.

    A row is kept if it is the first of its link by load time, or if, among
    the rows of its driving key ordered by (event time, load time), it is the
    first or both its event time and its link differ from the previous row's.
    So a driving key moving X, Y, X keeps the return to X.
    """
    cols = [link_key, driving_key, spec.EVENT_TS, spec.LOAD_TS, spec.RECORD_SOURCE, *payload]
    split = _window_is_hot(stage, sat, [[link_key], [driving_key]])
    rows = satellite_rows(stage.withColumn(spec.CHANGE_HASH, F.lit(spec.ZERO_HASH)), link_key, [spec.LOAD_TS])
    rows = unseen_satellite_rows(rows, sat, link_key).select(*cols, spec.CHANGE_HASH)
    both = rows.withColumn("_stored", F.lit(False))
    if sat is not None:
        touched = rows.select(driving_key).distinct()
        ctx = sat.select(*cols).join(touched, driving_key, "left_semi").withColumn(spec.CHANGE_HASH, F.lit(spec.ZERO_HASH))
        both = both.unionByName(ctx.withColumn("_stored", F.lit(True)))
    flagged = condense_bitemporal(both, link_key, spec.CHANGE_HASH, event_key=driving_key, event_value=link_key,
                                  split=split)
    return flagged.where(F.col("_keep") & ~F.col("_stored")).drop("_keep", "_stored", spec.CHANGE_HASH)


def condense_by_driving_key(df: DataFrame, key: str, driving_key: str, flag: str = "_keep") -> DataFrame:
    """Flag effectivity changes: the event axis runs per driving key and tests the link.

    A relationship going X, Y, X for one driving key keeps the return to X.
    """
    return condense_bitemporal(df.withColumn("_const", F.lit(spec.ZERO_HASH)), key, "_const", event_key=driving_key,
                               event_value=key, flag=flag).drop("_const")


def latest_versions(df: DataFrame, target: DataFrame | None, keys: Sequence[str],
                    with_start: bool = False) -> DataFrame:
    """Attach each key's stored highest version (and its start for satellites).

    Adds ``stored_version`` (null for a key the target does not hold) and, with
    `with_start`, ``stored_valid_from``.
    """
    keys = list(keys)
    if target is None:
        out = df.withColumn("stored_version", F.lit(None).cast("int"))
        return out.withColumn("stored_valid_from", F.lit(None).cast("timestamp_ntz")) if with_start else out
    aggs = [F.max(spec.VERSION).alias("stored_version")]
    if with_start:
        aggs.append(F.max(spec.VALID_FROM).alias("stored_valid_from"))
    return df.join(target.groupBy(*keys).agg(*aggs), keys, "left")
