"""Star schema: type 1 dimensions with surrogate keys, placeholders and facts.

Dimension and fact loaders return the target's next state with an ``action``
column (``insert``, ``update``, ``replace``, ``keep``). New dimension members
get the stored highest key (at least 0) plus their rank by business key, a
rule that is repeatable and needs no identity column.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata import spec
from strata.functions.times import ts_lit
from strata.operators.ranking import number_rows


def stored_max_key(dim: DataFrame | None, key_col: str) -> int:
    """Highest surrogate stored, at least 0."""
    if dim is None:
        return 0
    value = dim.agg(F.max(key_col)).first()[0]
    return max(int(value or 0), 0)


def assign_surrogates(new: DataFrame, keys: Sequence[str], key_col: str, base: int) -> DataFrame:
    """Give new members `base` + their rank by business key (ascending)."""
    numbered = number_rows(new, keys, "_rank")
    return numbered.withColumn(key_col, (F.lit(base) + F.col("_rank")).cast("long")).drop("_rank")


def keep_source_surrogates(new: DataFrame, source_col: str, key_col: str) -> DataFrame:
    """Take the surrogate from the source system instead of generating one."""
    return new.withColumn(key_col, F.col(source_col))


def declare(df: DataFrame, zero_values: dict[str, object]) -> DataFrame:
    """Declare attributes NOT NULL by giving the value that members without them hold.

    The value stays with the column, also in a stored table, and the unknown
    member and placeholders take it.
    """
    for name, value in zero_values.items():
        df = df.withMetadata(name, {**df.schema[name].metadata, spec.ZERO_VALUE: value})
    return df


def unknown_member(spark, schema, key_col: str, keys: Sequence[str], run_ts: _dt.datetime,
                   zero_key: int = spec.ZERO_KEY, hash_col: str | None = spec.CHANGE_HASH) -> DataFrame:
    """The zero-key row: business keys '-1', hash zeros, attributes null or their declared value (see `declare`)."""
    values = {}
    for f in schema.fields:
        if f.name == key_col:
            values[f.name] = F.lit(zero_key).cast(f.dataType)
        elif f.name in keys:
            values[f.name] = F.lit(spec.NULL_KEY_TEXT).cast(f.dataType)
        elif f.name == spec.LOAD_TS:
            values[f.name] = ts_lit(spec.MIN_TS).cast(f.dataType)
        elif hash_col and f.name == hash_col:
            values[f.name] = F.lit(spec.ZERO_HASH)
        elif f.name in (spec.CREATED_AT, spec.UPDATED_AT):
            values[f.name] = ts_lit(run_ts)
        else:
            values[f.name] = F.lit(f.metadata.get(spec.ZERO_VALUE)).cast(f.dataType)
    return spark.range(1).select(*[c.alias(n) for n, c in values.items()])


def ensure_unknown_member(dim: DataFrame, key_col: str, keys: Sequence[str], run_ts: _dt.datetime,
                          zero_key: int = spec.ZERO_KEY, hash_col: str | None = spec.CHANGE_HASH) -> DataFrame:
    """`dim` plus the zero-key row if it is missing (as ``insert``)."""
    schema = dim.drop(spec.ACTION).schema if spec.ACTION in dim.columns else dim.schema
    zero = unknown_member(dim.sparkSession, schema, key_col, keys, run_ts, zero_key, hash_col)
    missing = zero.join(dim.select(key_col), key_col, "left_anti").withColumn(spec.ACTION, F.lit(spec.INSERT))
    base = dim if spec.ACTION in dim.columns else dim.withColumn(spec.ACTION, F.lit(spec.KEEP))
    return base.unionByName(missing.select(*base.columns))


def changed_by_hash(df: DataFrame, target: DataFrame, keys: Sequence[str], hash_col: str = spec.CHANGE_HASH) -> DataFrame:
    """Incoming rows whose key is stored with a different change hash."""
    stored = target.select(*keys, F.col(hash_col).alias("_stored_hash"))
    return df.join(stored, list(keys), "inner").where(~F.col(hash_col).eqNullSafe(F.col("_stored_hash"))).drop(
        "_stored_hash"
    )


def changed_by_load_time(df: DataFrame, target: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Incoming rows whose key is stored with a different load time (older ones too)."""
    stored = target.select(*keys, F.col(spec.LOAD_TS).alias("_stored_ts"))
    return df.join(stored, list(keys), "inner").where(F.col(spec.LOAD_TS) != F.col("_stored_ts")).drop("_stored_ts")


def _merge(stage: DataFrame, target: DataFrame, keys: Sequence[str], hash_col: str | None):
    """Full outer join of stage and target on the business key, with a change test."""
    s = stage.alias("s")
    t = target.alias("t")
    cond = [F.col(f"s.{k}") == F.col(f"t.{k}") for k in keys]
    j = s.join(t, cond, "full_outer")
    in_stage = F.col(f"s.{keys[0]}").isNotNull()
    in_target = F.col(f"t.{keys[0]}").isNotNull()
    if hash_col:
        changed = ~F.col(f"s.{hash_col}").eqNullSafe(F.col(f"t.{hash_col}"))
    else:
        changed = F.col(f"s.{spec.LOAD_TS}") != F.col(f"t.{spec.LOAD_TS}")
    return j, in_stage, in_target, changed


def load_dimension(
    stage: DataFrame,
    dim: DataFrame,
    keys: Sequence[str],
    key_col: str,
    attributes: Sequence[str],
    run_ts: _dt.datetime,
    *,
    hash_col: str | None = spec.CHANGE_HASH,
    source_key: str | None = None,
    zero_key: int = spec.ZERO_KEY,
) -> DataFrame:
    """Type 1 dimension load; the next state with an ``action`` column.

    The unknown member is added if missing. A stored member whose change hash
    (or, without a hash, load time) differs is overwritten in place, keeping
    its surrogate and ``created_at``. New members get surrogates (generated,
    or from `source_key`). Nothing is deleted.
    """
    keys = list(keys)
    run = ts_lit(run_ts)
    declared = {f.name: f.metadata[spec.ZERO_VALUE] for f in dim.schema if spec.ZERO_VALUE in f.metadata}
    dim = ensure_unknown_member(dim, key_col, keys, run_ts, zero_key, hash_col)
    payload = [*attributes, spec.LOAD_TS] + ([hash_col] if hash_col else [])
    cols = [key_col, *keys, *payload, spec.CREATED_AT, spec.UPDATED_AT]
    s_cols = [*keys, *payload] + ([source_key] if source_key else [])
    j, in_stage, in_target, changed = _merge(stage.select(*s_cols), dim, keys, hash_col)

    matched = j.where(in_target)
    update = in_stage & changed
    kept = matched.select(
        F.col(f"t.{key_col}").alias(key_col),
        *[F.col(f"t.{k}").alias(k) for k in keys],
        *[F.when(update, F.col(f"s.{c}")).otherwise(F.col(f"t.{c}")).alias(c) for c in payload],
        F.col(f"t.{spec.CREATED_AT}").alias(spec.CREATED_AT),
        F.when(update, run).otherwise(F.col(f"t.{spec.UPDATED_AT}")).alias(spec.UPDATED_AT),
        F.when(update, F.lit(spec.UPDATE)).otherwise(F.col(f"t.{spec.ACTION}")).alias(spec.ACTION),
    )
    new = j.where(~in_target).select(*[F.col(f"s.{c}").alias(c) for c in s_cols])
    if source_key:
        new = keep_source_surrogates(new, source_key, key_col)
    else:
        new = assign_surrogates(new, keys, key_col, stored_max_key(dim.where(F.col(key_col) != zero_key), key_col))
    new = new.withColumns({spec.CREATED_AT: run, spec.UPDATED_AT: run, spec.ACTION: F.lit(spec.INSERT)})
    return declare(kept.unionByName(new.select(*cols, spec.ACTION)), declared)


def infer_members(
    unresolved: DataFrame,
    dim: DataFrame,
    keys: Sequence[str],
    key_col: str,
    run_ts: _dt.datetime,
    hash_col: str | None = spec.CHANGE_HASH,
) -> DataFrame:
    """Placeholder members for business keys that facts name before the dimension has them.

    Each distinct key of `unresolved` that `dim` lacks gets the next surrogate
    (stored highest plus rank by key), load time at the lowest timestamp, a
    zero hash and null attributes, or their declared values. Returns the rows to append to `dim`.
    """
    keys = list(keys)
    present = F.lit(True)
    for k in keys:
        present = present & F.col(k).isNotNull()
    distinct = unresolved.select(*keys).where(present).distinct()
    missing = distinct.join(dim.select(*keys), keys, "left_anti")
    numbered = assign_surrogates(missing, keys, key_col, stored_max_key(dim, key_col))
    fill = {}
    for f in dim.schema.fields:
        if f.name in keys or f.name == key_col or f.name == spec.ACTION:
            continue
        if f.name == spec.LOAD_TS:
            fill[f.name] = ts_lit(spec.MIN_TS)
        elif hash_col and f.name == hash_col:
            fill[f.name] = F.lit(spec.ZERO_HASH)
        elif f.name in (spec.CREATED_AT, spec.UPDATED_AT):
            fill[f.name] = ts_lit(run_ts)
        else:
            fill[f.name] = F.lit(f.metadata.get(spec.ZERO_VALUE)).cast(f.dataType)
    out_cols = [c for c in dim.columns if c != spec.ACTION]
    return numbered.withColumns(fill).select(*out_cols)


def resolve_missing_keys(stage: DataFrame, dim: DataFrame, on: dict[str, str], key_col: str, out: str,
                         run_ts: _dt.datetime, zero_key: int = spec.ZERO_KEY) -> DataFrame:
    """Replace the zero key in `stage` with the member that now exists in `dim`."""
    found = dim.select(*[F.col(d).alias(f"_rk_{s}") for s, d in on.items()], F.col(key_col).alias("_rk_key"))
    cond = [F.col(s) == F.col(f"_rk_{s}") for s in on]
    joined = stage.join(found, cond, "left")
    fix = (F.col(out) == zero_key) & F.col("_rk_key").isNotNull()
    cols = {out: F.when(fix, F.col("_rk_key")).otherwise(F.col(out))}
    if spec.UPDATED_AT in stage.columns:
        cols[spec.UPDATED_AT] = F.when(fix, ts_lit(run_ts)).otherwise(F.col(spec.UPDATED_AT))
    return joined.withColumns(cols).drop(*found.columns)


def upsert_fact(stage: DataFrame, fact: DataFrame | None, keys: Sequence[str], columns: Sequence[str],
                run_ts: _dt.datetime, hash_col: str | None = spec.CHANGE_HASH) -> DataFrame:
    """Keyed fact load: changed rows overwritten in place (``created_at`` kept), new rows inserted."""
    return _fact(stage, fact, keys, columns, run_ts, hash_col, replace=False)


def replace_changed_facts(stage: DataFrame, fact: DataFrame | None, keys: Sequence[str], columns: Sequence[str],
                          run_ts: _dt.datetime, hash_col: str | None = spec.CHANGE_HASH) -> DataFrame:
    """Keyed fact load: changed rows deleted and inserted again with new stamps."""
    return _fact(stage, fact, keys, columns, run_ts, hash_col, replace=True)


def _fact(stage, fact, keys, columns, run_ts, hash_col, replace):
    keys = list(keys)
    run = ts_lit(run_ts)
    payload = [c for c in columns if c not in keys] + ([hash_col] if hash_col else [])
    cols = [*keys, *payload]
    if fact is None:
        return stage.select(*cols).withColumns(
            {spec.CREATED_AT: run, spec.UPDATED_AT: run, spec.ACTION: F.lit(spec.INSERT)}
        )
    j, in_stage, in_target, changed = _merge(stage.select(*cols), fact, keys, hash_col)
    update = in_target & in_stage & changed
    insert = ~in_target
    take = update | insert
    action = (
        F.when(insert, F.lit(spec.INSERT))
        .when(update, F.lit(spec.REPLACE if replace else spec.UPDATE))
        .otherwise(F.lit(spec.KEEP))
    )
    created = F.when(insert | (update if replace else F.lit(False)), run).otherwise(F.col(f"t.{spec.CREATED_AT}"))
    return j.select(
        *[F.coalesce(F.col(f"t.{k}"), F.col(f"s.{k}")).alias(k) for k in keys],
        *[F.when(take, F.col(f"s.{c}")).otherwise(F.col(f"t.{c}")).alias(c) for c in payload],
        created.alias(spec.CREATED_AT),
        F.when(take, run).otherwise(F.col(f"t.{spec.UPDATED_AT}")).alias(spec.UPDATED_AT),
        action.alias(spec.ACTION),
    )


def reload_fact(stage: DataFrame, run_ts: _dt.datetime) -> DataFrame:
    """A fact with no business key: the whole table is replaced, duplicates kept."""
    return stage.withColumn(spec.CREATED_AT, ts_lit(run_ts)).withColumn(spec.UPDATED_AT, ts_lit(run_ts))
