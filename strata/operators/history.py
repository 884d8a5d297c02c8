"""Type 2 history ("SCD 2"): one version per change with closed validity intervals.

:func:`load_history` applies any number of pending load times in one pass,
with the same number of Spark jobs however many load times it covers:

1. keep incoming rows at or after the history's newest load time, one per
   (key, load time);
2. add each key's current row as a seed, ordered before its incoming rows;
3. drop incoming rows whose change hash equals the previous row's;
4. number versions on from the seed's version, or from 1;
5. a new key's first version starts at `first_from`, later ones at their load
   time; the seed keeps its start;
6. each version ends one tick before the next one starts; the last is current;
7. closed versions pass through untouched.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata import spec
from strata.functions.times import minus_tick, ts_lit
from strata.operators.ranking import number_rows
from strata.operators.sequence import has_hot_groups, latest_per_group, neighbors
from strata.operators.stage import target_mark


def pending_batches(stage: DataFrame, hist: DataFrame | None) -> DataFrame:
    """Distinct load times at or after the history's newest, ascending.

    Returns ``batch_no`` (from 1), ``load_ts`` and ``rows`` (input rows with
    that load time, repeats included).
    """
    mark = target_mark(hist)
    batches = (
        stage.where(F.col(spec.LOAD_TS) >= ts_lit(mark))
        .groupBy(spec.LOAD_TS)
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    return number_rows(batches, [spec.LOAD_TS], "batch_no").select("batch_no", spec.LOAD_TS, "rows")


def history_rows(stage: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per (key, load time); the highest sequence number wins a tie."""
    tie = [F.col(spec.SEQ_NO).desc_nulls_last()] if spec.SEQ_NO in stage.columns else []
    tie.append(F.col(spec.CHANGE_HASH).desc())
    return latest_per_group(stage, [*keys, spec.LOAD_TS], tie)


def change_flags(df: DataFrame, keys: Sequence[str], hash_col: str = spec.CHANGE_HASH) -> DataFrame:
    """Per key in load-time order: did the hash change, did the load time change."""
    n = neighbors(df, keys, [spec.LOAD_TS], prev=[hash_col, spec.LOAD_TS], number="_n", prev_prefix="_p_")
    first = F.col("_n") == 1
    return n.withColumns(
        {
            "hash_changed": first | ~F.col(hash_col).eqNullSafe(F.col(f"_p_{hash_col}")),
            "time_changed": first | (F.col(spec.LOAD_TS) != F.col(f"_p_{spec.LOAD_TS}")),
        }
    ).drop("_n", f"_p_{hash_col}", f"_p_{spec.LOAD_TS}")


def differs_from_current(df: DataFrame, hist: DataFrame, keys: Sequence[str], hash_col: str = spec.CHANGE_HASH) -> DataFrame:
    """Incoming rows that differ from their key's current version (or are new)."""
    current = hist.where(F.col(spec.IS_CURRENT)).select(*keys, F.col(hash_col).alias("_cur_hash"))
    return df.join(current, list(keys), "left").where(
        ~F.col(hash_col).eqNullSafe(F.col("_cur_hash"))
    ).drop("_cur_hash")


def history_current(hist: DataFrame, predicate: Column | str | None = None, distinct: bool = False) -> DataFrame:
    """Current versions, with an optional extra filter; the current filter always applies."""
    out = hist.where(F.col(spec.IS_CURRENT))
    if predicate is not None:
        out = out.where(predicate)
    return out.distinct() if distinct else out


def load_history(
    stage: DataFrame,
    hist: DataFrame | None,
    keys: Sequence[str],
    payload: Sequence[str],
    run_ts: _dt.datetime,
    *,
    first_from: _dt.datetime = spec.MIN_TS,
    hash_col: str = spec.CHANGE_HASH,
    mark: _dt.datetime | None = None,
) -> DataFrame:
    """Next state of a type 2 history, with an ``action`` column.

    `stage` holds ``load_ts``, the change hash, `keys` and `payload`. `hist`
    may be the whole history or just its current rows (of the keys the stage
    touches, say); rows it does not hold are not touched. Incoming rows older
    than the history's newest load time are ignored: pass that time as `mark`
    when `hist` is not the whole history. Actions: ``insert`` (new version),
    ``expire`` (a current version closed by this load), ``keep``.
    """
    keys = list(keys)
    cols = [*keys, spec.LOAD_TS, hash_col, *payload]
    run = ts_lit(run_ts)
    split = has_hot_groups(stage, keys)
    incoming = history_rows(stage, keys)
    if mark is None and hist is not None:
        mark = target_mark(hist)
    if mark is not None:
        incoming = incoming.where(F.col(spec.LOAD_TS) >= ts_lit(mark))
    incoming = incoming.select(*cols)
    stamps = [spec.VERSION, spec.VALID_FROM, spec.CREATED_AT, spec.UPDATED_AT]
    if hist is None:
        rows = incoming.withColumns(
            {
                "_seed": F.lit(False),
                "_base": F.lit(0),
                spec.VERSION: F.lit(None).cast("int"),
                spec.VALID_FROM: F.lit(None).cast("timestamp_ntz"),
                spec.CREATED_AT: F.lit(None).cast("timestamp_ntz"),
                spec.UPDATED_AT: F.lit(None).cast("timestamp_ntz"),
            }
        )
        closed = None
    else:
        current = hist.where(F.col(spec.IS_CURRENT))
        closed = hist.where(~F.col(spec.IS_CURRENT))
        seeds = current.select(*cols, *stamps).withColumns(
            {"_seed": F.lit(True), "_base": F.col(spec.VERSION) - 1}
        )
        bases = current.select(*keys, (F.col(spec.VERSION) - 1).alias("_base"))
        news = (
            incoming.join(bases, keys, "left")
            .withColumn("_base", F.coalesce(F.col("_base"), F.lit(0)))
            .withColumns({c: F.lit(None).cast(seeds.schema[c].dataType) for c in stamps})
            .withColumn("_seed", F.lit(False))
        )
        rows = seeds.unionByName(news)
    rows = rows.withColumn("_rank", F.when(F.col("_seed"), 0).otherwise(1))
    order = [spec.LOAD_TS, "_rank"]
    flagged = neighbors(rows, keys, order, prev=[hash_col], number="_i", prev_prefix="_p_", split=split)
    kept = flagged.where(F.col("_seed") | (F.col("_i") == 1) | ~F.col(hash_col).eqNullSafe(F.col(f"_p_{hash_col}")))
    kept = kept.drop("_i", f"_p_{hash_col}")
    numbered = neighbors(kept, keys, order, next=[spec.LOAD_TS], number="_k", next_prefix="_n_", split=split)
    nxt = F.col(f"_n_{spec.LOAD_TS}")
    seed = F.col("_seed")
    out = numbered.withColumns(
        {
            spec.VERSION: F.when(seed, F.col(spec.VERSION)).otherwise(F.col("_base") + F.col("_k")).cast("int"),
            spec.VALID_FROM: F.when(seed, F.col(spec.VALID_FROM))
            .when(F.col("_k") == 1, ts_lit(first_from))
            .otherwise(F.col(spec.LOAD_TS)),
            spec.VALID_TO: F.coalesce(minus_tick(nxt), ts_lit(spec.MAX_TS)),
            spec.IS_CURRENT: nxt.isNull(),
            spec.CREATED_AT: F.when(seed, F.col(spec.CREATED_AT)).otherwise(run),
            spec.UPDATED_AT: F.when(seed & nxt.isNull(), F.col(spec.UPDATED_AT)).otherwise(run),
            spec.ACTION: F.when(~seed, F.lit(spec.INSERT))
            .when(nxt.isNotNull(), F.lit(spec.EXPIRE))
            .otherwise(F.lit(spec.KEEP)),
        }
    )
    result_cols = [*keys, spec.VERSION, spec.VALID_FROM, spec.VALID_TO, spec.IS_CURRENT, spec.LOAD_TS, hash_col,
                   *payload, spec.CREATED_AT, spec.UPDATED_AT, spec.ACTION]
    out = out.select(*result_cols)
    if closed is not None:
        out = out.unionByName(closed.withColumn(spec.ACTION, F.lit(spec.KEEP)).select(*result_cols))
    return out


def expire_versions(batch: DataFrame, hist: DataFrame, keys: Sequence[str], run_ts: _dt.datetime,
                    hash_col: str = spec.CHANGE_HASH) -> DataFrame:
    """Current versions that a batch of changed rows closes, with their new end.

    `batch` holds at most one row per key (one load time). A current version
    whose key has a differing incoming row ends one tick before that row's
    load time and is no longer current.
    """
    changed = differs_from_current(batch, hist, keys, hash_col).select(*keys, F.col(spec.LOAD_TS).alias("_next"))
    return (
        hist.where(F.col(spec.IS_CURRENT))
        .join(changed, list(keys), "inner")
        .withColumns(
            {
                spec.VALID_TO: minus_tick("_next"),
                spec.IS_CURRENT: F.lit(False),
                spec.UPDATED_AT: ts_lit(run_ts),
            }
        )
        .drop("_next")
    )
