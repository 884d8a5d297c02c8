"""Correcting stored tables: groups of rows are rebuilt, everything else keeps its values and stamps."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata import spec
from strata.functions.times import ts_lit


def correct_rows(stored: DataFrame, rebuilt: DataFrame, groups: DataFrame, keys: Sequence[str], columns: Sequence[str],
                 run_ts: _dt.datetime) -> DataFrame:
    """Next state of a table of which some groups were rebuilt, with an ``action`` column.

    `groups` lists the groups (columns that are part of the table), `rebuilt`
    what they should hold. A stored row of theirs is a ``delete`` if its key is
    gone, an ``update`` if any of `columns` differs (null equals null) and a
    ``keep`` otherwise, with its stamps as they are. Rebuilt keys that the table
    lacks are inserts. Deleted rows are part of the result, so it also records
    what was taken out. All other columns of an updated row come from `rebuilt`.
    """
    keys, by = list(keys), groups.columns
    stamps = [c for c in (spec.CREATED_AT, spec.UPDATED_AT) if c in stored.columns]
    values = [c for c in stored.columns if c not in keys and c not in stamps]
    state = F.struct(*columns) if columns else F.lit(None)
    run = ts_lit(run_ts)
    untouched = stored.join(groups, by, "left_anti").withColumn(spec.ACTION, F.lit(spec.KEEP))
    old = stored.join(groups, by, "left_semi").select(*keys, *stamps, state.alias("_state"), F.struct(*values).alias("_old"))
    new = rebuilt.select(*keys, state.alias("_new_state"), F.struct(*values).alias("_new"))
    both = old.join(new, keys, "full_outer")
    action = (
        F.when(F.col("_new").isNull(), F.lit(spec.DELETE)).when(F.col("_old").isNull(), F.lit(spec.INSERT))
        .when(~F.col("_state").eqNullSafe(F.col("_new_state")), F.lit(spec.UPDATE)).otherwise(F.lit(spec.KEEP))
    )
    both = both.withColumn(spec.ACTION, action)
    changed = F.col(spec.ACTION).isin(spec.INSERT, spec.UPDATE)
    row = F.when(changed, F.col("_new")).otherwise(F.col("_old"))
    fresh = {spec.CREATED_AT: F.col(spec.ACTION) == spec.INSERT, spec.UPDATED_AT: changed}
    both = both.select(
        *keys, *[row[c].alias(c) for c in values],
        *[F.when(fresh[c], run).otherwise(F.col(c)).alias(c) for c in stamps], spec.ACTION,
    )
    return untouched.unionByName(both)
