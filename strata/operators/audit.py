"""Data audits and load metrics, computed as distributed aggregations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata import spec
from strata.functions.keys import change_hash_of

ACTIONS = (spec.INSERT, spec.UPDATE, spec.KEEP, spec.DELETE)


def audit_not_null(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per column: rows where it is null, and rows where text is empty after trimming."""
    aggs = []
    for c in cols:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"{c}__nulls"))
        if isinstance(df.schema[c].dataType, T.StringType):
            aggs.append(F.count_if(F.trim(F.col(c)) == "").alias(f"{c}__blanks"))
        else:
            aggs.append(F.lit(0).cast("long").alias(f"{c}__blanks"))
    wide = df.agg(*aggs)
    stack = ", ".join(f"'{c}', `{c}__nulls`, `{c}__blanks`" for c in cols)
    return wide.selectExpr(f"stack({len(cols)}, {stack}) as (column_name, nulls, blanks)")


def audit_unique_keys(df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]) -> DataFrame:
    """Keys delivered more than once: rows, distinct full rows, distinct versions.

    Distinct counts treat nulls as equal to each other.
    """
    every = F.struct(*[F.col(c) for c in df.columns])
    version = F.struct(*[F.col(c) for c in version_cols])
    return (
        df.groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct(every).alias("distinct_rows"),
            F.count_distinct(version).alias("versions"),
        )
        .where(F.col("rows") > 1)
    )


def audit_change_hash(df: DataFrame, payload: Sequence[str], hash_col: str = spec.CHANGE_HASH) -> DataFrame:
    """Recompute the change hash from the stored payload and count mismatches.

    Rows with the zero hash (unknown members, placeholders) are skipped.
    """
    recomputed = change_hash_of(df, payload)
    skip = F.col(hash_col) == F.lit(spec.ZERO_HASH)
    return df.agg(
        F.count_if(~skip).alias("rows_checked"),
        F.count_if(~skip & ~F.col(hash_col).eqNullSafe(recomputed)).alias("mismatches"),
        F.count_if(skip).alias("skipped"),
    )


def load_summary(result: DataFrame, actions: Sequence[str] = ACTIONS, action_col: str = spec.ACTION) -> DataFrame:
    """Rows per action of a load, every listed action present even at zero."""
    counts = result.groupBy(action_col).agg(F.count(F.lit(1)).alias("rows"))
    spark = result.sparkSession
    names = spark.createDataFrame([(a,) for a in actions], f"{action_col} string")
    return names.join(counts, action_col, "left").select(
        F.col(action_col).alias("action"), F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows")
    )


def quarantine(df: DataFrame, schema: T.StructType, not_null: Sequence[str],
               rules: Sequence[tuple[str, Column]] = ()) -> DataFrame:
    """Conform rows to `schema` and mark each as valid or with its first failed rule.

    Null checks run in declared column order (the reason is the column name),
    then each (reason, failing condition) of `rules` in order.
    """
    cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]
    conformed = df.select(*cols)
    reason: Column = F.lit(None).cast("string")
    checks = [(f.name, F.col(f.name).isNull()) for f in schema.fields if f.name in not_null]
    checks += list(rules)
    for name, failed in reversed(checks):
        reason = F.when(failed, F.lit(name)).otherwise(reason)
    return conformed.withColumn("reason", reason).withColumn("is_valid", F.col("reason").isNull()).select(
        *[f.name for f in schema.fields], "is_valid", "reason"
    )


def duplicate_rows(df: DataFrame, delivery_col: str = spec.SRC_LOAD) -> DataFrame:
    """Exact repeats: rows, distinct rows, repeated rows and deliveries holding a repeat.

    Groups of copies are counted with partial aggregation, so a delivery
    loaded many times does not gather in one task.
    """
    copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return copies.agg(
        F.sum("_copies").cast("long").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_distinct(F.when(F.col("_copies") > 1, F.col(delivery_col))).alias("deliveries_affected"),
    ).withColumn("repeated_rows", F.col("rows") - F.col("distinct_rows"))


def audit_history(hist: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Invariants of a type 2 history, as violation counts (all zero when sound).

    One row: ``keys``, ``rows``, ``current_violations`` (keys without exactly
    one current version), ``version_gaps`` (versions that do not follow their
    predecessor by one, or a first version other than 1) and
    ``interval_breaks`` (a version that does not start one tick after its
    predecessor ends, or ends before it starts).
    """
    from strata.functions.times import plus_micros
    from strata.operators.sequence import neighbors

    keys = list(keys)
    n = neighbors(hist, keys, [spec.VERSION], prev=[spec.VERSION, spec.VALID_TO], prev_prefix="_p_")
    first = F.col(f"_p_{spec.VERSION}").isNull()
    gap = F.when(first, F.col(spec.VERSION) != 1).otherwise(F.col(spec.VERSION) != F.col(f"_p_{spec.VERSION}") + 1)
    broken = (F.col(spec.VALID_TO) < F.col(spec.VALID_FROM)) | (
        ~first & (F.col(spec.VALID_FROM) != plus_micros(f"_p_{spec.VALID_TO}", 1))
    )
    per_key = n.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(F.col(spec.IS_CURRENT)).alias("_current"),
        F.count_if(gap).alias("_gaps"),
        F.count_if(broken).alias("_breaks"),
    )
    return per_key.agg(
        F.count(F.lit(1)).alias("keys"),
        F.sum("_rows").cast("long").alias("rows"),
        F.count_if(F.col("_current") != 1).alias("current_violations"),
        F.sum("_gaps").cast("long").alias("version_gaps"),
        F.sum("_breaks").cast("long").alias("interval_breaks"),
    )
