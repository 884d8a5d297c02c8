"""Scans, schema conformance and the writers that store warehouse tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def scan(spark: SparkSession, name_or_path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a catalog table or view by name, or a Parquet path.

    A declared schema is applied when given, so nothing is inferred.
    """
    if "/" in name_or_path or name_or_path.endswith(".parquet"):
        reader = spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(name_or_path)
    df = spark.read.table(name_or_path)
    return conform(df, schema) if schema is not None else df


def read_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def conform(
    df: DataFrame,
    schema: T.StructType,
    not_null: Iterable[str] | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Give rows the declared column order and types.

    With `strict`, a null in a NOT NULL column (declared by the schema or
    listed in `not_null`) fails the job; Parquet tables do not enforce it.
    Use :func:`strata.operators.audit.quarantine` to split such rows off
    instead of failing.
    """
    required = set(not_null or ()) | {f.name for f in schema.fields if not f.nullable}
    cols: list[Column] = []
    for f in schema.fields:
        c = F.col(f.name).cast(f.dataType)
        if strict and f.name in required:
            c = F.when(c.isNull(), F.raise_error(F.lit(f"null in NOT NULL column {f.name}"))).otherwise(c)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def append_rows(df: DataFrame, path: str, columns: list[str] | None = None) -> None:
    """INSERT ... SELECT by column name: append `df` to the table at `path`."""
    if columns is not None:
        df = df.select(*columns)
    df.write.mode("append").parquet(path)


def replace_rows(df: DataFrame, path: str) -> None:
    """Empty the table at `path` and write `df` in its place."""
    df.write.mode("overwrite").parquet(path)


def publish_view(
    df: DataFrame,
    name: str,
    mapping: dict[str, Column | str] | None = None,
    where: Column | str | None = None,
    distinct: bool = False,
) -> DataFrame:
    """Register a mapped, filtered and optionally distinct view under `name`.

    An existing view of the same name is replaced. Returns the view's rows.
    """
    if where is not None:
        df = df.where(where)
    if mapping is not None:
        df = df.select(*[(F.expr(v) if isinstance(v, str) else v).alias(k) for k, v in mapping.items()])
    if distinct:
        df = df.distinct()
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def virtual_layer(loader, name: str, *args, **kwargs) -> DataFrame:
    """Publish a layer (stage, hub, link, satellite, dimension or fact) as a view.

    The loader runs against an empty target, so the view shows what a load
    into an empty table would store; a trailing ``action`` column is dropped.
    """
    df = loader(*args, **kwargs)
    if "action" in df.columns:
        df = df.drop("action")
    return publish_view(df, name)
