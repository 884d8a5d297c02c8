"""Training shards that all hold the corpus' mixture of sources.

Proportional stratified interleaving: rows are shuffled by a seeded hash within
each source and ranked there; the rank as a fraction of the source's row count
spreads every source evenly over the interval 0 to 1; sorted by that fraction
and cut into equal runs, the table gives shards whose row counts differ by one
at most and whose sources have the proportions of the whole table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.operators.ranking import number_rows
from strata.sources.workspace import Workspace

SHARDS = 40
SEED = 2011
#: Bytes that a shard's file holds for a row besides its text.
ROW_BYTES = 16


def interleave(rows: DataFrame, shards: int = SHARDS, seed: int = SEED, source: str = "source") -> DataFrame:
    """Add `shard` (int, from 0) and `slot` (long, gapless from 0 in each shard) to narrow rows.

    The columns of `rows` besides `source` identify a row: their hash orders
    it, and rows equal in all of them are interchangeable. Null is a source of
    its own. An empty table gives an empty table. Both sorts are range
    partitioned, so neither a large source nor a large shard meets in a task.
    """
    ws = Workspace(rows.sparkSession, "interleave")
    names = rows.columns
    shuffled = rows.withColumn("_mix", F.xxhash64(F.lit(seed), *[F.col(f"`{c}`") for c in names]))
    ranked = number_rows(shuffled.withColumn("_source", F.col(source)), ["_source", "_mix"], "_at", start=0)
    counts = ranked.groupBy("_source").agg(F.count(F.lit(1)).alias("_rows"), F.min("_at").alias("_first"))
    # A start of its own for each source keeps many small sources apart.
    offset = F.pmod(F.xxhash64(F.lit(seed), "_source"), F.lit(1 << 20)) / F.lit(float(1 << 20))
    counts = ws.write(counts.select(F.col("_source").alias("_of"), "_rows", "_first", offset.alias("_offset")), "counts")
    total = counts.agg(F.coalesce(F.sum("_rows"), F.lit(0))).first()[0]
    spread = ranked.join(counts, F.col("_source").eqNullSafe(F.col("_of"))).withColumn(
        "_fraction", (F.col("_at") - F.col("_first") + F.col("_offset")) / F.col("_rows")
    )
    placed = number_rows(spread.select(*names, "_fraction", "_mix"), ["_fraction", "_mix"], "_place", start=0)
    # Shard s holds the places from ceil(s * total / shards) on.
    shard = F.expr(f"(_place * {shards}L) div {max(total, 1)}L")
    first = F.expr(f"((shard * {total}L) + {shards - 1}L) div {shards}L")
    return (
        placed.withColumn("shard", shard.cast("int"))
        .withColumn("slot", (F.col("_place") - first).cast("long"))
        .select(*names, "shard", "slot")
    )


def row_facts(text: Column) -> tuple[Column, Column]:
    """A row's size in a shard (bytes of the text plus overhead) and its text's CRC-32; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    return (F.octet_length(text) + F.lit(ROW_BYTES)).cast("long"), F.crc32(text)


def shard_documents(docs: DataFrame, shards: int = SHARDS, seed: int = SEED) -> DataFrame:
    """The documents, whole, with `shard` and `slot`; columns of these names give way.

    Places are found on narrow rows; texts move once, to meet them. Rows equal
    in all columns are interchangeable: one of them meets all their places.
    """
    names = [c for c in docs.columns if c not in ("shard", "slot")]
    row_key = F.xxhash64(*[F.col(f"`{c}`") for c in names])
    places = interleave(docs.select("source", row_key.alias("_row_key")), shards, seed).drop("source")
    places = places.select(F.col("_row_key").alias("_placed"), F.col("shard").alias("_shard"), F.col("slot").alias("_slot"))
    again = F.row_number().over(Window.partitionBy("_row_key").orderBy("_row_key"))
    texts = docs.select(*names, row_key.alias("_row_key")).withColumn("_again", again).where(F.col("_again") == 1)
    placed = texts.join(places, F.col("_row_key") == F.col("_placed"))
    return placed.select(*[F.col(f"`{c}`") for c in names], F.col("_shard").alias("shard"), F.col("_slot").alias("slot"))


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shard, slot, size and checksum of every document; shards differ by one row at most."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    size, crc = row_facts(F.col("text"))
    rows = docs.select("doc_id", "source", size.alias("size"), crc.alias("text_crc32"))
    return interleave(rows).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "source",
    )
