"""Finding benchmark passages in documents, also where single words were replaced.

Spaced-seed hashing: a fixed mask covers a run of words and ignores some of its
positions. Documents and benchmark items are hashed under the same masks at
every word, so a replaced word that falls on an ignored position, or outside
the run, leaves equal hashes. Each hit aligns a document with an item; the
aligned words around it are then compared one by one, and the passage counts if
a long enough stretch agrees in most places.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.rows import split_by_keys
from strata.sources.workspace import Workspace

#: Positions that a seed compares, by the least number of words of an item; those left out may differ.
#: Wherever the replaced words lie that `AGREEMENT` allows, one mask of the item's length misses them all.
MASKS = {
    1: ("1",), 2: ("11",), 3: ("111",), 4: ("1111",), 5: ("111", "1101"), 7: ("11011", "1111"),
    10: ("111011", "1101011", "1110011"), 13: ("11101011", "110100111"),
}
#: Words of the stretch that must agree; shorter items must agree as a whole.
STRETCH = 13
#: Share of equal words in that stretch.
AGREEMENT = 0.8
#: Seeds of the benchmark are broadcast up to this many rows (about 50 MB), counted first; above it they are shuffled.
BROADCAST_SEEDS = 1_000_000


def passage_words(text: Column) -> Column:
    """Words in lower case without punctuation; null gives none."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\s\p{Punct}]+"), "")


def seeds(rows: DataFrame, words: str, keep: list[str], masks: dict[str, Column]) -> DataFrame:
    """Columns `keep`, `at` (index of a run's first word) and `seed` (its hash) for every word and mask.

    Each mask comes with the condition for rows that it is laid on. Texts
    shorter than a mask have no seed under it.
    """
    used = sorted({i for mask in masks for i, on in enumerate(mask) if on == "1"})
    shifted = [F.slice(F.col(words), i + 1, F.size(words)).alias(f"w{i}") for i in used]
    runs = rows.select("*", F.posexplode(F.arrays_zip(*shifted)).alias("at", "run"))
    hashes = [
        F.when(wanted & F.col(f"run.w{len(mask) - 1}").isNotNull(), F.xxhash64(F.lit(mask), *[F.col(f"run.w{i}") for i, on in enumerate(mask) if on == "1"]))
        for mask, wanted in masks.items()
    ]
    return runs.select(*keep, "at", F.explode(F.array(*hashes)).alias("seed")).where(F.col("seed").isNotNull())


def longest_agreement(document: Column, item: Column, shift: Column) -> Column:
    """Most equal words in any stretch of an item laid over a document from word `shift` on."""
    laid = F.transform(item, lambda w, i: F.when(F.get(document, (i + shift).cast("int")) == w, 1).otherwise(0))
    starts = F.sequence(F.lit(1), F.greatest(F.size(laid) - STRETCH + 1, F.lit(1)))
    total = lambda part: F.aggregate(part, F.lit(0), lambda a, b: a + b)
    return F.array_max(F.transform(starts, lambda i: total(F.slice(laid, i, STRETCH))))


def benchmark_matches(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row for each document and benchmark item whose passage it holds.

    Columns: `row_key` (hash of doc_id and text), `doc_id`, `item_id`,
    `item_words`, `start_word` (of the best alignment) and `equal_words` (in
    its best stretch). `docs` needs doc_id and text, `benchmark` item_id and text. Null and empty texts match
    nothing; repeated rows give one result. Each text without an item_id is an
    item of its own. Documents are hashed only under the masks that the lengths
    of the items call for.
    """
    ws = Workspace(docs.sparkSession, "decontaminate")
    items = benchmark.select(F.xxhash64("item_id", "text").alias("item_key"), "item_id", passage_words(F.col("text")).alias("item")).distinct()
    length = F.array_max(F.filter(F.lit(list(MASKS)), lambda n: n <= F.size("item")))
    items = items.withColumn("length", length).where(F.col("length").isNotNull())
    lengths = [r["length"] for r in items.select("length").distinct().collect()] or [STRETCH]  # one row for each entry of MASKS at most
    masks = {mask: F.col("length").isin([n for n in lengths if mask in MASKS[n]]) for n in sorted(lengths) for mask in MASKS[n]}
    known = ws.write(seeds(items, "item", ["item_key"], masks).withColumnRenamed("at", "item_at").distinct(), "seeds")
    if known.count() <= BROADCAST_SEEDS:
        known = F.broadcast(known)
    keyed = lambda rows: rows.select(F.xxhash64("doc_id", "text").alias("row_key"), "doc_id", passage_words(F.col("text")).alias("words"))
    hits = (
        seeds(keyed(docs), "words", ["row_key"], dict.fromkeys(masks, F.lit(True)))
        .join(known, "seed")
        .groupBy("row_key", "item_key")
        .agg(F.collect_set(F.col("at") - F.col("item_at")).alias("shifts"))
    )
    hits = ws.write(hits.join(items, "item_key"), "hits")
    hit_texts, _ = split_by_keys(docs.select("doc_id", "text"), F.xxhash64("doc_id", "text"), hits.select("row_key"))
    laid = F.transform("shifts", lambda shift: F.struct(
        longest_agreement(F.col("words"), F.col("item"), shift).alias("equal_words"), (-shift).alias("before"), F.size("item").alias("item_words")))
    aligned = keyed(hit_texts).join(hits, "row_key").withColumn("laid", F.array_max(laid))
    enough = F.col("laid.equal_words") >= F.lit(AGREEMENT) * F.least(F.size("item"), F.lit(STRETCH))
    best = F.max("laid").alias("best")
    return (
        aligned.where(enough)
        .groupBy("row_key", "doc_id", "item_id", F.when(F.col("item_id").isNull(), F.col("item_key")))
        .agg(best)
        .select("row_key", "doc_id", "item_id", "best.item_words", (-F.col("best.before")).alias("start_word"), "best.equal_words")
    )


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark passage, unchanged."""
    found = benchmark_matches(docs, benchmark).select("row_key").distinct()
    found = Workspace(docs.sparkSession, "decontaminate").write(found, "found")
    return split_by_keys(docs, F.xxhash64(docs["doc_id"], docs["text"]), found)[1]


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that hold a passage of a benchmark item, with the item and the place."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    return benchmark_matches(docs, spark.read.parquet(f"{base_dir}/benchmark.parquet")).drop("row_key")
