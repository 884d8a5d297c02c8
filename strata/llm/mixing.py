"""Mixing sources to target weights by thresholds on a hash, without sorting documents.

Each source gets a budget of words. Its documents carry a fixed hash, and the
mix takes those below the source's threshold. Thresholds come from histograms:
words are summed by source and leading hash digits, the bucket in which the
running sum crosses the budget is found, and only that bucket is split further
by the next digits. A smaller budget takes a subset of what a larger one takes,
and reruns agree. A budget above the source's size takes whole extra copies
first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.sources.workspace import Workspace

#: Weights of the sources in code point order, repeating; null comes last.
WEIGHTS = (3, 1, 2)
#: Words of the mix as a share of all words.
SHARE = 1.5
#: Times that a document is taken at most.
MOST_COPIES = 2
#: Hash digits of 12 bits, read from the top; three tell apart more documents than a source holds.
DIGIT_BITS = 12
DIGITS = 3


def word_count(text: Column) -> Column:
    """Words between blanks and the controls tab to carriage return; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(
    sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, most: float = MOST_COPIES
) -> DataFrame:
    """Targets of sources (`source`, `source_size`): shares by weight, none above `most` times its size.

    What a limit cuts off goes to the other sources by weight. Ordered by the
    ratio of limit to weight, the limited sources come first; assuming that
    all before a row are limited gives a level of words per weight, and the
    largest of these levels is the one that holds. The windows run over one
    row for each source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.row_number().over(by_name) - 1) % len(weights) + 1)
    by_ratio = Window.orderBy("_ratio", F.col("source").asc_nulls_last())
    before, rest = (
        by_ratio.rowsBetween(Window.unboundedPreceding, -1),
        by_ratio.rowsBetween(0, Window.unboundedFollowing),
    )
    every = Window.partitionBy()
    return (
        sizes.withColumn("_weight", weight)
        .withColumn("_limit", F.col("source_size") * F.lit(float(most)))
        .withColumn("_ratio", F.col("_limit") / F.col("_weight"))
        .withColumn("_left", F.sum("source_size").over(every) * F.lit(share) - F.coalesce(F.sum("_limit").over(before), F.lit(0.0)))
        .withColumn("_level", F.col("_left") / F.sum("_weight").over(rest))
        .withColumn("target", F.least("_limit", F.col("_weight") * F.max("_level").over(every)))
        .select("source", "source_size", "target")
    )


def mix_thresholds(sized: DataFrame, targets: DataFrame, ws: Workspace) -> DataFrame:
    """For each source: `copies` taken of every document, and the `threshold` below which one more is taken.

    `sized` has `source`, `size` and `hash`. Where the last bucket holds the
    budget's end, it is taken if that comes nearer to the budget.
    """
    copies = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("int")
    found = targets.withColumn("copies", copies).select(
        "source", "source_size", "target", "copies",
        (F.col("target") - F.col("copies") * F.col("source_size")).alias("_rest"), F.lit(0).cast("long").alias("threshold"),
    )
    found = ws.write(found, "targets")
    for k in range(1, DIGITS + 1):
        bound = found.where(F.col("_rest") > 0).select(F.col("source").alias("_of"), "_rest", F.col("threshold").alias("_prefix"))
        bucket = leading_digits(F.col("hash"), k)
        inside = sized.join(
            bound, F.col("source").eqNullSafe(F.col("_of")) & (F.shiftright(bucket, DIGIT_BITS) == F.col("_prefix"))
        )
        sums = inside.groupBy("_of", "_rest", bucket.alias("_bucket")).agg(F.sum("size").alias("_words"))
        upto = F.sum("_words").over(Window.partitionBy("_of").orderBy("_bucket"))
        crossing = (
            sums.withColumn("_upto", upto)
            .where((F.col("_upto") >= F.col("_rest")) & (F.col("_upto") - F.col("_words") < F.col("_rest")))
            .select("_of", "_bucket", "_words", (F.col("_rest") - F.col("_upto") + F.col("_words")).alias("_still"))
        )
        next_prefix = F.coalesce("_bucket", F.shiftleft("threshold", DIGIT_BITS))
        if k == DIGITS:
            next_prefix += F.when(F.col("_still") * 2 > F.col("_words"), 1).otherwise(0)
        found = found.join(crossing, F.col("source").eqNullSafe(F.col("_of")), "left").select(
            "source", "source_size", "target", "copies",
            F.coalesce("_still", F.lit(0.0)).alias("_rest"), next_prefix.cast("long").alias("threshold"),
        )
        found = ws.write(found, f"thresholds_{k}")
    return found.drop("_rest")


def leading_digits(value: Column, digits: int) -> Column:
    """The first digits of a 64-bit hash as a whole number from 0."""
    return F.shiftrightunsigned(value, 64 - DIGIT_BITS * digits)


def source_shares(
    docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, most: int = MOST_COPIES
) -> DataFrame:
    """For each source: `source_size`, `target`, and which of its documents the mix takes (`copies`, `threshold`).

    Sizes, sums and thresholds are found on narrow stored rows; texts are not shuffled.
    """
    ws = Workspace(docs.sparkSession, "mix")
    key = F.xxhash64("doc_id", "text")
    sized = ws.write(docs.select("source", word_count(F.col("text")).alias("size"), key.alias("hash")), "sizes")
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most)
    return ws.keep(mix_thresholds(sized, targets, ws), "shares")


def _with_shares(docs: DataFrame, shares: DataFrame) -> tuple[DataFrame, Column]:
    """The documents beside their source's shares (all named with a leading `_share_`), and the copies taken of each."""
    found = shares.select([F.col(c).alias(f"_share_{c}") for c in shares.columns])
    more = leading_digits(F.xxhash64(docs["doc_id"], docs["text"]), DIGITS) < F.col("_share_threshold")
    return docs.join(found, docs["source"].eqNullSafe(F.col("_share_source"))), F.col("_share_copies") + more.cast("int")


def mix_sources(
    docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, most: int = MOST_COPIES
) -> DataFrame:
    """Add `size`, `source_size`, `target` and `copies` (0 to `most`) to documents; columns of these names give way.

    A document's size is its words; null and blank texts have none and are
    taken as often as their hash says, which adds no words. Null is a source.
    Rows equal in doc_id and text are taken alike.
    """
    joined, copies = _with_shares(docs, source_shares(docs, weights, share, most))
    return joined.select(
        *[docs[f"`{c}`"] for c in docs.columns if c not in ("size", "source_size", "target", "copies")],
        word_count(docs["text"]).alias("size"), F.col("_share_source_size").alias("source_size"),
        F.col("_share_target").alias("target"), copies.alias("copies"),
    )


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The documents, unchanged, as often as the mix takes them: one taken twice has two rows."""
    joined, copies = _with_shares(docs, source_shares(docs))
    often = joined.where(copies > 0).withColumn("_share_copy", F.explode(F.sequence(F.lit(1), copies)))
    return often.select(*[docs[f"`{c}`"] for c in docs.columns])


def source_mixture(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words that the weighted mix takes of every document, with its source's size and target."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "source", "text")
    mixed = mix_sources(docs)
    return mixed.select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies"
    )
