"""Rearranging texts so that a model learns to fill in their middle.

A text is cut at two units, where a run of letters counts as one unit and any
other character as one, and its parts are put in an order that shows what
stands before and after the middle first. Cut places are found without
splitting texts into units: the UTF-8 bytes of many texts are read as 64-bit
words, arithmetic on whole words marks the bytes that end a unit, running
counts of the marks lead to a word, and a search inside it to the byte.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.llm.bits import HIGHEST, LOWEST, byte_of
from strata.llm.text import blocks

#: What stands before the prefix, the suffix and the middle. A text that holds one of them stays as it is.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Percent of texts that are rearranged, and of those, percent that begin with the suffix.
REARRANGED = 90
SUFFIX_FIRST = 20
SEED = 1

_LOW7 = ~HIGHEST
_EIGHT = np.uint64(8)
_CUTS = T.StructType().add("units", T.LongType()).add("one", T.IntegerType()).add("two", T.IntegerType())


def unit_ends(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Words over the bytes of a block's texts, with the highest bit set in each byte that ends a unit."""
    padded = np.zeros(len(data) // 8 * 8 + 16, np.uint8)
    padded[: len(data)] = data
    word = padded.view(np.uint64)
    lower = (word | np.uint64(0x20) * LOWEST) & _LOW7
    from_a, past_z = lower + np.uint64(0x80 - ord("a")) * LOWEST, lower + np.uint64(0x80 - ord("z") - 1) * LOWEST
    letter = from_a & ~past_z & ~word & HIGHEST
    inner = word & ~(word << np.uint64(1)) & HIGHEST  # bytes 10xxxxxx go on with a character

    def following(marks: np.ndarray) -> np.ndarray:
        shifted = marks >> _EIGHT
        shifted[:-1] |= marks[1:] << np.uint64(56)
        return shifted

    ends = HIGHEST & ~(letter & following(letter)) & ~following(inner)
    flat = ends.view(np.uint8)
    flat[len(data) :] = 0
    flat[offsets[1:][offsets[1:] > offsets[:-1]] - 1] = 0x80  # a unit ends with its text
    return ends


def cut_places(data: np.ndarray, offsets: np.ndarray, first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, ...]:
    """Units of each text of a block, and the bytes in it before the two cuts, which `first` and `second` draw."""
    ends = unit_ends(data, offsets)
    before = np.zeros(len(ends) + 1, np.int64)
    np.cumsum(np.bitwise_count(ends), out=before[1:])
    place = offsets >> 3
    rank = before[place] + np.bitwise_count(ends[place] & ((np.uint64(1) << ((offsets & 7) * 8).astype(np.uint64)) - np.uint64(1)))
    units = np.diff(rank)

    def cut(after: np.ndarray) -> np.ndarray:
        k = np.maximum(rank[:-1] + after - 1, 0)
        word = np.minimum(np.searchsorted(before, k, "right") - 1, len(ends) - 1)
        byte = word * 8 + byte_of((ends[word] >> np.uint64(7)) * LOWEST, k - before[word])
        return np.where(after > 0, byte + 1 - offsets[:-1], 0)

    a, b = first % (units + 1), second % (units + 1)
    return units, cut(np.minimum(a, b)), cut(np.maximum(a, b))


@F.arrow_udf(_CUTS)
def _cuts(text: pa.Array, first: pa.Array, second: pa.Array) -> pa.Array:
    draws = [x.to_numpy(zero_copy_only=False) for x in (first, second)]
    found = [np.zeros((3, 0), np.int64)]
    for block in blocks(text):
        own = slice(block.first, block.first + len(block.offsets) - 1)
        found.append(np.stack(cut_places(block.data, block.offsets, draws[0][own], draws[1][own])))
    units, one, two = np.concatenate(found, 1)
    return pa.StructArray.from_arrays([pa.array(units), pa.array(one, pa.int32()), pa.array(two, pa.int32())], ["units", "one", "two"])


def fill_in_middle(
    docs: DataFrame, seed: int = SEED, rearranged: int = REARRANGED, suffix_first: int = SUFFIX_FIRST, result: str = "infill"
) -> DataFrame:
    """Add the struct `result` to documents: `units`, `form`, `prefix_chars`, `middle_chars` and `output`.

    `docs` needs doc_id and text; a column that has the name of `result` gives
    way to it, all others stay. `form` is `psm` (prefix, suffix, middle), `spm` (suffix, prefix, middle) or
    `plain`: the text itself, with null for the two lengths. Empty texts and
    texts that hold a marker are plain; null counts as an empty text. What is
    drawn depends on `seed` and doc_id alone (null as an empty id), so repeated
    rows and reruns agree. Texts are worked on whole and are not shuffled.
    """
    text = F.coalesce(docs["text"], F.lit(""))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(docs["doc_id"].cast("string"), F.lit(""))), 256)
    draw = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    plain = (text == "") | text.contains(PREFIX) | text.contains(SUFFIX) | text.contains(MIDDLE) | (draw[2] % 100 >= rearranged)
    form = F.when(plain, "plain").when(draw[3] % 100 < suffix_first, "spm").otherwise("psm")
    kept = [docs[f"`{c}`"] for c in docs.columns if c != result]
    cut = docs.select(*kept, F.struct(text.alias("text"), form.alias("form"), _cuts(text, draw[0], draw[1]).alias("at")).alias(result))

    whole, form, at = F.col(f"`{result}`.text"), F.col(f"`{result}`.form"), F.col(f"`{result}`.at")
    part = lambda start, size: F.substring(whole.cast("binary"), start + 1, size).cast("string")
    prefix, middle = part(F.lit(0), at["one"]), part(at["one"], at["two"] - at["one"])
    suffix = part(at["two"], F.octet_length(whole) - at["two"])
    output = (
        F.when(form == "psm", F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
        .when(form == "spm", F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle))
        .otherwise(whole)
    )
    chars = lambda piece: F.when(form != "plain", F.length(piece)).cast("long")
    return cut.withColumn(result, F.struct(
        at["units"].alias("units"), form.alias("form"), chars(prefix).alias("prefix_chars"), chars(middle).alias("middle_chars"), output.alias("output"),
    ))


def original_text(output: Column, form: Column) -> Column:
    """The text that an output of `fill_in_middle` was made from."""
    head, middle = F.substring_index(output, MIDDLE, 1), F.substring_index(output, MIDDLE, -1)
    before = lambda marker: F.substring(F.substring_index(head, marker, 1), len(marker) + 1, 1 << 30)
    after = lambda marker: F.substring_index(head, marker, -1)
    return (
        F.when(form == "psm", F.concat(before(SUFFIX), middle, after(SUFFIX)))
        .when(form == "spm", F.concat(after(PREFIX), middle, before(PREFIX)))
        .otherwise(output)
    )


def document_infilling(spark: SparkSession, base_dir: str) -> DataFrame:
    """How every document is rearranged, with digests of the result and of the text restored from it."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    done = fill_in_middle(docs)
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return done.select(
        "doc_id", F.col("infill.units").alias("n"), "infill.form", "infill.prefix_chars", "infill.middle_chars",
        digest(F.col("infill.output")).alias("output_sha256"),
        digest(original_text(F.col("infill.output"), F.col("infill.form"))).alias("restored_sha256"),
    )
