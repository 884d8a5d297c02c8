"""Quality rules: repetition and length, and how much a text reads like trusted ones.

Words and word pairs are hashed. One multinomial is counted over a bounded
sample of trusted documents, another over the whole corpus. A document's score
is the mean log-likelihood ratio of its words and pairs, where the target is an
equal mixture of both multinomials. What the trusted sample lacks has the same
ratio however frequent it is, so the corpus is counted for the sample's words
and pairs alone and yet in full. One threshold holds for all documents: the one
that best tells trusted from distrusted documents that the model has not seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.sampling import labelled_texts
from strata.llm.text import Block, Words, blocks, mix, span_hashes, windows, words

#: Documents read at most of each label, and the bytes that each may have.
LABELLED, LABELLED_BYTES = 8000, 1 << 16
#: Occurrences in the trusted documents from which a word or pair counts as theirs.
LEAST_TIMES = 2
#: What it costs to reject a good document, in bad ones kept.
LOSS = 5
#: Documents need this many words, and at most this percentage of them in repeated runs.
LEAST_WORDS, MOST_REPEATED = 50, 50

_SYMBOLS = np.zeros(256, bool)
_SYMBOLS[list(b"#*$%&|<>")] = True


class Model(NamedTuple):
    """Log-likelihood ratios of hashed words and pairs, in the order of their hashes, and last, of all others."""

    grams: np.ndarray
    ratios: np.ndarray
    #: Mean ratio that a document needs.
    least: float = -np.inf


def grams(found: Words, n_docs: int) -> tuple[np.ndarray, np.ndarray]:
    """Text and hash of each word and each pair of neighbouring words; no pair spans two texts."""
    doc, _, pairs = windows(found, n_docs, 2)
    return np.r_[found.doc, doc], np.r_[found.hash, mix(pairs + np.uint64(1))]


def _places(known: np.ndarray, value: np.ndarray) -> np.ndarray:
    """Where each value is among the sorted known ones; their number if it is not."""
    at = np.searchsorted(known, value)
    return np.where(np.r_[known, known[-1:]][at] == value, at, len(known)) if len(known) else np.zeros(len(value), int)


def gram_counts(column: pa.Array, known: np.ndarray) -> np.ndarray:
    """How often each of the sorted `known` grams occurs in a column of texts, and last, all others."""
    total = np.zeros(len(known) + 1, np.int64)
    for block in blocks(column):
        value = grams(words(block), len(block.offsets) - 1)[1]
        total += np.bincount(_places(known, value), minlength=len(total))
    return total


def _duplicates(doc: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row, whether its text holds its value more than once, and whether it does so earlier."""
    key = mix(value + doc.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(key, kind="stable")
    same = key[order][1:] == key[order][:-1]
    often, earlier = np.zeros(len(key), bool), np.zeros(len(key), bool)
    earlier[order[1:][same]] = True
    often[order[:-1][same]] = True
    return often | earlier, earlier


def facts(block: Block, found: Words) -> dict[str, np.ndarray]:
    """Counts of each text: words, their characters, symbols, repeated lines and words in repeated runs of three."""
    n, data, offsets = len(block.offsets) - 1, block.data, block.offsets
    sums = lambda flags: np.diff(np.r_[0, np.cumsum(flags)][offsets])
    # Characters are counted at their first byte; blanks are single bytes.
    first = (data & 0xC0) != 0x80
    blank = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    doc, at, value = windows(found, n, 3)
    repeated = at[_duplicates(doc, value)[0]]
    covered = np.zeros(len(found.doc) + 3, bool)
    for k in range(3):
        covered[repeated + k] = True
    breaks = np.flatnonzero(data == 0x0A)
    start = np.sort(np.r_[offsets[:-1], breaks + 1])
    end = np.sort(np.r_[offsets[1:], breaks])
    solid = np.r_[0, np.cumsum(~blank)]
    with_word = solid[end] > solid[start]
    start, end = start[with_word], end[with_word]
    line_doc = np.searchsorted(offsets, start, "right") - 1
    again = _duplicates(line_doc, span_hashes(data, start, end))[1]
    return {
        "n_words": np.bincount(found.doc, minlength=n),
        "word_chars": sums(first & ~blank),
        "n_symbols": sums(_SYMBOLS[data]),
        "n_dup_lines": np.bincount(line_doc[again], minlength=n),
        "n_repeat_words": np.bincount(found.doc[covered[: len(found.doc)]], minlength=n),
    }


def mean_ratios(found: Words, n_docs: int, model: Model) -> np.ndarray:
    """The mean ratio of each text's words and pairs; 0 for texts without words."""
    doc, value = grams(found, n_docs)
    total = np.bincount(doc, model.ratios[_places(model.grams, value)], minlength=n_docs)
    return total / np.maximum(np.bincount(doc, minlength=n_docs), 1)


def best_threshold(good: np.ndarray, bad: np.ndarray) -> float:
    """The score that loses and lets through the smallest shares of good and bad ones; none if either is missing.

    A good one lost counts as much as :data:`LOSS` bad ones let through.
    """
    if not len(good) or not len(bad):
        return -np.inf
    scores = np.unique(np.r_[good, bad])
    lost = np.searchsorted(np.sort(good), scores) / len(good)
    passed = 1 - np.searchsorted(np.sort(bad), scores) / len(bad)
    best = int(np.argmin(LOSS * lost + passed))
    return float(scores[max(best - 1, 0)] + scores[best]) / 2


def _long_text_ratios(texts: pd.Series, model: Model) -> np.ndarray:
    found = [np.zeros(0)]
    for block in blocks(pa.array(texts.tolist(), pa.large_string())):
        n, text_words = len(block.offsets) - 1, words(block)
        found.append(mean_ratios(text_words, n, model)[np.bincount(text_words.doc, minlength=n) >= LEAST_WORDS])
    return np.concatenate(found)


def trusted_model(docs: DataFrame, labels: DataFrame) -> Model:
    """Trusted documents (`quality` 1) against the whole corpus.

    Every other trusted document of the sample teaches the model; the rest and
    the distrusted ones (`quality` 0) set its threshold. Without trusted
    documents all ratios are 0, and without distrusted ones none is too low.
    """
    short = docs.where(F.octet_length("text") <= LABELLED_BYTES)
    sample = labelled_texts(short, labels, "quality", LABELLED, F.col("quality").isin(0, 1))
    trusted, distrusted = sample["text"][sample["label"] == 1], sample["text"][sample["label"] == 0]
    texts = pa.array(trusted[::2].tolist(), pa.large_string())
    seen = [grams(words(block), len(block.offsets) - 1)[1] for block in blocks(texts)]
    known, times = np.unique(np.concatenate([np.zeros(0, np.uint64), *seen]), return_counts=True)
    n_trusted = int(times.sum())
    known, times = known[times >= LEAST_TIMES], times[times >= LEAST_TIMES]
    if not len(known):
        return Model(known, np.zeros(1))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(known) + 1, np.int64)
        for batch in batches:
            total += gram_counts(batch["text"], known)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found.astype(np.int32)), pa.array(total[found])], ["place", "times"])

    # One row for each of the sample's words and pairs at most.
    counted = docs.select("text").mapInArrow(count, "place int, times long").groupBy("place").agg(F.sum("times").alias("times")).toPandas()
    corpus = np.zeros(len(known) + 1)
    corpus[counted["place"]] = counted["times"]
    share = corpus[:-1] / corpus.sum()
    model = Model(known, np.log(np.r_[times / n_trusted / share + 1, 1] / 2))
    return model._replace(least=best_threshold(_long_text_ratios(trusted[1::2], model), _long_text_ratios(distrusted, model)))


def assess(docs: DataFrame, model: Model) -> DataFrame:
    """For each document: doc_id, the counts of :func:`facts`, `ratio`, `base_failed` and `kept`.

    Null and empty texts have counts and ratio 0 and fail for want of words.
    """
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch["text"]):
                n = len(block.offsets) - 1
                text_words = words(block)
                found = facts(block, text_words)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(block.first, n), *[pa.array(found[c].astype(np.int64)) for c in counts],
                     pa.array(mean_ratios(text_words, n, model))],
                    ["doc_id", *counts, "ratio"],
                )

    shown = docs.select("doc_id", "text")
    schema = shown.select("doc_id", *[F.lit(0).cast("long").alias(c) for c in counts], F.lit(0.0).alias("ratio")).schema
    failed = (F.col("n_words") < LEAST_WORDS) | (F.col("n_repeat_words") * 100 > F.col("n_words") * MOST_REPEATED)
    return (
        shown.mapInArrow(task, schema).withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & (F.col("ratio") >= F.lit(model.least)))
    )


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts, score and verdict of every document, with `labels.quality` naming the trusted ones."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    return assess(docs, trusted_model(docs, spark.read.parquet(f"{base_dir}/labels.parquet")))
