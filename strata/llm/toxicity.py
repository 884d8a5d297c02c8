"""Toxic passages as maximum-scoring segments of word log-odds.

Every word has a log-odds weight: how many more toxic documents use it than
clean ones, both counts smoothed by a Dirichlet prior over the words of all of
them, less a small cost. Beginnings of words are weighed likewise, so inflected
forms count; the largest weight holds. One pass over a text finds all its maximal
segments, runs of words whose weights sum to more than any longer or
neighbouring run. How high segments score by chance follows an extreme-value
law whose scale is solved from the clean documents' weights; what a segment
scores above that, and how many do, decides the document's probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.sampling import fold, labelled_texts
from strata.llm.text import PUNCTUATION, blocks, mix, span_hashes, words

#: Labelled documents of each class read at most: two thirds give the weights, one the calibration.
SAMPLE = 4000
#: Documents of fold 1 of 3 are held out of all learning.
FOLDS, HELD_OUT = 3, 1
#: Score from which a document is called toxic.
TOXIC = 0.7
#: Words are hashed into this many buckets.
BUCKETS = 1 << 20
#: Pseudo-counts of the prior, deviations that a weight must be from 0 to count, and the cost of a word.
#: Chosen for the least cross-entropy between the two folds that may be learned from, each judged by the other.
PRIOR, LEAST_DEVIATIONS, COST = 30_000.0, 4.0, 0.1
#: Evidence is held within this bound, so extreme texts do not bend the calibration.
MOST_EVIDENCE = 8.0
#: Bytes at the beginning of a word that are weighed besides the whole word.
BEGINNINGS = (4, 5)


class Model(NamedTuple):
    """Word weights by bucket, the extreme-value law's `scale` and `size`, and the logistic calibration."""

    weights: np.ndarray
    scale: float
    size: float
    slope: float
    offset: float


def _buckets(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For each block: first text, number of texts, the text of each word, and buckets of the word and its beginnings."""
    for block in blocks(column):
        found = words(block, fold_case=True, apart=PUNCTUATION)
        keys = [found.hash]
        for size in BEGINNINGS:
            begun = span_hashes(block.data, found.start, np.minimum(found.end, found.start + size), fold_case=True)
            keys.append(mix(begun + np.uint64(size)))
        yield block.first, len(block.offsets) - 1, found.doc, (np.stack(keys) % np.uint64(BUCKETS)).astype(np.int64)


def maximal_segments(weights: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (first word, end, sum) of a sequence, in linear time.

    Runs of words with a weight of 0 or less are passed over at once, as only
    the running sum before and after a positive word matters.
    """
    total = np.cumsum(weights)
    stack: list[tuple[int, int, float, float, int]] = []  # first, end, sum before, sum after, nearest with less before
    for i in np.flatnonzero(weights > 0).tolist():
        first, end, after = i, i + 1, float(total[i])
        before = after - float(weights[i])
        while True:
            j = len(stack) - 1
            while j >= 0 and stack[j][2] >= before:
                j = stack[j][4]
            if j < 0 or stack[j][3] >= after:
                stack.append((first, end, before, after, j))
                break
            first, before = stack[j][0], stack[j][2]
            del stack[j:]
    return [(first, end, after - before) for first, end, before, after, _ in stack]


def _evidence(model: Model, n_words: int, segments: list[tuple[int, int, float]]) -> float:
    """What the segments score above chance in a text of that length, in units of the extreme-value law."""
    above = [model.scale * s - np.log(model.size * max(n_words, 1)) for _, _, s in segments]
    total = sum(x for x in above if x > 0) or max(above, default=-MOST_EVIDENCE)
    return float(np.clip(total, -MOST_EVIDENCE, MOST_EVIDENCE))


def _scored(model: Model, column: pa.Array) -> Iterator[tuple[int, float, list[tuple[int, int, float]]]]:
    """Index, evidence and segments of each text of a column."""
    for first, n, doc, bucket in _buckets(column):
        weights = model.weights[bucket].max(0).astype(float)
        ends = np.searchsorted(doc, np.arange(n + 1))
        for i in range(n):
            part = weights[ends[i] : ends[i + 1]]
            segments = maximal_segments(part)
            yield first + i, _evidence(model, len(part), segments), segments


def word_weights(texts: pa.Array, toxic: np.ndarray) -> np.ndarray:
    """Log-odds of each bucket, 0 unless it is clearly toxic or clean, less the cost of a word."""
    counts = np.zeros((2, BUCKETS))
    for first, _, doc, bucket in _buckets(texts):
        once = np.unique(doc * BUCKETS + bucket)  # a text counts once for each bucket
        of = toxic[first + once // BUCKETS]
        for k in (0, 1):
            counts[k] += np.bincount(once[of == k] % BUCKETS, minlength=BUCKETS)
    every = counts.sum(0)
    prior = PRIOR * every / max(every.sum(), 1) + 0.01
    odds = [np.log((counts[k] + prior) / (counts[k].sum() + prior.sum() - counts[k] - prior)) for k in (0, 1)]
    deviation = np.sqrt(1 / (counts[0] + prior) + 1 / (counts[1] + prior))
    weights = odds[1] - odds[0]
    return (np.where(np.abs(weights) >= LEAST_DEVIATIONS * deviation, weights, 0) - COST).astype(np.float32)


def _chance_scale(values: np.ndarray, share: np.ndarray) -> float:
    """The positive solution of sum(share * exp(scale * value)) = 1 for weights with a negative mean."""
    low, high = 1e-3, 50.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (low, middle) if np.sum(share * np.exp(np.minimum(middle * values, 600))) > 1 else (middle, high)
    return low


def fit(sample: pd.DataFrame) -> Model:
    """Fit weights, chance law and calibration to labelled texts (`text`, `label`)."""
    third = np.arange(len(sample)) % 3 == 2
    toxic = sample["label"].to_numpy(int)
    texts = lambda rows: pa.array(sample["text"][rows], pa.large_string())
    weights = word_weights(texts(~third), toxic[~third])
    chance = [weights[bucket].max(0)[toxic[third][first + doc] == 0] for first, _, doc, bucket in _buckets(texts(third))]
    values, seen = np.unique(np.concatenate(chance), return_counts=True)
    scale = _chance_scale(values.astype(float), seen / max(seen.sum(), 1))
    model = Model(weights, scale, 0.1, 1.0, 0.0)
    x, y = np.array([e for _, e, _ in _scored(model, texts(third))]), toxic[third]
    # Logistic regression on the evidence, held in bounds by a weak prior on both numbers.
    middle, theta = np.array([x.mean(), max(x.std(), 1e-6)]), np.zeros(2)
    design = np.c_[(x - middle[0]) / middle[1], np.ones(len(x))]
    for _ in range(50):
        p = 1 / (1 + np.exp(-design @ theta))
        slope = design.T @ (y - p) - 0.1 * theta
        theta += np.linalg.solve((design * (p * (1 - p))[:, None]).T @ design + 0.1 * np.eye(2), slope)
    gain = max(theta[0], 0.0) / middle[1]
    return model._replace(slope=gain, offset=theta[1] - gain * middle[0])


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> Model | None:
    """Learn from a bounded sample of labelled documents outside the held-out fold; None without both classes."""
    sample = labelled_texts(docs, labels, "toxic", SAMPLE, fold(F.col("doc_id"), FOLDS) != HELD_OUT)
    return fit(sample) if sample["label"].nunique() == 2 and len(sample) >= 6 else None


def score_toxicity(docs: DataFrame, model: Model | None) -> DataFrame:
    """For each document: doc_id, `score` (0 to 1) and `passages` (first word, end and weight of toxic segments).

    Texts without words, null ones included, have the score of no evidence;
    without a model every score is 0.
    """
    shown = docs.select("doc_id", "text")
    kind = "array<struct<first_word:int,end_word:int,weight:double>>"
    empty = shown.select("doc_id", F.lit(0.0).alias("score"), F.lit(None).cast(kind).alias("passages"))
    if model is None:
        return empty
    shared = docs.sparkSession.sparkContext.broadcast(model)
    passage = pa.list_(pa.struct([("first_word", pa.int32()), ("end_word", pa.int32()), ("weight", pa.float64())]))

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            scores, passages = [], []
            for _, evidence, segments in _scored(model, batch["text"]):
                scores.append(1 / (1 + np.exp(-np.clip(model.slope * evidence + model.offset, -50, 50))))
                passages.append([s for s in segments if model.scale * s[2] > np.log(model.size * len(segments) + 1) + 3])
            rows = [[{"first_word": a, "end_word": b, "weight": w} for a, b, w in p] for p in passages]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(scores, pa.float64()), pa.array(rows, passage)], ["doc_id", "score", "passages"]
            )

    return shown.mapInArrow(task, empty.schema)


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Probability that each document is toxic, as `labels.toxic` marks it, and the verdict."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    found = score_toxicity(docs, fit_toxicity(docs, spark.read.parquet(f"{base_dir}/labels.parquet")))
    return found.select(
        "doc_id", (fold(F.col("doc_id"), FOLDS) == HELD_OUT).alias("held_out"), "score",
        (F.col("score") >= TOXIC).cast("int").alias("predicted"), "passages",
    )
