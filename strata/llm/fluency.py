"""How probable whole documents are under a language model of the corpus itself.

The model gives a word `w` after `v` the probability

    (c(v w) + PRIOR * p(w)) / (c(v) + PRIOR),    p(w) = (c(w) + 1) / (N + V + 1)

with counts over the documents that are learned from. Its logarithm falls into
a part that needs counts of `v w` and `w` only, and one that needs `c(v)` only.
So everything about a word is known where its own occurrences meet: they are
sent there once, by a hash of the word, packed as arrays. Each such shard
builds its part of the model as a compact trie and sums up what its words add
to each document; sums of neighbouring documents travel back together. Words and pairs too frequent for one shard are counted
first; there is a bounded number of them, so every task knows them, and their
occurrences can be scored anywhere.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.sampling import fold
from strata.llm.text import blocks, mix, words
from strata.llm.trie import Trie
from strata.sources.workspace import Workspace

#: Occurrences of a word before its followers outweigh how frequent they are elsewhere.
PRIOR = 1000.0
#: Occurrences that a shard is made for, and those from which a word or pair is known to all tasks;
#: with more than this many entries a million times the count is needed, so there are a million at most.
SHARD = 6_000_000
FREQUENT = 20_000
MOST_FREQUENT = 1_000_000

#: The end of a text is a token, and stands before its first word as well.
_END = np.uint64(0x9E3779B97F4A7C15)
_PAIR = np.uint64(0xD6E8FEB86659FD93)
_PARTS = "shard int, block long, words binary, times binary, before binary, doc binary, keys binary, learned binary"
_SUMS = "block long, keys binary, ends binary, tokens binary, known binary, base binary, model binary"
_SCORES = "row_key long, ends long, tokens long, known long, base double, model double"


class Counts:
    """Counts of frequent words or pairs by their hashes."""

    def __init__(self, found: list[tuple[int, int]]):
        table = np.array(sorted(found), np.int64).reshape(-1, 2)
        order = np.argsort(table[:, 0].view(np.uint64))
        self.keys, self.counts = table[order, 0].view(np.uint64), table[order, 1]

    def of(self, keys: np.ndarray) -> np.ndarray:
        """The count of each key, 0 for those that aren't frequent."""
        if not len(self.keys):
            return np.zeros(len(keys), np.int64)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.counts[at], 0)


def _short(before: np.ndarray) -> np.ndarray:
    """The 32 bits by which a word is told apart among those before another."""
    return (before >> np.uint64(32)).astype(np.uint32)


def _pairs(tokens: np.ndarray, before: np.ndarray) -> np.ndarray:
    return mix(before * _PAIR + tokens)


def _tokens(column: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
    """Rows of each block, and its tokens: hash, short hash of the token before, and the text's place in the block."""
    for block in blocks(column):
        n = len(block.offsets) - 1
        found = words(block, fold_case=True)
        tokens = np.full(len(found.hash) + n, _END)
        tokens[np.arange(len(found.hash)) + found.doc] = found.hash
        doc = np.repeat(np.arange(n), np.bincount(found.doc, minlength=n) + 1)
        yield slice(block.first, block.first + n), tokens, _short(np.r_[_END, tokens[:-1]]), doc


def _count(words_known: Counts | None = None):
    """Count the words of texts to learn from, or their pairs of known words; all other tokens are counted under null."""
    known = None if words_known is None else np.unique(_short(words_known.keys))

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            learned = batch["learned"].to_numpy(zero_copy_only=False)
            for rows, tokens, before, doc in _tokens(batch["text"]):
                keep = learned[rows][doc]
                if known is not None:
                    keep &= (words_known.of(tokens) > 0) & np.isin(before, known)
                keys = tokens[keep] if known is None else _pairs(tokens[keep], before[keep])
                keys, counts = np.unique(keys, return_counts=True)
                columns = [pa.array([None, *keys.view(np.int64)], pa.int64()), pa.array(np.r_[len(tokens) - keep.sum(), counts])]
                yield pa.RecordBatch.from_arrays(columns, ["key", "n"])

    return task


def _deal(shards: int, words_known: Counts, pairs_known: Counts):
    """Send each occurrence to its shard: by its word; frequent words by pair, frequent pairs by text."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch["row_key"].to_numpy()
            learned = batch["learned"].to_numpy(zero_copy_only=False)
            for rows, tokens, before, doc in _tokens(batch["text"]):
                place = tokens.copy()
                common = np.flatnonzero(words_known.of(tokens) > 0)
                place[common] = _pairs(tokens[common], before[common])
                common = common[pairs_known.of(place[common]) > 0]
                place[common] = keys[rows][doc[common]].view(np.uint64)
                shard = (mix(place) % np.uint64(shards)).astype(np.int32)
                order = np.lexsort((tokens, shard))
                shard, tokens, before, doc = shard[order], tokens[order], before[order], doc[order]
                parts: list[list] = [[] for _ in range(8)]
                for part in np.split(np.arange(len(shard)), np.flatnonzero(np.diff(shard)) + 1):
                    own = tokens[part]
                    first = np.flatnonzero(np.r_[True, own[1:] != own[:-1]])
                    docs, at = np.unique(doc[part], return_inverse=True)
                    at = at.astype(np.uint16 if len(docs) < 1 << 16 else np.uint32)
                    arrays = (own[first], np.diff(np.r_[first, len(own)]).astype(np.uint32), before[part], at, keys[rows][docs], learned[rows][docs])
                    parts[0].append(shard[part[0]])
                    parts[1].append(keys[rows][0])
                    for column, array in zip(parts[2:], arrays, strict=True):
                        column.append(array.tobytes())
                kinds = [pa.int32(), pa.int64()] + [pa.binary()] * 6
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, kind) for x, kind in zip(parts, kinds, strict=True)],
                    ["shard", "block", "words", "times", "before", "doc", "keys", "learned"],
                )

    return task


def _unpacked(part: dict[str, bytes]) -> tuple[np.ndarray, ...]:
    read = lambda name, kind: np.frombuffer(part[name], kind)
    times, before = read("times", np.uint32).astype(np.int64), read("before", np.uint32)
    doc = read("doc", np.uint16 if len(part["doc"]) == 2 * len(before) else np.uint32)
    return read("words", np.uint64), times, before, doc, read("keys", np.int64), read("learned", bool)


def _starts(*columns: np.ndarray) -> np.ndarray:
    """Where runs of equal rows start in sorted columns."""
    new = np.ones(len(columns[0]), bool)
    new[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    return np.flatnonzero(new)


def _learn(parts: list[dict[str, bytes]], words_known: Counts, prior: float, size: float) -> tuple[Trie, np.ndarray]:
    """The trie of what a shard's texts to learn from hold, and the count of each of its words."""
    tokens, befores = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint32)]
    for part in parts:
        own, times, before, doc, _, learned = _unpacked(part)
        keep = learned[doc]
        tokens.append(np.repeat(own, times)[keep])
        befores.append(before[keep])
    token, before = np.concatenate(tokens), np.concatenate(befores)
    order = np.lexsort((before, token))
    token, before = token[order], before[order]
    first = _starts(token, before)
    times = np.diff(np.r_[first, len(token)])
    token, before = token[first], before[first]
    first = _starts(token)
    rank = np.repeat(np.arange(len(first)), np.diff(np.r_[first, len(token)]))
    counts = np.bincount(rank, times, len(first)).astype(np.int64)
    counts = np.maximum(counts, words_known.of(token[first]))
    usual = prior * (counts + 1) / size
    return Trie(token[first], np.log10(usual), rank, before, np.log10(times + usual[rank])), counts


def _score(words_known: Counts, pairs_known: Counts, prior: float, size: float):
    """What a shard's words add to the scores of each document. A task gets one shard."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [part for batch in batches for part in batch.to_pylist()]
        trie, counts = _learn(parts, words_known, prior, size)
        for part in parts:
            own, times, before, doc, keys, _ = _unpacked(part)
            rank, count = trie.rank(own), words_known.of(own)
            common, met = count > 0, rank >= 0
            count[met] = counts[rank[met]]
            usual = np.log10(prior * (count + 1) / size)
            usual[met] = trie.word_values.at(rank[met])
            value, met = np.repeat(usual, times), np.repeat(met, times)
            place = trie.pair(rank[rank >= 0], times[rank >= 0], before[met])
            value[np.flatnonzero(met)[place >= 0]] = trie.pair_values.at(place[place >= 0])
            # Texts with a frequent pair are spread over all shards, so its own count here is a part of it.
            at = np.flatnonzero(np.repeat(common, times))
            token = np.repeat(own, times)[at]
            pair = pairs_known.of(_pairs(token, before[at]))
            at, pair, token = at[pair > 0], pair[pair > 0], token[pair > 0]
            value[at] = np.log10(pair + prior * (words_known.of(token) + 1) / size)

            sums = lambda each, doc=doc, n=len(keys), times=times: np.bincount(doc, np.repeat(each, times), n)
            tokens = np.bincount(doc, minlength=len(keys))
            small = np.uint16 if tokens.max(initial=0) < 1 << 16 else np.uint32
            columns = [
                keys, sums(own == _END).astype(small), tokens.astype(small), sums(count > 0).astype(small),
                sums(np.log10(count + 1)), (np.bincount(doc, value, len(keys)) - sums(np.log10(count + prior))).astype(np.float32),
            ]
            yield pa.RecordBatch.from_arrays([pa.array([part["block"]]), *[pa.array([c.tobytes()]) for c in columns]], _names(_SUMS))

    return task


def _names(schema: str) -> list[str]:
    return [field.split()[0] for field in schema.split(", ")]


def _gather(size: float):
    """Add up what all shards say about the documents of a block."""

    def task(table: pa.Table) -> pa.Table:
        parts = []
        for row in table.to_pylist():
            keys = np.frombuffer(row["keys"], np.int64)
            small = np.uint16 if len(row["tokens"]) == 2 * len(keys) else np.uint32
            parts.append([keys, *[np.frombuffer(row[c], small) for c in ("ends", "tokens", "known")], np.frombuffer(row["base"]), np.frombuffer(row["model"], np.float32)])
        all_keys, *columns = (np.concatenate(c) for c in zip(*parts, strict=True))
        keys, at = np.unique(all_keys, return_inverse=True)
        ends, tokens, known, base, model = (np.bincount(at, c, len(keys)) for c in columns)
        counts = [c.astype(np.int64) for c in (ends, tokens, known)]
        return pa.table([pa.array(c) for c in (keys, *counts, base - tokens * np.log10(size), model)], _names(_SCORES))

    return task


def text_scores(docs: DataFrame, learn: Column, prior: float = PRIOR, shard: int = SHARD, frequent: int = FREQUENT) -> DataFrame:
    """Log10 probabilities of whole documents under a model of those for which `learn` holds.

    `docs` needs doc_id and text; other columns play no part unless `learn`
    reads them. Returns `doc_id`, `learned`, `n_tokens` (words in lower case
    and one end), `n_known` (tokens that the model has met), `train_tokens`,
    `base_score` (by words alone, exact) and `score` (each word given the one
    before it, with values rounded to 256 steps). Null, empty and blank texts
    have their end alone. Repeated rows are learned from and scored each. Where
    `learn` holds nowhere, every word is unknown. Texts are read three times
    and not shuffled; `shard` occurrences meet in a task, at the usual spread of words.
    """
    ws = Workspace(docs.sparkSession, "fluency")
    keyed = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row_key"), F.coalesce(learn, F.lit(False)).alias("learned"))
    texts = keyed.select("text", "learned")
    counted = ws.write(texts.mapInArrow(_count(), "key long, n long").groupBy("key").agg(F.sum("n").alias("n")), "words")
    met = F.col("key").isNotNull()
    every, learned, distinct = counted.agg(F.sum("n"), F.sum(F.when(met, F.col("n"))), F.count("key")).first()
    learned = learned or 0
    least = max(frequent, learned // MOST_FREQUENT)
    known = lambda table: Counts([tuple(r) for r in table.where(met & (F.col("n") > least)).collect()])
    words_known, pairs_known = known(counted), Counts([])
    if len(words_known.keys):
        pairs = texts.mapInArrow(_count(words_known), "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
        pairs_known = known(pairs)
    shards, size = (every or 0) // shard + 1, float(learned + distinct + 1)
    parts = keyed.select("row_key", "text", "learned").mapInArrow(_deal(shards, words_known, pairs_known), _PARTS)
    scored = parts.repartitionById(shards, F.col("shard")).drop("shard").mapInArrow(_score(words_known, pairs_known, prior, size), _SUMS)
    scored = scored.groupBy("block").applyInArrow(_gather(size), _SCORES)
    # Each text has one end, so rows that are repeated share their sums evenly.
    ends = F.sum("ends")
    scores = scored.groupBy(F.col("row_key").alias("_key")).agg(
        *[F.expr(f"sum({c}) div sum(ends)").alias(c) for c in ("tokens", "known")], *[(F.sum(c) / ends).alias(c) for c in ("base", "model")]
    )
    return keyed.select("doc_id", "row_key", "learned").join(scores, F.col("row_key") == F.col("_key")).select(
        "doc_id", "learned", F.col("tokens").alias("n_tokens"), F.col("known").alias("n_known"),
        F.lit(learned).cast("long").alias("train_tokens"), F.col("base").alias("base_score"), F.col("model").alias("score"),
    )


def document_fluency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scores of all documents under a model of six sevenths of them."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    return text_scores(docs, fold(F.col("doc_id"), 7) != 2).withColumn("held_out", ~F.col("learned")).drop("learned")
