"""Removing long passages that the corpus has already held earlier, to the byte.

A byte goes if a string of `LENGTH` bytes that covers it also starts earlier in
the corpus. Comparing all strings of that length would take a row per byte, so
they are grouped by content first: the smallest of the short grams in a string
is its anchor, and neighbouring strings with one anchor form a stretch. Equal
strings have equal anchors at equal places. Most repeats are therefore whole
stretches, found by one hash each.

Stretches that share an anchor but not all of their text are compared as pieces
of text, laid one below the other with their anchors in line. Their endings are
put in order column by column from the right, as when the Burrows-Wheeler
transform of many strings is built at once: one more column is one stable sort
by its symbols. Endings that begin with an equal string are then neighbours.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.llm.text import blocks, mix, span_hashes
from strata.sources.workspace import Workspace

#: Bytes of a string that counts as a repeat, and of the grams that anchor it. Any length of gram gives
#: the same result; short ones are shared by chance, which means more pieces to compare, and long ones
#: mean more stretches.
LENGTH = 100
GRAM = 36
#: Pieces whose endings are put in order at once, unless more of them share an anchor.
PIECES = 100_000

_PLACE = (1 << 28) - 1
#: Stands for no symbol, beside a piece; UTF-8 has no such byte.
_NONE = 0xFF
_SPANS = "array<struct<start:int,size:int>>"


def stretches(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Text, first start, number of starts, bytes before the anchor, anchor and content hash of each stretch of a block."""
    n = len(data) - GRAM + 1
    none = np.zeros(0, np.int64)
    if n < LENGTH - GRAM + 1:
        return none, none, none, none, none, none
    at = np.arange(n)
    gram = span_hashes(data, at, at + GRAM)
    least = (gram & ~np.uint64(_PLACE)) | at.astype(np.uint64)
    width, want = 1, LENGTH - GRAM + 1
    while width * 2 <= want:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < want:
        least = np.minimum(least[: len(least) - (want - width)], least[want - width :])
    anchor = (least & np.uint64(_PLACE)).astype(np.int64)
    starts = np.arange(len(anchor))
    doc = np.searchsorted(offsets, starts, "right") - 1
    inside = starts + LENGTH <= offsets[doc + 1]
    starts, doc, anchor = starts[inside], doc[inside], anchor[inside]
    if not len(starts):
        return none, none, none, none, none, none
    first = np.flatnonzero(np.r_[True, (anchor[1:] != anchor[:-1]) | (doc[1:] != doc[:-1])])
    count = np.diff(np.r_[first, len(starts)])
    begin, owner, place = starts[first], doc[first], anchor[first]
    content = span_hashes(data, begin, begin + count + LENGTH - 1)
    content = mix(content ^ (place - begin).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    return owner, begin - offsets[owner], count, place - begin, gram[place].view(np.int64), content.view(np.int64)


def _find_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in blocks(batch["text"]):
            owner, start, size, ahead, anchor, content = stretches(block.data, block.offsets)
            rows = pa.array(owner + block.first)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(rows), batch["row_key"].take(rows), pa.array(start.astype(np.int32)),
                 pa.array(size.astype(np.int32)), pa.array(ahead.astype(np.int32)), pa.array(anchor), pa.array(content)],
                ["doc_id", "row_key", "start", "size", "ahead", "anchor", "content"],
            )


def _marks(column: pa.Array, i: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and sizes of the spans listed for a row."""
    if not column[i].is_valid:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    flat = column[i].values
    return tuple(flat.field(k).to_numpy(zero_copy_only=False).astype(np.int64) for k in ("start", "size"))


def _cut_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text of each stretch that is listed for a document."""
    for batch in batches:
        for i, text in enumerate(batch["text"]):
            data, listed = text.as_py().encode(), batch["listed"][i].values
            rows = pa.array(np.full(len(listed), i))
            spans = zip(listed.field("start").to_pylist(), listed.field("size").to_pylist(), strict=True)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(rows), batch["row_key"].take(rows), *(listed.field(k) for k in ("start", "size", "ahead", "anchor")),
                 pa.array([data[at : at + size + LENGTH - 1] for at, size in spans], pa.binary())],
                ["doc_id", "row_key", "start", "size", "ahead", "anchor", "piece"],
            )


def seen_before(columns: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """Where a piece begins a string of `LENGTH` symbols that a piece of lower rank has in the same columns.

    `columns` has a row per column and a place per piece, and so has the result.
    """
    width, n = columns.shape
    found = np.zeros((width - LENGTH + 1, n), bool)
    order, common = np.arange(n), np.zeros(n + 1, np.int16)  # symbols that an ending shares with the one before it
    for at in range(width - 1, -1, -1):
        symbol = columns[at][order]
        turn = np.argsort(symbol, kind="stable")
        symbol, order = symbol[turn], order[turn]
        least = np.minimum.reduceat(common, turn + 1)[:-1]
        common[1:n] = np.where(symbol[1:] == symbol[:-1], least + 1, 0)
        common[0] = 0
        if at < len(found):
            first = np.flatnonzero(common[:n] < LENGTH)
            ranks = rank[order]
            lowest = np.repeat(np.minimum.reduceat(ranks, first), np.diff(np.r_[first, n]))
            found[at, order] = ranks > lowest
    return found


def _compare_pieces(pieces: pa.Table) -> pa.RecordBatch:
    """Spans of strings that start earlier in another of the pieces."""
    row_key, start, size, ahead = (pieces[k].to_numpy().astype(np.int64) for k in ("row_key", "start", "size", "ahead"))
    place = start + ahead
    order = pc.sort_indices(
        pa.table({"doc_id": pieces["doc_id"], "row_key": row_key, "place": place}),
        sort_keys=[(k, "ascending") for k in ("doc_id", "row_key", "place")], null_placement="at_start",
    ).to_numpy()
    new = np.r_[False, (np.diff(row_key[order]) != 0) | (np.diff(place[order]) != 0)]
    rank = np.empty(len(order), np.int64)
    rank[order] = np.cumsum(new)  # a document given twice has one rank
    before = LENGTH - GRAM
    length = size + LENGTH - 1
    data = np.frombuffer(b"".join(pieces["piece"].to_pylist()), np.uint8)
    piece = np.repeat(np.arange(len(size)), length)
    column = np.arange(len(data)) - np.repeat(np.cumsum(length) - length + ahead - before, length)
    columns = np.full((before + LENGTH, len(size)), _NONE, np.uint8)
    columns[column, piece] = data
    found = seen_before(columns, rank).T
    # A piece has strings only from its own first column on.
    at = np.arange(found.shape[1]) - (before - ahead)[:, None]
    found = np.pad(found & (at >= 0) & (at < size[:, None]), ((0, 0), (1, 1))).astype(np.int8)
    piece, begin = np.nonzero(np.diff(found, axis=1) == 1)
    end = np.nonzero(np.diff(found, axis=1) == -1)[1]
    return pa.RecordBatch.from_arrays(
        [pa.array(row_key[piece]), pa.array((place[piece] - before + begin).astype(np.int32)), pa.array((end - begin).astype(np.int32))],
        ["row_key", "start", "size"],
    )


def _find_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare pieces that come in the order of their anchors, those of one anchor together."""
    held, rows = [], 0
    for batch in batches:
        held.append(batch)
        rows += len(batch)
        if rows < PIECES:
            continue
        table = pa.Table.from_batches(held)
        anchor = table["anchor"].to_numpy()
        whole = int(np.searchsorted(anchor, anchor[-1]))
        if whole:
            yield _compare_pieces(table.slice(0, whole))
        held, rows = table.slice(whole).to_batches(), len(table) - whole
    if rows:
        yield _compare_pieces(pa.Table.from_batches(held))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Remove all strings that start in the spans of a text."""
    for batch in batches:
        sizes, removed, runs, digests = [], [], [], []
        for i, text in enumerate(batch["text"]):
            data = np.frombuffer((text.as_py() or "").encode(), np.uint8)
            start, size = _marks(batch["spans"], i)
            depth = np.zeros(len(data) + 1, np.int64)
            np.add.at(depth, start, 1)
            np.add.at(depth, start + size + LENGTH - 1, -1)
            gone = np.cumsum(depth[:-1]) > 0
            sizes.append(len(data))
            removed.append(int(gone.sum()))
            runs.append(int((gone & ~np.r_[False, gone[:-1]]).sum()) if len(gone) else 0)
            digests.append(hashlib.sha256(data[~gone].tobytes()).hexdigest())
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(runs, pa.int64()), pa.array(digests, pa.string())],
            ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"],
        )


def remove_repeats(docs: DataFrame) -> DataFrame:
    """For each document: doc_id, `n_bytes`, `n_removed`, `n_spans` and `kept_sha256` of what is left.

    Earlier means a smaller doc_id, or an earlier start in the same document.
    Strings never cross documents; null and short texts lose nothing. Rows
    equal in doc_id and text are one document and lose the same bytes.
    """
    ws = Workspace(docs.sparkSession, "repeats")
    texts = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row_key"), "text")
    doc_id = T.StructField("doc_id", docs.schema["doc_id"].dataType)
    small = ("start", "size", "ahead")
    fields = lambda *names: [T.StructField(n, T.IntegerType() if n in small else T.LongType()) for n in names]
    found = texts.mapInArrow(_find_stretches, T.StructType([doc_id, *fields("row_key", *small, "anchor", "content")]))
    # The only time that all stretches are moved: both windows work on this order.
    place = ("doc_id", "row_key", "start")
    found = found.repartition("anchor").sortWithinPartitions("anchor", "content", *place)
    anchored, equal = Window.partitionBy("anchor"), Window.partitionBy("anchor", "content").orderBy(*place)
    found = found.withColumn("_differ", F.min("content").over(anchored) != F.max("content").over(anchored))
    found = found.withColumn("_first", F.first(F.struct("row_key", "start")).over(equal))
    again = (F.col("row_key") != F.col("_first.row_key")) | (F.col("start") != F.col("_first.start"))
    found = found.select("row_key", *small, "anchor", again.alias("again"), "_differ").where(F.col("again") | F.col("_differ"))
    found = ws.write(found.drop("_differ"), "shared_stretches")

    listed = found.where(~F.col("again")).groupBy("row_key").agg(F.collect_set(F.struct(*small, "anchor")).alias("listed"))
    pieces = texts.join(listed, "row_key").select("doc_id", "row_key", "text", "listed").mapInArrow(
        _cut_pieces, T.StructType([doc_id, *fields("row_key", *small, "anchor"), T.StructField("piece", T.BinaryType())])
    )
    later = pieces.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_find_strings, T.StructType(fields("row_key", "start", "size")))
    spans = found.where("again").select("row_key", "start", "size").union(later)
    spans = spans.groupBy("row_key").agg(F.collect_set(F.struct("start", "size")).cast(_SPANS).alias("spans"))
    # One plan from the pieces to the result, so that the texts are moved once for both joins.
    marked = texts.join(spans, "row_key", "left").select("doc_id", "text", "spans")
    return ws.keep(marked.mapInArrow(
        _cut, T.StructType([doc_id, *fields("n_bytes", "n_removed", "n_spans"), T.StructField("kept_sha256", T.StringType())])
    ), "documents")


def document_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """What every document loses if each passage of 100 bytes stays only where it comes first."""
    return remove_repeats(spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text"))
