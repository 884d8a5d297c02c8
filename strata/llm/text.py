"""Words of whole texts as arrays: spans and 64-bit hashes for a batch of documents at once.

Python tasks receive texts as Arrow columns. The functions here read the UTF-8
bytes of many texts as one numpy array, so finding and hashing words costs a
few array passes instead of a Python object per word. Words are runs of bytes
other than space and the controls tab to carriage return. Texts are worked on
whole, in blocks of bounded size; only a single longer text exceeds a block.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Bytes of text worked on at once; temporary arrays take about 30 times as much.
BLOCK_BYTES = 1 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: Bytes that are no part of a word if punctuation is taken off: all of ASCII but digits and letters.
PUNCTUATION = np.zeros(256, bool)
PUNCTUATION[:128] = [not chr(c).isalnum() for c in range(128)]
_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1


class Block(NamedTuple):
    """Texts `first` to `first + len(offsets) - 2` of a column: their bytes, one after the other."""

    first: int
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Words of a block: byte spans, the text each belongs to, and a hash of its bytes."""

    start: np.ndarray
    end: np.ndarray
    doc: np.ndarray
    hash: np.ndarray


def blocks(column: pa.Array, size: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a text column into blocks of about `size` bytes; a null counts as an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    n = len(column)
    if not n:
        return
    _, where, data = column.buffers()
    offsets = np.frombuffer(where, np.int64)[column.offset : column.offset + n + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1
        last = min(max(last, first + 1), n)
        yield Block(first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that equal inputs alone give equal outputs."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


@lru_cache(maxsize=2)
def _symbols(fold_case: bool) -> np.ndarray:
    table = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    if fold_case:
        table[ord("A") : ord("Z") + 1] = table[ord("a") : ord("z") + 1]
    return table


_POWERS: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    """The first `n` powers of `base` modulo 2^64."""
    have = _POWERS.get(base)
    if have is None or len(have) < n:
        size = max(n, BLOCK_BYTES + 1)
        have = np.full(size, base, np.uint64)
        have[0] = 1
        have = np.multiply.accumulate(have)
        if size <= 4 * BLOCK_BYTES:
            _POWERS[base] = have
    return have[:n]


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """A hash of the bytes of each span; `fold_case` takes A-Z as a-z."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_symbols(fold_case)[data] * _powers(_BASE, len(data)), out=sums[1:])
    back = _powers(pow(_BASE, -1, 1 << 64), len(data) + 1)
    return mix((sums[end] - sums[start]) * back[start])


def words(block: Block, fold_case: bool = False, apart: np.ndarray = _SPACE) -> Words:
    """All words of a block in order, set apart by the bytes marked in `apart`; none spans two texts."""
    data, offsets = block.data, block.offsets
    solid = ~apart[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.empty_like(solid)
    before[:1] = False
    before[1:] = solid[:-1]
    start = np.flatnonzero(solid & (~before | edge[:-1]))
    after = np.empty_like(solid)
    after[-1:] = False
    after[:-1] = solid[1:]
    end = np.flatnonzero(solid & (~after | edge[1:])) + 1
    doc = np.searchsorted(offsets, start, "right") - 1
    return Words(start, end, doc, span_hashes(data, start, end, fold_case))


def windows(found: Words, n_docs: int, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all runs of `width` words: (text, index of the first word, hash).

    A text with fewer words, but at least one, gives its whole sequence as one
    run, with a hash that no full run has.
    """
    n = len(found.doc)
    counts = np.bincount(found.doc, minlength=n_docs)
    first = np.cumsum(counts) - counts
    value = found.hash
    for k in range(1, width):  # value[i] covers k + 1 words from word i on
        value = mix(value[: n - k] * np.uint64(_BASE) + found.hash[k:]) if n > k else value[:0]
    full = np.flatnonzero(found.doc[: len(value)] == found.doc[width - 1 :][: len(value)]) if len(value) else np.zeros(0, int)
    doc, at, value = found.doc[full], full, value[full]
    short = np.flatnonzero((counts > 0) & (counts < width))
    if len(short):
        whole = np.zeros(len(short), np.uint64)
        for k in range(width - 1):
            has = counts[short] > k
            whole[has] = mix(whole[has] * np.uint64(_BASE) + found.hash[first[short][has] + k] + np.uint64(k + 1))
        doc, at, value = np.r_[doc, short], np.r_[at, first[short]], np.r_[value, whole]
    return doc, at, value
