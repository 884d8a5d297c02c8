"""A compact, read-only table of words and the words before them, with a code for each.

Rising numbers are kept as Elias-Fano sequences: low bits packed, high bits as
gaps between set bits. A first level holds words, a second the words seen
before each of them, and pointers say where each word's own part of the second
level begins. Within a part, numbers count from the end of the part before, so
the whole level rises, and a search for a pair starts from its word's part.
All levels lie in one memory-mapped file without a name, which goes with its last reader.
"""

from __future__ import annotations

import tempfile

import numpy as np

from strata.llm.bits import Bits

_ONE = np.uint64(1)


def mapped(parts: list[np.ndarray]) -> list[np.ndarray]:
    """The arrays as read-only views of a memory-mapped temporary file."""
    with tempfile.TemporaryFile() as file:
        for part in parts:
            file.write(np.ascontiguousarray(part).data)
            file.write(bytes(-part.nbytes % 8 + 8 * (part.nbytes == 0)))
        file.flush()
        whole, at, out = np.memmap(file, np.uint8, "r"), 0, []
        for part in parts:
            out.append(whole[at : at + part.nbytes].view(part.dtype))
            at += max(part.nbytes + -part.nbytes % 8, 8)
    return out


class Rising:
    """Strictly rising 64-bit numbers."""

    def __init__(self, values: np.ndarray):
        values = values.astype(np.uint64)
        self.size = len(values)
        largest = int(values[-1]) if len(values) else 0
        self.width = max((largest // max(len(values), 1)).bit_length() - 1, 0)
        low, high = self._split(values)
        place = high.astype(np.int64) + np.arange(len(values))
        self.tops = (largest >> self.width) + 1
        marks = np.zeros(((self.size + self.tops) // 64 + 1) * 8, np.uint8)
        flags = np.zeros(len(marks) * 8, bool)
        flags[place] = True
        marks[:] = np.packbits(flags, bitorder="little")
        self.parts = [self._packed(low), marks.view(np.uint64)]
        self._index()

    def _split(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return values & ((_ONE << np.uint64(self.width)) - _ONE), values >> np.uint64(self.width)

    def _packed(self, low: np.ndarray) -> np.ndarray:
        words = np.zeros(len(low) * self.width // 64 + 2, np.uint64)
        if self.width and len(low):
            at = np.arange(len(low)) * self.width
            word, shift = at >> 6, (at & 63).astype(np.uint64)
            first = np.flatnonzero(np.diff(word, prepend=-1))
            words[word[first]] = np.bitwise_or.reduceat(low << shift, first)
            over = np.flatnonzero((at & 63) + self.width > 64)
            words[word[over] + 1] |= low[over] >> (np.uint64(64) - shift[over])
        return words

    def _index(self) -> None:
        self.ones, self.gaps = Bits(self.parts[1]), Bits(~self.parts[1])

    def use(self, parts: list[np.ndarray]) -> None:
        """Read from other copies of the parts from now on."""
        self.parts = parts
        self._index()

    def _low(self, k: np.ndarray) -> np.ndarray:
        at = k * self.width
        word, shift = at >> 6, (at & 63).astype(np.uint64)
        value = self.parts[0][word] >> shift
        # Shifted in two steps, as 64 places at once are undefined.
        value |= (self.parts[0][word + 1] << _ONE) << (np.uint64(63) - shift)
        return value & ((_ONE << np.uint64(self.width)) - _ONE)

    def at(self, k: np.ndarray) -> np.ndarray:
        """The numbers at places `k`."""
        return ((self.ones.select(k) - k).astype(np.uint64) << np.uint64(self.width)) | self._low(k)

    def successor(self, values: np.ndarray) -> np.ndarray:
        """Place of the first number that isn't smaller, for each of `values`; the length if there is none."""
        low, high = self._split(values.astype(np.uint64))
        top = np.minimum(high, np.uint64(self.tops)).astype(np.int64)
        start = np.where(top > 0, self.gaps.select(np.maximum(top - 1, 0)) - np.maximum(top - 1, 0), 0)
        end = np.where(top < self.tops, self.gaps.select(np.minimum(top, self.tops - 1)) - top, self.size)
        start = np.minimum(start, self.size)
        open_ = np.flatnonzero(start < end)
        while len(open_):
            middle = (start[open_] + end[open_]) >> 1
            less = self._low(middle) < low[open_]
            start[open_[less]] = middle[less] + 1
            end[open_[~less]] = middle[~less]
            open_ = open_[start[open_] < end[open_]]
        return start


class Codes:
    """Numbers rounded to the nearest of 256 evenly spaced ones."""

    def __init__(self, values: np.ndarray):
        self.least = float(values.min()) if len(values) else 0.0
        self.step = (float(values.max()) - self.least) / 255 if len(values) else 0.0
        self.codes = np.rint((values - self.least) / (self.step or 1.0)).astype(np.uint8)

    def at(self, k: np.ndarray) -> np.ndarray:
        return self.codes[k] * self.step + self.least


class Trie:
    """Words, and pairs of a word with the one before it, each with a coded number.

    `words` are distinct and sorted; `pairs` are distinct and sorted as (rank of
    the word, word before as 32 bits), and every word has one at least.
    """

    def __init__(self, words: np.ndarray, word_values: np.ndarray, rank: np.ndarray, before: np.ndarray, pair_values: np.ndarray):
        starts = np.searchsorted(rank, np.arange(len(words) + 1))
        sizes = before[starts[1:] - 1].astype(np.uint64) + _ONE
        base = np.cumsum(sizes) - sizes
        self.words, self.pointers = Rising(words), Rising(starts)
        self.pairs = Rising(base[rank] + before)
        self.word_values, self.pair_values = Codes(word_values), Codes(pair_values)
        levels = (self.words, self.pointers, self.pairs)
        parts = mapped([p for level in levels for p in level.parts] + [self.word_values.codes, self.pair_values.codes])
        for i, level in enumerate(levels):
            level.use(parts[2 * i : 2 * i + 2])
        self.word_values.codes, self.pair_values.codes = parts[-2:]

    def rank(self, words: np.ndarray) -> np.ndarray:
        """Ranks of words, -1 for those that the table lacks."""
        return _exact(self.words, words, np.zeros(len(words), np.int64), np.full(len(words), self.words.size))

    def pair(self, rank: np.ndarray, times: np.ndarray, before: np.ndarray) -> np.ndarray:
        """Places of pairs, -1 for those that the table lacks: `times` entries of `before` for each known word's `rank`."""
        start, end = self.pointers.at(rank).astype(np.int64), self.pointers.at(rank + 1).astype(np.int64)
        base = np.where(start > 0, self.pairs.at(np.maximum(start - 1, 0)) + _ONE, np.uint64(0))
        return _exact(self.pairs, np.repeat(base, times) + before, np.repeat(start, times), np.repeat(end, times))


def _exact(level: Rising, values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Places of `values` in a level, -1 where they don't lie from `start` to before `end`."""
    if not level.size:
        return np.full(len(values), -1)
    place = level.successor(values)
    found = (place >= start) & (place < end)
    found[found] = level.at(place[found]) == values[found]
    return np.where(found, place, -1)
