"""Counting and finding set bits across an array of 64-bit words, many places at once."""

from __future__ import annotations

import numpy as np

#: One bit in each byte of a word: the lowest, and the highest.
LOWEST = np.uint64(0x0101010101010101)
HIGHEST = np.uint64(0x8080808080808080)


class Bits:
    """Set bits of `words`, with the running count that `rank` and `select` start from."""

    def __init__(self, words: np.ndarray):
        self.words = words
        self.before = np.zeros(len(words) + 1, np.int64)
        np.cumsum(np.bitwise_count(words), out=self.before[1:])

    def rank(self, place: np.ndarray) -> np.ndarray:
        """Set bits before each bit `place`, which must lie within the words."""
        word = place >> 6
        below = (np.uint64(1) << (place & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & below)

    def select(self, k: np.ndarray) -> np.ndarray:
        """Bit places of the set bits numbered `k` from 0: the running count gives the word, byte sums the byte."""
        word = np.searchsorted(self.before, k, "right") - 1
        return word * 64 + select_in_word(self.words[word], k - self.before[word])


def byte_of(sums: np.ndarray, k: np.ndarray) -> np.ndarray:
    """The first byte of each word whose running sum exceeds `k`; sums must stay below 128."""
    enough = ((sums | HIGHEST) - (k.astype(np.uint64) + np.uint64(1)) * LOWEST) & HIGHEST
    return 8 - np.bitwise_count(enough).astype(np.int64)


def select_in_word(word: np.ndarray, k: np.ndarray) -> np.ndarray:
    """The place of set bit `k` of each word."""
    counts = word - ((word >> np.uint64(1)) & np.uint64(0x5555555555555555))
    counts = (counts & np.uint64(0x3333333333333333)) + ((counts >> np.uint64(2)) & np.uint64(0x3333333333333333))
    sums = ((counts + (counts >> np.uint64(4))) & np.uint64(0x0F0F0F0F0F0F0F0F)) * LOWEST
    byte = byte_of(sums, k)
    start = (byte * 8).astype(np.uint64)
    left = k - ((sums << np.uint64(8)) >> start & np.uint64(255)).astype(np.int64)
    # The byte's bits spread to one byte each, so that the same search finds the bit.
    spread = ((word >> start & np.uint64(255)) * LOWEST) & np.uint64(0x8040201008040201)
    ones = ((spread + np.uint64(0x7F7F7F7F7F7F7F7F)) | spread) & HIGHEST
    return byte * 8 + byte_of((ones >> np.uint64(7)) * LOWEST, left)
