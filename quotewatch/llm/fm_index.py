"""A full-text index of word sequences: backward search over a wavelet matrix.

The index answers whether a sequence of words occurs in a text with a smaller
owner.  Many searches go on at once, one step of all of them at a time.
"""

from __future__ import annotations

import numpy as np

#: Longest sequence that can be searched; suffixes are sorted by so many words.
DEPTH = 64


class _Bits:
    """A bit sequence in 64-bit words with a count before each, for quick ranks."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(np.append(bits, np.zeros(64 + -len(bits) % 64, bool)), bitorder="little")
        self.words = packed.view(np.uint64)
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)])

    def ones(self, place: np.ndarray) -> np.ndarray:
        """How many ones come before each place."""
        word = place >> 6
        mask = (np.uint64(1) << (place & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & mask)


class FMIndex:
    """An index of ``texts``, the words (numbers from 1) of each text followed by a 0.

    ``owners`` has the owner of each place of ``texts``.
    """

    def __init__(self, texts: np.ndarray, owners: np.ndarray):
        order = _sorted_suffixes(texts)
        last = texts[order - 1]
        self.starts = np.concatenate([[0], np.cumsum(np.bincount(texts))])
        self.levels: list[tuple[_Bits, int]] = []
        for level in reversed(range(int(texts.max(initial=1)).bit_length())):
            ones = (last >> level & 1).astype(bool)
            self.levels.append((_Bits(ones), int(len(ones) - ones.sum())))
            last = np.concatenate([last[~ones], last[ones]])
        # Where each word's places begin in the lowest level, less where its suffixes begin.
        words, first = np.unique(last, return_index=True)
        self.shift = np.zeros(len(self.starts), np.int64)
        self.shift[words] = self.starts[words] - first
        self.least = [owners[order]]
        while len(self.least[-1]) > 1 << (len(self.least) - 1):
            half = 1 << (len(self.least) - 1)
            self.least.append(np.minimum(self.least[-1][:-half], self.least[-1][half:]))

    def extend(self, low: np.ndarray, high: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """From the ranges of suffixes that begin with some sequences to those with ``word`` put before."""
        for k, (bits, zeros) in enumerate(self.levels):
            one = (word >> (len(self.levels) - 1 - k) & 1).astype(bool)
            low1, high1 = bits.ones(low), bits.ones(high)
            low, high = np.where(one, zeros + low1, low - low1), np.where(one, zeros + high1, high - high1)
        return low + self.shift[word], high + self.shift[word]

    def first_owner(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """The smallest owner within each range (none may be empty)."""
        level = np.frexp((high - low).astype(float))[1] - 1
        found = np.empty(len(low), self.least[0].dtype)
        for k in np.unique(level):
            at = level == k
            found[at] = np.minimum(self.least[k][low[at]], self.least[k][high[at] - (1 << k)])
        return found


def _sorted_suffixes(texts: np.ndarray) -> np.ndarray:
    """Places of ``texts`` in the order of the ``DEPTH`` words that begin there, by doubling."""
    rank, width = texts.astype(np.int64), 1
    order = np.argsort(rank, kind="stable")
    while width < DEPTH:
        following = np.zeros_like(rank)
        following[:-width] = rank[width:] if width < len(rank) else 0
        pair = rank * (int(rank.max(initial=0)) + 1) + following
        order = np.argsort(pair, kind="stable")
        changes = np.diff(pair[order], prepend=pair[order[:1]]) != 0
        rank = np.empty_like(rank)
        rank[order] = np.cumsum(changes)
        width *= 2
    return order


def repeated_windows(texts: list[np.ndarray], owners: np.ndarray, window: int) -> list[tuple[int, int, int]]:
    """Windows of ``texts`` that also occur in a text with a smaller owner.

    Returns runs ``(text, first window, end)``.  Each text is searched from its
    left end: a stretch is read backwards until it no longer occurs.  If all of
    it occurs, so do its windows; if reading stops at a word, no window that
    holds the words from there to the stretch's end can occur.
    """
    sizes = np.array([len(t) for t in texts])
    begins = np.concatenate([[0], np.cumsum(sizes + 1)])[:-1]
    joined = np.zeros(int((sizes + 1).sum()), np.int64)
    inside = np.ones(len(joined), bool)
    inside[begins + sizes] = False
    _, numbers = np.unique(np.concatenate(texts), return_inverse=True)
    joined[inside] = numbers + 1
    index = FMIndex(joined, np.repeat(owners, sizes + 1))

    runs: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    text = np.flatnonzero(sizes >= window)
    start = np.zeros(len(text), np.int64)
    end = np.minimum(start + DEPTH, sizes[text])
    place, low, high = end.copy(), np.zeros_like(end), np.full_like(end, len(joined))
    while len(text):
        low, high = index.extend(low, high, joined[begins[text] + place - 1])
        place = place - 1
        found = index.first_owner(low, high) < owners[text]
        whole = found & (place == start)
        if whole.any():
            runs.append((text[whole], start[whole], end[whole] - window + 1))
        # A stretch longer than a window that fails is tried up to the word where reading stopped.
        shorter = ~found & (end > start + window)
        beyond = np.where(whole, end - window + 1, np.where(found | shorter, start, place + 1))
        ended = whole | ~found
        size = sizes[text]
        end = np.where(shorter, np.maximum(place, start + window), np.where(ended, np.minimum(beyond + DEPTH, size), end))
        start = beyond
        place, low, high = np.where(ended, end, place), np.where(ended, 0, low), np.where(ended, len(joined), high)
        going = start + window <= size
        text, start, end, place, low, high = (x[going] for x in (text, start, end, place, low, high))
    return [row for t, a, b in runs for row in zip(t.tolist(), a.tolist(), b.tolist())]
