"""Words of texts inside Python tasks, and their hashes as arrays."""

from __future__ import annotations

import hashlib
import re

import numpy as np

from .words import WORD

_WORD = re.compile(WORD)
#: White space for str.split, but part of words here.
_OTHER_SPACE = re.compile(r"[\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")


def split_words(text: str | None) -> list[str]:
    """The words of ``text``; str.split is quicker where it agrees."""
    text = text or ""
    return _WORD.findall(text) if _OTHER_SPACE.search(text) else text.split()


class _WordHashes(dict):
    """64-bit hashes of words that are the same in every process."""

    def __missing__(self, word: str) -> int:
        found = int.from_bytes(hashlib.blake2b(word.encode("utf-8", "surrogatepass"), digest_size=8).digest(), "little")
        if len(self) > 400_000:
            self.clear()
        self[word] = found
        return found


_hashes = _WordHashes()


def hashed(words: list[str]) -> np.ndarray:
    return np.fromiter(map(_hashes.__getitem__, words), np.uint64, len(words))
