"""Byte-level BPE: texts to token ids and back.

A text is cut into short words by the tokenizer's pattern.  Each distinct word
is merged once per process.  An array holds where its parts begin, another the
rank of each two neighbouring parts.  The lowest rank is looked for again and
again; the boundary at that place goes, and the ranks beside it are renewed.
Words of many parts, such as texts without spaces, keep their ranks in a heap
instead, so that their cost doesn't grow with the square of their length.
"""

from __future__ import annotations

import json
import os
import re
import sys
import unicodedata
from collections.abc import Iterator
from functools import cached_property, lru_cache
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame

from .batches import parts

#: How byte-level tokenizers cut texts into words.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Words of more bytes than this are merged with a heap.
SHORT = 200
#: Characters of text that a task turns into ids at a time.
PART = 8_000_000

_NONE = sys.maxsize


def _byte_characters() -> dict[str, int]:
    """The character that stands for each byte in a vocabulary: itself if it can be seen, else one from U+0100 on."""
    seen = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(seen)]
    return {chr(b): b for b in seen} | {chr(0x100 + i): b for i, b in enumerate(others)}


@lru_cache(maxsize=1)
def _unknown_characters() -> np.ndarray:
    """By code point, whether this Python's Unicode tables lack it, so that libraries may take it for a letter or not."""
    return np.fromiter((unicodedata.category(chr(c)) == "Cn" for c in range(sys.maxunicode + 1)), bool)


def _has_unknown(text: str) -> bool:
    return not text.isascii() and bool(_unknown_characters()[np.frombuffer(text.encode("utf-32-le"), "<u4")].any())


class _Words(dict):
    """The ids of words as little-endian unsigned 32-bit numbers, merged when first asked for."""

    #: Words remembered by a process, of some 200 bytes each.
    most = 1_000_000

    def __init__(self, merge):
        super().__init__()
        self.merge = merge

    def __missing__(self, text: str) -> bytes:
        ids = np.array(self.merge(text.encode()), "<u4").tobytes()
        if len(text) <= SHORT:
            if len(self) >= self.most:
                self.clear()
            self[text] = ids
        return ids


class RankEncoder:
    """Encodes and decodes like the byte-level BPE file of the ``tokenizers`` library at ``path``."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            settings = json.load(file)
        model, before = settings["model"], settings["pre_tokenizer"] or {}
        plain = before.get("type") == "ByteLevel" and before.get("use_regex") and not before.get("add_prefix_space")
        if not plain or settings["normalizer"] or model.get("ignore_merges") or model.get("dropout"):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        self.path = path
        of = _byte_characters()

        def read(token: str) -> bytes:
            return bytes(of[c] for c in token) if of.keys() >= set(token) else token.encode()

        self.ids = {read(token): number for token, number in model["vocab"].items()}
        pairs = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
        self.ranks = {(read(a), read(b)): rank for rank, (a, b) in enumerate(pairs)}
        self.added = {a["content"]: a["id"] for a in settings["added_tokens"]}
        if any(a["lstrip"] or a["rstrip"] or a["single_word"] for a in settings["added_tokens"]):
            raise ValueError(f"{path} has added tokens that take in or need what is around them")
        longest_first = sorted(self.added, key=len, reverse=True)
        self._added = re.compile("(" + "|".join(map(re.escape, longest_first)) + ")") if self.added else None
        #: The bytes of each token by id.
        self.tokens = [b""] * (max([*self.ids.values(), *self.added.values()]) + 1)
        for token, number in self.ids.items():
            self.tokens[number] = token
        for token, number in self.added.items():
            self.tokens[number] = read(token)
        self._words = _Words(self.merge)

    def merge(self, word: bytes) -> list[int]:
        """The ids of one word."""
        bounds = self._merged(word) if len(word) <= SHORT else self._long_merged(word)
        return [self.ids[word[a:b]] for a, b in pairwise(bounds)]

    def _merged(self, word: bytes) -> list[int]:
        rank = self.ranks.get
        bounds = list(range(len(word) + 1))
        ranks = [rank((word[i : i + 1], word[i + 1 : i + 2]), _NONE) for i in range(len(word) - 1)]
        while ranks and (lowest := min(ranks)) != _NONE:
            i = ranks.index(lowest)
            del bounds[i + 1], ranks[i]
            begin, end = bounds[i], bounds[i + 1]
            part = word[begin:end]
            if i:
                ranks[i - 1] = rank((word[bounds[i - 1] : begin], part), _NONE)
            if i < len(ranks):
                ranks[i] = rank((part, word[end : bounds[i + 2]]), _NONE)
        return bounds

    def _long_merged(self, word: bytes) -> list[int]:
        size = len(word)
        # For the part that begins at a byte: where it ends, and where the one before it begins.
        end, before = list(range(1, size + 1)), list(range(-1, size - 1))

        def rank(a: int) -> int:
            b = end[a]
            return _NONE if b >= size else self.ranks.get((word[a:b], word[b : end[b]]), _NONE)

        waiting = [(r, a) for a in range(size) if (r := rank(a)) != _NONE]
        heapify(waiting)
        gone = bytearray(size)
        while waiting:
            lowest, a = heappop(waiting)
            if gone[a] or rank(a) != lowest:
                continue
            b = end[a]
            gone[b], end[a] = 1, end[b]
            if end[a] < size:
                before[end[a]] = a
            for start in (before[a], a):
                if start >= 0 and (r := rank(start)) != _NONE:
                    heappush(waiting, (r, start))
        return [a for a in range(size) if not gone[a]] + [size]

    @cached_property
    def _library_cut(self):
        from tokenizers import Tokenizer

        return Tokenizer.from_file(self.path).pre_tokenizer.pre_tokenize_str

    def _cut(self, text: str) -> list[str]:
        if _has_unknown(text):
            return [text[a:b] for _, (a, b) in self._library_cut(text)]
        return WORDS.findall(text)

    def encode(self, text: str, special: bool = True) -> bytes:
        """The ids of ``text`` as little-endian unsigned 32-bit numbers.

        With ``special``, the strings of added tokens inside the text get those
        tokens' ids; otherwise they are ordinary text.
        """
        ids_of = self._words.__getitem__
        if not special or not self._added or not self._added.search(text):
            return b"".join(map(ids_of, self._cut(text)))
        found = []
        for i, part in enumerate(self._added.split(text)):
            found += [np.array(self.added[part], "<u4").tobytes()] if i % 2 else map(ids_of, self._cut(part))
        return b"".join(found)

    def decode(self, ids: bytes) -> str:
        """The text of ``ids``; bytes that are no UTF-8 become U+FFFD."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def rank_encoder(path: str) -> RankEncoder:
    """This process's encoder for ``path``."""
    return RankEncoder(path)


def encoded(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id, ids, decoded`` for each row of ``docs`` (doc_id, text).

    ``ids`` are the token ids as little-endian unsigned 32-bit numbers, and
    ``decoded`` is the text made of them.  Texts are taken whole, null as
    empty.  ``tokenizer`` is the path of a byte-level BPE file, which every
    machine must have.  Repeated rows are returned as often as they come, and
    other columns aren't read.
    """

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = rank_encoder(tokenizer)
        for rows in parts(batches, PART):
            ids = [model.encode(text) for text in rows["text"]]
            yield pd.DataFrame({"doc_id": rows["doc_id"].astype("Int64"), "ids": ids, "decoded": map(model.decode, ids)})

    return docs.select("doc_id", "text").mapInPandas(encode, "doc_id bigint, ids binary, decoded string")
