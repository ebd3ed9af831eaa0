"""How the tokens of two tokenizers lie over each other.

Both tokenizers cut the same bytes.  An A token and a B token are linked if
their byte ranges overlap, and wherever tokens of both end together, a group
of linked tokens ends.

The documents of a batch are walked in lockstep: one vector holds for each of
them the A token and the B token it has come to.  Every step links those two
and moves past the one that ends first, or past both, which is a cut.
Documents that are done leave the vector.  Long ones are walked in stretches
that begin at a byte where tokens of both end.
"""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import run_folder
from .batches import packed, parts, unpacked
from .rank_encoding import rank_encoder

#: A tokens between two places where a long document may be walked apart.
STRETCH = 256
#: Characters of text that a task aligns at a time.
PART = 3_000_000


def stretches(a_ends: np.ndarray, b_ends: np.ndarray, document_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each stretch, its first A token and its first B token.

    ``a_ends`` and ``b_ends`` are where the tokens of all documents end, one
    document after the other; every document's end is in both.
    """
    inner = a_ends[STRETCH - 1 :: STRETCH]
    inner = inner[b_ends[np.minimum(np.searchsorted(b_ends, inner), len(b_ends) - 1)] == inner]
    starts = np.unique(np.concatenate([[0], inner, document_ends]))[:-1]
    return np.searchsorted(a_ends, starts, "right"), np.searchsorted(b_ends, starts, "right")


def links_and_cuts(a_ends: np.ndarray, b_ends: np.ndarray, document_ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """The linked tokens as an array of A and one of B tokens, and those two for the last tokens of each group.

    Tokens are given by their places in ``a_ends`` and ``b_ends``, in no order.
    """
    if not len(a_ends):
        return (np.zeros(0, np.int64),) * 4
    a, b = stretches(a_ends, b_ends, document_ends)
    last = np.append(a[1:], len(a_ends))
    linked, cut = [], []
    while len(a):
        linked.append((a, b))
        a_end, b_end = a_ends[a], b_ends[b]
        both = a_end == b_end
        cut.append((a[both], b[both]))
        a, b = a + (a_end <= b_end), b + (b_end <= a_end)
        going = a < last
        if not going.all():
            a, b, last = a[going], b[going], last[going]
    return (*map(np.concatenate, zip(*linked)), *map(np.concatenate, zip(*cut)))


class Speller:
    """Ids of the tokens that spell a text with a space before it.

    ``encode`` gives the ids of a text with that space, as bytes if the tokens
    always spell it, else as a list.  ``tokens`` are the bytes of each id.
    """

    def __init__(self, encode: Callable[[str], bytes | list[int]], tokens: list[bytes]):
        self.encode, self.tokens = encode, tokens
        self.sizes = np.array([len(token) for token in tokens])

    def ids(self, text: str) -> bytes:
        """The ids of ``text`` as little-endian unsigned 32-bit numbers; none if they spell anything else."""
        if not text:
            return b""
        ids = self.encode(text)
        if isinstance(ids, bytes):
            return ids
        return array("I", ids).tobytes() if b"".join(map(self.tokens.__getitem__, ids)) == b" " + text.encode() else b""


@lru_cache(maxsize=4)
def speller(path: str) -> Speller:
    """This process's speller for a byte-level BPE file (.json) or a sentencepiece model (.model)."""
    if path.endswith(".json"):
        ranks = rank_encoder(path)
        return Speller(lambda text: ranks.encode(" " + text, special=False), ranks.tokens)
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    tokens = [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
    return Speller(model.encode, tokens)


class Alignment:
    """The tokens of some texts, their links, and what each text has of them."""

    def __init__(self, texts: Iterable[str], a: Speller, b: Speller):
        ids = [(a.ids(text), b.ids(text)) for text in texts]
        ids = [pair if all(pair) else (b"", b"") for pair in ids]
        self.a, self.b = (np.frombuffer(b"".join(part), "<u4").astype(np.int64) for part in zip(*ids))
        self.n_a, self.n_b = (np.array([len(i) // 4 for i in part]) for part in zip(*ids))
        a_ends, b_ends = np.cumsum(a.sizes[self.a]), np.cumsum(b.sizes[self.b])
        there = np.cumsum(self.n_a)[self.n_a > 0]
        self.a_linked, self.b_linked, a_cut, b_cut = links_and_cuts(a_ends, b_ends, a_ends[there - 1])
        self.a_cut, self.b_cut = np.sort(a_cut), np.sort(b_cut)
        self.row = np.repeat(np.arange(len(ids)), self.n_a)
        self.n_links = np.bincount(self.row[self.a_linked], minlength=len(ids))
        self.n_groups = np.bincount(self.row[self.a_cut], minlength=len(ids))

    def groups(self) -> list[str]:
        """For each text its groups as ``a1,a2|b1;a3|b2,b3``."""
        places = np.empty(len(self.a) + len(self.b), np.int64)
        # Each group's A tokens come before its B tokens.
        groups_before = np.zeros((2, max(len(self.a), len(self.b)) + 1), np.int64)
        groups_before[0, self.a_cut + 1] = groups_before[1, self.b_cut + 1] = 1
        of_a, of_b = np.cumsum(groups_before, axis=1)
        b_done, a_done = np.append(0, self.b_cut + 1), np.append(self.a_cut + 1, 0)
        places[: len(self.a)] = np.arange(len(self.a)) + b_done[of_a[: len(self.a)]]
        places[len(self.a) :] = np.arange(len(self.b)) + a_done[of_b[: len(self.b)]]
        ends = np.zeros(len(places), np.int64)
        ends[self.a_cut], ends[len(self.a) + self.b_cut] = 1, 2
        written = np.empty_like(places)
        written[places] = np.concatenate([self.a, self.b]) * 3 + ends
        texts, sizes = _written(int(max(self.a.max(initial=0), self.b.max(initial=0))))
        letters = texts[written].ravel()
        stops = np.append(0, np.cumsum(sizes[written]))[np.cumsum(self.n_a + self.n_b)]
        data = letters[letters != 0].tobytes().decode("ascii")
        return [data[start : max(start, stop - 1)] for start, stop in pairwise([0, *stops.tolist()])]

    def pairs(self, n_b_ids: int) -> tuple[np.ndarray, ...]:
        """For each text and linked id pair: the text's row, ``a * n_b_ids + b``, and the number of such links."""
        row, a, b = self.row[self.a_linked], self.a[self.a_linked], self.b[self.b_linked]
        most = int(a.max(initial=0) + 1) * n_b_ids
        found = np.sort(row * most + a * n_b_ids + b)
        first = np.flatnonzero(np.append(True, found[1:] != found[:-1])[: len(found)])
        return found[first] // most, found[first] % most, np.diff(first, append=len(found))


@lru_cache(maxsize=2)
def _written(largest: int) -> tuple[np.ndarray, np.ndarray]:
    """The letters of each id up to ``largest`` inside a group, as its last A token and as its last token, and their number.

    Zeros fill them up.
    """
    texts = np.array([f"{i}{mark}".encode() for i in range(largest + 1) for mark in ",|;"])
    return texts.view(np.uint8).reshape(len(texts), -1), np.char.str_len(texts)


TABLE = """block bigint, doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string,
    places binary, times binary, pairs array<bigint>, documents array<bigint>"""
FOUND = "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, count_sum bigint, groups string"


def aligned(docs: DataFrame, tokenizer_a: str, tokenizer_b: str, digest: bool = False) -> DataFrame:
    """How the tokens of two tokenizers lie over each other in each row of ``docs`` (doc_id, text).

    Each text is encoded whole with a space before it, and strings of special
    tokens inside it are plain text.  The columns are ``doc_id``, the numbers
    of tokens ``n_a`` and ``n_b``, ``n_groups``, ``n_links``, and ``groups`` as
    ``a1,a2|b1;a3|b2,b3``, or with ``digest`` their SHA-256.

    The count of an id pair is the number of rows in which it is linked.
    ``count_sum`` adds up the counts of a row's links, and ``n_best`` is how
    many of them have the highest count of their A id, ties included.

    A null or empty text, and one that the tokens don't spell exactly, has no
    tokens, zeros and empty ``groups``.  Repeated rows and null ids are rows
    like others, and other columns aren't read.  Every machine must have the
    tokenizer files, given by their paths.
    """
    spark = docs.sparkSession
    width = len(speller(tokenizer_b).tokens)

    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        a, b = speller(tokenizer_a), speller(tokenizer_b)
        first = TaskContext.get().partitionId() << 32
        for number, rows in enumerate(parts(batches, PART)):
            found = Alignment(rows["text"], a, b)
            row, pair, times = found.pairs(width)
            pairs, places = np.unique(pair, return_inverse=True)
            cuts = np.searchsorted(row, np.arange(1, len(rows)))
            groups = found.groups()
            yield pd.DataFrame({
                "block": first + number, "doc_id": rows["doc_id"].astype("Int64"),
                "n_a": found.n_a, "n_b": found.n_b, "n_groups": found.n_groups, "n_links": found.n_links,
                "groups": [sha256(g.encode()).hexdigest() if g else "" for g in groups] if digest else groups,
                "places": [packed(p) for p in np.split(places, cuts)], "times": [packed(t) for t in np.split(times, cuts)],
                "pairs": None, "documents": None,
            })
            own = {"pairs": [pairs], "documents": [np.bincount(places, minlength=len(pairs))]}
            yield pd.DataFrame({column: [None] for column in COLUMNS} | {"block": first + number} | own)

    folder = run_folder(spark, "alignment")
    docs.select("doc_id", "text").mapInPandas(align, TABLE).write.parquet(folder)
    # Two readings, as the two sides of a cogroup must not share columns.
    here = spark.read.parquet(folder).filter("pairs IS NOT NULL").select("block", F.posexplode(F.arrays_zip("pairs", "documents")).alias("place", "p"))
    here = here.select("block", "place", "p.pairs", "p.documents")
    counts = here.groupBy("pairs").agg(F.sum("documents").alias("count"), F.floor(F.col("pairs") / width).alias("a"))
    highest = counts.groupBy("a").agg(F.max("count").alias("highest"))
    counts = counts.join(highest, "a").select("pairs", "count", (F.col("count") == F.col("highest")).alias("best"))
    counts = here.join(counts, "pairs").select("block", "place", "count", "best")
    # A block is a part of one task's texts, so both sides of it are small.
    rows = spark.read.parquet(folder).filter("pairs IS NULL").drop("pairs", "documents")
    return rows.groupBy("block").cogroup(counts.groupBy("block")).applyInPandas(_summed, FOUND)


COLUMNS = [column.split()[0] for column in TABLE.split(",")]


def _summed(rows: pd.DataFrame, counts: pd.DataFrame) -> pd.DataFrame:
    """The rows of one block with the sums over their links, from the counts of the block's pairs."""
    counts = counts.sort_values("place")
    count, best = counts["count"].to_numpy(np.int64), counts["best"].to_numpy(np.int64)
    sums = []
    for places, times in zip(rows["places"], rows["times"]):
        at, n = unpacked(places), unpacked(times).astype(np.int64)
        sums.append((n @ best[at], n @ count[at]))
    rows[["n_best", "count_sum"]] = np.array(sums, np.int64).reshape(-1, 2)
    return rows[[column.split()[0] for column in FOUND.split(", ")]]
