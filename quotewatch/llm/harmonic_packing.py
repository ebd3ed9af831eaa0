"""Packing tokenised documents into sequences of fixed capacity.

Harmonic packing sorts pieces into classes by length: class k holds the
lengths of which k, but not k + 1, fit into a sequence, and each of its
sequences takes k pieces.  Documents may be cut, so most lengths are made to
be an exact half, quarter, ... of the capacity, and such sequences are full.
Every task packs its own documents; nothing is shuffled.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame

from .encoding import encoder

#: Sequences a task may number.
TASK_SEQUENCES = 1 << 36

PIECES = (
    "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, "
    "sequence_id bigint, offset bigint"
)


def pack(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 1, least: int = 64) -> DataFrame:
    """Pieces of the tokenised ``docs`` (doc_id, text) and their places in sequences.

    A document's tokens are its text's ids and then ``end_id``; null counts as
    empty.  ``capacity`` is a power of two.  Pieces are cut down to ``least``
    tokens.  What a task has left at its end is packed without classes, the
    very last part into sequences whose fill is a power of two, which need no
    padding.  Each row of ``docs`` is packed, repeated ids included.  Returns
    one row per piece: ``doc_id, start, length, ids_crc32, doc_tokens,
    sequence_id, offset``.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder(tokenizer).encode
        end = end_id.to_bytes(4, "little")
        packer = Packer(capacity, least, TaskContext.get().partitionId() * TASK_SEQUENCES)
        for rows in batches:
            for doc_id, text in zip(rows["doc_id"].astype("Int64"), rows["text"]):
                packer.add(doc_id, encode(text) + end)
                if len(packer.placed) >= 100_000:
                    yield packer.take()
            yield packer.take()
        packer.finish()
        yield packer.take()

    return docs.select("doc_id", "text").mapInPandas(run, PIECES)


class Packer:
    """Places the pieces of one task; keeps at most one open sequence per class."""

    def __init__(self, capacity: int, least: int, first_id: int):
        self.capacity, self.least, self.next_id = capacity, least, first_id
        self.open: dict[int, list[tuple]] = {}
        self.placed: list[tuple] = []

    def add(self, doc_id, ids: bytes) -> None:
        """Cut a document's ids (4 bytes each) and put each piece into its class."""
        start, total, size = 0, len(ids) // 4, self.capacity
        while start < total:
            while size > total - start and size > self.least:
                size //= 2
            length = min(size, total - start)
            each = self.capacity // length
            group = self.open.setdefault(each, [])
            group.append((doc_id, start, ids[4 * start : 4 * (start + length)], total))
            if len(group) == each:
                self._place(self.open.pop(each))
            start += length

    def finish(self) -> None:
        """Pack the pieces of classes that aren't full, cutting them where a sequence ends."""
        rest = sorted((p for group in self.open.values() for p in group), key=lambda p: -len(p[2]))
        self.open = {}
        left = sum(len(p[2]) for p in rest) // 4
        while left:
            room = min(self.capacity, 1 << (left.bit_length() - 1))
            left -= room
            sequence = []
            while room:
                doc_id, start, ids, total = rest.pop(0)
                if len(ids) > 4 * room:
                    rest.insert(0, (doc_id, start + room, ids[4 * room :], total))
                    ids = ids[: 4 * room]
                sequence.append((doc_id, start, ids, total))
                room -= len(ids) // 4
            self._place(sequence)

    def take(self) -> pd.DataFrame:
        """The rows placed since the last call."""
        names = [column.split()[0] for column in PIECES.split(", ")]
        rows, self.placed = pd.DataFrame(self.placed, columns=names), []
        return rows.astype({"doc_id": "Int64"})

    def _place(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc_id, start, ids, total in pieces:
            length = len(ids) // 4
            self.placed.append((doc_id, start, length, zlib.crc32(ids), total, self.next_id, offset))
            offset += length
        self.next_id += 1
