"""Phrases whose words stand together more often than chance would have it.

Every word of a corpus begins a suffix, cut off after ``DEPTH`` words.  In the
tree of all suffixes, the leaves below a phrase add up to its number of
occurrences.  The tree is partitioned from above: its branches are word
prefixes, dealt into groups that each fit into a memory budget.  A prefix with
more suffixes than the budget goes on by one more word, as often as needed.
Each group's part of the tree is then built on its own, level by level, and
only below phrases that occur often enough.

Words are held as 64-bit hashes of their language and text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import run_folder
from .batches import packed, parts, unpacked

#: Parts into which the phrases of a language are dealt before they are ranked together.
RANKED = 64
#: The most words of a phrase.
DEPTH = 5
#: Suffixes that a group may have, of some 100 bytes each while its tree is built.
BUDGET = 1_000_000
#: Groups there may be; beyond, the budget grows, so that the list of split prefixes stays small.
MOST_GROUPS = 1_000_000
#: Characters of text that a task splits into words at a time.
PART = 4_000_000

_ENDS = b".,;:!?\n\v\f\r"
#: Upper case to lower case, all ends of pieces to full stops, tabs to spaces.
_PLAIN = bytes.maketrans(_ENDS + b"\t" + bytes(range(65, 91)), b"." * len(_ENDS) + b" " + bytes(range(97, 123)))
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _hash(text: bytes) -> int:
    return int.from_bytes(hashlib.blake2b(text, digest_size=8).digest(), "little")


class _Hashes(dict):
    """Hashes of words; 0 stands for the end of a piece."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 400_000:
            self.clear()
            self[b"."] = 0
        self[word] = found = _hash(word)
        return found


_hashes = _Hashes({b".": 0})


def _split(rows: pd.DataFrame) -> tuple[np.ndarray, list[bytes], np.ndarray]:
    """The hashes of all words and piece ends of some texts, the words themselves, and the row of each."""
    words, sizes = [], []
    for text in rows["text"]:
        found = text.encode().translate(_PLAIN).replace(b".", b" . ").split()
        found.append(b".")
        sizes.append(len(found))
        words += found
    row = np.repeat(np.arange(len(rows)), sizes)
    ids = np.fromiter(map(_hashes.__getitem__, words), np.uint64, len(words))
    langs = np.array([_hash(b" " + lang.encode()) for lang in rows["lang"]], np.uint64)
    return np.where(ids == 0, ids, ids ^ langs[row]), words, row


def _suffixes(ids: np.ndarray) -> np.ndarray:
    """The ``DEPTH`` words from each one on as columns, 0 after the end of its piece; only suffixes of two words or more."""
    columns = [ids]
    for k in range(1, DEPTH):
        following = np.append(ids[k:], np.zeros(min(k, len(ids)), np.uint64))
        columns.append(np.where(columns[-1] == 0, columns[-1], following))
    return np.stack(columns)[:, (columns[0] != 0) & (columns[1] != 0)]


def _longer(keys: np.ndarray, words: np.ndarray) -> np.ndarray:
    """The hashes of prefixes that go on with ``words``."""
    return (keys ^ (keys >> np.uint64(29))) * _MIX + words


def _prefix_keys(suffixes: np.ndarray) -> np.ndarray:
    """A hash of the first word, of the first two, and so on."""
    keys = [suffixes[0]]
    for column in suffixes[1:]:
        keys.append(_longer(keys[-1], column))
    return np.stack(keys)


def _merged(suffixes: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, ...]:
    """Each different suffix once, with its keys and its number."""
    _, first, times = np.unique(keys[-1], return_index=True, return_counts=True)
    return suffixes[:, first], keys[:, first], times


def _lists(suffixes: np.ndarray) -> pd.Series:
    return pd.Series(list(suffixes.T.copy().view(np.int64)), dtype=object)


def _word_counts(texts: DataFrame) -> DataFrame:
    """``id, lang, word, n`` for each word of each language."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in parts(batches, PART):
            ids, words, row = _split(rows)
            found, first, n = np.unique(ids, return_index=True, return_counts=True)
            real = found != 0
            first = first[real]
            yield pd.DataFrame({
                "id": found[real].view(np.int64), "lang": rows["lang"].to_numpy()[row[first]],
                "word": [words[i].decode() for i in first], "n": n[real],
            })

    counts = texts.mapInPandas(count, "id bigint, lang string, word string, n bigint")
    return counts.groupBy("id").agg(F.first("lang").alias("lang"), F.first("word").alias("word"), F.sum("n").alias("n"))


def _large_prefixes(texts: DataFrame, words: DataFrame, budget: int) -> tuple[np.ndarray, list[tuple[list[int], int]]]:
    """The sorted keys of prefixes with more than ``budget`` suffixes, and the phrases among them with their counts.

    All of them together have at most ``DEPTH`` suffixes for each word, so there are few.
    """
    keys = np.array([row.id for row in words.filter(F.col("n") > budget).select("id").collect()], np.int64).view(np.uint64)
    found, phrases = [keys], []
    for depth in range(2, DEPTH):
        if not len(keys):
            break
        above = np.sort(keys)

        def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for rows in parts(batches, PART):
                suffixes = _suffixes(_split(rows)[0])
                keys = _prefix_keys(suffixes)
                below = np.isin(keys[depth - 2], above) & (suffixes[depth - 1] != 0)
                some, key, n = _merged(suffixes[:depth, below], keys[:depth, below])
                yield pd.DataFrame({"key": key[-1].view(np.int64), "words": _lists(some), "n": n})

        counts = texts.mapInPandas(count, "key bigint, words array<bigint>, n bigint")
        large = counts.groupBy("key").agg(F.first("words").alias("words"), F.sum("n").alias("n")).filter(F.col("n") > budget).collect()
        keys = np.array([row.key for row in large], np.int64).view(np.uint64)
        found.append(keys)
        phrases += [(row.words, row.n) for row in large]
    return np.sort(np.concatenate(found)), phrases


def phrase_counts(texts: DataFrame, words: DataFrame, least: int, budget: int = BUDGET) -> DataFrame:
    """``words, a``: each phrase of two words or more that occurs ``least`` times or more, as word ids."""
    total = words.agg(F.sum("n")).first()[0] or 0
    budget = max(budget, total // MOST_GROUPS)
    groups = total // budget + 1
    large, large_phrases = _large_prefixes(texts, words, budget)

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in parts(batches, PART):
            suffixes = _suffixes(_split(rows)[0])
            suffixes, keys, times = _merged(suffixes, _prefix_keys(suffixes))
            prefix = keys[0]
            for shorter, longer in zip(keys, keys[1:]):
                prefix = np.where((prefix == shorter) & np.isin(shorter, large), longer, prefix)
            group = (prefix >> np.uint64(20)) % np.uint64(groups)
            order = np.lexsort((suffixes[1], suffixes[0], group))
            group, starts = np.unique(group[order], return_index=True)
            dealt = []
            for part in np.split(order, starts[1:])[: len(group)]:
                ids, places = np.unique(suffixes[:, part], return_inverse=True)
                dealt.append((ids.tobytes(), packed(places.ravel()), packed(times[part])))
            yield pd.DataFrame(dealt, columns=["ids", "places", "times"]).assign(group=group.astype(np.int64))

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        suffixes = np.concatenate([np.frombuffer(i, np.uint64)[unpacked(p)].reshape(DEPTH, -1) for i, p in zip(rows["ids"], rows["places"])], axis=1)
        times = np.concatenate([unpacked(t) for t in rows["times"]])
        keys, found = suffixes[0], []
        for depth in range(2, DEPTH + 1):
            there = suffixes[depth - 1] != 0
            suffixes, times = suffixes[:, there], times[there]
            keys = _longer(keys[there], suffixes[depth - 1])
            key, first, leaf = np.unique(keys, return_index=True, return_inverse=True)
            counts = np.bincount(leaf, times, len(key)).astype(np.int64)
            # A split prefix has suffixes in other groups too, so its count comes from elsewhere.
            split = np.isin(key, large) if depth < DEPTH else np.zeros(len(key), bool)
            common = (counts >= least) & ~split
            found.append(pd.DataFrame({"words": _lists(suffixes[:depth, first[common]]), "a": counts[common]}))
            going = (common | split)[leaf]
            suffixes, keys, times = suffixes[:, going], keys[going], times[going]
        return pd.concat(found)

    dealt = texts.mapInPandas(deal, "ids binary, places binary, times binary, group bigint")
    counts = dealt.groupBy("group").applyInPandas(build, "words array<bigint>, a bigint")
    split = texts.sparkSession.createDataFrame([p for p in large_phrases if p[1] >= least], "words array<bigint>, a bigint")
    return counts.unionByName(split)


def collocations(docs: DataFrame, least: int = 100, most: int = 2000, budget: int = BUDGET) -> DataFrame:
    """The ``most`` best phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    Texts are put in lower case (A to Z only) and cut into pieces at line
    breaks and ``. , ; : ! ?``; the words of a piece lie between spaces and
    tabs.  A phrase has 2 to 5 words of one piece and occurs ``a`` times, at
    least ``least``.  Cut in two, its parts occur ``l`` and ``r`` times in the
    language's ``n`` words, and the score is ``1000 * a * n / (l * r)``, rounded
    down; the cut with the lowest score counts, the first of equal ones.  A
    phrase inside a longer one that occurs as often is left out.

    Phrases are ranked by score, ``a``, both from high to low, and text.  A
    null ``lang`` counts as ``und``, and a null text as empty.  Repeated rows
    count as often as they come, and other columns aren't read.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "phrases")
    texts = docs.select("text", F.coalesce("lang", F.lit("und")).alias("lang"))
    _word_counts(texts).write.parquet(f"{folder}/words")
    words = spark.read.parquet(f"{folder}/words")
    phrase_counts(texts, words, least, budget).write.parquet(f"{folder}/phrases")
    phrases = spark.read.parquet(f"{folder}/phrases")

    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    often = words.filter(F.col("n") >= least)
    counts = phrases.unionByName(often.select(F.array("id").alias("words"), F.col("n").alias("a")))
    size = F.size("words")
    longer = phrases.filter(size > 2).select(F.explode(F.array(F.slice("words", 1, size - 1), F.slice("words", 2, size - 1))).alias("words"), "a")
    kept = phrases.join(longer, ["words", "a"], "left_anti")
    named = (
        kept.select("words", F.posexplode("words").alias("place", "id")).join(often.select("id", "lang", "word"), "id")
        .groupBy("words").agg(F.first("lang").alias("lang"), F.sort_array(F.collect_list(F.struct("place", "word"))).alias("named"))
        .select("words", "lang", F.array_join("named.word", " ").alias("phrase"))
    )
    cuts = kept.select("words", "a", F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    cuts = cuts.withColumns({"first": F.slice("words", 1, F.col("k")), "rest": F.slice("words", F.col("k") + 1, size)})
    cuts = cuts.join(counts.select(F.col("words").alias("first"), F.col("a").alias("l")), "first")
    cuts = cuts.join(counts.select(F.col("words").alias("rest"), F.col("a").alias("r")), "rest")
    cuts = cuts.join(named, "words").join(totals, "lang")
    score = F.expr("(cast(1000 AS decimal(38, 0)) * a * n) div (cast(l AS decimal(38, 0)) * r)")
    best = cuts.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    # The best of each part come first, so one task never ranks more than ``RANKED`` * ``most`` phrases of a language.
    ranked = best.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(RANKED)))
    for group in (["lang", "part"], ["lang"]):
        order = Window.partitionBy(*group).orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
        ranked = ranked.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= most)
    return ranked.select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
