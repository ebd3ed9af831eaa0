"""Removing passages that an earlier document already has.

A window of ``WINDOW`` words is repeated if its words also follow each other
in a document with a smaller id.  Windows are dealt to shards by the smallest
hash among their ``GRAM``-word sequences, so equal windows meet.  Neighbouring
windows with the same smallest hash travel as one stretch of text, and copies
of a stretch are merged before the shuffle.  Each shard builds a full-text
index of its stretches and searches them all in it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import run_folder
from .fm_index import repeated_windows
from .word_hashes import hashed, split_words

WINDOW = 50
GRAM = 8
#: Windows in a stretch, and different stretches that one shard indexes.
LONGEST = 64
SHARD = 20_000

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BACK = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def stretches(words: list[str], crowded: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of windows with the same smallest hash: that hash, a hash of the words, first window, windows.

    A window whose smallest hash is ``crowded`` is a run of its own, and all of its words make its hash.
    """
    n = len(words) - WINDOW + 1
    if n < 1:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.int64))
    hashes = hashed(words)
    back = np.full(len(words) + 1, _BACK)
    back[0] = 1
    back = np.multiply.accumulate(back)
    power = np.full(len(words), _BASE)
    power[0] = 1
    sums = np.concatenate([[np.uint64(0)], np.cumsum(hashes * np.multiply.accumulate(power))])
    least = _mixed((sums[GRAM:] - sums[:-GRAM]) * back[: len(sums) - GRAM])
    span, width = WINDOW - GRAM + 1, 1
    while width < span:
        step = min(width, span - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    key = least
    alone = np.isin(key.view(np.int64), crowded) if len(crowded) else np.zeros(n, bool)
    changes = np.flatnonzero(np.concatenate([[True], (key[1:] != key[:-1]) | alone[1:] | alone[:-1]]))
    ends = np.append(changes[1:], n)
    parts = -(-(ends - changes) // LONGEST)
    start = np.repeat(changes, parts) + LONGEST * (np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts))
    count = np.minimum(np.repeat(ends, parts) - start, LONGEST)
    content = (sums[start + count + WINDOW - 1] - sums[start]) * back[start] + count.astype(np.uint64)
    key = np.where(alone[start], _mixed(content ^ _BASE), key[start])
    return key.view(np.int64), content.view(np.int64), start, count


def without_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id, n_words, n_removed, kept_sha256, kept_text`` for each row of ``docs`` (doc_id, text).

    A word goes if a repeated window covers it.  Null texts have no words, and
    a null id counts as larger than all others.  Repeated rows have equal ids,
    so they don't remove each other's words.  Other columns aren't read.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "repeated-passages")
    rows = docs.select(
        F.coalesce("doc_id", F.lit((1 << 63) - 1)).alias("owner"), F.xxhash64("text").alias("version"), "doc_id", "text"
    )
    owner = ["owner", "version"]

    def find(crowded: np.ndarray):
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                found = [stretches(split_words(text), crowded) for text in batch["text"]]
                sizes = [len(f[0]) for f in found]
                columns = [np.concatenate(c) for c in zip(*found)] if found else [[]] * 4
                yield pd.DataFrame({
                    "key": columns[0], "content": columns[1], "start": columns[2], "n": columns[3],
                    "owner": np.repeat(batch["owner"].to_numpy(), sizes), "version": np.repeat(batch["version"].to_numpy(), sizes),
                })

        return run

    schema = "key bigint, content bigint, start int, n int, owner bigint, version bigint"
    crowded, texts = np.zeros(0, np.int64), rows.select("owner", "version", "text")
    for attempt in ("first", "again"):
        texts.mapInPandas(find(crowded), schema).write.parquet(f"{folder}/{attempt}")
        found = spark.read.parquet(f"{folder}/{attempt}")
        holders = F.min(F.struct("owner", "version", "start", "n")).alias("first")
        contents = found.groupBy("key", "content").agg(holders, F.max("owner").alias("last"))
        keys = contents.groupBy("key").agg(F.count("*").alias("n_contents"), F.min("first.owner").alias("low"), F.max("last").alias("high"))
        keys.filter("low < high").select("key", "n_contents").write.parquet(f"{folder}/{attempt}-keys")
        keys = spark.read.parquet(f"{folder}/{attempt}-keys")
        if attempt == "again":
            break
        # At most one key in SHARD stretches can be crowded.
        crowded = keys.filter(F.col("n_contents") > SHARD).select("key").toPandas()["key"].to_numpy(np.int64)
        if not len(crowded):
            break

    found = found.join(keys, "key")
    contents = found.groupBy("key", "content").agg(holders, F.max("n_contents").alias("n_contents"))
    contents.write.parquet(f"{folder}/contents")
    contents = spark.read.parquet(f"{folder}/contents")

    searched = contents.filter("n_contents > 1").select("key", "content", "first.*")
    n_shards = searched.count() // SHARD + 1
    wanted = searched.groupBy(owner).agg(F.collect_list(F.struct("key", "content", "start", "n")).alias("wanted"))
    ranges = (
        texts.join(wanted, owner).mapInPandas(_cut_out, "key bigint, content bigint, owner bigint, words string")
        .repartition(n_shards, "key").mapInPandas(_search, "key bigint, content bigint, low int, high int")
    )
    # Later holders of a stretch have all of it from the first one, whose own windows are those found by the search.
    firsts = contents.select("key", "content", F.col("first.owner").alias("first_owner"))
    held = found.join(firsts, ["key", "content"])
    whole = held.filter("owner > first_owner").select(*owner, F.col("start").alias("low"), (F.col("start") + F.col("n")).alias("high"))
    partly = held.filter("owner = first_owner").join(ranges, ["key", "content"]).select(
        *owner, (F.col("start") + F.col("low")).alias("low"), (F.col("start") + F.col("high")).alias("high")
    )
    repeats = whole.unionByName(partly).groupBy(owner).agg(F.collect_list(F.struct("low", "high")).alias("runs"))
    return rows.join(repeats, owner, "left").select("doc_id", "text", "runs").mapInPandas(
        _remove, "doc_id bigint, n_words bigint, n_removed bigint, kept_sha256 string, kept_text string"
    )


def _cut_out(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The texts of the wanted stretches."""
    for batch in batches:
        out = []
        for owner, text, wanted in zip(batch["owner"], batch["text"], batch["wanted"]):
            words = split_words(text)
            out += [(w["key"], w["content"], owner, " ".join(words[w["start"] : w["start"] + w["n"] + WINDOW - 1])) for w in wanted]
        yield pd.DataFrame(out, columns=["key", "content", "owner", "words"])


def _search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Index the stretches of a shard and find the windows that an earlier document has."""
    rows = [batch for batch in batches if len(batch)]
    if not rows:
        return
    rows = pd.concat(rows, ignore_index=True)
    texts = [hashed(words.split(" ")) for words in rows["words"]]
    runs = repeated_windows(texts, rows["owner"].to_numpy(), WINDOW)
    text, low, high = (np.array(c, np.int64) for c in zip(*runs)) if runs else (np.zeros(0, np.int64),) * 3
    yield pd.DataFrame({"key": rows["key"].to_numpy()[text], "content": rows["content"].to_numpy()[text], "low": low, "high": high})


def _remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        out = []
        for text, runs in zip(batch["text"], batch["runs"]):
            words = split_words(text)
            kept = words
            if runs is not None:
                gone = np.zeros(len(words), bool)
                for run in runs:
                    gone[run["low"] : run["high"] + WINDOW - 1] = True
                kept = [word for word, g in zip(words, gone.tolist()) if not g]
            left = " ".join(kept)
            out.append((len(words), len(words) - len(kept), hashlib.sha256(left.encode("utf-8", "surrogatepass")).hexdigest(), left))
        done = pd.DataFrame(out, columns=["n_words", "n_removed", "kept_sha256", "kept_text"])
        done.insert(0, "doc_id", batch["doc_id"].astype("Int64"))
        yield done
