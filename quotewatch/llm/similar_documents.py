"""Groups of similar documents by a chosen-path join.

Two documents are similar if the sets of their five-word shingles have a
Jaccard similarity of ``SIMILAR`` or more.  In each run, sets are split on a
sampled shingle: those with the same smallest shingle under a random order
stay together.  Buckets that are still crowded are split on a further shingle,
and small ones are compared pair by pair.  Runs are repeated until a pair at
the threshold is found with the probability ``RECALL``.

Equal sets are one set with many members.  Pairs are counted where they are
compared and never listed: a bucket passes on each set's number of links and
the group it belongs to there.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import run_folder
from .word_hashes import hashed, split_words

SHINGLE = 5
SIMILAR = 0.8
RECALL = 0.999
#: Most shingles a path is split on, and the size of buckets that needn't be split.
DEPTH = 3
CROWDED = 500
#: Sets of a bucket that are compared in one go; larger buckets are compared block by block.
BLOCK = 1000
RUNS = math.ceil(math.log(1 - RECALL) / math.log(1 - SIMILAR**DEPTH))
#: Sampled shingles of a set: those of the paths, and more to estimate similarity.
SAMPLED = max(64, RUNS * DEPTH)
#: Pairs with a lower estimate are not compared in full; four standard deviations below ``SIMILAR``.
ESTIMATE = SIMILAR - 4 * math.sqrt(SIMILAR * (1 - SIMILAR) / SAMPLED)

_ORDERS = np.random.default_rng(12).integers(1, 1 << 63, SAMPLED, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(text: str | None) -> np.ndarray:
    """Sorted hashes of the sequences of five words; shorter texts are one sequence, empty ones have none."""
    words = split_words(text)
    if not words:
        return np.zeros(0, np.uint64)
    hashes = hashed(words)
    size = min(SHINGLE, len(words))
    total = np.zeros(len(words) - size + 1, np.uint64)
    for k in range(size):
        total = (total ^ (total >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + hashes[k : k + len(total)]
    return np.unique(total ^ (total >> np.uint64(32)))


def sample(found: np.ndarray) -> np.ndarray:
    """For each random order, the high half of the smallest shingle."""
    least = np.full(SAMPLED, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(found), 4096):
        least = np.minimum(least, (found[start : start + 4096, None] * _ORDERS).min(axis=0))
    return (least >> np.uint64(32)).astype(np.uint32)


def _sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The digest, sample and paths of each document's shingle set."""
    for batch in batches:
        out = []
        for text in batch["text"]:
            found = shingles(text)
            if not len(found):
                out.append((None, None, None))
                continue
            picked = sample(found)
            digest = int((found * (found >> np.uint64(7) | np.uint64(1))).sum() ^ np.uint64(len(found)))
            path, parts = np.arange(RUNS, dtype=np.uint64), []
            for level in range(DEPTH):
                path = (path ^ (path >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9) + picked[level * RUNS : (level + 1) * RUNS]
                parts.append(path.view(np.int64))
            out.append((np.uint64(digest).astype(np.int64), picked.tobytes(), np.concatenate(parts)))
        done = pd.DataFrame(out, columns=["digest", "sample", "paths"]).astype({"digest": "Int64"})
        done["doc_id"], done["version"] = batch["doc_id"].astype("Int64"), batch["version"]
        yield done


def similar_documents(docs: DataFrame) -> DataFrame:
    """``doc_id, class_id, n_links, kept, text_hash`` for each row of ``docs`` (doc_id, text).

    ``class_id`` is the smallest id among the documents that are connected by
    similar pairs, and ``n_links`` the number of other rows that are similar to
    this one, copies included.  Of each class, one document is ``kept``: the one
    with the smallest id, then hash of the text.  Texts without words are similar to nothing.
    Rows with a null id take part; a class in which all ids are null has a null
    class_id.  Other columns aren't read.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "similar-documents")

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    rows = docs.select("doc_id", F.xxhash64("text").alias("version"), "text")
    schema = "doc_id bigint, version bigint, digest bigint, sample binary, paths array<bigint>"
    members = stored(rows.mapInPandas(_sets, schema), "members")
    sets = members.filter("digest IS NOT NULL").groupBy("digest").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "version", "sample", "paths")).alias("first"), F.count("*").alias("weight")
    ).select("digest", "weight", "first.*")
    sets = stored(sets, "sets")

    buckets = _buckets(sets, stored)
    # A pair counts in the first run in which both sets end in the same bucket, so each set takes its buckets along.
    ends = buckets.groupBy("digest").agg(F.map_from_entries(F.collect_list(F.struct("run", "bucket"))).alias("ends"))
    end_of = lambda run: F.coalesce(F.try_element_at("ends", run), F.lit(0))
    ends = ends.select("digest", F.transform(F.sequence(F.lit(0), F.lit(RUNS - 1)), end_of).alias("ends"))

    looked = sets.select("digest", "sample").join(ends, "digest").join(_cells(buckets), "digest")
    likely = stored(_by_cell(looked, _estimate, "cell bigint, digest bigint, side int, run int"), "likely")
    places = likely.groupBy("digest").agg(F.collect_list(F.struct("cell", "side", "run")).alias("cells")).join(ends, "digest")
    wanted = sets.select("digest", "weight", F.col("doc_id").alias("holder"), F.col("version").alias("text_version")).join(places, "digest")
    texts = rows.join(wanted, F.col("doc_id").eqNullSafe(F.col("holder")) & (F.col("version") == F.col("text_version")))
    found = texts.select("digest", "weight", "ends", "text", "cells").mapInPandas(
        _with_shingles, "digest bigint, weight bigint, ends array<bigint>, shingles binary, cell bigint, side int, run int"
    )
    links = stored(_by_cell(found, _compare, "digest bigint, root bigint, n_links bigint"), "links")

    groups = connected(links.filter("digest <> root").select("digest", "root"), stored)
    counts = links.groupBy("digest").agg(F.sum("n_links").alias("n_links"))
    holder = F.struct("no_id", "doc_id", "version").alias("holder")
    known = sets.select("digest", "weight", holder).join(groups, "digest", "left").join(counts, "digest", "left").select(
        "digest", "holder", F.coalesce("group", "digest").alias("group"),
        (F.coalesce("n_links", F.lit(0)) + F.col("weight") - 1).alias("n_links"),
    )
    known = known.join(known.groupBy("group").agg(F.min("holder").alias("first")), "group").select("digest", "first", "n_links")
    kept = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("version") == F.col("first.version"))
    result = members.filter("digest IS NOT NULL").join(known, "digest").select(
        "doc_id", F.col("first.doc_id").alias("class_id"), "n_links", kept.alias("kept"), F.col("version").alias("text_hash")
    )
    alone = members.filter("digest IS NULL").select("doc_id", "doc_id", F.lit(0).cast("bigint"), F.lit(True), "version")
    return result.unionAll(alone)


def _buckets(sets: DataFrame, stored) -> DataFrame:
    """Where each set ends in each run, unless it is alone there: ``digest, run, bucket, n``."""
    steps = F.transform(F.sequence(F.lit(0), F.lit(RUNS - 1)), lambda run: F.struct(
        run.alias("run"), F.transform(F.sequence(F.lit(0), F.lit(DEPTH - 1)), lambda level: F.get("paths", level * RUNS + run)).alias("path")
    ))
    open_, done = sets.select("digest", F.inline(steps)), []
    for level in range(DEPTH):
        open_ = open_.withColumn("bucket", F.get("path", F.lit(level)))
        sizes = open_.groupBy("bucket").agg(F.count("*").alias("n")).filter("n > 1")
        open_ = stored(open_.join(sizes, "bucket"), f"level-{level}")
        small = F.lit(True) if level == DEPTH - 1 else F.col("n") <= CROWDED
        done.append(open_.filter(small).select("digest", "run", "bucket", "n"))
        open_ = open_.filter(~small).drop("bucket", "n")
    found = done[0]
    for rows in done[1:]:
        found = found.unionAll(rows)
    return found


def _cells(buckets: DataFrame) -> DataFrame:
    """Cells in which all pairs of a bucket are compared: each block of its sets with itself and each other."""
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("digest"), blocks).cast("int")
    rows = buckets.select("digest", "run", "bucket", own.alias("own"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
    first = F.least("own", "other")
    return rows.select(
        "digest", "run", F.xxhash64("bucket", first, F.greatest("own", "other")).alias("cell"), (F.col("own") > first).cast("int").alias("side")
    )


def _by_cell(rows: DataFrame, compare, schema: str) -> DataFrame:
    """``compare`` applied to whole cells; a task holds a batch of small cells or one large cell at a time."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = pd.DataFrame()
        for batch in batches:
            if not len(batch):
                continue
            batch = pd.concat([rest, batch], ignore_index=True) if len(rest) else batch
            last = int(np.searchsorted(batch["cell"].to_numpy(), batch["cell"].iloc[-1]))
            rest = batch.iloc[last:]
            if last:
                yield compare(batch.iloc[:last])
        if len(rest):
            yield compare(rest)

    return rows.repartition("cell").sortWithinPartitions("cell", "side", "digest").mapInPandas(run, schema)


def _sides(rows: pd.DataFrame) -> Iterator[tuple[int, int, int, int]]:
    """For each cell with a pair: where its first and second side begin and end."""
    cells, sides = rows["cell"].to_numpy(), rows["side"].to_numpy()
    edges = np.concatenate([[0], np.flatnonzero(np.diff(cells)) + 1, [len(cells)]])
    for begin, end in zip(edges[:-1].tolist(), edges[1:].tolist()):
        middle = begin + int(np.searchsorted(sides[begin:end], 1))
        if middle == begin:
            continue
        if middle < end:
            yield begin, middle, middle, end
        elif end - begin > 1:
            yield begin, end, begin, end


def _new(ends: np.ndarray, run: int, a: slice, b: slice) -> np.ndarray:
    """Which pairs of two sides have not met in an earlier run; none of a set with itself."""
    new = np.ones((a.stop - a.start, b.stop - b.start), bool)
    for earlier in range(run):
        left, right = ends[a, earlier], ends[b, earlier]
        new &= (left[:, None] != right) | (left[:, None] == 0)
    if a == b:
        np.fill_diagonal(new, False)
    return new


def _estimate(rows: pd.DataFrame) -> pd.DataFrame:
    """The sets that have a likely partner in their cell, judged by their samples."""
    samples = np.frombuffer(b"".join(rows["sample"]), np.uint32).reshape(len(rows), SAMPLED)
    ends, runs = np.stack(rows["ends"].to_list()), rows["run"].to_numpy()
    likely = np.zeros(len(rows), bool)
    for a0, a1, b0, b1 in _sides(rows):
        new = _new(ends, int(runs[a0]), slice(a0, a1), slice(b0, b1))
        for k in range(a0, a1, 64):
            part = samples[k : min(k + 64, a1), None]
            found = ((part == samples[None, b0:b1]).mean(axis=2) >= ESTIMATE) & new[k - a0 : k - a0 + len(part)]
            likely[k : k + len(part)] |= found.any(axis=1)
            likely[b0:b1] |= found.any(axis=0)
    return rows.loc[likely, ["cell", "digest", "side", "run"]]


def _with_shingles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The shingles of each text, once for every cell in which they are compared."""
    for batch in batches:
        batch["shingles"] = [shingles(text).tobytes() for text in batch["text"]]
        rows = batch.drop(columns="text").explode("cells", ignore_index=True)
        for name in ("cell", "side", "run"):
            rows[name] = [cell[name] for cell in rows["cells"]]
        yield rows[["digest", "weight", "ends", "shingles", "cell", "side", "run"]]


def _common(sets: list[np.ndarray]) -> np.ndarray:
    """How many elements each two of the sets have in common."""
    values, owners = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, count = np.unique(values, return_inverse=True, return_counts=True)
    shared = count[column] > 1
    order = np.argsort(column[shared], kind="stable")
    column, owners = column[shared][order], owners[shared][order]
    column = np.cumsum(np.diff(column, prepend=column[:1]) != 0)
    total = np.zeros((len(sets), len(sets)), np.float32)
    for low in range(0, int(column.max(initial=-1)) + 1, 4096):
        first, last = np.searchsorted(column, [low, low + 4096])
        part = np.zeros((len(sets), 4096), np.float32)
        part[owners[first:last], column[first:last] - low] = 1
        total += part @ part.T
    return total


def _compare(rows: pd.DataFrame) -> pd.DataFrame:
    """Links of each set in its cell, and the first set of the group that they connect there."""
    # A document that is there twice brings its set twice.
    rows = rows.drop_duplicates(["cell", "digest"], ignore_index=True)
    digests, weights, runs = (rows[c].to_numpy() for c in ("digest", "weight", "run"))
    ends = np.stack(rows["ends"].to_list())
    sets = [np.frombuffer(s, np.uint64) for s in rows["shingles"]]
    out = []
    for a0, a1, b0, b1 in _sides(rows):
        end = max(a1, b1)
        sizes = np.array([len(s) for s in sets[a0:end]])
        common = _common(sets[a0:end])
        similar = common >= SIMILAR * (sizes[:, None] + sizes - common) - 1e-6
        links = np.zeros_like(similar)
        part = similar[: a1 - a0, b0 - a0 : b1 - a0] & _new(ends, int(runs[a0]), slice(a0, a1), slice(b0, b1))
        links[: a1 - a0, b0 - a0 : b1 - a0] = part
        links |= links.T
        root = np.arange(end - a0)
        while True:
            lower = np.minimum(root, np.where(links, root, end).min(axis=1))
            if (lower == root).all():
                break
            root = lower
        for k in np.flatnonzero(links.any(axis=1)).tolist():
            out.append((digests[a0 + k], digests[a0 + root[k]], int(weights[a0:end][links[k]].sum())))
    return pd.DataFrame(out, columns=["digest", "root", "n_links"])


def connected(edges: DataFrame, stored) -> DataFrame:
    """``digest, group`` for every node of ``edges`` except the smallest of each group, which names it.

    In turn, larger and smaller neighbours are linked to the smallest one,
    until each group is a star.  No group is ever gathered in one place.
    """
    edges = edges.toDF("a", "b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    for turn in range(100):
        both = edges.unionAll(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        edges = both.filter("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = edges.groupBy("a").agg(F.min("b").alias("low"))
        moved = edges.join(lowest, "a").filter("b <> low").select("b", "low")
        edges = stored(moved.unionAll(lowest).toDF("a", "b").distinct(), f"edges-{turn}")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.toDF("digest", "group")
        before = now
    raise RuntimeError("groups did not settle")
