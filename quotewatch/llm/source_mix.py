"""Mixing the documents of several sources to target shares of all words.

Each document is expected to appear (target / size of its source) times.  It
gets the whole part of that as certain copies.  The rest is drawn by Pareto
order sampling: documents are ranked by random odds divided by their inclusion
odds and taken in that order until the source's target is reached.  The draw
depends on hashes only, so it can be repeated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators.lookup import bounded_broadcast
from ..session import run_folder
from .steps import stored
from .words import words

#: Parts into which ranks are divided to find where a source reaches its target; done twice.
PARTS = 1024


def source_targets(sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), most: float = 3.0) -> DataFrame:
    """``source, source_size, target`` from ``source, source_size`` (one row per source).

    Sources in code-point order, null last, take the weights in turn and share
    the sum of all sizes by them.  No target exceeds ``most`` times its
    source's size; what lies above is shared anew by weight among the others.
    A source is at its limit exactly if its limit per weight is at most the
    share per weight that is left once all sources with lower limits per weight
    have theirs, so one ordered pass finds all of them.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1)
    everything = Window.partitionBy()
    rows = sizes.withColumn("weight", weight).withColumn("limit", F.col("source_size") * F.lit(float(most)))
    rows = rows.withColumn("per_weight", F.col("limit") / F.col("weight"))
    before = Window.orderBy("per_weight", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    left_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    rows = rows.withColumn("share", left / left_weight)
    full = F.col("per_weight") <= F.col("share")
    # The first source below its limit sees the share per weight that all others below theirs get too.
    ordered = Window.orderBy("per_weight", F.col("source").asc_nulls_last())
    common = F.first(F.when(~full, F.col("share")), ignorenulls=True).over(
        ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    target = F.when(full, F.col("limit")).otherwise(F.col("weight") * common)
    return rows.select("source", "source_size", target.alias("target"))


def mix(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most: float = 3.0, seed: int = 7, importance: Column | None = None) -> DataFrame:
    """How many words the mix takes from each row of ``docs`` (doc_id, text, source).

    Returns ``doc_id, size, source_size, target, taken, text_hash``, where sizes are in
    words and ``taken`` counts repeats: 2.5 times the size stands for two whole
    copies and the first half of a third.  Only the last document drawn from a
    source is taken in part.  ``importance`` (above 0, 1 by default) makes
    documents of a source more or less likely than others.  Null texts have no
    words; a null source is a source of its own.  Rows that repeat an id are
    drawn like other rows.
    """
    size = F.size(words(F.col("text"))).cast("bigint")
    sized = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "source", size.alias("size"), (F.lit(1.0) if importance is None else importance).cast("double").alias("weight"))
    folder = run_folder(docs.sparkSession, "mix")
    sized = stored(sized, f"{folder}/sizes")

    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.sum(F.col("size") * F.col("weight")).alias("weighted"))
    targets = source_targets(sources.select("source", "source_size"), weights, most)
    targets = _by_source(targets, sources.select("source", "weighted"))
    rows = _by_source(sized, bounded_broadcast(stored(targets, f"{folder}/targets")))
    copies = F.when(F.col("weighted") > 0, F.least(F.lit(float(most)), F.col("target") * F.col("weight") / F.col("weighted"))).otherwise(0.0)
    rows = rows.withColumn("copies", copies).withColumn("certain", F.floor("copies"))
    chance = F.greatest(F.col("copies") - F.col("certain"), F.lit(1e-12))
    draw = (F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text_hash"), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    odds = (draw / (1 - draw)) / (chance / (1 - chance))
    drawable = F.col("certain") < F.lit(most)
    rows = rows.withColumn("rank", F.when(drawable, odds / (1 + odds)))
    rows = stored(rows.select("doc_id", "text_hash", "source", "size", "source_size", "target", "certain", "rank"), f"{folder}/ranked")

    wanted = rows.groupBy("source").agg((F.round(F.first("target")) - F.sum(F.col("size") * F.col("certain"))).alias("wanted"))
    rows = _by_source(rows, bounded_broadcast(stored(wanted, f"{folder}/wanted"))).withColumn("extra", F.lit(0.0)).withColumn("low", F.lit(0.0))
    done = []
    for level in (1, 2):
        part = F.floor((F.col("rank") - F.col("low")) * float(PARTS**level)).cast("int")
        rows = rows.withColumn("part", F.when(F.col("rank").isNull(), PARTS).otherwise(F.least(part, F.lit(PARTS - 1))))
        rows = _by_source(rows, bounded_broadcast(stored(_last_parts(rows), f"{folder}/last-{level}")))
        inside = F.coalesce(F.col("part") == F.col("last"), F.lit(False))
        taken = F.when((F.col("part") < F.col("last")) & F.col("rank").isNotNull(), F.col("size").cast("double")).otherwise(0.0)
        done.append(rows.filter(~inside).withColumn("extra", taken))
        rows = rows.filter(inside).withColumn("wanted", F.col("wanted") - F.col("before"))
        rows = rows.withColumn("low", F.col("low") + F.col("part") / float(PARTS**level)).drop("part", "last", "before")
    order = Window.partitionBy("source").orderBy("rank", "doc_id", "text_hash").rowsBetween(Window.unboundedPreceding, -1)
    room = F.col("wanted") - F.coalesce(F.sum("size").over(order), F.lit(0))
    done.append(rows.withColumn("extra", F.greatest(F.lit(0.0), F.least(F.col("size").cast("double"), room))))
    columns = ["doc_id", "size", "source_size", "target", (F.col("size") * F.col("certain") + F.col("extra")).cast("bigint").alias("taken"), "text_hash"]
    return done[0].select(columns).unionAll(done[1].select(columns)).unionAll(done[2].select(columns))


def _last_parts(rows: DataFrame) -> DataFrame:
    """For each source, the part in which it reaches its wanted words, and the words before it."""
    parts = rows.filter(F.col("rank").isNotNull()).groupBy("source", "part").agg(F.sum("size").alias("words"), F.first("wanted").alias("wanted"))
    order = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("sum", F.coalesce(F.sum("words").over(order), F.lit(0)))
    reached = parts.filter(F.col("sum") < F.greatest("wanted", F.lit(1)))
    found = reached.groupBy("source").agg(F.max("part").alias("last"), F.max("sum").alias("before"))
    return found


def _by_source(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """Join by source, where null equals null; ``sources`` has each source once."""
    named = sources.withColumnRenamed("source", "same_source")
    return rows.join(named, F.col("source").eqNullSafe(F.col("same_source")), "left").drop("same_source")
