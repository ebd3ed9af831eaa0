"""Groups of documents with equal text.

Texts are grouped by a 128-bit hash and by their bytes, so a collision of the
hash can't join different texts.  Grouping starts before the shuffle: however
many copies a text has, each task sends it on once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .words import squeezed


def exact_groups(docs: DataFrame, digest: Callable[[Column], Column] = F.md5) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text) with the document that stands for its group.

    Texts are equal when they are equal without white space; null counts as
    empty.  Of a group, the longest original text stays, then the smallest
    doc_id (a null id comes last).  Returns ``doc_id, keep_id, group_size,
    kept, text_sha256, text_hash``; the last tells rows of equal id apart.  Rows that repeat the staying id and text count in
    ``group_size`` and are all marked kept: an id names one document.
    Other columns of ``docs`` are not read.
    """
    rows = docs.select(
        F.col("doc_id"),
        F.xxhash64("text").alias("text_hash"),
        squeezed(F.col("text")).alias("letters"),
        F.length(F.coalesce("text", F.lit(""))).alias("n_chars"),
    ).withColumn("digest", digest(F.col("letters")))
    first = F.min(F.struct((-F.col("n_chars")).alias("longest"), F.col("doc_id").isNull().alias("no_id"), "doc_id"))
    texts = rows.groupBy("digest", "letters").agg(first.alias("first"), F.count("*").alias("group_size"))
    sha256 = F.sha2("letters", 256).alias("text_sha256")
    # Members find their text by both hashes, so texts that share the first stay apart.
    members = rows.select("doc_id", "text_hash", "n_chars", "digest", sha256)
    found = members.join(texts.select("digest", sha256, "first", "group_size"), ["digest", "text_sha256"])
    keep = F.col("first.doc_id")
    return found.select(
        "doc_id",
        keep.alias("keep_id"),
        "group_size",
        (F.col("doc_id").eqNullSafe(keep) & (F.col("n_chars") == -F.col("first.longest"))).alias("kept"),
        "text_sha256",
        "text_hash",
    )
