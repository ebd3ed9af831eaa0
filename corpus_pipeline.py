"""From raw documents to packed training sequences, stage by stage.

Run it with ``run(spark, folder)``, where ``folder`` holds
``documents.parquet``.  Each stage's result is written to the folder that
``spark.checkpoint.dir`` names and read again by the next stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotewatch.llm import exact_copies, harmonic_packing, line_rules, similar_documents, source_mix
from quotewatch.llm.words import words
from quotewatch.session import run_folder
from quotewatch.sources.tables import table


def _joined(docs: DataFrame, found: DataFrame, *columns: str) -> DataFrame:
    """The rows of ``docs`` as ``row`` with ``columns`` of the rows of ``found`` that have their id and text."""
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("hash"))
    return rows.join(found.select("doc_id", "text_hash", *columns), F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("hash") == F.col("text_hash")))


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules, without lines that many others of their source have."""
    return line_rules.cleaned(docs)


def distinct_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts; rows that repeat it go too."""
    kept = exact_copies.exact_groups(docs).filter("kept").select("doc_id", "text_hash").distinct()
    return _joined(docs, kept).dropDuplicates(["id", "hash"]).select("row.*")


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of similar documents."""
    return _joined(docs, similar_documents.similar_documents(docs).filter("kept")).select("row.*")


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix takes them; one per source may end early, so that its share is met."""
    found = _joined(docs, source_mix.mix(docs).filter("taken > 0"), "size", "taken")
    whole = F.array_repeat(F.lit(None).cast("bigint"), F.floor(F.col("taken") / F.col("size")).cast("int"))
    part = F.filter(F.array(F.col("taken") % F.col("size")), lambda n: n > 0)
    copies = found.select("row", F.explode(F.concat(whole, part)).alias("n_words"))
    text = F.when(F.col("n_words").isNull(), F.col("row.text")).otherwise(
        F.array_join(F.slice(words(F.col("row.text")), 1, F.col("n_words").cast("int")), " ")
    )
    columns = {"text": text, "n_chars": F.length(text).cast("bigint")}
    return copies.select(*[columns.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The pieces of training sequences of 2048 tokens."""
    return harmonic_packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality rules", good_documents),
    ("exact duplicates", distinct_texts),
    ("similar documents", distinct_documents),
    ("source mix", mixed_sources),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The result of the last stage for the documents in ``folder``."""
    docs = table(spark, folder, "documents")
    place = run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{place}/{number}")
        docs = spark.read.parquet(f"{place}/{number}")
    return docs
