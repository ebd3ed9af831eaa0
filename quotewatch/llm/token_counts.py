"""Token counts of documents, kept in a cache of content digests.

The cache is a Parquet table ``digest, tokenizer, n_tokens`` that outlives a
run.  A run joins its documents' digests to it, encodes each missing text
once, appends the new counts and reads every document's count from the cache.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import run_folder
from ..sources import fs
from .encoding import encoder, tokenizer_version

CACHE = "digest string, tokenizer string, n_tokens bigint"


def token_counts(docs: DataFrame, tokenizer: str, cache: str | None = None, limit: int = 1024) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for each row of ``docs`` (doc_id, text).

    Texts are counted whole, null as empty, by the tokenizer file at the path
    ``tokenizer``, which every machine must have.  ``cache`` is the folder of
    the digest cache; without it the cache lasts for this run.  Repeated rows
    are returned as often as they come, and other columns aren't read.
    """
    spark = docs.sparkSession
    version = tokenizer_version(tokenizer)
    cache = cache or run_folder(spark, "token-counts")
    fs.mkdirs(spark, cache)

    text = F.coalesce("text", F.lit(""))
    texts = docs.select(F.sha2(text, 256).alias("digest"), text.alias("text"))
    known = _counts(spark, cache, version)
    missing = texts.join(known, "digest", "left_anti").groupBy("digest").agg(F.first("text").alias("text"))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder(tokenizer).encode
        for rows in batches:
            yield pd.DataFrame({
                "digest": rows["digest"],
                "tokenizer": version,
                "n_tokens": [len(encode(text)) // 4 for text in rows["text"]],
            })

    missing.mapInPandas(count, CACHE).write.mode("append").parquet(cache)
    sizes = docs.select("doc_id", F.octet_length(text).cast("bigint").alias("n_bytes"), F.sha2(text, 256).alias("digest"))
    return sizes.join(_counts(spark, cache, version), "digest").select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")
    )


def _counts(spark, cache: str, version: str) -> DataFrame:
    """One count for each digest, also where two runs have added the same text."""
    stored = spark.read.schema(CACHE).parquet(cache).filter(F.col("tokenizer") == version)
    return stored.groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))
