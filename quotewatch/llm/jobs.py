"""The corpus operators applied to the tables ``documents`` and ``pages`` of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import table
from . import (
    exact_copies,
    harmonic_packing,
    languages,
    line_rules,
    phrases,
    rank_encoding,
    repeated_passages,
    similar_documents,
    site_tree,
    source_mix,
    token_counts,
    tokenizer_alignment,
    url_filter,
    url_labels,
)


def _tokenizer(name: str) -> str:
    """A tokenizer file in the folder that the environment variable TOKENIZER_DIR names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from four fifths of the labelled ones."""
    docs = table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = languages.learn(docs.filter(~held_out))
    found = languages.identify(docs, model)
    return found.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", "score", "shares")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the quality rules for each document."""
    return line_rules.judged(table(spark, folder, "documents"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return harmonic_packing.pack(table(spark, folder, "documents"), _tokenizer("word_bpe_49k.json"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, which one of those with the same text stays."""
    return exact_copies.exact_groups(table(spark, folder, "documents"))


def source_shares(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix weighted by source takes from each document."""
    return source_mix.mix(table(spark, folder, "documents"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of each document."""
    return token_counts.token_counts(table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.json"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each web page."""
    return site_tree.main_text(table(spark, folder, "pages"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the passages that an earlier one has."""
    return repeated_passages.without_repeats(table(spark, folder, "documents")).drop("kept_text")


def similar_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of similar documents that each document belongs to."""
    return similar_documents.similar_documents(table(spark, folder, "documents"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most."""
    return phrases.collocations(table(spark, folder, "documents"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of each document and the text decoded from them, as digests."""
    found = rank_encoding.encoded(table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.json"))
    return found.select(
        "doc_id",
        F.floor(F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a sentencepiece tokenizer lie over each other in each document."""
    docs = table(spark, folder, "documents")
    found = tokenizer_alignment.aligned(docs, _tokenizer("byte_bpe_50k.json"), _tokenizer("piece_bpe_32k.model"), digest=True)
    return found.withColumnRenamed("groups", "groups_sha256")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on the URL of each web page."""
    weights = url_filter.learn(url_labels.labelled_urls(spark))
    return url_filter.judge(table(spark, folder, "pages"), url_labels.RULES, weights)
