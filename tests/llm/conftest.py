import os

import pytest


@pytest.fixture(scope="session")
def tokenizers() -> str:
    """Folder of the tokenizer files."""
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Documents made up for the tests: nulls, repeats, ties, long texts and clashing extra columns."""
    long = " ".join(f"word{i % 977} w{i}" for i in range(30_000))
    rows = [
        (1, "The cat sat.\nThe cat sat.\n\n \t\nthe end ### a|b", "en", "s1"),
        (2, "The cat  sat.\nThe cat sat.\n\n \t\nthe end ### a|b", "en", "s2"),
        (3, None, "en", "s1"),
        (4, "", None, "s1"),
        (5, " \n\t ", "de", None),
        (6, long, "en", None),
        (7, "ing " * 70, "en", "s1"),
        (8, "123 456 ... <|endoftext|> 7", None, "s3"),
        (9, "x", "fr", "s3"),
        (9, "x", "fr", "s3"),
        (9, "another text of the same id", "fr", "s3"),
        (None, "no id é́ \U0001f600   two  spaces don't 'stop' ", "fr", "\U0001f600"),
        (None, None, None, None),
    ]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string")
    clashing = ["digest", "size", "host", "words", "line", "kept", "target", "rank", "key", "row", "text_hash"]
    return docs.selectExpr("*", "cast(length(text) AS bigint) AS n_chars", *[f"'x' AS {c}" for c in clashing])


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.filter("false")


@pytest.fixture(scope="session")
def small_docs(spark, data_root):
    return spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
