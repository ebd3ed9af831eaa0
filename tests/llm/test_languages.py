"""Language identification by held-out accuracy and on texts put together from two languages."""

from pyspark.sql import functions as F

from quotewatch.llm.languages import identify, learn


def test_held_out_accuracy_and_mixtures(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    model = learn(docs.filter("doc_id % 5 <> 0"))
    found = identify(docs.filter("doc_id % 5 = 0"), model).join(docs.select("doc_id", "lang"), "doc_id").collect()
    assert sum(r.lang_pred == r.lang for r in found) >= 0.97 * len(found)
    assert all(0 < r.score <= 1 for r in found)

    texts = {r.lang: r.text for r in docs.groupBy("lang").agg(F.max_by("text", F.length("text")).alias("text")).collect()}
    shares = model.shares(texts["fr"][:3000] + " " + texts["de"][:1000])
    assert set(shares) == {"fr", "de"} and 0.65 < shares["fr"] < 0.85
    assert model.shares(texts["es"]).keys() == {"es"}


def test_odd_rows(odd_docs, no_docs):
    model = learn(odd_docs)
    found = identify(odd_docs, model).collect()
    assert len(found) == odd_docs.count()
    without = {r.doc_id for r in found if r.lang_pred == "und"}
    assert without == {3, 4, 5, None} or without == {3, 4, 5, None, 8} - {8}
    assert all(r.lang_pred == "und" and r.score == 0 for r in identify(odd_docs, learn(no_docs)).collect())
    assert identify(no_docs, model).count() == 0


def test_numbers_and_marks_are_no_letters():
    import numpy as np

    from quotewatch.llm.languages import BUCKETS, LanguageModel

    model = LanguageModel(["en"], np.ones((1, BUCKETS)))
    assert all(model.shares(text) == {} for text in (None, "", "½ ²", "12 _ ...", "́", "Ⅷ"))
    assert model.shares("½ é") == {"en": 1.0}
