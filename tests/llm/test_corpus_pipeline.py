"""The stages of the corpus pipeline one after the other, on small and on odd documents."""

from collections import Counter

import pytest

import corpus_pipeline
from quotewatch.llm.exact_copies import exact_groups
from quotewatch.llm.line_rules import judged
from quotewatch.llm.similar_documents import similar_documents


@pytest.mark.parametrize("docs", ["small_docs", "odd_docs", "no_docs"])
def test_stages(request, spark, tmp_path, docs):
    docs = request.getfixturevalue(docs)
    stages = []
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, stages[-1] if stages else docs, "").write.parquet(str(tmp_path / name))
        stages.append(spark.read.parquet(str(tmp_path / name)))
    good, distinct, single, mixed, packed = stages
    assert good.columns == distinct.columns == single.columns == mixed.columns == docs.columns
    kept = judged(docs).filter("kept")
    assert good.count() == kept.count()
    assert sorted(r[0] for r in good.select("doc_id").collect()) == sorted(r[0] for r in kept.select("doc_id").collect())
    assert distinct.count() == exact_groups(good).select("text_sha256").distinct().count()
    assert single.count() == similar_documents(distinct).select("class_id").distinct().count()
    times = Counter(r.doc_id for r in mixed.collect())
    assert set(times) <= {r.doc_id for r in single.collect()} and max(times.values(), default=0) <= 3
    assert packed.select("doc_id").distinct().count() == len(times)
