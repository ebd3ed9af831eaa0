"""Mixing against targets found by sharing step by step."""

import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from quotewatch.llm.source_mix import mix, source_targets


def shared_out(sizes, weights=(5, 2, 1), most=3.0):
    """Share by weight, hold sources at their limits, and share the excess again until none is above."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    full, total = set(), sum(sizes.values())
    while True:
        left = total - sum(most * sizes[s] for s in full)
        among = sum(weight[s] for s in names if s not in full)
        target = {s: most * sizes[s] if s in full else left * weight[s] / among for s in names}
        above = {s for s in names if s not in full and target[s] > most * sizes[s]}
        if not above:
            return target
        full |= above


def test_targets(spark):
    sizes = {"b": 10, "a": 1, "c": 500, None: 3, "￿": 40, "\U0001f600": 7, "d": 0}
    found = source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size bigint"))
    assert {r.source: r.target for r in found.collect()} == pytest.approx(shared_out(sizes))


@pytest.mark.parametrize("docs", ["odd_docs", "small_docs", "no_docs"])
def test_mix_meets_targets(request, docs):
    docs = request.getfixturevalue(docs)
    rows = docs.select("doc_id", "text", "source").collect()
    sizes = defaultdict(int)
    for r in rows:
        sizes[r.source] += len(re.findall(r"[^\x20\x09-\x0D]+", r.text or ""))
    targets = shared_out(sizes) if rows else {}
    found = mix(docs).collect()
    assert len(found) == len(rows)
    assert sorted(map(tuple, found), key=str) == sorted(map(tuple, mix(docs.repartition(3)).collect()), key=str)
    taken = defaultdict(int)
    for r in found:
        assert 0 <= r.taken <= 3 * r.size
        taken[round(r.target, 3), r.source_size] += r.taken
    goals = defaultdict(float)
    for s in sizes:
        goals[round(targets[s], 3), sizes[s]] += targets[s]
    assert taken.keys() == goals.keys()
    for key, goal in goals.items():
        assert abs(taken[key] - goal) <= 2


def test_importance_makes_documents_likelier(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    found = mix(docs, importance=F.when(F.col("doc_id") % 40 < 20, 4.0).otherwise(1.0)).collect()
    # Sources hold every 20th document.  Of a source at its limit, every document is taken as often as can be.
    times = [[r.taken / r.size for r in found if r.doc_id % 40 // 20 == k and r.target < r.source_size] for k in (0, 1)]
    assert sum(times[0]) / len(times[0]) > 2 * sum(times[1]) / len(times[1])
