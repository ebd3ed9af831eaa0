"""Similar documents against comparing all pairs in plain Python."""

import random
import re

import pytest

from quotewatch.llm import similar_documents as similar


def expected(rows, threshold=0.8):
    sets = []
    for r in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", r.text or "")
        size = min(5, len(words))
        sets.append({tuple(words[i : i + size]) for i in range(len(words) - size + 1)} if words else set())
    group, links = list(range(len(rows))), [0] * len(rows)

    def root(x):
        while group[x] != x:
            x = group[x]
        return x

    for i, a in enumerate(sets):
        for j in range(i):
            if a and len(a & sets[j]) >= threshold * len(a | sets[j]):
                links[i] += 1
                links[j] += 1
                group[root(i)] = root(j)
    names = {}
    for i, r in enumerate(rows):
        if r.doc_id is not None:
            names[root(i)] = min(names.get(root(i), r.doc_id), r.doc_id)
    return sorted(((r.doc_id, names.get(root(i)), links[i]) for i, r in enumerate(rows)), key=str)


@pytest.fixture(scope="module")
def texts(spark, odd_docs):
    """Texts made up for the test: chains of edited copies on both sides of the threshold, and a shared passage."""
    rng = random.Random(3)
    word = lambda: f"w{rng.randrange(3000)}"
    rows, passage = [], [word() for _ in range(30)]
    for group in range(8):
        words = [word() for _ in range(rng.choice([8, 60, 150]))]
        for _ in range(rng.choice([2, 5, 30])):
            rows.append((rng.randrange(10**9), " ".join(words)))
            words = list(words)
            for _ in range(rng.choice([0, 1, 1, 3])):
                words[rng.randrange(len(words))] = word()
    rows += [(10**9 + i, " ".join(passage + [word() for _ in range(40)])) for i in range(30)]
    return spark.createDataFrame(rows, "doc_id bigint, text string").unionByName(odd_docs.select("doc_id", "text"))


@pytest.mark.parametrize("docs", ["texts", "small_docs", "no_docs"])
def test_groups_and_links(request, docs):
    docs = request.getfixturevalue(docs)
    found = similar.similar_documents(docs)
    assert found.columns == ["doc_id", "class_id", "n_links", "kept", "text_hash"]
    assert sorted((tuple(r[:3]) for r in found.collect()), key=str) == expected(docs.select("doc_id", "text").collect())


def test_crowded_buckets(monkeypatch, texts):
    monkeypatch.setattr(similar, "CROWDED", 4)
    monkeypatch.setattr(similar, "BLOCK", 7)
    found = sorted((tuple(r[:3]) for r in similar.similar_documents(texts).collect()), key=str)
    right = expected(texts.collect())
    missed = sum(r[2] for r in right) - sum(r[2] for r in found)
    assert 0 <= missed <= 0.01 * sum(r[2] for r in right)
    assert sum(a[:2] == b[:2] for a, b in zip(found, right)) >= 0.98 * len(right)
