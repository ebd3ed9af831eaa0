"""Phrases against counting every run of words in plain Python."""

import random
import re
from collections import Counter

import pytest

from quotewatch.llm.phrases import collocations

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def expected(rows, least, most):
    n, f = Counter(), Counter()
    for row in rows:
        lang = "und" if row.lang is None else row.lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (row.text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            f.update((lang, tuple(words[i : i + k])) for k in range(1, 6) for i in range(len(words) - k + 1))
    often = {key: a for key, a in f.items() if len(key[1]) > 1 and a >= least}
    inside = {(lang, words[i : i + k], a) for (lang, words), a in often.items() for k in range(2, len(words)) for i in range(len(words) - k + 1)}
    found = []
    for (lang, words), a in often.items():
        if (lang, words, a) in inside:
            continue
        cuts = [(1000 * a * n[lang] // (f[lang, words[:k]] * f[lang, words[k:]]), k) for k in range(1, len(words))]
        score, k = min(cuts)
        found.append((lang, -score, -a, " ".join(words).encode(), f[lang, words[:k]], f[lang, words[k:]], n[lang]))
    out, place = [], Counter()
    for lang, score, a, phrase, left, right, total in sorted(found):
        place[lang] += 1
        if place[lang] <= most:
            out.append((lang, place[lang], phrase.decode(), -a, left, right, total, -score))
    return out


@pytest.fixture(scope="module")
def drawn_docs(spark):
    """Texts drawn from few words, made up for the tests, so that phrases repeat, overlap and tie."""
    rng = random.Random(8)
    words = ["The", "the", "of", "new", "york", "york", "É", "é", "a-b", "\x1c", "\xa0x", "x"]
    rows = [(i, rng.choice(["en", "en", "fr", None, "und"]), "".join(rng.choice(words) + rng.choice([" ", " ", "\t ", " ", ". ", "\n"]) for _ in range(60))) for i in range(150)]
    return spark.createDataFrame(rows, "doc_id bigint, lang string, text string")


# Small budgets split frequent prefixes after one, two, three and four words.
@pytest.mark.parametrize("budget", [20, 300, 2_000_000])
def test_phrases_of_drawn_texts(drawn_docs, budget):
    found = collocations(drawn_docs, least=5, most=300, budget=budget)
    assert sorted(map(tuple, found.collect())) == sorted(expected(drawn_docs.collect(), 5, 300))


@pytest.mark.parametrize("docs", ["odd_docs", "small_docs", "no_docs"])
def test_phrases(request, docs):
    docs = request.getfixturevalue(docs)
    found = collocations(docs, least=3, most=50, budget=5_000)
    assert sorted(map(tuple, found.collect())) == sorted(expected(docs.collect(), 3, 50))
