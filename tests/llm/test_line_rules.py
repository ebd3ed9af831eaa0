"""Quality rules against counting in plain Python."""

import re
from collections import Counter

import pytest

from quotewatch.llm import line_rules
from quotewatch.llm.line_rules import Limits, cleaned, judged

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counts(text):
    text = text or ""
    words = WORD.findall(text)
    seen, repeated_lines = set(), 0
    for line in text.split("\n"):
        if WORD.search(line):
            repeated_lines += line in seen
            seen.add(line)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    symbols = sum(c in "#*$%&|<>" for c in text)
    failed = len(words) < 50 or 100 * len(covered) > 50 * len(words)
    return len(words), sum(map(len, words)), symbols, repeated_lines, len(covered), failed


@pytest.mark.parametrize("docs", ["odd_docs", "small_docs", "no_docs"])
def test_counts(request, docs):
    check_counts(request.getfixturevalue(docs))


def check_counts(docs):
    found = judged(docs)
    rows = [(r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) for r in found.collect()]
    expected = [(i, *counts(text)) for i, text in docs.select("doc_id", "text").collect()]
    assert sorted(rows, key=str) == sorted(expected, key=str)


def test_counts_of_texts_with_more_words_than_fit_beside_a_hash(monkeypatch, odd_docs):
    monkeypatch.setattr(line_rules, "PLACE", 16)
    check_counts(odd_docs)


def test_boilerplate_goes_and_copies_stay(spark):
    """Texts made up for the test: a banner among different lines, a mostly boilerplate text, and copies."""
    letters = str.maketrans("0123456789", "abcdefghij")
    own = lambda i: " ".join(f"own{i}x{k}" for k in range(60)).translate(letters)
    banner = "Subscribe to our 24 newsletters  " + " ".join(f"b{k}".translate(letters) for k in range(80))
    rows = [(i, f"{own(i)}\n{banner.replace('24', str(i))}\n{own(i + 1000)}", "s") for i in range(30)]
    rows += [(100, f"{banner}\nfew words left here", "s")]
    copied = [own(k) for k in range(5000, 5008)]
    rows += [(200 + i, "\n".join(x + f" {own(i)[:9]}" * (k == i % 8) for k, x in enumerate(copied)), "s") for i in range(40)]
    rows += [(300 + i, rows[0][1] if i == 0 else own(4444), "t") for i in range(30)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string").selectExpr("*", "0L AS n_chars", "'x' AS lines")
    found = {r.doc_id: r for r in judged(docs, Limits(line_docs=20)).collect()}
    assert [i for i, r in found.items() if not r.kept] == [100]
    assert found[3].n_removed == 85 and found[205].n_removed == 0 and found[300].n_removed == 0
    left = {r.doc_id: r for r in cleaned(docs, Limits(line_docs=20)).collect()}
    assert left.keys() == found.keys() - {100}
    assert left[3].text == f"{own(3)}\n{own(1003)}" and left[3].n_chars == len(left[3].text) and left[3].lines == "x"
    assert left[205].text == dict((r[0], r[1]) for r in rows)[205]


def test_boilerplate_between_blank_lines_and_in_blocks(spark):
    """Texts made up for the test: a banner among paragraphs, a footer of three lines, and edited copies of a long text."""
    letters = str.maketrans("0123456789", "abcdefghij")
    own = lambda i: " ".join(f"own{i}x{k}" for k in range(40)).translate(letters)
    banner, footer = "Subscribe to our newsletter", ["All rights reserved", "Terms of use", "Contact us by mail"]
    texts = {i: "\n\n".join([own(i), banner, own(i + 1000), "\n".join(footer)]) for i in range(30)}
    copied = [own(k) for k in range(5000, 5040)]
    texts |= {200 + i: "\n\n".join(x.replace("x", f"{own(i)[:9]}x", 1) if k == i else x for k, x in enumerate(copied)) for i in range(40)}
    docs = spark.createDataFrame([(i, x, "s") for i, x in texts.items()], "doc_id bigint, text string, source string")
    found = {r.doc_id: r for r in judged(docs).collect()}
    assert all(r.kept for r in found.values())
    assert {found[i].n_removed for i in range(30)} == {4 + 3 + 3 + 4} and {found[200 + i].n_removed for i in range(40)} == {0}
    left = {r.doc_id: r.text for r in cleaned(docs).collect()}
    assert [x for x in left[3].split("\n") if x] == [own(3), own(1003)]
    assert left[205] == texts[205]


def test_cleaned_takes_odd_rows(odd_docs, no_docs):
    assert {r.doc_id for r in cleaned(odd_docs).collect()} == {6}
    assert cleaned(odd_docs).columns == odd_docs.columns
    assert cleaned(no_docs).count() == 0
