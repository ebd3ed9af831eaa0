"""Language identification of documents that may mix languages.

A model holds, for each language, the probabilities of character trigrams,
hashed into a fixed number of buckets.  A document is a mixture of languages:
expectation-maximisation estimates the share of each from its trigrams.  A
language stays in the mixture only if it raises the likelihood by more than a
penalty for each further language.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 15
UNKNOWN = "und"
#: Characters handled at once, which bounds the memory of very long texts.
SLICE = 1 << 20

_MIX = np.array([0x9E3779B1, 0x85EBCA6B, 0xC2B2AE35], np.uint32)


def trigram_counts(text: str) -> np.ndarray:
    """How often the trigrams of lower-cased ``text`` fall into each bucket."""
    counts = np.zeros(BUCKETS, np.int64)
    text = f" {text} "
    for start in range(0, len(text) - 2, SLICE):
        codes = np.frombuffer(text[start : start + SLICE + 2].lower().encode("utf-32-le", "surrogatepass"), np.uint32)
        mixed = codes[:-2] * _MIX[0] ^ codes[1:-1] * _MIX[1] ^ codes[2:] * _MIX[2]
        counts += np.bincount((mixed * _MIX[0]) >> np.uint32(17), minlength=BUCKETS)
    return counts


class LanguageModel:
    """Trigram probabilities of the learned languages."""

    def __init__(self, languages: list[str], counts: np.ndarray, smoothing: float = 0.5):
        self.languages = languages
        smooth = counts + smoothing
        self.chances = np.ascontiguousarray((smooth / smooth.sum(axis=1, keepdims=True)).T)
        self.logs = np.log(self.chances)

    def shares(self, text: str | None, penalty: float = 12.0, rounds: int = 15) -> dict[str, float]:
        """The languages of ``text`` and their shares, which add up to 1; none without a letter."""
        if not self.languages or not text or not any(map(str.isalpha, text)):
            return {}
        counts = trigram_counts(text)
        used = np.flatnonzero(counts)
        counts = counts[used].astype(float)
        alone = counts @ self.logs[used]
        chosen = [int(alone.argmax())]
        best, shares = alone[chosen[0]], np.ones(1)
        if len(self.languages) > 1:
            chances = self.chances[used]
            mixture, _ = _fit(counts, chances, rounds)
            for language in np.argsort(-mixture):
                if language in chosen:
                    continue
                if mixture[language] * counts.sum() < 1:
                    break
                tried, likelihood = _fit(counts, chances[:, [*chosen, language]], rounds)
                if likelihood - best <= penalty:
                    break
                chosen, best, shares = [*chosen, int(language)], likelihood, tried
        return {self.languages[k]: float(share) for k, share in zip(chosen, shares)}


def _fit(counts: np.ndarray, chances: np.ndarray, rounds: int) -> tuple[np.ndarray, float]:
    """Shares of the languages by expectation-maximisation, and the log-likelihood under them."""
    shares = np.full(chances.shape[1], 1 / chances.shape[1])
    for _ in range(rounds):
        shares = shares * ((counts / (chances @ shares)) @ chances) / counts.sum()
    return shares, float(counts @ np.log(chances @ shares))


def learn(labelled: DataFrame) -> LanguageModel:
    """A model from all rows of ``labelled`` (text, lang) that have both values.

    Tasks add up their trigrams by language before the shuffle.  What reaches
    the driver is the model: at most ``BUCKETS`` numbers for each language.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for rows in batches:
            for text, lang in zip(rows["text"], rows["lang"]):
                sums[lang] = sums.get(lang, 0) + trigram_counts(text)
        for lang, counts in sums.items():
            used = np.flatnonzero(counts)
            yield pd.DataFrame({"lang": lang, "bucket": used, "n": counts[used]})

    rows = labelled.select("text", "lang").filter("text IS NOT NULL AND lang IS NOT NULL")
    found = rows.mapInPandas(count, "lang string, bucket int, n bigint").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    table = found.toPandas()
    languages = sorted(table["lang"].unique())
    counts = np.zeros((len(languages), BUCKETS))
    counts[np.searchsorted(languages, table["lang"].to_numpy(str)) if languages else [], table["bucket"].to_numpy(int)] = table["n"]
    return LanguageModel(languages, counts)


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, lang_pred, score, shares`` for each row of ``docs`` (doc_id, text).

    ``lang_pred`` has the largest share, which is ``score``; ``shares`` maps
    each language of the text to its share.  Null texts and texts without a
    letter, and all texts if nothing was learned, are ``und`` with score 0.
    Repeated rows are returned as often as they come.
    """
    known = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            shares = [known.value.shares(text) for text in rows["text"]]
            best = [max(s, key=s.get) if s else UNKNOWN for s in shares]
            yield pd.DataFrame({
                "doc_id": rows["doc_id"].astype("Int64"),
                "lang_pred": best,
                "score": [min(1.0, s.get(b, 0.0)) for s, b in zip(shares, best)],
                "shares": shares,
            })

    return docs.select("doc_id", "text").mapInPandas(predict, "doc_id bigint, lang_pred string, score double, shares map<string,double>")
