"""Allowing or blocking URLs by rules and, where none fits, by a learned model.

The model is a logistic regression on hashed character n-grams of host and
path.  It is trained by gradient descent on a small table of labelled URLs,
with the features, errors and gradients computed as DataFrames; only the
weights, one for each bucket, pass through the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 8192
SIZES = (3, 4, 5)

#: (verdict, host, path): a rule fits its host and all subdomains if the path starts with the rule's.
Rule = tuple[str, str, str]

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PARTS = r"(?s)\A.*?://([^/?#]*)([^?#]*)"


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with ASCII letters in lower case."""
    return F.translate(F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def grams(host: Column, path: Column) -> Column:
    """The buckets of a URL's character n-grams, those of the host apart from those of the path."""
    return F.array_distinct(F.concat(*[_grams(kind, text, size) for kind, text in (("host", host), ("path", path)) for size in SIZES]))


def _grams(kind: str, text: Column, size: int) -> Column:
    text = F.concat(F.lit("^"), text, F.lit("$"))
    last = F.length(text) - (size - 1)
    starts = F.when(last >= 1, F.sequence(F.lit(1), last)).otherwise(F.array().cast("array<int>"))
    bucket = lambda i: F.pmod(F.xxhash64(F.lit(kind), F.substring(text, i, F.lit(size))), F.lit(BUCKETS)).cast("int")
    return F.transform(starts, bucket)


def _chance(buckets: Column, weights: Sequence[float]) -> Column:
    """The probability that a URL is to be blocked; the last weight is the intercept."""
    # One text that Spark turns into an array once, where thousands of literals would slow planning.
    table = F.split(F.lit(",".join(map(repr, weights))), ",").cast("array<double>")
    total = F.aggregate(buckets, F.lit(0.0), lambda total, b: total + F.get(table, b))
    # URLs of any length have features of the same size altogether.
    return 1 / (1 + F.exp(-total / _scale(buckets) - weights[-1]))


def _scale(buckets: Column) -> Column:
    return F.sqrt(F.greatest(F.size(buckets), F.lit(1)).cast("double"))


def learn(labelled: DataFrame, rounds: int = 30, rate: float = 1.0, decay: float = 0.0005) -> list[float]:
    """Weights from ``labelled`` (url, blocked boolean); rows with a null are left out.

    Each weight's steps shrink with the slopes it has had (AdaGrad), so n-grams
    of few URLs are learned as fast as those of many.  An empty table gives
    weights of 0, which allow every URL.
    """
    rows = labelled.filter("url IS NOT NULL AND blocked IS NOT NULL")
    rows = rows.select(F.col("blocked").cast("double").alias("blocked"), grams(host_of(F.col("url")), path_of(F.col("url"))).alias("buckets")).persist()
    n = rows.count()
    weights, squares = [0.0] * (BUCKETS + 1), [0.0] * (BUCKETS + 1)
    rates = [rate] * BUCKETS + [rate / 10]
    for _ in range(rounds if n else 0):
        wrong = rows.select((F.col("blocked") - _chance(F.col("buckets"), weights)).alias("error"), "buckets")
        each = wrong.select(F.explode("buckets").alias("bucket"), (F.col("error") / _scale(F.col("buckets"))).alias("error"))
        each = each.unionAll(wrong.select(F.lit(BUCKETS), "error"))
        steps = dict(each.groupBy("bucket").agg(F.sum("error")).collect())
        slopes = [steps.get(b, 0.0) / n for b in range(BUCKETS + 1)]
        squares = [s + x * x for s, x in zip(squares, slopes)]
        weights = [w * (1 - decay) + (r * x / s**0.5 if s else 0.0) for w, r, x, s in zip(weights, rates, slopes, squares)]
    rows.unpersist()
    return weights


def judge(pages: DataFrame, rules: Sequence[Rule], weights: Sequence[float], sure: float = 0.8) -> DataFrame:
    """``page_id, host, path, rule, verdict, score`` for each row of ``pages`` (page_id, url).

    Of the ``rules`` that fit, the longest decides; ``rules`` is a short list,
    tried on each URL.  Otherwise the model blocks a URL that it holds for unwanted
    with a probability (``score``) above ``sure``.  A null URL, or one without ``://``, has an empty host and path.
    Repeated rows are judged alike, and other columns aren't read.
    """
    rows = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    fitting = [
        F.when(
            ((F.col("host") == host) | F.endswith("host", F.lit(f".{host}"))) & F.startswith("path", F.lit(path)),
            F.struct(F.lit(len(host + path)).alias("length"), F.lit(host + path).alias("rule"), F.lit(verdict).alias("verdict")),
        )
        for verdict, host, path in rules
    ]
    best = F.array_max(F.array(*fitting)) if fitting else F.lit(None).cast("struct<length:int,rule:string,verdict:string>")
    # A generator keeps the n-grams computed once.
    rows = rows.select("*", best.alias("best"), F.explode(F.array(grams(F.col("host"), F.col("path")))).alias("buckets"))
    rows = rows.withColumn("score", _chance(F.col("buckets"), weights))
    learned = F.when(F.col("score") > sure, "block").otherwise("allow")
    return rows.select("page_id", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", learned).alias("verdict"), "score")
