"""Quality rules for documents, among them lines shared by many documents.

Everything is column expressions and joins of small rows: a document's text is
read where it lies, and only hashes and counts are shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.lookup import bounded_broadcast
from ..session import run_folder
from .steps import stored
from .words import SPACE, words

SYMBOLS = "[#*$%&|<>]"
#: In texts of up to this many words, a window's hash and position are sorted as one number.
PLACE = 1 << 24
#: Characters at the start and the end of a line by which an edited copy of it is known.
END = 24


@dataclass(frozen=True)
class Limits:
    """When a text fails, and when a line is boilerplate of its host.

    A line is boilerplate if more than ``line_docs`` documents of the host and
    more than the share ``line_share`` of them have it, and if its neighbours
    differ in at least ``line_contexts`` of these.  Neighbours are the nearest
    lines that aren't blank and whose whole, start and end are all rarer than
    that, so a footer of several lines is judged by the text before it.  The
    last rule spares copies of one document, edited ones too: they have no such
    lines, or the same ones each time.
    """

    least_words: int = 50
    repeated_percent: int = 50
    line_docs: int = 20
    line_share: float = 0.02
    line_contexts: float = 0.5
    least_left: float = 0.3


def _bound(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def repeated_words(found: Column) -> Column:
    """How many of the words ``found`` lie in three-word windows that occur twice or more.

    Windows are sorted by a hash, then position; equal neighbours are compared
    word by word.  The position lies in the low bits of the hash, or beside it in
    very long texts, where more bits are needed.
    """

    def window(w: Column, i: Column) -> list[Column]:
        return [F.get(w, i + k) for k in range(3)]

    def starts(w: Column) -> Column:
        places = F.sequence(F.lit(0), F.size(w) - 3)
        high = lambda x: x.bitwiseAND(F.lit(-PLACE))
        mark = lambda i: high(F.xxhash64(*window(w, i))).bitwiseOR(i.cast("bigint"))
        pair = lambda i: F.struct(F.xxhash64(*window(w, i)).alias("hash"), i.alias("place"))
        short = _bound(F.sort_array(F.transform(places, mark)), lambda s: repeated(w, s, high, lambda x: x.bitwiseAND(F.lit(PLACE - 1)).cast("int")))
        long = _bound(F.sort_array(F.transform(places, pair)), lambda s: repeated(w, s, lambda x: x["hash"], lambda x: x["place"]))
        return F.when(F.size(w) <= PLACE, short).otherwise(long)

    def repeated(w: Column, s: Column, key, place) -> Column:
        def same(x: Column, i: Column) -> Column:
            return F.coalesce(key(x) == key(F.get(s, i)), F.lit(False)) & (
                F.array(*window(w, place(x))) == F.array(*window(w, place(F.get(s, i))))
            )

        twice = F.filter(s, lambda x, i: same(x, i - 1) | same(x, i + 1))
        return F.sort_array(F.transform(twice, place))

    def covered(p: Column) -> Column:
        new = F.transform(p, lambda x, i: F.least(F.lit(3), F.coalesce(F.get(p, i + 1) - x, F.lit(3))))
        return F.aggregate(new, F.lit(0), lambda total, x: total + x)

    counted = _bound(found, lambda w: F.when(F.size(w) >= 3, _bound(starts(w), covered)).otherwise(0))
    return counted.cast("bigint")


def features(docs: DataFrame) -> DataFrame:
    """The counts on which each text is judged by itself, for each row of ``docs``."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split("text", "\n"), lambda x: F.regexp_replace(x, f"{SPACE}+", "") != "")
    # A generator keeps the words computed once.
    found = docs.select("doc_id", _host(), _text_hash(), text.alias("text"), F.explode(F.array(words(text))).alias("words"))
    return found.select(
        "doc_id",
        "host",
        "text_hash",
        F.size("words").cast("bigint").alias("n_words"),
        F.length(F.concat_ws("", "words")).cast("bigint").alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOLS)).cast("bigint").alias("n_symbols"),
        _bound(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("bigint").alias("n_dup_lines"),
        repeated_words(F.col("words")).alias("n_repeat_words"),
    )


def shared_lines(docs: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """The boilerplate lines of each text: ``host, text_hash, lines, n_removed``.

    ``lines`` holds hashes of the lines as ``plain_lines`` gives them, and
    ``n_removed`` counts the words on them.  Copies of a text within a host
    count as one document.  Texts without such lines have no row.
    """
    # A generator keeps the lines computed once.
    lines = docs.select(_host(), _text_hash(), F.explode(F.array(plain_lines(F.col("text")))).alias("lines"))
    marks = F.transform(
        F.filter("lines", lambda x: x != ""),
        lambda x: F.struct(
            F.xxhash64(x).alias("line"),
            F.xxhash64(F.substring(x, 1, END), F.lit("start")).alias("start"),
            F.xxhash64(F.substring(x, -END, END), F.lit("end")).alias("end"),
            (F.length(x) - F.length(F.replace(x, F.lit(" "), F.lit(""))) + 1).alias("n_words"),
        ),
    )
    texts = lines.select("host", "text_hash", marks.alias("lines")).groupBy("host", "text_hash").agg(F.first("lines").alias("lines"))
    sizes = docs.select(_host(), _text_hash()).distinct().groupBy("host").agg(F.count("*").alias("n_texts"))

    def frequent(counted: DataFrame) -> DataFrame:
        counted = counted.filter(F.col("n_docs") > limits.line_docs).join(sizes, "host")
        return counted.filter(F.col("n_docs") > limits.line_share * F.col("n_texts"))

    parts = F.flatten(F.transform("lines", lambda x: F.array(x["line"], x["start"], x["end"])))
    often = frequent(
        texts.select("host", F.explode(F.array_distinct(parts)).alias("part")).groupBy("host", "part").agg(F.count("*").alias("n_docs"))
    ).select("host", "part")
    places = texts.select("host", "text_hash", F.posexplode(parts).alias("place", "part")).join(often, ["host", "part"])
    places = places.groupBy("host", "text_hash").agg(F.sort_array(F.collect_set(F.floor(F.col("place") / 3).cast("int"))).alias("places"))
    rows = texts.join(places, ["host", "text_hash"]).select("host", "text_hash", F.inline(_in_context(F.col("lines"), F.col("places"))))
    in_texts = rows.groupBy("host", "line", "text_hash").agg(F.min("around").alias("around"), F.sum("n_words").alias("n_words"))
    folder = run_folder(docs.sparkSession, "shared-lines")
    in_texts = stored(in_texts, f"{folder}/in-texts")
    common = frequent(
        in_texts.groupBy("host", "line", "around").agg(F.count("*").alias("n"))
        .groupBy("host", "line").agg(F.sum("n").alias("n_docs"), F.count("*").alias("n_contexts"))
        .filter(F.col("n_contexts") >= limits.line_contexts * F.col("n_docs"))
    ).select("host", "line")
    found = in_texts.join(bounded_broadcast(stored(common, f"{folder}/common")), ["host", "line"]).groupBy("host", "text_hash")
    return found.agg(F.collect_set("line").alias("lines"), F.sum("n_words").cast("bigint").alias("n_removed"))


def _in_context(lines: Column, places: Column) -> Column:
    """``line, around, n_words`` of the lines at ``places``; ``around`` stands for the lines before and after their run."""
    hash_at = lambda i: F.coalesce(F.get(lines, i)["line"], F.lit(0))
    firsts = F.filter(places, lambda x, i: F.coalesce(F.get(places, i - 1) != x - 1, F.lit(True)))
    lasts = F.filter(places, lambda x, i: F.coalesce(F.get(places, i + 1) != x + 1, F.lit(True)))

    def run(first: Column, last: Column) -> Column:
        row = lambda x, around: F.struct(x["line"].alias("line"), around.alias("around"), x["n_words"].alias("n_words"))
        inside = F.slice(lines, first + 1, last - first + 1)
        return _bound(F.xxhash64(hash_at(first - 1), hash_at(last + 1)), lambda around: F.transform(inside, lambda x: row(x, around)))

    return F.flatten(F.zip_with(firsts, lasts, run))


def judged(docs: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """The verdict on each row of ``docs`` (doc_id, text, source); the source is the host.

    Returns ``doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, kept, n_removed``.  A text fails the base
    rules if it has few words or mostly repeats itself.  It is also rejected if
    too little is left without its boilerplate lines.  Null texts count as
    empty, a null source as a host of its own; repeated rows are judged alike.
    """
    removed = shared_lines(docs, limits).drop("lines")
    rows = features(docs).join(removed, ["host", "text_hash"], "left").fillna(0, ["n_removed"])
    n = F.col("n_words")
    rows = rows.withColumn("base_failed", (n < limits.least_words) | (100 * F.col("n_repeat_words") > limits.repeated_percent * n))
    kept = ~F.col("base_failed") & (n - F.col("n_removed") >= limits.least_left * n)
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return rows.select("doc_id", *counts, "base_failed", kept.alias("kept"), "n_removed")


def cleaned(docs: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """The rows of ``docs`` that are kept, without their boilerplate lines; all columns stay.

    An ``n_chars`` column is brought up to date.
    """
    lines = shared_lines(docs, limits).select("host", "text_hash", "lines", "n_removed")
    rows = docs.select(F.struct("*").alias("row"), "text", *([] if "source" not in docs.columns else ["source"]))
    marks = rows.select("row", _host(), _text_hash(), F.explode(F.array(words(F.col("text")))).alias("words"))
    n = F.size("words")
    passed = marks.filter((n >= limits.least_words) & (100 * repeated_words(F.col("words")) <= limits.repeated_percent * n))
    joined = passed.select("row", "host", "text_hash", n.alias("n")).join(lines, ["host", "text_hash"], "left")
    joined = joined.filter(F.col("lines").isNull() | (F.col("n") - F.col("n_removed") >= limits.least_left * F.col("n")))
    text = F.col("row.text")
    plain = F.transform(plain_lines(text), lambda x: F.xxhash64(x))
    left = F.filter(F.arrays_zip(F.split(text, "\n").alias("line"), plain.alias("hash")), lambda x: ~F.array_contains("lines", x["hash"]))
    text = F.when(F.col("lines").isNull(), text).otherwise(F.array_join(F.transform(left, lambda x: x["line"]), "\n"))
    columns = {"text": text, "n_chars": F.length(text).cast("bigint")}
    return joined.select(*[columns.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def _host() -> Column:
    return F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("")).alias("host")


def _text_hash() -> Column:
    return F.xxhash64("text").alias("text_hash")


def plain_lines(text: Column) -> Column:
    """Lines in lower case, with each number as 0 and white space as single spaces."""
    plain = F.regexp_replace(F.regexp_replace(F.lower(text), "[0-9]+", "0"), "[\\x20\\x09\\x0B-\\x0D]+", " ")
    return F.transform(F.split(plain, "\n"), F.trim)
