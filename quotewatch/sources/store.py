"""The keyed 30-day bar table.

Key ``(window_start, stock_id)``.  An upsert inserts new keys and, for keys
already stored, replaces close, low, high and volume while keeping the
stored title (even a NULL one).  Volume is stored exactly as a 64-bit
integer.

Layout: a Parquet dataset in ``version=<n>`` folders.  Each upsert appends
its rows as one new version; the table's content is, per key, the title of
the key's earliest version and the measures of its latest.  So an upsert
writes only its own rows (no read-modify-write of the table), re-applying a
batch leaves the content unchanged, and a failed write never damages
committed versions.

Several jobs may write at once: each claims its version number by creating a
file that only one of them can create.  ``compact`` folds the committed
versions into one.  Its rows remember which versions their title and measures
came from, so a version with a lower number that commits later still takes its
place in the order, and reading a folded version twice changes nothing.

Each compaction ends with a new list of the versions that make up the table,
which appears whole or not at all.  A read opens the newest list and looks up
only the versions claimed since, however many were written before.  Two
compactions at once may list different versions, but either list gives the
same content.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.lookup import bounded_broadcast
from ..schemas import BAR, BAR_COLUMNS, BAR_KEY, MEASURES
from . import fs

#: The versions that a folded row's title and measures came from; null in rows of a plain upsert.
ORIGIN = [T.StructField("title_from", T.LongType()), T.StructField("measures_from", T.LongType())]
STORED = T.StructType(BAR.fields + ORIGIN + [T.StructField("version", T.LongType())])
#: A table without a list yet: live versions, claimed ones that may still commit, and the first number that isn't claimed.
_NEW = {"versions": [], "open": [], "next": 0}


class BarStore:
    """A keyed bar table at ``path`` on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        #: Lower numbers are known to be claimed.
        self._unclaimed = 0

    # -- layout -----------------------------------------------------------
    def exists(self) -> bool:
        return fs.exists(self.spark, self.path)

    def create_if_absent(self) -> None:
        """Create an empty table (an empty folder) if there is none."""
        if not self.exists():
            fs.mkdirs(self.spark, self.path)

    def versions(self) -> list[int]:
        """All versions ever begun, from the names in the table's folder."""
        names = fs.list_names(self.spark, self.path)
        return sorted(int(n.removeprefix("version=")) for n in names if n.startswith("version="))

    def _listed(self) -> dict:
        """The newest list of versions."""
        lists = [int(n) for n in fs.list_names(self.spark, f"{self.path}/_lists") if n.isdigit()]
        return json.loads(fs.read_text(self.spark, f"{self.path}/_lists/{max(lists)}")) if lists else _NEW

    def _claimed(self, first: int) -> int:
        """The lowest number from ``first`` on that no writer has claimed; they are claimed in order."""
        first = max(first, self._unclaimed)
        while fs.exists(self.spark, f"{self.path}/_claims/{first}"):
            first += 1
        self._unclaimed = first
        return first

    def live_versions(self) -> list[int]:
        """Committed versions that no compaction has replaced."""
        known = self._listed()
        since = [*known["open"], *range(known["next"], self._claimed(known["next"]))]
        return sorted([*known["versions"], *filter(self.committed, since)])

    def committed(self, version: int) -> bool:
        return fs.exists(self.spark, f"{self.path}/version={version}/_SUCCESS")

    # -- writes -----------------------------------------------------------
    def claim(self) -> int:
        """A version number that no other writer has or gets."""
        v = self._claimed(self._listed()["next"])
        while not fs.create_new(self.spark, f"{self.path}/_claims/{v}"):
            v += 1
        return v

    def upsert(self, bars: DataFrame, version: int | None = None) -> int:
        """Append ``bars`` (bar columns, unique keys) as a new version, or as ``version`` if claimed before."""
        self.create_if_absent()
        v = self.claim() if version is None else int(version)
        rows = bars.select(*[F.col(c).cast(BAR[c].dataType) for c in BAR_COLUMNS])
        rows.write.mode("overwrite").parquet(f"{self.path}/version={v}")
        return v

    def load(self, rows: DataFrame) -> None:
        """Take over upserts kept as ``rows`` (bar columns and their ``version``), while no other job writes.

        They are stored together, each row with the number of its upsert, so
        that thousands of small upserts don't become as many folders.  Later
        upserts get higher numbers.
        """
        self.create_if_absent()
        known, live = self._listed(), self.live_versions()
        v = max(known["next"], rows.agg(F.max("version")).first()[0] or 0)
        origin = [F.col("version").cast("bigint").alias(f.name) for f in ORIGIN]
        rows.select(*[F.col(c).cast(BAR[c].dataType) for c in BAR_COLUMNS], *origin).write.parquet(f"{self.path}/version={v}")
        self._list([*live, v], known["open"], v + 1)

    def replace(self, bars: DataFrame) -> None:
        """Make ``bars`` (bar columns, unique keys) the table's whole content, while no other job writes.

        The new version isn't claimed, so reads don't see it before the list that names it alone.
        """
        self.create_if_absent()
        v = self._claimed(self._listed()["next"])
        rows = bars.select(*[F.col(c).cast(BAR[c].dataType) for c in BAR_COLUMNS])
        rows.write.mode("overwrite").parquet(f"{self.path}/version={v}")
        self._list([v], [], v + 1)

    def _list(self, versions: list[int], open_versions: list[int], following: int) -> None:
        text = json.dumps({"versions": versions, "open": open_versions, "next": following})
        fs.write_text(self.spark, f"{self.path}/_lists/{following}", text)

    def compact(self) -> int:
        """Fold the committed versions into a new one and list it in their place."""
        self.create_if_absent()
        known, replaced = self._listed(), self.live_versions()
        v = self.claim()
        _folded(self._raw(replaced)).write.mode("overwrite").parquet(f"{self.path}/version={v}")
        uncommitted = {*known["open"], *range(known["next"], v)}.difference(replaced)
        self._list([v], sorted(uncommitted), v + 1)
        return v

    def refresh_titles(self, titles: DataFrame) -> int:
        """Replace stored titles by those of ``titles`` (stock_id, title); other symbols keep theirs.

        Only bars whose title changes are written.  Upserts keep a title's
        earliest version, so a refreshed title counts as older than all of
        them, and than the refreshes before it.  The measures keep their place.
        """
        v = self.claim()
        stored = _folded(self.rows())
        new = bounded_broadcast(titles.select("stock_id", F.col("title").alias("__new")))
        changed = stored.join(new, "stock_id").filter(~F.col("title").eqNullSafe(F.col("__new")))
        changed = changed.withColumns({"title": F.col("__new"), "title_from": F.lit(-1 - v).cast("bigint")})
        changed.select(*BAR_COLUMNS, *[f.name for f in ORIGIN]).write.mode("overwrite").parquet(f"{self.path}/version={v}")
        return v

    # -- reads ------------------------------------------------------------
    def _raw(self, versions: list[int]) -> DataFrame:
        if not versions:
            return self.spark.createDataFrame([], STORED)
        paths = [f"{self.path}/version={v}" for v in versions]
        return self.spark.read.schema(STORED).option("basePath", self.path).parquet(*paths)

    def rows(self) -> DataFrame:
        """The rows of all live versions, for ``merge_versions``."""
        return self._raw(self.live_versions())

    def read(self) -> DataFrame:
        """The table's content: one row per key."""
        return merge_versions(self.rows())


def _folded(raw: DataFrame) -> DataFrame:
    """Per key: title of the earliest version and measures of the latest, with those versions."""
    title_from = F.coalesce("title_from", "version")
    measures_from = F.coalesce("measures_from", "version")
    merged = raw.groupBy(*BAR_KEY).agg(
        F.min_by("title", title_from).alias("title"),
        F.max_by(F.struct(*MEASURES), measures_from).alias("m"),
        F.min(title_from).alias("title_from"),
        F.max(measures_from).alias("measures_from"),
    )
    return merged.select(*BAR_KEY, "title", *[F.col(f"m.{m}").alias(m) for m in MEASURES], "title_from", "measures_from")


def as_rows(bars: DataFrame, version: int = 0) -> DataFrame:
    """``bars`` as the rows of one version."""
    none = F.lit(None).cast("bigint")
    added = [none.alias("title_from"), none.alias("measures_from"), F.lit(version).cast("bigint").alias("version")]
    return bars.select(*[F.col(c).cast(BAR[c].dataType) for c in BAR_COLUMNS], *added)


def merge_versions(rows: DataFrame) -> DataFrame:
    """Per key: title of the earliest version, measures of the latest."""
    return _folded(rows).select(*BAR_COLUMNS)


def newest_periods(rows: DataFrame, n: int) -> DataFrame:
    """The rows of the latest periods that together hold ``n`` keys; all rows if there are fewer keys.

    Only key columns are read to find the first such period, and the rows are
    then filtered in the scan.
    """
    keys = rows.select(*BAR_KEY).distinct().orderBy(F.col("window_start").desc()).limit(n)
    first, found = keys.agg(F.min("window_start"), F.count("window_start")).first()
    return rows if found < n else rows.filter(F.col("window_start") >= first)


def merge(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """The upsert of ``fresh`` into ``stored`` as a DataFrame (no files).

    Equivalent to storing ``stored`` then upserting ``fresh``: both inputs
    are tagged with a version and merged per key in one grouped pass.
    """
    return merge_versions(as_rows(stored).unionByName(as_rows(fresh, version=1)))


def upsert_changes(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """What upserting ``fresh`` into ``stored`` does to each key.

    ``action`` is ``insert`` (new key), ``update`` (measures change),
    ``same`` (measures equal) or ``keep`` (key not in ``fresh``), with the
    stored and fresh close and volume beside it.  One full outer join on the
    key; both sides hold one row per key.
    """
    s = merge_versions(as_rows(stored)).select(
        *BAR_KEY, *[F.col(m).alias(f"s_{m}") for m in MEASURES], F.lit(True).alias("s_here")
    )
    f = fresh.select(*BAR_KEY, *[F.col(m).alias(f"f_{m}") for m in MEASURES], F.lit(True).alias("f_here"))
    j = s.join(f, BAR_KEY, "full_outer")
    same = F.lit(True)
    for m in MEASURES:
        same = same & F.col(f"s_{m}").eqNullSafe(F.col(f"f_{m}"))
    action = (
        F.when(F.col("s_here").isNull(), F.lit("insert"))
        .when(F.col("f_here").isNull(), F.lit("keep"))
        .when(same, F.lit("same"))
        .otherwise(F.lit("update"))
    )
    return j.select(
        *BAR_KEY,
        action.alias("action"),
        F.col("s_close").alias("stored_close"),
        F.col("f_close").alias("fresh_close"),
        F.col("s_volume").alias("stored_volume"),
        F.col("f_volume").alias("fresh_volume"),
    )
