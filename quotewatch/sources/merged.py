"""A keyed table that a stream keeps up to date by adding partial rows.

Each micro-batch adds a partial row for every key that it touches, and a read
merges the partial rows of a key.  So a batch writes only its own rows, and one
that runs again after a failure rewrites them.  Every ``fold_every`` batches the
rows so far are merged and written together; a read then takes the last such
fold and the batches since.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import types as T

from . import fs


class MergedTable:
    """The partial rows at ``path``, which belongs to one streaming query and its checkpoint.

    ``merge`` turns partial rows (columns of ``schema``) into one row per key.
    Merging in several steps must give the same as merging at once.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, merge: Callable[[DataFrame], DataFrame], fold_every: int = 100):
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema
        self.merge, self.fold_every = merge, fold_every

    def _numbers(self, kind: str) -> list[int]:
        names = [n for n in fs.list_names(self.spark, f"{self.path}/{kind}") if n.isdigit()]
        return sorted(map(int, names))

    def _parts(self, kind: str, first: int, end: float) -> list[str]:
        """Committed parts numbered from ``first`` to before ``end``."""
        paths = [f"{self.path}/{kind}/{n}" for n in self._numbers(kind) if first <= n < end]
        return [p for p in paths if fs.exists(self.spark, f"{p}/_SUCCESS")]

    def _load(self, paths: list[str]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)

    def read(self, before: int | None = None) -> DataFrame:
        """One row per key, from all batches or from those before batch ``before``."""
        end = float("inf") if before is None else before
        folds = self._parts("folds", 0, end)[-1:]
        since = int(folds[0].rpartition("/")[2]) + 1 if folds else 0
        return self.merge(self._load(folds + self._parts("batches", since, end)))

    def put(self, batch: int, rows: DataFrame, keep: Column | None = None) -> None:
        """Add the partial rows of a batch.  A fold leaves out keys for which ``keep`` is false."""
        names = self.schema.names
        rows.select(*names).write.mode("overwrite").parquet(f"{self.path}/batches/{batch}")
        if batch % self.fold_every == self.fold_every - 1:
            own = self._load([f"{self.path}/batches/{batch}"])
            folded = self.merge(self.read(batch).select(*names).unionByName(own))
            folded = folded if keep is None else folded.filter(keep)
            folded.select(*names).write.mode("overwrite").parquet(f"{self.path}/folds/{batch}")
