"""Intermediate results on shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame


def stored(frame: DataFrame, path: str) -> DataFrame:
    """``frame`` written to ``path`` and read again, so that it is computed once and survives lost executors."""
    frame.write.parquet(path)
    return frame.sparkSession.read.parquet(path)
