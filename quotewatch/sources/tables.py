"""Named Parquet tables in one folder (``<folder>/<name>.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .. import session


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table; timestamps are UTC instants."""
    session.use_utc(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
