"""Dense positions in a total order, computed without a single-task window.

A global ``row_number()`` needs every row in one task.  Instead the rows are
range-partitioned on the order columns (splitting any hot range across
tasks), sorted within each partition and numbered locally; a tiny table of
per-partition counts (one row per partition, so its size is bounded by the
partition count) gives each partition its offset.

Both uses of the partitioned rows must see the same partition boundaries,
but range bounds are sampled per shuffle and two shuffles may split
differently.  So the tagged rows are checkpointed once to the shared
checkpoint folder (which also cuts the lineage) and both the counts and the
positions are read from that one copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import session


def range_tagged(df: DataFrame, order: list[str], partitions: int | None = None) -> DataFrame:
    """Rows range-partitioned and sorted on ``order``, with ``__pid`` and
    ``__idx`` (0-based index inside the partition), materialized once."""
    spark = df.sparkSession
    session.checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    pid = F.spark_partition_id()
    local = F.monotonically_increasing_id() - F.shiftleft(pid.cast("bigint"), 33)
    tagged = ranged.select(*[F.col(c) for c in df.columns], pid.alias("__pid"), local.alias("__idx"))
    return tagged.checkpoint(eager=True)


def partition_offsets(tagged: DataFrame) -> DataFrame:
    """``__pid, __off``: rows in all earlier partitions (one row per partition)."""
    counts = tagged.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"))
    before = Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    return counts.select("__pid", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__off"))


def with_position(df: DataFrame, order: list[str], name: str = "pos", partitions: int | None = None) -> DataFrame:
    """Add ``name``: the 0-based position of each row when sorted by ``order``.

    Rows tied on ``order`` get consecutive positions in an unspecified order.
    """
    tagged = range_tagged(df, order, partitions)
    offsets = partition_offsets(tagged)
    return tagged.join(F.broadcast(offsets), "__pid").select(
        *[F.col(c) for c in df.columns], (F.col("__off") + F.col("__idx")).alias(name)
    )
