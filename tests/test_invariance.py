"""Standard results do not depend on row order or partitioning."""

import pytest
from compare import same_rows
from pyspark.sql import functions as F

from quotewatch.operators import bars, ranges


@pytest.mark.parametrize("parts", [1, 3, 17])
def test_bars_and_ranges_ignore_partitioning(spark, data_root, parts):
    q = spark.read.parquet(f"{data_root}/odd/quotes.parquet")
    shuffled = q.withColumn("__r", F.rand(parts)).repartition(parts).orderBy("__r").drop("__r")
    for op in (bars.period_bars, ranges.price_ranges):
        ok, msg = same_rows([tuple(r) for r in op(shuffled).collect()], [tuple(r) for r in op(q).collect()])
        assert ok, msg


def test_literal_bars_ignore_partitioning(spark, data_root):
    q = spark.read.parquet(f"{data_root}/odd/quotes.parquet")
    a = sorted(map(tuple, bars.period_bars_literal(q.repartition(7), ["seq"]).collect()))
    b = sorted(map(tuple, bars.period_bars_literal(q.coalesce(1), ["seq"]).collect()))
    assert a == b
