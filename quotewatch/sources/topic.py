"""Message topics: Kafka, or a folder of Parquet files.

A topic carries ``msg_key`` / ``msg_value`` text (plus ``msg_partition`` and
``msg_offset`` where the transport has them).  :class:`KafkaTopic` uses
Spark's Kafka source and sink.  :class:`FileTopic` keeps messages as Parquet
files in one folder: each writer owns a ``writer=<name>`` sub-folder, every
publish step writes a new ``step=<n>`` folder below it (written or moved in
whole, so readers never see half a step), and a stream reading the topic
picks up each step as it lands.  A subscriber that starts "at the
latest" records each writer's last step at its first start and ignores
everything up to it on every restart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from . import fs

MESSAGE = T.StructType(
    [
        T.StructField("msg_partition", T.IntegerType()),
        T.StructField("msg_offset", T.LongType()),
        T.StructField("msg_key", T.StringType()),
        T.StructField("msg_value", T.StringType()),
    ]
)


_PARTS = T.StructType([T.StructField("writer", T.StringType()), T.StructField("step", T.IntegerType())])


class FileTopic:
    """A topic stored as step folders of Parquet files under ``path``."""

    def __init__(self, spark: SparkSession, path: str, writer: str = "main"):
        self.spark = spark
        self.path = path.rstrip("/")
        self.writer = writer

    @property
    def writer_path(self) -> str:
        return f"{self.path}/writer={self.writer}"

    def as_writer(self, writer: str) -> "FileTopic":
        """The same topic, publishing under another writer name."""
        return FileTopic(self.spark, self.path, writer)

    def steps(self) -> list[int]:
        names = fs.list_names(self.spark, self.writer_path)
        return sorted(int(n.split("=", 1)[1]) for n in names if n.startswith("step="))

    def next_step(self) -> int:
        return max(self.steps(), default=-1) + 1

    def last_steps(self) -> dict[str, int]:
        """The last step of each writer that has published."""
        writers = [n.split("=", 1)[1] for n in fs.list_names(self.spark, self.path) if n.startswith("writer=")]
        steps = {w: self.as_writer(w).steps() for w in writers}
        return {w: found[-1] for w, found in steps.items() if found}

    def step_path(self, step: int) -> str:
        return f"{self.writer_path}/step={step}"

    def publish(self, messages: DataFrame, step: int | None = None) -> int:
        """Write ``messages`` as one new step and return its number."""
        n = self.next_step() if step is None else step
        messages.write.mode("overwrite").parquet(self.step_path(n))
        return n

    def publish_empty(self, schema: T.StructType, step: int | None = None) -> int:
        """Write a step with no rows: readers see a new batch that adds nothing."""
        nulls = [F.lit(None).cast(f.dataType).alias(f.name) for f in schema]
        return self.publish(self.spark.range(0, 0, 1, 1).select(*nulls), step)

    def read(self, schema: T.StructType | None = None) -> DataFrame:
        """All messages published so far (batch)."""
        reader = self.spark.read.option("basePath", self.path)
        if schema is not None:
            reader = reader.schema(T.StructType(schema.fields + _PARTS.fields))
        return reader.parquet(self.path)

    def read_stream(self, schema: T.StructType, after: dict[str, int] | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
        """Messages of all writers as a stream, without each writer's steps up to the one in ``after``."""
        fs.mkdirs(self.spark, self.path)
        full = T.StructType(schema.fields + _PARTS.fields)
        reader = self.spark.readStream.schema(full).option("basePath", self.path)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        stream = reader.parquet(self.path)
        for writer, step in (after or {}).items():
            stream = stream.filter((F.col("writer") != writer) | (F.col("step") > step))
        return stream


class KafkaTopic:
    """A Kafka topic through Spark's Kafka connector (needs its package)."""

    def __init__(self, servers: str, topic: str):
        self.servers = servers
        self.topic = topic

    def read_stream(self, spark: SparkSession, starting: str = "earliest", group_prefix: str | None = None) -> DataFrame:
        reader = (
            spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", self.servers)
            .option("subscribe", self.topic)
            .option("startingOffsets", starting)
        )
        if group_prefix:
            reader = reader.option("groupIdPrefix", group_prefix)
        return reader.load().select(
            F.col("partition").alias("msg_partition"),
            F.col("offset").alias("msg_offset"),
            F.col("key").cast("string").alias("msg_key"),
            F.col("value").cast("string").alias("msg_value"),
        )

    def write_stream(self, messages: DataFrame, checkpoint: str):
        out = messages.select(F.col("msg_key").alias("key"), F.col("msg_value").alias("value"))
        return (
            out.writeStream.format("kafka")
            .option("kafka.bootstrap.servers", self.servers)
            .option("topic", self.topic)
            .option("checkpointLocation", checkpoint)
        )

    def publish(self, messages: DataFrame) -> None:
        out = messages.select(F.col("msg_key").alias("key"), F.col("msg_value").alias("value"))
        out.write.format("kafka").option("kafka.bootstrap.servers", self.servers).option("topic", self.topic).save()
