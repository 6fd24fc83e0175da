"""Topics for counter messages, backed by Kafka or a Parquet directory."""

import posixpath
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltally.schemas import TOPIC_MESSAGE
from reeltally.sources.stores import SegmentLog

_MESSAGES_PER_CORE = 250_000


class Topic(Protocol):
    """Topic interface for jobs. Batch and streaming reads return ``schemas.TOPIC_MESSAGE`` rows."""

    def publish(self, messages: DataFrame, delivery: str) -> None:
        """Publish ``msg_key`` and ``msg_value`` rows. Retries must reuse the ``delivery`` name."""

    def read(self) -> DataFrame:
        """Read every retained message."""

    def stream(self, from_latest: bool = False) -> DataFrame:
        """Subscribe from the earliest offset, or to new messages only."""


class FolderTopic:
    """A single-partition topic stored as Parquet. Publishing is idempotent per ``delivery``."""

    def __init__(self, spark: SparkSession, path: str, batch_bytes: int | None = None):
        self.log = SegmentLog(spark, path, TOPIC_MESSAGE, "msg_offset", batch_bytes)

    def publish(self, messages: DataFrame, delivery: str) -> None:
        metadata_columns = {
            "topic": F.lit(posixpath.basename(self.log.path)),
            "msg_partition": F.lit(0),
            "sent_at": F.localtimestamp(),
            "timestamp_type": F.lit(0),
        }
        self.log.append(messages.withColumns(metadata_columns), delivery)

    def read(self) -> DataFrame:
        return self.log.read()

    def stream(self, from_latest: bool = False) -> DataFrame:
        messages = self.log.stream()
        min_offset = self.log.next_position() if from_latest else None
        return (
            messages
            if min_offset is None
            else messages.filter(F.col("msg_offset") >= min_offset)
        )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic accessed through Spark's Kafka connector, with at-least-once publishing.

    Kafka offsets are per partition, so ``msg_offset`` interleaves them across ``partitions``. It is
    unique within the topic and increases within each partition, and therefore for each video.
    ``options`` are passed to the connector, e.g. security settings or ``maxOffsetsPerTrigger``.
    """

    spark: SparkSession
    servers: str
    name: str
    partitions: int = 1
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def publish(self, messages: DataFrame, delivery: str) -> None:
        records = messages.select(
            F.col("msg_key").alias("key"), F.col("msg_value").alias("value")
        )
        records.write.format("kafka").options(**self.writer_options()).save()

    def read(self) -> DataFrame:
        reader = self.spark.read.format("kafka").options(**self.reader_options())
        return self.as_messages(reader.load())

    def stream(self, from_latest: bool = False) -> DataFrame:
        reader = self.spark.readStream.format("kafka").options(
            **self.reader_options(from_latest)
        )
        return self.as_messages(reader.load())

    def writer_options(self) -> dict[str, str]:
        """Return the Kafka sink options."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **self.options,
        }

    def reader_options(self, from_latest: bool = False) -> dict[str, str]:
        """Return the Kafka source options for size-limited batches split across all cores."""
        num_cores = self.spark.sparkContext.defaultParallelism
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "latest" if from_latest else "earliest",
            "minPartitions": str(num_cores),
            "maxOffsetsPerTrigger": str(num_cores * _MESSAGES_PER_CORE),
            **self.options,
        }

    def as_messages(self, records: DataFrame) -> DataFrame:
        """Map Kafka source columns to ``schemas.TOPIC_MESSAGE``."""
        partition = F.col("partition")
        global_offset = F.when(
            partition < self.partitions, F.col("offset") * self.partitions + partition
        ).otherwise(
            F.raise_error(f"{self.name} has more than {self.partitions} partition(s)")
        )
        return records.select(
            global_offset.alias("msg_offset"),
            F.col("key").alias("msg_key"),
            F.col("value").alias("msg_value"),
            "topic",
            partition.alias("msg_partition"),
            F.col("timestamp").cast("timestamp_ntz").alias("sent_at"),
            F.col("timestampType").alias("timestamp_type"),
        )
