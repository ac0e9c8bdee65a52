"""Message sources and sinks: Kafka, one folder per topic, or stored copies of the topics.

Every source returns a stream with the columns of ``MESSAGE_SCHEMA``, so jobs are independent of
the source they read.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, raise_error, xxhash64
from pyspark.sql.streaming import DataStreamReader

from shoptrail.schemas import KINDS, MESSAGE_SCHEMA, EventKind
from shoptrail.settings import BATCH_MAX_BYTES, overridden
from shoptrail.sources.files import Folder
from shoptrail.sources.tables import (
    create_append_writer,
    empty_table,
    read_if_present,
    save_table,
)

TOPIC_PREFIX = "shop"

# Prefix of the staging partition that holds messages without a topic until they are quarantined.
_UNROUTABLE_PARTITION = "_held-back"

# Spark sorts a task's rows by output partition unless the writer limit exceeds the partition count.
_UNSORTED_WRITE_SETTINGS = {
    "spark.sql.maxConcurrentOutputFileWriters": len([*KINDS, _UNROUTABLE_PARTITION]) + 1
}


def topic_name(prefix: str, kind: EventKind) -> str:
    return f"{prefix}-{kind.name}"


class MessageSource(Protocol):
    """A streaming source of messages."""

    def stream(self, kind: EventKind, whole_backlog: bool = False) -> DataFrame:
        """Stream the messages of one event kind, starting from the earliest retained message.

        A backlog is split into batches by file or offset, not by time. With ``whole_backlog``, each
        batch reads all available messages, so they are not reordered across batches.
        """


class Topics(MessageSource, Protocol):
    """A message source and sink with one topic per event kind, named ``<prefix>-<kind>``."""

    prefix: str

    def publish(self, messages: DataFrame) -> None:
        """Deliver rows of ``topic`` and ``value``, or raise if any cannot be delivered."""

    def read(self) -> DataFrame:
        """Read all messages in the topics as a batch DataFrame of ``topic`` and ``value``."""


@dataclass(frozen=True)
class KafkaTopics:
    """Topics on a Kafka cluster. Requires Spark's Kafka connector on the classpath."""

    spark: SparkSession
    servers: str
    prefix: str = TOPIC_PREFIX
    max_messages_per_batch: int = 100_000_000
    options: Mapping[str, str] = field(default_factory=dict)

    def source_options(
        self, kind: EventKind, whole_backlog: bool = False
    ) -> dict[str, str]:
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": topic_name(self.prefix, kind),
            "startingOffsets": "earliest",
            "maxOffsetsPerTrigger": str(self.max_messages_per_batch),
            # Parallelize decoding even when the topic has few partitions.
            "maxRecordsPerPartition": "500000",
            **self.options,
        }
        excluded_keys = {"maxoffsetspertrigger"} if whole_backlog else set()
        return {
            key: value
            for key, value in options.items()
            if key.lower() not in excluded_keys
        }

    def sink_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "kafka.acks": "all",
            **self.options,
        }

    def stream(self, kind: EventKind, whole_backlog: bool = False) -> DataFrame:
        options = self.source_options(kind, whole_backlog)
        return from_kafka_records(
            self.spark.readStream.format("kafka").options(**options).load()
        )

    def publish(self, messages: DataFrame) -> None:
        _to_sink_records(messages).write.format("kafka").options(
            **self.sink_options()
        ).save()

    def read(self) -> DataFrame:
        views, purchases = (
            self.spark.read.format("kafka").options(**self.source_options(kind)).load()
            for kind in KINDS
        )
        return views.unionByName(purchases).select("topic", "value")


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Map the columns of Spark's Kafka source to ``MESSAGE_SCHEMA``."""
    return records.select(
        col("offset").alias("msg_offset"),
        col("partition").cast("bigint").alias("partition_id"),
        "topic",
        col("timestamp").alias("received_at"),
        "value",
    )


@dataclass(frozen=True)
class FolderTopics:
    """One Parquet folder per topic, for use without a broker. Each file acts as a partition."""

    spark: SparkSession
    path: str
    prefix: str = TOPIC_PREFIX

    def publish(self, messages: DataFrame) -> None:
        create_append_writer(_to_sink_records(messages)).partitionBy("topic").parquet(
            self.path
        )

    def publish_or_set_aside(self, messages: DataFrame, path: str) -> DataFrame:
        """Publish messages that have a topic; quarantine the rest in ``path`` and return them.

        Both are written in one pass. Unroutable messages go to a staging partition next to the
        topics and are copied from there. If ``path`` exists, this fails before publishing anything.
        """
        save_table(empty_table(self.spark, messages.schema), path)
        root = Folder(self.spark, self.path)
        staging_name = root.new_child(f"topic={_UNROUTABLE_PARTITION}")
        with overridden(messages.sparkSession, _UNSORTED_WRITE_SETTINGS):
            self.publish(
                messages.fillna({"topic": staging_name.removeprefix("topic=")})
            )
        create_append_writer(
            read_if_present(self.spark, root / staging_name, messages.schema)
        ).parquet(path)
        root.release_child(staging_name)
        return read_if_present(self.spark, path, messages.schema)

    def read(self) -> DataFrame:
        messages = read_if_present(self.spark, self.path, "topic string, value binary")
        return messages.filter(~col("topic").startswith(_UNROUTABLE_PARTITION))

    def stream(self, kind: EventKind, whole_backlog: bool = False) -> DataFrame:
        topic = topic_name(self.prefix, kind)
        folder = Folder(self.spark, f"{self.path}/topic={topic}")
        folder.create()
        stream_df = (
            _file_reader(self.spark, whole_backlog)
            .schema("value binary")
            .parquet(folder.path)
        )
        return stream_df.select(
            col("_metadata.row_index").alias("msg_offset"),
            xxhash64("_metadata.file_name").alias("partition_id"),
            lit(topic).alias("topic"),
            col("_metadata.file_modification_time").alias("received_at"),
            "value",
        )


@dataclass(frozen=True)
class StoredTopics:
    """A source that reads a data folder's ``view_messages`` and ``purchase_messages`` in place.

    Files added to either table later are picked up by a running or restarted stream.
    """

    spark: SparkSession
    data_dir: str

    def stream(self, kind: EventKind, whole_backlog: bool = False) -> DataFrame:
        folder = Folder(self.spark, self.data_dir)
        table = f"{kind.name}_messages.parquet"
        reader = _file_reader(self.spark, whole_backlog).schema(MESSAGE_SCHEMA)
        # The file source requires a folder or a glob, so pass a single file as a glob.
        return reader.parquet(
            folder / (f"{{{table}}}" if folder.has_file(table) else table)
        )


def _file_reader(spark: SparkSession, whole_backlog: bool) -> DataStreamReader:
    # By default Spark silently skips files over a week older than the newest one it has read.
    reader = spark.readStream.option("maxFileAge", "36500d")
    if whole_backlog:
        return reader
    return reader.option("maxBytesPerTrigger", BATCH_MAX_BYTES.of(spark))


def _to_sink_records(messages: DataFrame) -> DataFrame:
    """Select the columns a sink expects. A null topic fails the write."""
    missing_topic_error = raise_error(
        lit("A message has no topic and cannot be delivered.")
    )
    return messages.select(
        coalesce("topic", missing_topic_error).alias("topic"), "value"
    )
