"""Message topics backed by Kafka or a Parquet message log.

Both backends return ``msg_offset``, ``sent_at``, ``msg_key`` and ``payload``, starting from the
earliest offset, so every job runs unchanged on either.
"""

import re
from dataclasses import dataclass
from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, DataFrameReader, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from phoneshelf.functions.basics import map_lookup
from phoneshelf.operators.shaping import filter_not_null, ensure_parallelism
from phoneshelf.schema import MESSAGE, Columns, to_ddl
from phoneshelf.sources.tables import table_path
from phoneshelf.sources.workspace import find_paths

_OFFSET_BITS = 48


@dataclass(frozen=True)
class FolderTopic:
    """A Parquet message log, stored as a single file or an append-only directory."""

    path: str
    files_per_batch: int = 4_096

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all stored messages as a batch."""
        return spark.read.schema(to_ddl(MESSAGE)).parquet(self.path)

    def stream(self, spark: SparkSession) -> DataFrame:
        """Read existing and new messages as a stream."""
        # The file stream source rejects a single-file path but accepts a glob that matches it.
        pattern = re.sub(r"([^/]+)/*$", r"{\1}", self.path)
        reader = spark.readStream.schema(to_ddl(MESSAGE))
        messages = reader.option("maxFilesPerTrigger", self.files_per_batch).parquet(
            pattern
        )
        return ensure_parallelism(messages, like=self.read(spark))

    def next_offset(self, spark: SparkSession) -> int:
        """Return the highest stored offset plus one, or 0 if the log is missing or empty."""
        if not find_paths(spark, self.path):
            return 0
        return self.read(spark).agg(F.max("msg_offset") + 1).first()[0] or 0

    def is_later(self, spark: SparkSession) -> Column:
        """Return a predicate matching messages past the current maximum offset."""
        return F.col("msg_offset") >= self.next_offset(spark)

    def publish(self, messages: DataFrame) -> None:
        """Append rows of ``msg_key`` and ``payload``. Concurrent writers are not supported."""
        offset = (
            self.next_offset(messages.sparkSession) + F.monotonically_increasing_id()
        )
        records = messages.withColumns(
            {"msg_offset": offset, "sent_at": F.current_timestamp()}
        )
        records.select(*MESSAGE).write.mode("append").parquet(self.path)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's ``spark-sql-kafka-0-10`` package."""

    servers: str
    name: str
    messages_per_batch: int = 50_000_000

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all retained messages as a batch."""
        return self._subscribed(spark, spark.read)

    def stream(self, spark: SparkSession) -> DataFrame:
        """Read existing and new messages as a stream."""
        reader = spark.readStream.option(
            "maxOffsetsPerTrigger", self.messages_per_batch
        )
        return self._subscribed(spark, reader)

    def is_later(self, spark: SparkSession) -> Column:
        """Return a predicate matching messages past their partition's current maximum offset."""
        partition = F.shiftright("msg_offset", _OFFSET_BITS).cast("int")
        max_offsets = dict(
            self.read(spark).groupBy(partition).agg(F.max("msg_offset")).collect()
        )
        return F.col("msg_offset") > F.coalesce(
            map_lookup(partition, max_offsets or {0: -1}), F.lit(-1)
        )

    def publish(self, messages: DataFrame) -> None:
        """Publish rows of ``msg_key`` and ``payload``, awaiting acks from all in-sync replicas."""
        records = messages.select(
            F.col("msg_key").alias("key"), F.col("payload").alias("value")
        )
        options = {
            "kafka.bootstrap.servers": self.servers,
            "kafka.acks": "all",
            "topic": self.name,
        }
        records.write.format("kafka").options(**options).save()

    def _subscribed(
        self, spark: SparkSession, reader: DataFrameReader | DataStreamReader
    ) -> DataFrame:
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            # Split offset ranges across all cores when the topic has few or skewed partitions.
            "minPartitions": spark.sparkContext.defaultParallelism,
        }
        return kafka_records_to_messages(
            reader.format("kafka").options(**options).load()
        )


Topic = FolderTopic | KafkaTopic


def kafka_records_to_messages(records: DataFrame) -> DataFrame:
    """Convert Kafka records to the message schema.

    The partition ID is packed into the high bits of ``msg_offset`` to make offsets unique.
    """
    partition_bits = F.shiftleft(F.col("partition").cast("bigint"), _OFFSET_BITS)
    return records.select(
        (partition_bits + F.col("offset")).alias("msg_offset"),
        F.col("timestamp").alias("sent_at"),
        F.col("key").alias("msg_key"),
        F.col("value").alias("payload"),
    )


def encode_message_key(columns: Columns) -> Column:
    """Serialize the given columns as a JSON object in a binary ``msg_key``."""
    return F.to_json(F.struct(*columns)).cast("binary").alias("msg_key")


def decode_message_keys(messages: DataFrame, columns: Columns) -> DataFrame:
    """Add the columns encoded by ``encode_message_key``, dropping messages that lack them."""
    key = F.from_json(F.col("msg_key").cast("string"), to_ddl(columns))
    return filter_not_null(
        messages.withColumns({name: key[name] for name in columns}), *columns
    )


def publish_and_verify(topic: Topic, messages: DataFrame) -> DataFrame:
    """Publish messages and return them as stored, raising if fewer were stored than sent."""
    spark = messages.sparkSession
    sent_metrics = Observation()
    is_new = topic.is_later(spark)
    topic.publish(messages.observe(sent_metrics, F.count("*").alias("messages")))
    stored = topic.read(spark).filter(is_new)
    if (stored_count := stored.count()) < sent_metrics.get["messages"]:
        raise RuntimeError(
            f"Sent {sent_metrics.get['messages']} messages, but {topic} took {stored_count}."
        )
    return stored


def resolve_topic(location: str | Topic) -> Topic:
    """Resolve a ``kafka://host:port/name`` URI or a message log path to a topic."""
    if isinstance(location, Topic):
        return location
    uri = urlsplit(str(location))
    if uri.scheme == "kafka":
        return KafkaTopic(uri.netloc, uri.path.strip("/"))
    return FolderTopic(str(location))


def get_message_topic(data_dir: str, location: str | Topic | None = None) -> Topic:
    """Return the topic at ``location``, defaulting to ``phone_messages`` in ``data_dir``."""
    return resolve_topic(location or table_path(data_dir, "phone_messages"))
