"""Streaming jobs that stage raw messages, either in full or deduplicated per day."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phoneshelf.functions.basics import to_utc_date
from phoneshelf.functions.formats import is_json
from phoneshelf.functions.text import decode_utf8
from phoneshelf.operators.shaping import cached, filter_not_null
from phoneshelf.schema import to_ddl
from phoneshelf.sources.numbered import NumberedFolders
from phoneshelf.sources.tables import read_or_empty, save_table
from phoneshelf.sources.topic import Topic
from phoneshelf.sources.workspace import join_path, find_paths
from phoneshelf.streaming.consumer import Consumer

_DEDUP_KEY = ["crawl_day", "digest"]
_DEDUP_STATE_COLUMNS = {
    "crawl_day": "date",
    "digest": "binary",
    "msg_offset": "bigint",
    "copies": "bigint",
    "payload_bytes": "int",
    "batch": "bigint",
}


def stage_raw_messages(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    source: str | Topic | None = None,
    progress_dir: str | None = None,
    run_seconds: int | None = None,
    consumer_name: str = "staging",
) -> DataFrame:
    """Append every message, decoded as text, to a staging table named after the consumer.

    Each consumer name has its own checkpoint, so a restart neither loses nor duplicates messages.
    """
    consumer = Consumer.named(
        consumer_name, spark, data_dir, out_dir, source, progress_dir, run_seconds
    )
    decoded = consumer.messages().select(
        "msg_offset",
        "sent_at",
        decode_utf8(F.col("msg_key")).alias("key_text"),
        decode_utf8(F.col("payload")).alias("payload_text"),
    )
    staged = decoded.withColumn("is_json", is_json(F.col("payload_text")))
    return consumer.append_to(consumer_name, staged)


def deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Return the first message per payload and UTC day, with its ``digest`` and ``copies`` count.

    The result is partitioned by day and digest, so joining on those keys does not shuffle payloads.
    """
    first_message = F.min(F.struct("msg_offset", "sent_at", "payload")).alias("first")
    digest = F.unhex(F.sha2("payload", 256)).alias("digest")
    return (
        messages.groupBy(to_utc_date("sent_at").alias("crawl_day"), digest)
        .agg(first_message, F.count("*").alias("copies"))
        .select(*_DEDUP_KEY, "first.*", "copies")
        .withColumn("payload_bytes", F.length("payload"))
    )


def _write_dedup_state(deduplicated: DataFrame, tallies: str, batch_id: int) -> None:
    """Write one state partition per day in the batch. A retry overwrites only its own partitions."""
    state = deduplicated.withColumn("batch", F.lit(batch_id)).select(
        *_DEDUP_STATE_COLUMNS
    )
    writer = state.hint("rebalance", "crawl_day").write.option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.parquet(tallies, mode="overwrite", partitionBy=["crawl_day", "batch"])


def _read_prior_dedup_state(
    spark: SparkSession, tallies: str, batch_id: int
) -> DataFrame:
    """Read earlier batches' state for this batch's days, without listing other days' files."""
    batch_paths = find_paths(
        spark, join_path(tallies, "crawl_day=*", f"batch={batch_id}")
    )
    day_paths = [path.rpartition("/")[0] for path in batch_paths]
    state = (
        spark.read.schema(to_ddl(_DEDUP_STATE_COLUMNS))
        .option("basePath", tallies)
        .parquet(*day_paths)
    )
    return state.filter(F.col("batch") < batch_id)


def _write_new_messages(
    unique: NumberedFolders, tallies: str, batch: DataFrame, batch_id: int
) -> None:
    """Update the deduplication state and write the messages not seen in earlier batches."""
    with cached(deduplicate_messages(batch)) as deduplicated:
        _write_dedup_state(deduplicated, tallies, batch_id)
        prior_state = _read_prior_dedup_state(batch.sparkSession, tallies, batch_id)
        unseen = deduplicated.join(prior_state, _DEDUP_KEY, "anti")
        new_messages = unseen.select("msg_offset", "sent_at", "crawl_day", "payload")
        save_table(new_messages, unique.path(batch_id))


def stream_drop_repeats(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    source: str | Topic | None = None,
    progress_dir: str | None = None,
    run_seconds: int | None = None,
) -> DataFrame:
    """Deduplicate payloads per UTC day into ``unique_messages`` and count their occurrences.

    Duplicates are counted however late they arrive, so the deduplication state can never expire.
    It is therefore stored in a table of digests, ``message_tallies``, rather than as streaming
    state; each batch reads only the partitions for its own days.
    """
    consumer = Consumer.named(
        "drop-repeats", spark, data_dir, out_dir, source, progress_dir, run_seconds
    )
    unique_messages = NumberedFolders(
        join_path(consumer.out_dir, "unique_messages"), "batch"
    )
    state_path = join_path(consumer.out_dir, "message_tallies")
    messages = filter_not_null(consumer.messages(), "payload")
    consumer.for_each_batch(
        messages, partial(_write_new_messages, unique_messages, state_path)
    )
    # A batch is committed only once its messages are written, which is its last step.
    last_batch_id = max(unique_messages.committed(spark), default=-1)
    return (
        read_or_empty(spark, state_path, to_ddl(_DEDUP_STATE_COLUMNS))
        .filter(F.col("batch") <= last_batch_id)
        .groupBy(*_DEDUP_KEY, "payload_bytes")
        .agg(F.min("msg_offset").alias("msg_offset"), F.sum("copies").alias("copies"))
        .select("msg_offset", "crawl_day", "copies", "payload_bytes")
    )
