"""Publish daily crawl records to a topic and consume them to maintain a product catalog."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phoneshelf.operators.shaping import filter_not_null
from phoneshelf.plans.crawl.daily import FETCH_KEY, STORED_COLUMNS, DailyCrawl
from phoneshelf.plans.messages.cleaning import messages_to_listings
from phoneshelf.plans.messages.records import (
    filter_phone_records,
    parse_product_records,
)
from phoneshelf.sources.patched import PatchedTable
from phoneshelf.sources.topic import Topic, decode_message_keys, get_message_topic
from phoneshelf.sources.workspace import checkpoint, join_path, resolve_output_dir
from phoneshelf.streaming.consumer import Consumer

# The latest crawl day takes precedence, with ties broken by the most recently published record.
_VERSION_COLUMNS = ["crawl_day", "sent_at", "msg_offset"]
_COLUMNS = {
    **STORED_COLUMNS,
    "sent_at": "timestamp",
    "msg_offset": "bigint",
    "days": "array<date>",
}


class CrawlCatalog(PatchedTable):
    """Table of each product's latest listings and the crawl ``days`` on which it had listings.

    ``days`` is stored as a set, so replaying a day does not count it twice.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, _COLUMNS, "duong_dan", F.col("variant_pos") == 0)

    def merge(self, messages: DataFrame) -> None:
        """Upsert daily crawl messages, which may arrive out of order. Ignore other messages."""
        phones = filter_not_null(
            filter_phone_records(
                parse_product_records(decode_message_keys(messages, FETCH_KEY))
            ),
            "duong_dan",
        )
        incoming = phones.groupBy("duong_dan").agg(
            F.max(F.struct(*_VERSION_COLUMNS, "fetch_id", "payload")).alias("last"),
            F.collect_set("crawl_day").alias("new_days"),
        )
        existing = self.current()
        existing_versions = existing.filter(self.is_first).select(
            "duong_dan", "days", F.struct(*_VERSION_COLUMNS)
        )
        merged_days = F.sort_array(
            F.array_union(F.coalesce("known_days", F.array()), "new_days")
        )
        is_newer = F.coalesce(F.struct(*_VERSION_COLUMNS) > F.col("stamp"), F.lit(True))
        changes = checkpoint(
            incoming.select("duong_dan", "new_days", "last.*")
            .join(
                existing_versions.toDF("duong_dan", "known_days", "stamp"),
                "duong_dan",
                "left",
            )
            .withColumns({"days": merged_days, "is_newer": is_newer})
            .filter(F.col("is_newer") | (F.col("days") != F.col("known_days")))
        )
        newer_records = changes.filter("is_newer").drop("duong_dan")
        new_listings = messages_to_listings(
            newer_records, carry=[*_VERSION_COLUMNS, "fetch_id", "days"]
        )
        day_updates = changes.filter(~F.col("is_newer")).select("duong_dan", "days")
        self.replace(
            changes,
            new_listings.unionByName(
                existing.drop("days").join(day_updates, "duong_dan")
            ),
        )


def daily_crawl_to_catalog(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    day: str | None = None,
    topic: str | Topic | None = None,
) -> DataFrame:
    """Publish one UTC ``day`` or all days of the crawl, and update the catalog from the topic.

    ``topic`` is a message log path or ``kafka://host:port/name``, and defaults to a log in
    ``out_dir``. Each day's ``links`` and ``raw_records`` are overwritten and its messages appended.
    The consumer resumes from its saved position and writes ``catalog`` after each batch. Returns
    each product's listings from its latest crawl day, with ``first_day`` and a ``days_seen`` count.
    """
    out_dir = resolve_output_dir(spark, out_dir, "daily-catalog")
    crawl_topic = get_message_topic(out_dir, topic)
    DailyCrawl(spark, data_dir, out_dir, day).scrape(crawl_topic)

    catalog = CrawlCatalog(spark, join_path(out_dir, "catalog"))
    consumer = Consumer(
        spark, crawl_topic, out_dir, join_path(out_dir, "progress", "catalog")
    )
    consumer.for_each_batch(consumer.messages(), lambda batch, _: catalog.merge(batch))
    return catalog.current().select(
        *STORED_COLUMNS,
        F.array_min("days").alias("first_day"),
        F.size("days").alias("days_seen")
    )
