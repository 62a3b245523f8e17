"""Brand metrics updated incrementally from the message stream.

Late messages must always be counted, so there is no watermark. The state holds one row per day
and brand, or per product; rows are partially aggregated within each task before the state update.
Each batch recomputes metrics only for the days or products affected by its messages.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phoneshelf.functions.basics import to_utc_date
from phoneshelf.operators.dedupe import get_latest_records
from phoneshelf.operators.lookup import SizedTable
from phoneshelf.operators.shaping import filter_not_null
from phoneshelf.plans.market.brands import rank_brands_by_comments
from phoneshelf.plans.messages.cleaning import (
    messages_to_listings,
    with_product_attributes,
)
from phoneshelf.plans.messages.records import (
    filter_phone_records,
    parse_product_records,
)
from phoneshelf.schema import to_ddl
from phoneshelf.sources.numbered import NumberedFolders
from phoneshelf.sources.patched import PatchedTable
from phoneshelf.sources.tables import save_table
from phoneshelf.sources.topic import Topic
from phoneshelf.sources.versioned_days import VersionedDailyTable
from phoneshelf.sources.workspace import checkpoint, join_path
from phoneshelf.streaming.consumer import Consumer

_TOTALS_COLUMNS = {
    "hang_dien_thoai": "string",
    "product_count": "bigint",
    "comment_total": "bigint",
}
# Per-product state. Field order matters: it is the sort order that determines the latest message.
_LAST_COUNT_COLUMNS = {
    "sent": "bigint",
    "msg_offset": "bigint",
    "brand": "string",
    "comments": "bigint",
}
_LAST_CHANGE_COLUMNS = {
    "batch_id": "bigint",
    "old_brand": "string",
    "old_comments": "bigint",
}


def daily_brand_prices(messages: DataFrame) -> DataFrame:
    """Aggregate listing, price and discount metrics by brand and UTC send date."""
    return (
        messages_to_listings(messages, carry=["sent_at"])
        .groupBy(to_utc_date("sent_at").alias("crawl_day"), "hang_dien_thoai")
        .agg(
            F.count("*").alias("listing_count"),
            F.count("gia_moi").alias("priced_count"),
            F.min("gia_moi").alias("min_price"),
            F.max("gia_moi").alias("max_price"),
            F.avg("gia_moi").alias("mean_price"),
            F.count_if(F.col("gia_cu") > F.col("gia_moi")).alias("discounted_count"),
        )
    )


def extract_review_counts(messages: DataFrame) -> DataFrame:
    """Extract each phone message's URL, brand and review count, dropping null URLs and counts."""
    products = with_product_attributes(
        filter_phone_records(parse_product_records(messages))
    ).select(
        "duong_dan",
        F.unix_micros("sent_at"),
        "msg_offset",
        "hang_dien_thoai",
        "so_luong_binh_luan",
    )
    return filter_not_null(
        products.toDF("url", *_LAST_COUNT_COLUMNS), "url", "comments"
    )


class ProductCounts(PatchedTable):
    """State table of each product's latest review count, its batch ID and the previous count."""

    def __init__(self, spark: SparkSession, path: str):
        columns = {"url": "string", **_LAST_COUNT_COLUMNS, **_LAST_CHANGE_COLUMNS}
        super().__init__(spark, path, columns, "url", F.lit(True))

    def merge(self, review_counts: DataFrame, batch_id: int) -> DataFrame:
        """Upsert a batch of ``extract_review_counts`` rows and return the changed products.

        A retried batch returns the same rows, whether or not they were already written. A small
        batch scans the existing products, but shuffles only those with matching keys.
        """
        incoming = SizedTable(
            get_latest_records(review_counts, ["url"], by=list(_LAST_COUNT_COLUMNS))
        )
        existing = self.current()
        count_struct = F.struct(*_LAST_COUNT_COLUMNS)
        if batch_id and incoming.is_small:
            existing = existing.join(incoming.hinted, "url", "semi")
        updates = checkpoint(
            incoming.table.join(
                existing.select("url", count_struct.alias("old")), "url", "left"
            )
            .filter(F.isnull("old") | (count_struct > F.col("old")))
            .select(
                "url",
                *_LAST_COUNT_COLUMNS,
                F.lit(batch_id).cast("bigint").alias("batch_id"),
                F.col("old.brand").alias("old_brand"),
                F.col("old.comments").alias("old_comments"),
            )
        )
        already_written = self.first_rows().filter(F.col("batch_id") == batch_id)
        self.replace(updates, updates)
        return updates.unionByName(already_written)


def compute_brand_deltas(changed_products: DataFrame) -> DataFrame:
    """Convert changed ``ProductCounts`` rows into deltas to the brand totals.

    When a product's latest review count changes, the old count is retracted and the new one added.
    """
    additions = changed_products.select("brand", F.lit(1), "comments")
    updated_products = filter_not_null(changed_products, "old_comments")
    retractions = updated_products.select(
        "old_brand", F.lit(-1), -F.col("old_comments")
    )
    return additions.union(retractions).toDF(*_TOTALS_COLUMNS)


def _store_ranking(
    totals: NumberedFolders, rankings: NumberedFolders, deltas: DataFrame, batch_id: int
) -> None:
    """Apply deltas to the previous batch's brand totals, then write the new totals and ranking."""
    previous_paths = [totals.path(batch_id - 1)] if batch_id else []
    merged_totals = (
        deltas.union(
            deltas.sparkSession.read.schema(to_ddl(_TOTALS_COLUMNS)).parquet(
                *previous_paths
            )
        )
        .groupBy("hang_dien_thoai")
        .agg(*(F.sum(name).alias(name) for name in ("product_count", "comment_total")))
    )
    current_totals = save_table(
        merged_totals.filter(F.col("product_count") > 0), totals.path(batch_id)
    )
    save_table(rank_brands_by_comments(current_totals), rankings.path(batch_id))


def stream_daily_brand_prices(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    source: str | Topic | None = None,
    progress_dir: str | None = None,
    run_seconds: int | None = None,
) -> DataFrame:
    """Incrementally update the ``daily_brand_prices`` table from the message stream.

    A batch writes a new version of each affected day; read the table with ``VersionedDailyTable``.
    """
    consumer = Consumer.named(
        "brand-prices", spark, data_dir, out_dir, source, progress_dir, run_seconds
    )
    metrics = daily_brand_prices(consumer.messages())
    table = VersionedDailyTable(
        join_path(consumer.out_dir, "daily_brand_prices"), dict(metrics.dtypes)
    )
    consumer.for_each_batch(metrics, partial(table.update, key="hang_dien_thoai"))
    return table.current(spark)


def stream_top_brands(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    source: str | Topic | None = None,
    progress_dir: str | None = None,
    run_seconds: int | None = None,
) -> DataFrame:
    """Incrementally update ``top_brands``, the top ten brands by review count, from the stream.

    Each batch writes a new version of this table and of ``brand_totals``, which the next batch reads.
    The latest per-product counts are stored in ``product_counts`` under ``progress_dir``.
    """
    consumer = Consumer.named(
        "top-brands", spark, data_dir, out_dir, source, progress_dir, run_seconds
    )
    totals = NumberedFolders(join_path(consumer.out_dir, "brand_totals"), "version")
    rankings = NumberedFolders(join_path(consumer.out_dir, "top_brands"), "version")
    product_counts = ProductCounts(
        spark, join_path(consumer.progress_dir, "product_counts")
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        _store_ranking(
            totals,
            rankings,
            compute_brand_deltas(product_counts.merge(batch, batch_id)),
            batch_id,
        )

    consumer.for_each_batch(extract_review_counts(consumer.messages()), process_batch)
    return rankings.read_newest(spark, {"brand_rank": "int", **_TOTALS_COLUMNS})
