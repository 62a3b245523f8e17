"""Build price history from repeated crawls."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phoneshelf.functions.attributes import price
from phoneshelf.operators.runs import find_value_runs
from phoneshelf.operators.shaping import filter_not_null
from phoneshelf.plans.messages.records import (
    read_message_log,
    filter_phone_records,
    parse_product_records,
    variant_rows,
)

VARIANT_KEY = ("duong_dan", "mau_sac", "phien_ban_bo_nho")


def build_price_periods(messages: DataFrame) -> DataFrame:
    """Return one row per run of consecutive observations of a variant at the same price."""
    observations = (
        variant_rows(
            filter_not_null(
                filter_phone_records(parse_product_records(messages)), "duong_dan"
            )
        )
        .groupBy(*VARIANT_KEY, "sent_at", "msg_offset")
        .agg(
            F.min("variant_pos").alias("variant_pos"),
            F.min_by(price("gia_moi"), "variant_pos").alias("gia_moi"),
        )
    )
    return find_value_runs(
        observations, VARIANT_KEY, ["sent_at", "msg_offset"], "gia_moi"
    ).select(
        "msg_offset",
        "variant_pos",
        *VARIANT_KEY,
        "gia_moi",
        F.col("sent_at").alias("valid_from"),
        F.col("ended_at").alias("valid_to"),
        F.col("run_length").alias("sightings"),
        (F.col("gia_moi") - F.col("previous_value")).alias("price_change"),
    )


def price_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each variant's price history with validity intervals (SCD Type 2).

    Variants repeated within a message are deduplicated to the first occurrence. A null price is
    treated as a distinct value, and a message that omits the variant does not close its interval.
    """
    return build_price_periods(read_message_log(spark, data_dir))
