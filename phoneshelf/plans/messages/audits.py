"""Audits of the data dropped during cleaning, to catch silent data loss."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phoneshelf.functions.basics import to_utc_date
from phoneshelf.functions.formats import parse_json_value
from phoneshelf.operators.shaping import filter_not_null
from phoneshelf.plans.messages.cleaning import with_product_attributes
from phoneshelf.plans.messages.records import (
    read_message_log,
    parse_named_records,
    parse_product_records,
    rejection_reason,
    get_spec,
)
from phoneshelf.schema import MESSAGE, RECORD_FIELDS, SPEC_LABELS
from phoneshelf.sources.tables import save_table
from phoneshelf.sources.workspace import join_path, resolve_output_dir

# Listing column -> the spec sheet field it is parsed from.
MEASURE_SOURCES = {
    "kich_thuoc_man_hinh": "man_hinh",
    "tan_so_quet": "man_hinh",
    "do_sang_man_hinh": "man_hinh",
    "dung_luong_pin": "dung_luong_pin",
    "cong_suat_sac": "dung_luong_pin",
}


def get_rejected_messages(records: DataFrame) -> DataFrame:
    """Return the raw message and rejection ``reason`` for each record that yields no listing."""
    return filter_not_null(
        records.select(*MESSAGE, rejection_reason().alias("reason")), "reason"
    )


def quarantine_bad_messages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write rejected messages to the ``quarantine`` table and return a summary row for each."""
    path = join_path(resolve_output_dir(spark, out_dir, "quarantine"), "quarantine")
    rejected = get_rejected_messages(
        parse_product_records(read_message_log(spark, data_dir))
    )
    return save_table(rejected.hint("rebalance"), path).select(
        "msg_offset", "sent_at", "reason", F.length("payload").alias("payload_bytes")
    )


def spec_label_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count every spec sheet label, to detect renamed labels that cleaning ignores."""
    records = parse_product_records(
        read_message_log(spark, data_dir), ["thong_so_ky_thuat", "duong_dan"]
    )
    # A spec sheet sent as an object instead of a string is also returned as JSON text, so check
    # the raw payload to exclude it.
    spec_key = RECORD_FIELDS["thong_so_ky_thuat"]
    spec_object = F.from_json(
        F.col("payload").cast("string"), f"`{spec_key}` map<string,string>"
    )[spec_key]
    records = records.withColumn(
        "text", F.when(spec_object.isNull(), F.col("thong_so_ky_thuat"))
    )
    spec_map = parse_json_value(F.col("text"), "map<string,string>").value
    labels = F.explode(F.array_distinct(F.map_keys(spec_map)))
    return (
        records.select("sent_at", "duong_dan", labels.alias("spec_label"))
        .groupBy("spec_label")
        .agg(
            F.count("*").alias("message_count"),
            F.count_distinct("duong_dan").alias("product_count"),
            F.min("sent_at").alias("first_seen"),
            F.max("sent_at").alias("last_seen"),
        )
        .withColumn("is_picked", F.col("spec_label").isin(*SPEC_LABELS.values()))
    )


def parser_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count absent, parsed and unparsed values per day for each screen and battery attribute."""
    coverage_counts = [
        F.struct(
            F.lit(attribute).alias("attribute"),
            (F.count("*") - F.count(get_spec(source_field))).alias("absent_count"),
            F.count(attribute).alias("parsed_count"),
            (F.count(get_spec(source_field)) - F.count(attribute)).alias(
                "unparsed_count"
            ),
        )
        for attribute, source_field in MEASURE_SOURCES.items()
    ]
    return (
        with_product_attributes(parse_named_records(read_message_log(spark, data_dir)))
        .groupBy(to_utc_date("sent_at").alias("crawl_day"))
        .agg(F.array(*coverage_counts).alias("outcomes"))
        .select("crawl_day", F.inline("outcomes"))
    )
