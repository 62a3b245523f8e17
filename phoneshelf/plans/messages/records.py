"""Parse messages into product records and filter them to phones."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from phoneshelf.functions.basics import bind
from phoneshelf.functions.formats import parse_json_value
from phoneshelf.operators.shaping import ensure_parallelism, with_column_once
from phoneshelf.schema import RECORD_FIELDS, SPEC_LABELS, VARIANT_FIELDS
from phoneshelf.sources.topic import Topic, get_message_topic

# The shop lists these among its phones, but they are a car, watches and game consoles.
EXCLUDED_NAMES = ("Điện thoại Xiaomi SU7 (Ô tô điện chạy 800km/1 lần sạc)",)
EXCLUDED_CATEGORIES = ("Apple Watch", "Máy Chơi Game PC")

TEXT_FIELDS = tuple(name for name in RECORD_FIELDS if name != "variants")
_VARIANTS_TYPE = "array<array<string>>"


def read_message_log(
    spark: SparkSession, data_dir: str, source: str | Topic | None = None
) -> DataFrame:
    """Read all messages from the earliest offset, partitioned so parsing uses every core."""
    return ensure_parallelism(get_message_topic(data_dir, source).read(spark))


def _string_struct_ddl(keys: Iterable[str], *extra_fields: str) -> str:
    return (
        "struct<"
        + ", ".join([*(f"`{key}`: string" for key in keys), *extra_fields])
        + ">"
    )


def _parse_payload(payload: Column, fields: Sequence[str]) -> Column:
    keys = [RECORD_FIELDS[name] for name in fields if name != "variants"]
    text_record = parse_json_value(payload, _string_struct_ddl(keys)).value
    if "variants" not in fields:
        return text_record
    # A payload is reparsed without its variants only if parsing with the full schema fails.
    variants_field = f"`{RECORD_FIELDS['variants']}`"
    full_record = parse_json_value(
        payload, _string_struct_ddl(keys, f"{variants_field}: {_VARIANTS_TYPE}")
    ).value
    null_variants = F.lit(None).cast(_VARIANTS_TYPE)
    return F.coalesce(
        full_record,
        bind(
            text_record, lambda record: record.withField(variants_field, null_variants)
        ),
    )


def parse_product_records(
    messages: DataFrame, fields: Sequence[str] = tuple(RECORD_FIELDS)
) -> DataFrame:
    """Parse ``fields`` from each message payload into columns and add an ``is_object`` flag.

    All fields are null if the payload is not a single complete JSON object. Requesting fewer
    fields lets the parser skip the rest.
    """
    parsed = with_column_once(
        messages, "record", _parse_payload(F.col("payload").cast("string"), fields)
    )
    record = F.col("record")
    return parsed.select(
        *messages.columns,
        record.isNotNull().alias("is_object"),
        *(record[RECORD_FIELDS[name]].alias(name) for name in fields),
    )


def serialize_record() -> Column:
    """Serialize a row's product record fields to a single-line UTF-8 JSON payload."""
    record = F.struct(*(F.col(name).alias(key) for name, key in RECORD_FIELDS.items()))
    return (
        F.to_json(record, {"ignoreNullFields": "false"}).cast("binary").alias("payload")
    )


def parse_named_records(messages: DataFrame) -> DataFrame:
    """Parse the text fields and keep records with a non-null product name."""
    return parse_product_records(messages, TEXT_FIELDS).filter(F.isnotnull("ten"))


def rejection_reason() -> Column:
    """Return the rejection reason for a ``parse_product_records`` row, or null if it is valid."""
    product_name = F.col("ten")
    category = F.col("loai_dien_thoai")
    return (
        F.when(F.coalesce(F.length("payload"), F.lit(0)) == 0, "no_payload")
        .when(~F.col("is_object"), "malformed")
        .when(F.coalesce(*TEXT_FIELDS).isNull() & F.isnull("variants"), "foreign")
        .when(product_name.isNull() | category.isNull(), "incomplete")
        .when(
            product_name.isin(*EXCLUDED_NAMES) | category.isin(*EXCLUDED_CATEGORIES),
            "excluded",
        )
        .when(F.coalesce(F.array_size("variants"), F.lit(0)) == 0, "no_variants")
    )


def filter_phone_records(records: DataFrame) -> DataFrame:
    """Keep records that describe a phone with at least one variant."""
    return records.filter(rejection_reason().isNull())


def variant_rows(records: DataFrame) -> DataFrame:
    """Explode records into one row per variant, with ``variant_pos`` and its four string fields."""
    variant_columns = {
        name: F.get("variant", index) for index, name in enumerate(VARIANT_FIELDS)
    }
    exploded = records.select(
        "*", F.posexplode("variants").alias("variant_pos", "variant")
    )
    return exploded.withColumns(variant_columns).drop("variants", "variant")


def with_spec_sheet(records: DataFrame) -> DataFrame:
    """Parse each record's spec sheet JSON into the ``sheet`` struct used by ``get_spec``."""
    sheet = parse_json_value(
        F.col("thong_so_ky_thuat"), _string_struct_ddl(SPEC_LABELS.values())
    )
    return records.withColumn("sheet", sheet.value)


def get_spec(name: str) -> Column:
    """Return a known spec field as a string from the struct added by ``with_spec_sheet``."""
    return F.col(f"sheet.`{SPEC_LABELS[name]}`")


def parse_product_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every message into the eight product record fields; malformed input yields nulls."""
    return parse_product_records(read_message_log(spark, data_dir)).select(
        "msg_offset", *RECORD_FIELDS
    )


def explode_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per colour and memory variant of each phone, with raw string values."""
    variants = variant_rows(
        filter_phone_records(parse_product_records(read_message_log(spark, data_dir)))
    )
    return variants.select(
        "msg_offset", "variant_pos", "ten", "duong_dan", *VARIANT_FIELDS
    )


def pick_spec_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the ten known fields from each product's spec sheet as raw strings."""
    records = with_spec_sheet(parse_named_records(read_message_log(spark, data_dir)))
    return records.select(
        "msg_offset", *(get_spec(name).alias(name) for name in SPEC_LABELS)
    )
