"""Clean product records into typed listings.

Cleaning needs no shuffle or Python workers, and the same functions work in batch and streaming.
Product-level fields are parsed before the variants are exploded, so they are parsed once per
message rather than once per listing.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from phoneshelf.functions import attributes as read
from phoneshelf.plans.messages.records import (
    read_message_log,
    parse_named_records,
    filter_phone_records,
    parse_product_records,
    get_spec,
    variant_rows,
    with_spec_sheet,
)
from phoneshelf.schema import (
    FRONT_CAMERAS,
    LISTING,
    REAR_CAMERAS,
    RECORD_FIELDS,
    VARIANT_FIELDS,
)
from phoneshelf.sources.tables import save_table
from phoneshelf.sources.workspace import join_path, resolve_output_dir

# Columns from ``with_product_attributes`` that are required to build listings.
PRODUCT_COLUMNS = (
    "variants",
    *(name for name in LISTING if name not in VARIANT_FIELDS),
)


def _parse_review_count() -> Column:
    """Parse the review count from a digit string, or as a JSON integer if it has a minus sign."""
    key = RECORD_FIELDS["so_luong_binh_luan"]
    text = F.col("so_luong_binh_luan")
    json_integer = F.from_json(F.col("payload").cast("string"), f"`{key}` bigint")[key]
    return F.when(text.startswith("-"), json_integer).otherwise(read.review_count(text))


def with_product_attributes(records: DataFrame) -> DataFrame:
    """Add the typed listing columns shared by all variants of a product."""
    screen = get_spec("man_hinh")
    battery = get_spec("dung_luong_pin")
    return with_spec_sheet(records).withColumns(
        {
            "hang_dien_thoai": read.brand("ten"),
            "la_dien_thoai_cu": read.says_used("ten")
            | read.says_used("loai_dien_thoai"),
            "thoi_gian_bao_hanh": read.warranty_months("thoi_gian_bao_hanh"),
            "danh_gia": read.first_number("danh_gia"),
            "so_luong_binh_luan": _parse_review_count(),
            "he_dieu_hanh": read.operating_system(get_spec("he_dieu_hanh")),
            "cpu": get_spec("cpu"),
            "thiet_ke": get_spec("thiet_ke"),
            "ram": read.ram_gb(get_spec("ram")),
            "bo_nho_trong": read.storage_gb(get_spec("bo_nho_trong")),
            "kich_thuoc_man_hinh": read.screen_inches(screen),
            "tan_so_quet": read.refresh_hz(screen),
            "do_sang_man_hinh": read.brightness_nits(screen),
            "loai_man_hinh": read.panel_type(screen),
            "so_the_sim": read.sim_slots(get_spec("the_sim")),
            "loai_pin": read.battery_type(battery),
            "dung_luong_pin": read.battery_mah(battery),
            "cong_suat_sac": read.charging_watts(battery),
            REAR_CAMERAS: read.megapixels(get_spec("camera_sau")),
            FRONT_CAMERAS: read.megapixels(get_spec("camera_truoc")),
        }
    )


def products_to_listings(
    products: DataFrame, carry: Sequence[str] = ("msg_offset",)
) -> DataFrame:
    """Explode products into one listing per variant.

    Requires ``PRODUCT_COLUMNS``. Returns the pass-through columns in ``carry``, ``variant_pos``
    and the listing columns.
    """
    variants = variant_rows(products)
    return variants.withColumns(
        {
            "mau_sac": F.nullif("mau_sac", F.lit("")),
            "gia_moi": read.price("gia_moi"),
            "gia_cu": read.price("gia_cu"),
            "ram": F.coalesce("ram", read.label_ram_gb("phien_ban_bo_nho")),
            "bo_nho_trong": F.coalesce(
                "bo_nho_trong", read.label_storage_gb("phien_ban_bo_nho")
            ),
        }
    ).select(*carry, "variant_pos", *LISTING)


def messages_to_listings(
    messages: DataFrame, carry: Sequence[str] = ("msg_offset",)
) -> DataFrame:
    """Convert a batch or stream of messages to typed listings."""
    return products_to_listings(
        with_product_attributes(filter_phone_records(parse_product_records(messages))),
        carry,
    )


def clean_listings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    source: str | None = None,
) -> DataFrame:
    """Replay the full message log and overwrite the ``listings`` table.

    Run this backfill after changing a cleaning rule. ``source`` overrides the log in ``data_dir``
    with another log path or ``kafka://host:port/topic``.
    """
    path = join_path(resolve_output_dir(spark, out_dir, "clean-listings"), "listings")
    return save_table(
        messages_to_listings(read_message_log(spark, data_dir, source)), path
    )


def _read_product_columns(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    products = with_product_attributes(
        parse_named_records(read_message_log(spark, data_dir))
    )
    return products.select("msg_offset", *columns)


def _read_variant_columns(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return messages_to_listings(read_message_log(spark, data_dir)).select(
        "msg_offset", "variant_pos", *columns
    )


def parse_brand_and_used(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each product's brand and whether its name or category marks it as used."""
    return _read_product_columns(spark, data_dir, "hang_dien_thoai", "la_dien_thoai_cu")


def parse_warranty_and_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each product's warranty in months, rating and review count."""
    return _read_product_columns(
        spark, data_dir, "thoi_gian_bao_hanh", "danh_gia", "so_luong_binh_luan"
    )


def parse_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each product's screen size, refresh rate, brightness and panel type."""
    return _read_product_columns(
        spark,
        data_dir,
        "kich_thuoc_man_hinh",
        "tan_so_quet",
        "do_sang_man_hinh",
        "loai_man_hinh",
    )


def parse_battery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each product's battery chemistry (empty if unknown), capacity and charging power."""
    batteries = _read_product_columns(
        spark, data_dir, "loai_pin", "dung_luong_pin", "cong_suat_sac"
    )
    return batteries.fillna({"loai_pin": ""})


def parse_cameras(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each product's rear and front camera resolutions in megapixels."""
    return _read_product_columns(spark, data_dir, REAR_CAMERAS, FRONT_CAMERAS)


def parse_os_and_sim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each product's operating system (including version) and SIM slot count."""
    return _read_product_columns(spark, data_dir, "he_dieu_hanh", "so_the_sim")


def parse_variant_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each variant's current and old price in whole dong."""
    return _read_variant_columns(spark, data_dir, "gia_moi", "gia_cu")


def parse_memory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse variant RAM and storage in GB from the spec sheet, falling back to the memory label."""
    return _read_variant_columns(spark, data_dir, "ram", "bo_nho_trong")
