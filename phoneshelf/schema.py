"""Schemas for the input tables, product records and listings."""

from collections.abc import Mapping

Columns = Mapping[str, str]

# One row per product crawl, colour and memory variant. Prices are in dong.
LISTING: Columns = {
    "ten": "string",  # product name
    "loai_dien_thoai": "string",  # shop category
    "thoi_gian_bao_hanh": "int",  # warranty, months
    "danh_gia": "double",  # rating
    "so_luong_binh_luan": "bigint",  # number of reviews and questions
    "duong_dan": "string",  # product URL
    "mau_sac": "string",  # colour
    "gia_moi": "bigint",  # price
    "gia_cu": "bigint",  # old price
    "he_dieu_hanh": "string",  # operating system
    "cpu": "string",  # chip description
    "ram": "double",  # GB
    "bo_nho_trong": "double",  # storage, GB
    "dung_luong_pin": "double",  # battery, mAh
    "thiet_ke": "string",  # design description
    "hang_dien_thoai": "string",  # brand
    "la_dien_thoai_cu": "boolean",  # used phone
    "kich_thuoc_man_hinh": "double",  # screen size, inches
    "tan_so_quet": "double",  # refresh rate, Hz
    "do_sang_man_hinh": "double",  # brightness, nits
    "loai_man_hinh": "string",  # panel type
    "so_the_sim": "int",  # SIM slots
    "loai_pin": "string",  # battery chemistry
    "cong_suat_sac": "double",  # charging power, W
    "do_phan_giai_cam_sau": "array<double>",  # rear cameras, megapixels
    "do_phan_giai_cam_truoc": "array<double>",  # front cameras, megapixels
}
REAR_CAMERAS = "do_phan_giai_cam_sau"
FRONT_CAMERAS = "do_phan_giai_cam_truoc"
NUMERIC_COLUMNS = [
    name for name, dtype in LISTING.items() if dtype in ("int", "bigint", "double")
]

# Column name -> source field name in the crawler's messages and CSV headers.
RECORD_FIELDS = {
    "ten": "Tên sản phẩm",
    "loai_dien_thoai": "Loại điện thoại",
    "variants": "Màu sắc - Phiên bản bộ nhớ - Giá tương ứng",
    "thoi_gian_bao_hanh": "Thời gian bảo hành",
    "thong_so_ky_thuat": "Thông số kỹ thuật",
    "danh_gia": "Đánh giá",
    "so_luong_binh_luan": "Số lượt đánh giá và hỏi đáp",
    "duong_dan": "Đường dẫn",
}

# Positional string fields of each ``variants`` element: colour, memory label, price, old price.
VARIANT_FIELDS = ("mau_sac", "phien_ban_bo_nho", "gia_moi", "gia_cu")

# Column name -> label in the shop's spec sheet.
SPEC_LABELS = {
    "man_hinh": "Màn hình:",
    "he_dieu_hanh": "Hệ điều hành:",
    "camera_sau": "Camera sau:",
    "camera_truoc": "Camera trước:",
    "cpu": "CPU:",
    "ram": "RAM:",
    "bo_nho_trong": "Bộ nhớ trong:",
    "the_sim": "Thẻ SIM:",
    "dung_luong_pin": "Dung lượng pin:",
    "thiet_ke": "Thiết kế:",
}

MESSAGE: Columns = {
    "msg_offset": "bigint",
    "sent_at": "timestamp",
    "msg_key": "binary",
    "payload": "binary",
}
DELIVERED_FILE: Columns = {
    "file_id": "bigint",
    "file_path": "string",
    "content": "binary",
}

TABLES: Mapping[str, Columns] = {
    "phone_messages": MESSAGE,
    "phone_listings": {
        "row_id": "bigint",
        **LISTING,
        REAR_CAMERAS: "string",
        FRONT_CAMERAS: "string",
    },
    "catalog_pages": {
        "snapshot_id": "bigint",
        "fetched_at": "timestamp",
        "url": "string",
        "more_presses": "int",
        "html": "string",
    },
    "product_pages": {
        "fetch_id": "bigint",
        "fetched_at": "timestamp",
        "url": "string",
        "html": "string",
    },
    "option_views": {
        "view_id": "bigint",
        "fetch_id": "bigint",
        "colour_pos": "int",
        "storage_pos": "int",
        "viewed_at": "timestamp",
        "html": "string",
    },
    "crawl_files": DELIVERED_FILE,
    "listing_files": DELIVERED_FILE,
    "shopper_profiles": {
        "shopper_id": "bigint",
        "max_price": "bigint",
        "brand": "string",
        "os_family": "string",
        "min_ram": "double",
        "min_storage": "double",
        "min_battery": "double",
        "accepts_used": "boolean",
    },
    "shopper_choices": {
        "choice_id": "bigint",
        "chosen_at": "timestamp",
        "shopper_id": "bigint",
        "duong_dan": "string",
        "kind": "string",
    },
}


def to_ddl(columns: Columns) -> str:
    """Format the columns as a DDL schema string for Spark readers and ``CREATE TABLE``."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())
