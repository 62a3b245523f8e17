"""Small tables of edge-case rows. All data, including malformed text, is synthetic test data."""

import random

from tests.support import append_rows, make_listing, make_message, make_payload

_NAMES = [
    "Điện thoại\xa0OPPO A",
    "xBkav\xa0 B",
    "Thành Hưng CŨ",
    "Điện thoại ",
    "a\tb c",
]
_WARRANTIES = ["30 ngày", "30 + 1", "6 đến 12", "06-12", "12+12", "9" * 12, None]
_MALFORMED_SPEC_SHEETS = [None, "[]", {"Nested:": "4"}, '{"RAM:": "4', '{"RAM:": "4"}x']
_SPEC_SHEETS = [
    {},
    {
        "man_hinh": "P-oled, 6,7\xa0Inches, 120\xa0Hz, 1.600 nits",
        "he_dieu_hanh": "MIUI 013, Android 12",
        "camera_sau": "12,5 MP\n8mp, 8 Mp",
        "ram": "768 MB",
        "bo_nho_trong": "1 TB",
        "the_sim": "Khay KÉP",
        "dung_luong_pin": "li-ion, Li-Po 5.000 mAh, 19.4 Wh",
        "thiet_ke": ' "quoted", back\\slash\r\nnext line ',
        "cpu": "",
    },
    {
        "man_hinh": "TFT 6. inches 1,200 nits",
        "he_dieu_hanh": "iOS",
        "the_sim": "Không",
        "ram": 8,
    },
    {
        "man_hinh": "",
        "dung_luong_pin": "22,5W",
        "the_sim": "",
        "cpu": None,
        "ram:": "4GB",
    },
]
_VARIANTS = [
    [
        ["", "12-1TB", "Từ 4.250.000 đ", "4,250,000 ₫"],
        [" Đỏ ", "3", "5.000.000.000", "9" * 20],
    ],
    [None, [], ["Xanh"], [None, "6/128GB/256GB", "Liên hệ"], ["Xanh"]],
    [["Đen", "64GB", "1.000", "2.000"], ["Đen", "64GB", "3.000", "2.000"]],
    [["Đen", "64GB", "2.000", "2.000"]],
    [["Đen", "64GB", "hết hàng", ""]],
]
_INVALID_PAYLOADS = [
    None,
    b"",
    b"ping",
    b"null",
    b"{}",
    b'"data"',
    b'{"product_name": "Acme"}',
    make_payload()[:-9],
    make_payload() + b" trailing",
    make_payload() + make_payload(),
    b'1,2],"x":[3',
    make_payload() + b',{}],"x":[1',
    make_payload() + b',null],"closed":true} trailing',
    make_payload() + b',null],"x":null}} trailing',
    b'1]},"items":{"x":[' + make_payload(),
    make_payload() + b"," + make_payload(),
    b"[" + make_payload() + b"]",
    make_payload().replace(b'"', b"'"),
    make_payload(ten=None),
    make_payload(loai_dien_thoai=None),
    make_payload(loai_dien_thoai=None, ten="Acme CŨ"),
    make_payload(loai_dien_thoai="Apple Watch"),
    make_payload(ten="Điện thoại Xiaomi SU7 (Ô tô điện chạy 800km/1 lần sạc)"),
    make_payload(variants=[]),
    make_payload(variants=None),
    make_payload(variants='[["text that holds a list"]]'),
    make_payload(variants=[["Đen"], "loose"]),
    make_payload(variants=[{"color": "Đen"}]),
]


def make_edge_case_messages() -> list[dict]:
    """Build messages with every invalid payload, plus valid ones with a third on one product URL."""
    rng = random.Random(1)
    choose = rng.choice
    valid_payloads = [
        make_payload(
            choose(_SPEC_SHEETS),
            ten=choose(_NAMES),
            loai_dien_thoai=choose(["Máy cũ", "Máy cu\u0303", "apple watch", ""]),
            variants=choose(_VARIANTS),
            thoi_gian_bao_hanh=choose(_WARRANTIES),
            danh_gia=choose(["4,9/5", "-1.5", "chưa có", None]),
            so_luong_binh_luan=choose(
                [12, -3, "-3", "\xa0045 ", "1.204", 2.5, "9" * 20, None]
            ),
            duong_dan=choose(["https://shop.example/hot"] * 2 + ["u", "U", "", None]),
        )
        for _ in range(120)
    ]
    malformed_spec_payloads = [
        make_payload(thong_so_ky_thuat=text) for text in _MALFORMED_SPEC_SHEETS
    ]
    payloads = (
        _INVALID_PAYLOADS * 2
        + valid_payloads
        + valid_payloads[:20]
        + malformed_spec_payloads
    )
    rng.shuffle(payloads)
    return [
        make_message(
            3 * i,
            payload,
            hours=rng.randrange(60),
            key=choose([None, b"", "khoá".encode()]),
        )
        for i, payload in enumerate(payloads)
    ]


_CAMERA_LISTS = [
    "[50.0, 8.0]",
    "50.0,8.0",
    " [ 12 ]\xa0",
    "[50.0, 8.0",
    "[]",
    "1,",
    None,
]
_LISTING_VALUES = {
    "ten": ["Acme cũ", "Acme Cũ", "Acme cu\u0303", "Zed 🔥", "\uff5e", "", None],
    "loai_dien_thoai": ["Acme", None],
    "thoi_gian_bao_hanh": [0, 1, 12, 24],
    "danh_gia": [1.0, 4.5, 5.0, 5.0, None],
    "so_luong_binh_luan": [0, 3, 3, 8, 900, None],
    "duong_dan": [*(f"u{number}" for number in range(12)), "U1", None],
    "mau_sac": ["đen\xa0nhám", " ĐEN", "Đen/Đỏ", " ", "", None],
    "gia_moi": [
        0,
        6_999_999,
        7_000_000,
        7_100_000,
        8_000_000,
        15_000_000,
        5_000_000_000,
        None,
    ],
    "gia_cu": [0, 7_000_000, 9_000_000, None],
    "he_dieu_hanh": [
        "Android 13",
        "Android 9",
        "iOS 17",
        "android 13",
        "Khác",
        " ",
        "iOS\xa016 x",
    ],
    "cpu": [
        "Exynos, Snapdragon (4\xa0nm) 1x3.2 GHz & 4x2.8GHz & 2x1..5 GHz",
        "Apple A9 (0 nm) 2x2. GHz",
        "dimensity (7nm) 8x.5 ghz",
        "Dimensity",
        None,
    ],
    "ram": [0.5, 4.0, 8.0, 8.0, None],
    "bo_nho_trong": [64.0, 128.0, 1024.0, None],
    "dung_luong_pin": [5.0, *map(float, range(4000, 5300, 100)), None],
    "thiet_ke": [
        'A + b,c\r\n"D"\\, \xa0e\n',
        "a, + B",
        "A, + b",
        "lone\rreturn",
        "#x",
        "",
        None,
    ],
    "hang_dien_thoai": ["x9tel"] * 9
    + ["X9TEL ", "Thành Hưng", "other", "e-Nuvo", "", None],
    "la_dien_thoai_cu": [False, True],
    "kich_thuoc_man_hinh": [6.5, 6.5, 6.5, None],
    "tan_so_quet": [60.0, 90.0, 120.0, None],
    "do_sang_man_hinh": [None],
    "loai_man_hinh": ["OLED", "OLED", "oled", "LCD", None],
    "so_the_sim": [1, 2, 2, None],
    "loai_pin": ["Li-Po", "Li-Ion", "Si/C", "li-po", None],
    "cong_suat_sac": [18.0, 22.5, 33.0, None],
    "do_phan_giai_cam_sau": _CAMERA_LISTS,
    "do_phan_giai_cam_truoc": ["16.0", "[[8]]", "-1", "", None],
}


def make_edge_case_listings() -> list[dict]:
    """Build listings with skewed and rare brands, duplicates, and constant and all-null columns."""
    rng = random.Random(2)
    rows = [
        {name: rng.choice(values) for name, values in _LISTING_VALUES.items()}
        for _ in range(397)
    ]
    rows += [
        row | {"hang_dien_thoai": f"Rare{i % 9}"} for i, row in enumerate(rows[:30])
    ]
    rows += rows[:40] + [rows[0]] * 200
    rng.shuffle(rows)
    return [make_listing(7 * i, **row) for i, row in enumerate(rows)]


def make_edge_case_shoppers() -> list[dict]:
    """Build shopper profiles with missing or unsatisfiable preferences and mixed-case brands."""
    choose = random.Random(3).choice
    return [{"shopper_id": -1}, {"shopper_id": -2}] + [
        {
            "shopper_id": shopper_id,
            "max_price": choose([0, 7_000_000, 7_000_001, 20_000_000, None]),
            "brand": choose(["X9tel ", "thành hưng", "nobody", "", None, None]),
            "os_family": choose(["ANDROID", "ios", None, None]),
            "min_ram": choose([0.0, 4.0, 99.0, None, None]),
            "min_storage": choose([128.0, None]),
            "min_battery": choose([4550.0, 5000.0, None]),
            "accepts_used": choose([True, False, None]),
        }
        for shopper_id in range(150)
    ]


def make_edge_case_choices() -> list[dict]:
    """Build choices with null and unknown shopper IDs, unknown products and one hot product."""
    choose = random.Random(4).choice
    urls = [*_LISTING_VALUES["duong_dan"], "u1 ", "", "gone", *["u0"] * 8]
    choices = [
        {
            "choice_id": n,
            "shopper_id": choose([None, *range(100, 170)]),
            "duong_dan": choose(urls),
        }
        for n in range(300)
    ]
    return choices + choices[:20]


def write_edge_case_tables(data_dir) -> str:
    append_rows(data_dir, "phone_messages", make_edge_case_messages())
    append_rows(data_dir, "shopper_profiles", make_edge_case_shoppers())
    append_rows(data_dir, "shopper_choices", make_edge_case_choices())
    listings = make_edge_case_listings()
    for part in range(3):
        append_rows(data_dir, "phone_listings", listings[part::3])
    return str(data_dir)
