"""Tests for column expressions on individual strings. Malformed inputs are synthetic."""

import ast
import json
import random

import pytest
from pyspark.sql import functions as F

from phoneshelf.functions import attributes, categories, formats, scores, text

CASES = {
    attributes.brand: {
        "Điện thoại Xiaomi Redmi 12C": "Xiaomi",
        "Điện thoại OPPO A": "Oppo",
        "Bkav B86": "Bphone",
        "Thành Hưng X": "Thành Hưng",
        "\xa0Điện thoại\xa0Acme\xa0One\xa0 Pro": "Acme\xa0One",
        "điện thoại Acme": "điện",
        "": "",
        None: None,
    },
    attributes.says_used: {"iPhone CŨ 99%": True, "cu\u0303": False, None: None},
    attributes.price: {
        "1.650.000 ₫": 1_650_000,
        "4,250,000 ₫": 4,
        "-5.000.000.000": 5_000_000_000,
        "9" * 19: None,
        "Liên hệ": None,
        "١٢٣": None,
    },
    attributes.warranty_months: {
        "BH Thường 12 tháng": 12,
        "30 ngày": 1,
        "30 ngày, 1 đổi 1": 30,
        "6 đến 12": 12,
        "06 đến 12": 6,
        "12 + 12": 24,
        "18 - 3": 18,
        "9" * 10: 0,
        "không": 0,
        None: 0,
    },
    attributes.first_number: {"4.9/5": 4.9, "4,9/5": 4.0, "a-2.": -2.0, "x": None},
    attributes.review_count: {
        "\xa012\n": 12,
        "1.204": None,
        "-3": None,
        "": None,
        None: None,
    },
    attributes.label_ram_gb: {
        "4-64GB": 4.0,
        "8/128/256": 8.0,
        "128GB": None,
        "": None,
        None: None,
    },
    attributes.label_storage_gb: {
        "4-64GB": 64.0,
        "12-1TB": 1024.0,
        "128GB": 128.0,
        "": None,
    },
    attributes.ram_gb: {"8 GB": 8.0, "768 MB": 0.75, "99": 99.0, None: None},
    attributes.storage_gb: {"1 TB": 1024.0, "2GB": 2.0, "256GB": 256.0, "không": None},
    attributes.screen_inches: {
        "6,7 Inches": 6.7,
        "6.71 inches": 6.71,
        "6. inches": 6.0,
        '6"': None,
    },
    attributes.refresh_hz: {
        "120Hz": 120.0,
        "120\xa0Hz": 120.0,
        "1-120 hz, 240Hz": 120.0,
    },
    attributes.brightness_nits: {
        "1.6 nits": 1600.0,
        "500 nits": 500.0,
        "0 nits": 0.0,
        None: None,
    },
    attributes.panel_type: {
        "Super amoled": "AMOLED",
        "LCD như OLED": "OLED",
        "TFT": None,
    },
    attributes.sim_slots: {
        "2 SIM": 2,
        "Nano Kép": 2,
        "Không": 0,
        "1 nano": 1,
        "": 1,
        None: None,
    },
    attributes.battery_type: {
        "li-ion hoặc LI-PO": "Li-Po",
        "Si/C": "Si/C",
        "pin": None,
    },
    attributes.battery_mah: {
        "Li-Po 5000 mAh": 5000.0,
        "5.000 mAh": 5.0,
        "1.2.3mah": 2.3,
    },
    attributes.charging_watts: {
        "sạc nhanh 33W": 33.0,
        "22,5W": 5.0,
        "19.4 Wh": 19.4,
        "5 V": None,
    },
    attributes.megapixels: {"50 MP (rộng), 8.5 mp": [50.0, 8.5], "none": [], None: []},
    attributes.operating_system: {
        "Android 12, MIUI 13": "Android 12",
        "MIUI 13, Android 12": "Android 13",
        "iOS 017.1": "iOS 17",
        "android 00": "Android 0",
        "Android": "Khác",
        "HarmonyOS 4": "Khác",
        None: "Khác",
    },
    categories.base_colour: {
        "đen\xa0nhám": "Đen",
        "Đen/Đỏ": "Đen/đỏ",
        None: "Không",
        " ": None,
    },
    categories.unified_brand: {
        "x9tel": "X9Tel",
        " Thành Hưng": "Thành_Hưng",
        "T&Q": "T&Q",
        "": "",
    },
    scores.clock_ghz: {
        "2x2.5 GHz & 6x2GHz": 17.0,
        "2x1.2.3 GHz": 0.0,
        "2.2 GHz": 0.0,
        None: 0.0,
    },
    scores.camera_score: {"[50.0, 8.0]": 58.5, "[]": 0.0, None: 0.0},
    formats.number_list: {
        "[50.0, 8]": [50.0, 8.0],
        "50.0,8": [50.0, 8.0],
        "[50.0, 8": [],
        None: [],
    },
    text.trim: {"\u2003\xa0a b\n": "a b", "\u200ba": "\u200ba", " ": "", None: None},
}


def apply_to_texts(spark, function, texts):
    df = spark.createDataFrame([(value,) for value in texts], "text string")
    return [row[0] for row in df.select(function(F.col("text"))).collect()]


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_column_function_returns_expected_values(spark, configure, function, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    assert apply_to_texts(spark, function, CASES[function]) == list(
        CASES[function].values()
    )


def test_parses_long_strings_without_truncation(spark):
    assert apply_to_texts(
        spark, attributes.refresh_hz, ["1" * 500_000 + " x 90 Hz"]
    ) == [90.0]
    assert apply_to_texts(spark, scores.camera_total, [",".join(["1"] * 100_000)]) == [
        100_000.0
    ]


def is_strict_json(value):
    try:
        json.loads(value, parse_constant=int)
    except ValueError:
        return False
    return True


def test_is_json_matches_strict_parser_on_fuzzed_input(spark):
    rng = random.Random(4)
    valid_json = json.dumps({"a": [1, -2.5e3, None, True, {"b": 'x"\\\né'}], "c": ""})
    texts = [valid_json, "null", "0", '""', " [] ", "", " "]
    texts += ["NaN", "1,2", "1]", "[1,]", "{'a': 1}", "01"]
    texts += [valid_json[:end] for end in range(len(valid_json))]
    for _ in range(2_000):
        index = rng.randrange(len(valid_json))
        texts.append(
            valid_json[:index] + rng.choice('{}[],:"\\ \t1x') + valid_json[index + 1 :]
        )
    assert apply_to_texts(spark, formats.is_json, texts) == list(
        map(is_strict_json, texts)
    )


def test_nested_list_parsing_and_formatting_match_literal_eval(spark):
    rng = random.Random(5)

    def make_random_item():
        chars = rng.choices(
            "a'\"\\\n\t[], é\xa0\u200b🔥\U000e0001\x00", k=rng.randrange(6)
        )
        return rng.choice(["".join(chars)] * 4 + [None, "None", "null"])

    lists = [
        [
            [make_random_item() for _ in range(rng.randrange(4))]
            for _ in range(rng.randrange(4))
        ]
        for _ in range(500)
    ]
    texts = [
        *map(repr, lists),
        *map(ascii, lists),
        r""" [ ['\101\a\\x41' , ] ,[None,"'"]] """,
    ]
    assert apply_to_texts(spark, formats.nested_list_literal, texts) == list(
        map(ast.literal_eval, texts)
    )

    df = spark.createDataFrame(
        [(value,) for value in lists], "lists array<array<string>>"
    )
    serialized = [
        row[0] for row in df.select(formats.format_nested_list("lists")).collect()
    ]
    assert list(map(ast.literal_eval, serialized)) == lists


def test_nested_list_literal_returns_null_for_invalid_input(spark):
    texts = ["[['a']", "[['a]]", "['a']", "[None]", "[[1]]"]
    texts += ["[['a']] x", "[[,]]", r"[['\x4']]", None]
    assert apply_to_texts(spark, formats.nested_list_literal, texts) == [None] * len(
        texts
    )
