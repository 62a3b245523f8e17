"""Parsers that extract typed attributes from the shop's free text.

Parsers never raise on malformed text; they return null or the documented default.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from phoneshelf.functions.basics import ColumnOrName, bind, map_lookup
from phoneshelf.functions.text import (
    WHITESPACE,
    classify,
    extract_first_match,
    extract_all_matches,
    trim,
)

NUMBER = r"[0-9]++(?:\.[0-9]++)?"
_SIGNED_NUMBER = f"-?{NUMBER}"
_DIGITS = "[0-9]+"
_BINARY_UNIT_FACTOR = 1024  # MB per GB, GB per TB

# Shop-specific vocabulary. Mapping keys are regex patterns; the first matching pattern wins.
NAME_PREFIX = "Điện thoại"
BRAND_ALIASES = {"^OPPO$": "Oppo", "Bkav": "Bphone", "^Thành$": "Thành Hưng"}
USED_KEYWORD = "cũ"
PANEL_TYPES = {"(?i)amoled": "AMOLED", "(?i)oled": "OLED", "(?i)lcd": "LCD"}
BATTERY_TYPES = {"(?i)li-po": "Li-Po", "(?i)li-ion": "Li-Ion", "(?i)si/c": "Si/C"}
SIM_SLOTS = {"(?iu)2|dual|kép": 2, "(?iu)không": 0, "^": 1}
OS_FAMILIES = {"(?i)android": "Android", "(?i)ios": "iOS"}
OTHER_OS = "Khác"

# Leading numbers in warranty text -> months: 30 days, "6 to 12 months", "12 + 12 months".
WARRANTY_SPECIAL_CASES = {"30": 1, "6 12": 12, "12 12": 24}


def first_number(text: ColumnOrName) -> Column:
    """Extract the first number. Parsing stops at a comma, so ``4,9/5`` returns 4."""
    return extract_first_match(text, _SIGNED_NUMBER).cast("double")


def _extract_quantities(text: ColumnOrName, unit: str, number: str = NUMBER) -> Column:
    """Extract all numbers followed by ``unit``, as strings."""
    return extract_all_matches(text, f"(?i)(?<![0-9])({number}){WHITESPACE}*+{unit}", 1)


def _extract_quantity(text: ColumnOrName, unit: str) -> Column:
    return F.get(_extract_quantities(text, unit), 0).cast("double")


def _scale_if_below(number: Column, threshold: int, factor: int) -> Column:
    return number * F.when(number < threshold, factor).otherwise(1)


def brand(name: ColumnOrName) -> Column:
    """Extract the brand from the first word of a product name and normalise known aliases."""
    first_word = trim(
        F.substring_index(trim(F.replace(name, F.lit(NAME_PREFIX))), " ", 1)
    )
    return bind(
        first_word, lambda word: F.coalesce(classify(word, BRAND_ALIASES), word)
    )


def says_used(text: ColumnOrName) -> Column:
    """Return whether a name or category indicates a used phone."""
    return F.rlike(text, F.lit(f"(?iu){USED_KEYWORD}"))


def price(text: ColumnOrName) -> Column:
    """Parse a displayed price as integer VND, treating ``.`` as the thousands separator."""
    return extract_first_match(F.replace(text, F.lit(".")), _DIGITS).try_cast("bigint")


def warranty_months(text: ColumnOrName) -> Column:
    """Parse the warranty length in months, defaulting to 0."""
    numbers = extract_all_matches(text, _DIGITS)
    special_case = map_lookup(
        F.array_join(F.slice(numbers, 1, 2), " "), WARRANTY_SPECIAL_CASES
    )
    return F.coalesce(special_case, F.get(numbers, 0).try_cast("int"), F.lit(0))


def review_count(text: ColumnOrName) -> Column:
    """Parse a review count; the trimmed text must contain only digits."""
    return extract_first_match(trim(text), rf"\A{_DIGITS}\z").try_cast("bigint")


def ram_gb(text: ColumnOrName) -> Column:
    """Parse RAM in GB from a spec sheet entry; values of 100 or more are assumed to be MB."""
    size = first_number(text)
    return F.when(size >= 100, size / _BINARY_UNIT_FACTOR).otherwise(size)


def storage_gb(text: ColumnOrName) -> Column:
    """Parse storage in GB from a spec sheet entry; values below 2 are assumed to be TB."""
    return _scale_if_below(first_number(text), 2, _BINARY_UNIT_FACTOR)


def label_ram_gb(label: ColumnOrName) -> Column:
    """Parse RAM in GB from a label like ``6-128GB``; null if the label has only one number."""
    return extract_first_match(label, rf"\A\D*+({NUMBER})\D++\d", 1).cast("double")


def label_storage_gb(label: ColumnOrName) -> Column:
    """Parse storage in GB from a label like ``6-128GB`` or ``1TB``; values below 4 mean TB."""
    size = extract_first_match(label, rf"(?:{NUMBER}\D++)?({NUMBER})", 1).cast("double")
    return _scale_if_below(size, 4, _BINARY_UNIT_FACTOR)


def screen_inches(text: ColumnOrName) -> Column:
    """Extract the screen size in inches, accepting ``.`` or ``,`` as the decimal separator."""
    inches = F.get(_extract_quantities(text, "inches", number="[0-9]++[.,]?[0-9]*+"), 0)
    return F.translate(inches, ",", ".").cast("double")


def refresh_hz(text: ColumnOrName) -> Column:
    """Extract the screen refresh rate in Hz."""
    return _extract_quantity(text, "hz")


def brightness_nits(text: ColumnOrName) -> Column:
    """Extract screen brightness in nits; in values below 50, ``.`` is a thousands separator."""
    return _scale_if_below(_extract_quantity(text, "nits"), 50, 1000)


def panel_type(text: ColumnOrName) -> Column:
    """Classify the display panel as AMOLED, OLED or LCD."""
    return classify(text, PANEL_TYPES)


def battery_type(text: ColumnOrName) -> Column:
    """Classify the battery chemistry as Li-Po, Li-Ion or Si/C."""
    return classify(text, BATTERY_TYPES)


def battery_mah(text: ColumnOrName) -> Column:
    """Extract the battery capacity in mAh."""
    return _extract_quantity(text, "mah")


def charging_watts(text: ColumnOrName) -> Column:
    """Extract the first charging wattage from a battery description."""
    return _extract_quantity(text, "w")


def megapixels(text: ColumnOrName) -> Column:
    """Extract all camera resolutions in megapixels, or an empty array if there are none."""
    return F.coalesce(_extract_quantities(text, "mp"), F.array()).cast("array<double>")


def sim_slots(text: ColumnOrName) -> Column:
    """Parse the SIM slot count, defaulting to 1 unless the text indicates dual SIM or no SIM."""
    return classify(text, SIM_SLOTS)


def operating_system(text: ColumnOrName) -> Column:
    """Return ``Android n`` or ``iOS n``, where n is the first number found, else ``OTHER_OS``."""
    version = extract_first_match(text, f"0*({_DIGITS})", 1)
    os_name = F.concat(classify(text, OS_FAMILIES), F.lit(" "), version)
    return F.coalesce(os_name, F.lit(OTHER_OS))
