"""Rules that map a listing's free text and prices to reporting categories."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from phoneshelf.functions.basics import ColumnOrName
from phoneshelf.functions.text import classify, title_case, trim, upper_first, word

NO_COLOUR = "Không có"
OTHER = "Other"

# CPU description pattern -> CPU family; the first matching pattern wins.
CPU_FAMILIES = {
    "Snapdragon": "Qualcomm Snapdragon",
    "Dimensity": "MediaTek Dimensity",
    "Apple A": "Apple A-Series",
    "Exynos": "Exynos",
}

# Inclusive lower bounds of the mid-range and premium segments, in VND.
MID_RANGE_MIN_PRICE = 7_000_000
PREMIUM_MIN_PRICE = 15_000_000

# Phrase delimiters in a design description, in addition to ", ".
DESIGN_SEPARATORS = r" \+ |\r?\n"


def base_colour(colour: ColumnOrName) -> Column:
    """Return the capitalised first word of a colour name, or null for blank text."""
    return upper_first(F.lower(word(F.coalesce(colour, F.lit(NO_COLOUR)), 0)))


def unified_brand(brand: ColumnOrName) -> Column:
    """Normalise a brand name to title case, replacing spaces with underscores."""
    return title_case(F.translate(trim(brand), " ", "_"))


def classify_cpu_family(cpu: ColumnOrName) -> Column:
    """Map a CPU description to one of ``CPU_FAMILIES``, defaulting to ``Other``."""
    return F.coalesce(classify(cpu, CPU_FAMILIES), F.lit(OTHER))


def classify_price_segment(price: Column) -> Column:
    """Bucket a price into ``budget``, ``mid`` or ``premium``."""
    return (
        F.when(price < MID_RANGE_MIN_PRICE, "budget")
        .when(price < PREMIUM_MIN_PRICE, "mid")
        .when(price >= PREMIUM_MIN_PRICE, "premium")
    )


def split_design_phrases(design: ColumnOrName) -> Column:
    """Split a design description into phrases without normalising them."""
    return F.split(F.regexp_replace(design, DESIGN_SEPARATORS, ", "), ", ")
