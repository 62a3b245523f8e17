"""Numeric features for a listing's CPU, operating system, battery chemistry and cameras."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from phoneshelf.functions.basics import ColumnOrName, bind, map_lookup
from phoneshelf.functions.formats import list_sum, number_list
from phoneshelf.functions.text import (
    WHITESPACE,
    extract_first_match,
    extract_all_matches,
)

# Battery chemistries ranked from oldest to newest.
BATTERY_RANKS = {"Li-Ion": 1.0, "Li-Po": 2.0, "Si/C": 3.0}
ANDROID_BONUS = 0.5


def extract_os_version(system: ColumnOrName, family: str) -> Column:
    """Extract the version n from an OS name of the form ``<family> n``, or return null."""
    return extract_first_match(system, rf"\A{family} ([0-9]+)\z", 1).cast("double")


def system_score(system: ColumnOrName) -> Column:
    """Return the OS version, adding 0.5 for Android to distinguish it from the same iOS version."""
    android = extract_os_version(system, "Android")
    ios = extract_os_version(system, "iOS")
    return F.coalesce(android + ANDROID_BONUS, ios)


def process_nm(cpu: ColumnOrName) -> Column:
    """Extract the process node in nm from a CPU description such as ``Dimensity 700 (7 nm)``."""
    return extract_first_match(cpu, rf"\(([0-9]++){WHITESPACE}*+nm\)", 1).cast("double")


def clock_ghz(cpu: ColumnOrName) -> Column:
    """Sum the clock speeds of all cores from terms like ``4x2.8 GHz``, defaulting to 0."""
    terms = extract_all_matches(
        cpu, rf"(?<![0-9])([0-9]++x(?:[0-9]++\.?[0-9]*+|\.[0-9]++)){WHITESPACE}*+GHz", 1
    )

    def add_term(acc: Column, term: Column) -> Column:
        cores = F.substring_index(term, "x", 1)
        speed = F.substring_index(term, "x", -1)
        return acc + cores.cast("double") * speed.cast("double")

    return F.coalesce(F.aggregate(terms, F.lit(0.0), add_term), F.lit(0.0))


def battery_score(battery_type: ColumnOrName) -> Column:
    """Return the rank of a battery chemistry, or null if it is unknown."""
    return map_lookup(battery_type, BATTERY_RANKS)


def camera_total(cameras: ColumnOrName) -> Column:
    """Sum the megapixels in a serialised list of camera resolutions."""
    return list_sum(number_list(cameras))


def camera_score(cameras: ColumnOrName) -> Column:
    """Return ``camera_total`` plus 1 / camera count, favouring fewer cameras for equal totals."""

    def compute_score(resolutions: Column) -> Column:
        return F.coalesce(
            list_sum(resolutions) + F.try_divide(F.lit(1), F.size(resolutions)),
            F.lit(0.0),
        )

    return bind(number_list(cameras), compute_score)
