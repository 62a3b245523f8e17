"""Read and deduplicate the listing archive for exploratory analysis."""

from pyspark.sql import DataFrame, SparkSession

from phoneshelf.functions.formats import number_list
from phoneshelf.functions.scores import camera_total
from phoneshelf.operators.dedupe import (
    deduplicate_keep_first,
    deduplicate_by_fingerprint,
)
from phoneshelf.operators.profile import size_check
from phoneshelf.operators.readings import Readings
from phoneshelf.schema import FRONT_CAMERAS, LISTING, REAR_CAMERAS
from phoneshelf.sources.tables import read_table

# Minimum archive size for meaningful analysis.
MIN_ROWS = 1_000
MIN_COLUMNS = 10

CAMERA_TOTALS = {"rear_total": REAR_CAMERAS, "front_total": FRONT_CAMERAS}


def read_distinct_listings(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Deduplicate listings on all columns but ``row_id``, returning ``columns`` and ``copies``."""
    listings = read_table(spark, data_dir, "phone_listings").drop("row_id")
    return deduplicate_by_fingerprint(listings, columns)


def archive_size(distinct: DataFrame, tally: DataFrame | None = None) -> DataFrame:
    """Check the archive's size using its distinct listings and their ``copies`` counts."""
    return size_check(distinct, len(LISTING), MIN_ROWS, MIN_COLUMNS, tally)


def dataset_size_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the archive is large enough to analyse, and its duplicate row count."""
    return archive_size(read_distinct_listings(spark, data_dir))


def dedupe_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate listings, keeping the first ``row_id`` and counting occurrences in ``copies``."""
    return deduplicate_keep_first(
        read_table(spark, data_dir, "phone_listings"), "row_id"
    )


def camera_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each listing's rear and front camera specs into numeric arrays and their sums."""
    listings = read_table(spark, data_dir, "phone_listings")
    parsers = {
        REAR_CAMERAS: {"rear_list": number_list, "rear_total": camera_total},
        FRONT_CAMERAS: {"front_list": number_list, "front_total": camera_total},
    }
    parsed = Readings.from_rows(listings, parsers).add_to(listings)
    return parsed.select("row_id", "rear_list", "front_list", *CAMERA_TOTALS)
