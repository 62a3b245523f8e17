"""Build the listing archive from messages or delivered files for downstream analysis."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from phoneshelf.plans.messages.cleaning import messages_to_listings
from phoneshelf.plans.messages.records import read_message_log
from phoneshelf.plans.storage.deliveries import read_listing_csv
from phoneshelf.schema import FRONT_CAMERAS, REAR_CAMERAS, TABLES
from phoneshelf.sources.tables import save_table, table_path
from phoneshelf.sources.workspace import resolve_output_dir


def _format_number_list(column: str) -> Column:
    """Format an array as ``[50.0,8.0]``, avoiding scientific notation, which readers reject."""

    def format_decimal(number: Column) -> Column:
        text = number.cast("string")
        return F.when(text.contains("E"), F.format_string("%.20f", number)).otherwise(
            text
        )

    return F.concat(
        F.lit("["), F.array_join(F.transform(column, format_decimal), ","), F.lit("]")
    )


def save_archive(listings: DataFrame, out_dir: str) -> DataFrame:
    """Add row IDs to typed listings from messages or files and save them as ``phone_listings``."""
    camera_columns = {
        name: _format_number_list(name) for name in (REAR_CAMERAS, FRONT_CAMERAS)
    }
    with_ids = listings.withColumns(
        {"row_id": F.monotonically_increasing_id(), **camera_columns}
    )
    archive = with_ids.select(*TABLES["phone_listings"])
    return save_table(archive, table_path(out_dir, "phone_listings"))


def build_listing_archive(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_dir: str | None = None,
) -> DataFrame:
    """Clean the full message log and overwrite the ``phone_listings`` table.

    If ``files_dir`` is set, listings are read from its processed CSV files instead. ``out_dir``
    can then be used as the ``data_dir`` of the exploration, market and pricing jobs.
    """
    out_dir = resolve_output_dir(spark, out_dir, "archive")
    if files_dir:
        return save_archive(
            read_listing_csv(spark, data_dir, out_dir, files_dir), out_dir
        )
    return save_archive(
        messages_to_listings(read_message_log(spark, data_dir)), out_dir
    )
