"""Export the listing archive to an object store."""

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from phoneshelf.functions.basics import row_hash
from phoneshelf.operators.shaping import ensure_parallelism
from phoneshelf.sources.csv_folder import read_csv, write_csv
from phoneshelf.sources.tables import read_table
from phoneshelf.sources.workspace import join_path, resolve_output_dir


class ExportMismatchError(RuntimeError):
    """Raised when the exported row count or checksum does not match the source."""


def _control_totals(df: DataFrame) -> list[Column]:
    """Return aggregates for the row count and sum of row hashes, treating empty strings as null."""
    values = [
        F.nullif(name, F.lit("")) if dtype == "string" else name
        for name, dtype in df.dtypes
    ]
    checksum = F.sum(row_hash(values).cast("decimal(20, 0)"))
    return [F.count("*").alias("rows"), checksum.cast("string").alias("checksum")]


def export_and_verify(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as CSV, verify the output and return the rows read back.

    Raises ``ExportMismatchError`` if the control totals differ. The source totals are computed
    during the write, so the source is scanned only once.
    """
    source_totals = Observation()
    write_csv(df.observe(source_totals, *_control_totals(df)), path)
    exported = read_csv(df.sparkSession, path, dict(df.dtypes))
    exported_totals = exported.agg(*_control_totals(exported)).first().asDict()
    if exported_totals != source_totals.get:
        raise ExportMismatchError(
            f"Sent {source_totals.get}, but {path} holds {exported_totals}."
        )
    return exported


def export_listings_to_store(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the archive as CSV to ``raw/listings``, verify it and return the exported rows.

    ``out_dir`` is the store's root: a directory or a URI such as ``s3a://bucket``.
    """
    listings = ensure_parallelism(read_table(spark, data_dir, "phone_listings"))
    path = join_path(resolve_output_dir(spark, out_dir, "store"), "raw", "listings")
    return export_and_verify(listings, path)
