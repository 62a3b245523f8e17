"""Read and write Parquet tables for job inputs and outputs."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from phoneshelf.concurrency import side_by_side
from phoneshelf.schema import TABLES, to_ddl
from phoneshelf.sources.workspace import (
    COMMIT_MARKER_OPTIONS,
    join_path,
    find_paths,
    resolve_output_dir,
)

_NARROW_ROWS_PER_FILE = 100_000


def table_path(data_dir: str, name: str) -> str:
    """Return an input table's path, which may be a single Parquet file or a directory."""
    return join_path(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema. Raises if the table does not exist."""
    return spark.read.schema(to_ddl(TABLES[name])).parquet(table_path(data_dir, name))


def read_or_empty(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read the table at ``path``, or return an empty DataFrame if it does not exist yet."""
    return spark.read.schema(schema).parquet(*find_paths(spark, path))


def save_table(rows: DataFrame, path: str, **options) -> DataFrame:
    """Overwrite the table at ``path`` and return a DataFrame backed by the written files."""
    rows.write.mode("overwrite").options(**COMMIT_MARKER_OPTIONS, **options).parquet(
        path
    )
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def save_tables(
    spark: SparkSession, folder: str, **reports: Callable[[], DataFrame]
) -> dict[str, DataFrame]:
    """Build several tables concurrently and save each under its name."""

    def save_report(name: str) -> DataFrame:
        return save_table(reports[name](), join_path(folder, name))

    tables = side_by_side(spark, *(partial(save_report, name) for name in reports))
    return dict(zip(reports, tables, strict=True))


def materialize_wide(rows: DataFrame) -> DataFrame:
    """Materialize a wide DataFrame as Parquet so consumers can reuse it with column pruning."""
    return save_table(rows, resolve_output_dir(rows.sparkSession, None, "scratch"))


def materialize_narrow(rows: DataFrame) -> DataFrame:
    """Materialize a large, narrow DataFrame as Parquet, using far less space than a checkpoint.

    Spark splits input by bytes and files, so capping rows per file limits the rows per task.
    """
    path = resolve_output_dir(rows.sparkSession, None, "scratch")
    return save_table(rows, path, maxRecordsPerFile=_NARROW_ROWS_PER_FILE)
