"""Load the listing archive and delivered listing files into one table in the Spark catalog."""

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from phoneshelf.functions.formats import number_list
from phoneshelf.operators.readings import Readings
from phoneshelf.operators.shaping import ensure_parallelism
from phoneshelf.plans.storage.deliveries import accepted, listing_records
from phoneshelf.schema import FRONT_CAMERAS, LISTING, REAR_CAMERAS, to_ddl
from phoneshelf.sources.numbered import NumberedFolders
from phoneshelf.sources.tables import read_table
from phoneshelf.sources.workspace import to_absolute_uri, join_path, resolve_output_dir

SOURCES = ("archive", "files")

# ``source_id`` is the row_id of an archive row, or the file_id of a delivered record.
WAREHOUSE_COLUMNS = {"source_id": "bigint", **LISTING}

BRAND_SUMMARY_SQL = """
    SELECT source, hang_dien_thoai,
           count(*) AS listing_count,
           count(DISTINCT duong_dan) AS product_count,
           min(gia_moi) AS min_price,
           max(gia_moi) AS max_price,
           avg(gia_moi) AS mean_price
    FROM IDENTIFIER(:warehouse)
    GROUP BY source, hang_dien_thoai
"""


class Warehouse:
    """An external Parquet table at ``path``, registered in the Spark catalog as ``name``.

    Each load writes its own partition, which is visible only once committed. An interrupted load
    therefore exposes no data, and a retry reloads all of its rows.
    """

    def __init__(self, spark: SparkSession, path: str, name: str | None = None):
        # Spark SQL would resolve a relative location against the database directory.
        self.spark = spark
        self.path = to_absolute_uri(spark, path)
        digest = hashlib.sha256(self.path.encode()).hexdigest()
        self.name = name or f"listing_warehouse_{digest[:12]}"

    def load_archive(self, listings: DataFrame) -> None:
        """Append archive rows that have not been loaded yet."""
        array_cols = {REAR_CAMERAS: "rear_list", FRONT_CAMERAS: "front_list"}
        cameras = Readings.from_rows(
            listings, {col: {array_cols[col]: number_list} for col in array_cols}
        )
        new_rows = cameras.add_to(
            self._unseen(ensure_parallelism(listings), "archive", "row_id")
        )
        typed = new_rows.withColumns(
            {col: F.col(array_cols[col]) for col in array_cols}
        )
        self._append(typed, "archive", "row_id")

    def load_files(self, files: DataFrame) -> None:
        """Append accepted records from files that have not been loaded yet."""
        new_files = self._unseen(files, "files", "file_id")
        self._append(accepted(listing_records(new_files)), "files", "file_id")

    def register(self) -> None:
        """Register the table and its committed partitions in the Spark catalog."""
        location = self.path.replace("\\", "\\\\").replace("'", "\\'")
        self._run(
            f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({to_ddl(WAREHOUSE_COLUMNS)}) "
            f"USING parquet PARTITIONED BY (source string, load_no int) LOCATION '{location}'"
        )
        partitions = [
            f"PARTITION (source = '{source}', load_no = {load_no})"
            for source in SOURCES
            for load_no in self._loads(source).committed(self.spark)
        ]
        if partitions:
            self._run(
                f"ALTER TABLE IDENTIFIER(:name) ADD IF NOT EXISTS {' '.join(partitions)}"
            )

    def _run(self, statement: str) -> None:
        self.spark.sql(statement, args={"name": self.name})

    def _loads(self, source: str) -> NumberedFolders:
        return NumberedFolders(join_path(self.path, f"source={source}"), "load_no")

    def _unseen(self, df: DataFrame, source: str, id_column: str) -> DataFrame:
        if not self._loads(source).committed(self.spark):
            return df
        loaded_ids = (
            self._loads(source).read(self.spark, {"source_id": "bigint"}).distinct()
        )
        return df.join(loaded_ids.toDF(id_column), id_column, "left_anti")

    def _append(self, df: DataFrame, source: str, id_column: str) -> None:
        schema = StructType.fromDDL(to_ddl(WAREHOUSE_COLUMNS))
        self._loads(source).add(df.withColumnRenamed(id_column, "source_id").to(schema))


def load_listing_warehouse(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    table: str | None = None,
) -> DataFrame:
    """Load the archive, then the listing files, into the warehouse and return a brand summary.

    The load is idempotent. If ``table`` is not set, the table name is derived from the location.
    """
    path = join_path(
        resolve_output_dir(spark, out_dir, "warehouse"), "listing_warehouse"
    )
    warehouse = Warehouse(spark, path, table)
    warehouse.load_archive(read_table(spark, data_dir, "phone_listings"))
    warehouse.load_files(read_table(spark, data_dir, "listing_files"))
    warehouse.register()
    return spark.sql(BRAND_SUMMARY_SQL, args={"warehouse": warehouse.name})
