"""A versioned table partitioned by day, so updates rewrite only the affected partitions."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phoneshelf.schema import Columns, to_ddl
from phoneshelf.sources.numbered import NumberedFolders
from phoneshelf.sources.workspace import (
    checkpoint,
    join_path,
    find_paths,
    mark_complete,
)


@dataclass(frozen=True)
class VersionedDailyTable:
    """A table storing full snapshots of each day at ``<root>/crawl_day=<day>/version=<n>``.

    An update is committed only after all its partitions are written, and a retry overwrites only
    its own version. Superseded versions must be cleaned up manually.
    """

    root: str
    columns: Columns

    @property
    def _updates(self) -> NumberedFolders:
        return NumberedFolders(join_path(self.root, "_updates"), "version")

    def _read(
        self, spark: SparkSession, days: list[str], before_version: int
    ) -> DataFrame:
        """Read each day's latest version below ``before_version``, without listing other days."""
        versions = [
            (int(path.rpartition("=")[2]), path)
            for day in days
            for path in find_paths(
                spark, join_path(self.root, f"crawl_day={day}", "version=*")
            )
        ]
        latest = {
            path.rpartition("/")[0]: path
            for n, path in sorted(versions)
            if n < before_version
        }
        reader = spark.read.option("basePath", self.root) if latest else spark.read
        return (
            reader.schema(to_ddl(self.columns))
            .parquet(*latest.values())
            .select(*self.columns)
        )

    def current(self, spark: SparkSession) -> DataFrame:
        """Read the latest committed snapshot, which is empty before the first commit."""
        return self._read(
            spark, ["*"], max(self._updates.committed(spark), default=-1) + 1
        )

    def update(self, df: DataFrame, version: int, key: str) -> None:
        """Upsert rows by ``crawl_day`` and ``key``. The key column must not contain nulls."""
        spark, updates = df.sparkSession, checkpoint(df)
        days = [str(day) for (day,) in updates.select("crawl_day").distinct().collect()]
        unchanged = self._read(spark, days, version).join(
            updates, ["crawl_day", key], "anti"
        )
        merged = updates.unionByName(unchanged).withColumn("version", F.lit(version))
        writer = merged.hint("rebalance", "crawl_day").write.mode("overwrite")
        writer.option("partitionOverwriteMode", "dynamic").partitionBy(
            "crawl_day", "version"
        )
        writer.parquet(self.root)
        mark_complete(spark, self._updates.path(version))
