"""Query plan helpers for parallelism, null filtering, avoiding recomputation and placeholder rows."""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def ensure_parallelism(rows: DataFrame, like: DataFrame | None = None) -> DataFrame:
    """Repartition a scan with few partitions so that expensive per-row work uses all cores.

    A scan with partitions for most of the cores, as any large one has, is not shuffled. A stream
    cannot report its partition count, so pass the equivalent batch scan as ``like``.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    num_partitions = (rows if like is None else like).rdd.getNumPartitions()
    return rows.repartition(num_cores) if 3 * num_partitions < 2 * num_cores else rows


def all_not_null(*columns: str) -> Column:
    """Return a predicate that is true when all of the columns are non-null."""
    return reduce(and_, map(F.isnotnull, columns))


def filter_not_null(rows: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in ``columns``. Unlike ``dropna``, this allows predicate pushdown."""
    return rows.filter(all_not_null(*columns))


def with_column_once(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column like ``withColumn``, but evaluate ``value`` exactly once per row.

    The optimiser inlines a projected expression into every later filter that references it, which
    would parse the same text again for each condition. Generator output is not inlined.
    """
    return rows.select("*", F.explode(F.array(value)).alias(name))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist the DataFrame for the duration of the ``with`` block; lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def create_names_df(
    spark: SparkSession, column: str, names: Iterable[str | int]
) -> DataFrame:
    """Create one row per name, for reports that list a column even when the table is empty."""
    return spark.range(1, numPartitions=1).select(
        F.explode(F.lit(list(names))).alias(column)
    )
