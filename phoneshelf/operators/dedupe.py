"""Aggregation-based deduplication, so that duplicates are combined map-side before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phoneshelf.functions.basics import row_hash
from phoneshelf.operators.profile import get_numeric_columns

_TASK_ROWS = 250_000
# Sample this many rows per task to detect hot keys: rows whose duplicates fill a fifth of a task.
_SAMPLES_PER_TASK = 100
_HOT_HASH_SAMPLE_THRESHOLD = 20


def _find_hot_hashes(df: DataFrame, columns: Sequence[str]) -> tuple[list[int], int]:
    """Return the hashes of ``columns`` that are frequent in a sample, and the total row count."""
    is_sampled = F.rand(seed=0) < _SAMPLES_PER_TASK / _TASK_ROWS
    counts = df.groupBy(F.when(is_sampled, row_hash(columns)).alias("_hash")).count()
    hot_hash = F.when(F.col("count") >= _HOT_HASH_SAMPLE_THRESHOLD, F.col("_hash"))
    hot_hashes, row_count = counts.agg(F.collect_list(hot_hash), F.sum("count")).first()
    return hot_hashes, row_count or 0


def deduplicate_keep_first(df: DataFrame, id_column: str) -> DataFrame:
    """Deduplicate rows that differ only in id, keeping the smallest id and a ``copies`` count.

    An aggregation task holds all its distinct rows in memory, at many times their stored size.
    Large tables are therefore hash-partitioned first to bound the rows per task, while hot keys are
    pre-aggregated without repartitioning. Rows are compared in full and are read more than once.
    """
    value_columns = [name for name in df.columns if name != id_column]

    def deduplicate(subset_df: DataFrame) -> DataFrame:
        return (
            subset_df.groupBy(*subset_df.drop(id_column).columns)
            .agg(F.min(id_column).alias(id_column), F.count("*").alias("copies"))
            .select(*df.columns, "copies")
        )

    # Numeric columns are cheap to read, and if they have no hot keys, neither do the full rows.
    hot_hashes, row_count = _find_hot_hashes(
        df, get_numeric_columns(df.drop(id_column))
    )
    num_partitions = row_count // _TASK_ROWS + 1
    if num_partitions == 1:
        return deduplicate(df)
    if hot_hashes:
        hot_hashes, _ = _find_hot_hashes(df, value_columns)
    num_partitions = max(
        num_partitions, df.sparkSession.sparkContext.defaultParallelism
    )
    hashed_df = df.withColumn("_hash", row_hash(value_columns))
    is_hot = F.col("_hash").isin(hot_hashes)
    repartitioned_df = hashed_df.filter(~is_hot).repartition(num_partitions, "_hash")
    return deduplicate(repartitioned_df).union(deduplicate(hashed_df.filter(is_hot)))


def deduplicate_by_fingerprint(df: DataFrame, keep_columns: Sequence[str]) -> DataFrame:
    """Return ``keep_columns`` and a ``copies`` count for each distinct row.

    The other columns are shuffled only as a 128-bit fingerprint. The probability of any collision
    among a trillion rows is about one in 10^15.
    """
    hashed_columns = [name for name in df.columns if name not in keep_columns]
    fingerprint = [
        row_hash(hashed_columns, seed).alias(f"_half{seed}") for seed in (0, 1)
    ]
    distinct_df = df.groupBy(*fingerprint, *keep_columns).agg(
        F.count("*").alias("copies")
    )
    return distinct_df.select(*keep_columns, "copies")


def get_distinct_row_null_masks(df: DataFrame) -> DataFrame:
    """Return each distinct row with non-null values replaced by true, without shuffling the values."""
    flags = F.array(*(F.when(F.isnotnull(name), True) for name in df.columns))
    return deduplicate_by_fingerprint(
        df.withColumn("_flags", flags), ["_flags"]
    ).select(
        *(F.get("_flags", index).alias(name) for index, name in enumerate(df.columns))
    )


def get_latest_records(
    df: DataFrame, keys: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Return the latest record for each key, ordered by the ``by`` columns. Supports streaming."""
    other_columns = [name for name in df.columns if name not in (*keys, *by)]
    return (
        df.groupBy(*keys)
        .agg(F.max(F.struct(*by, *other_columns)).alias("_newest"))
        .select(*keys, "_newest.*")
        .select(*df.columns)
    )
