"""Data profiling for any table: size, column summaries, missing values and numeric statistics."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from phoneshelf.functions.basics import map_lookup, percent
from phoneshelf.operators.frequencies import (
    drop_null_values,
    value_counts,
    pad_missing_attributes,
)
from phoneshelf.operators.ordering import top_n
from phoneshelf.operators.quantiles import summarise


def get_numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the numeric columns."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def size_aggregates() -> list[Column]:
    """Return the aggregate expressions used by ``size_check``."""
    row_count = F.coalesce(F.sum("copies"), F.lit(0))
    return [row_count.alias("row_count"), F.count("*").alias("distinct_rows")]


def size_check(
    distinct_df: DataFrame,
    column_count: int,
    min_rows: int,
    min_columns: int,
    totals: DataFrame | None = None,
) -> DataFrame:
    """Return one row with a table's size, its duplicate count and whether it meets the minimums.

    ``distinct_df`` has one row per distinct row of the table, with its count in ``copies``. It is
    not scanned if ``totals`` provides the precomputed ``size_aggregates`` as a single row.
    """
    totals = distinct_df.agg(*size_aggregates()) if totals is None else totals
    row_count = F.col("row_count")
    distinct_rows = F.col("distinct_rows")
    return totals.select(
        row_count,
        F.lit(column_count).alias("column_count"),
        distinct_rows,
        (row_count - distinct_rows).alias("duplicate_rows"),
        ((row_count >= min_rows) & F.lit(column_count >= min_columns)).alias("is_good"),
    )


def describe_columns(df: DataFrame) -> DataFrame:
    """Return each column's data type, exact non-null and distinct counts, and mode.

    The mode is returned as a string in ``top_value``; ties go to the smallest value.
    """
    counts = drop_null_values(value_counts(df, df.columns, "string"))
    is_numeric = F.col("attribute").isin(get_numeric_columns(df))
    numeric_value = F.when(is_numeric, F.col("value")).cast("double")
    return (
        pad_missing_attributes(counts, df.columns)
        .groupBy("attribute")
        .agg(
            map_lookup("attribute", dict(df.dtypes)).alias("data_type"),
            F.sum("weight").alias("value_count"),
            F.count("value").alias("distinct_count"),
            F.min_by("value", F.struct(-F.col("weight"), numeric_value, "value")).alias(
                "top_value"
            ),
            F.max("weight").alias("top_count"),
        )
        .withColumnRenamed("attribute", "column_name")
    )


def null_count_aggregates(columns: Iterable[str]) -> list[Column]:
    """Return the aggregate expressions used by ``profile_missing_values`` for these columns."""
    return [
        F.count("*").alias("total"),
        F.array(*map(F.count, columns)).alias("counts"),
    ]


def profile_missing_values(df: DataFrame, totals: DataFrame | None = None) -> DataFrame:
    """Return each column's ``missing_count`` and ``missing_pct``, ranked by most nulls first.

    ``df`` is not scanned if ``totals`` provides the ``null_count_aggregates`` as a single row.
    """
    columns = df.columns
    totals = df.agg(*null_count_aggregates(columns)) if totals is None else totals
    missing_count = F.col("total") - F.col("present")
    per_column = totals.select(
        "total", F.posexplode("counts").alias("position", "present")
    ).select(
        F.get(F.lit(columns), "position").alias("column_name"),
        missing_count.alias("missing_count"),
        percent(missing_count, "total").alias("missing_pct"),
    )
    return top_n(
        per_column,
        [F.desc("missing_count"), "column_name"],
        len(columns),
        "missing_rank",
    )


def describe_numeric_columns(counts: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``missing_pct``, min, max, exact quartiles and mean for each ``attribute``.

    ``counts`` is the checkpointed frequency table of ``columns``.
    """
    missing_count = F.sum(F.when(F.isnull("value"), F.col("weight")))
    missing_rates = (
        pad_missing_attributes(counts, columns)
        .groupBy("attribute")
        .agg(percent(missing_count, F.sum("weight")).alias("missing_pct"))
    )
    attribute_stats = summarise(drop_null_values(counts), ["attribute"])
    return missing_rates.join(F.broadcast(attribute_stats), "attribute", "left")
