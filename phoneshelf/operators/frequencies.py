"""Frequency tables for multiple columns, computed in a single pass.

A frequency table has the columns ``attribute`` (the source column name), ``value`` and ``weight``
(the row count for that value). Quantiles, histograms, densities and fill values are all derived
from one, so their cost scales with cardinality, and even a very frequent value takes only one row.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phoneshelf.functions.basics import percent
from phoneshelf.operators.shaping import create_names_df


def value_counts(
    df: DataFrame, columns: Sequence[str], data_type: str = "double"
) -> DataFrame:
    """Build the frequency table of ``columns``, cast to ``data_type``. Nulls are counted too."""
    values = F.array(*(F.col(name).cast(data_type) for name in columns))
    return (
        df.select(F.posexplode(values).alias("position", "value"))
        .groupBy("position", "value")
        .agg(F.count("*").alias("weight"))
        .select(
            F.get(F.lit(list(columns)), "position").alias("attribute"),
            "value",
            "weight",
        )
    )


def count_by_group(
    df: DataFrame, group_columns: Sequence[str], column: str
) -> DataFrame:
    """Return the row count (``weight``) of each ``value`` of a numeric column within each group."""
    value = F.col(column).cast("double").alias("value")
    return df.groupBy(*group_columns, value).agg(F.count("*").alias("weight"))


def get_attribute_counts(
    counts: DataFrame, attribute: str, weight_column: str = "weight"
) -> DataFrame:
    """Return one attribute's non-null values, in a column named after it, and their weights."""
    attribute_counts = drop_null_values(counts).filter(F.col("attribute") == attribute)
    return attribute_counts.select("value", "weight").toDF(attribute, weight_column)


def drop_null_values(counts: DataFrame) -> DataFrame:
    """Drop the rows of a frequency table whose ``value`` is null."""
    return counts.filter(F.isnotnull("value"))


def pad_missing_attributes(counts: DataFrame, attributes: Iterable[str]) -> DataFrame:
    """Append a zero-weight null row for each attribute so that every attribute is present."""
    padding_df = create_names_df(
        counts.sparkSession, "attribute", attributes
    ).withColumn("weight", F.lit(0))
    return counts.unionByName(padding_df, allowMissingColumns=True)


def compute_value_shares(counts: DataFrame) -> DataFrame:
    """Add ``share_pct`` per non-null value, and ``num_values`` and ``missing_pct`` per attribute.

    The table is read twice, so checkpoint it first.
    """
    non_null_count = F.sum(F.when(F.isnotnull("value"), F.col("weight")))
    attribute_stats = counts.groupBy("attribute").agg(
        non_null_count.alias("known"),
        F.count("value").alias("num_values"),
        percent(F.sum("weight") - non_null_count, F.sum("weight")).alias("missing_pct"),
    )
    return (
        drop_null_values(counts)
        .join(F.broadcast(attribute_stats), "attribute")
        .withColumn("share_pct", percent(F.col("weight"), "known"))
        .drop("known")
    )
