"""Frequency, label and one-hot encodings for categorical columns."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phoneshelf.functions.basics import bind
from phoneshelf.operators.frequencies import get_attribute_counts
from phoneshelf.operators.lookup import LookupTable
from phoneshelf.operators.ordering import add_row_numbers


def build_frequency_encoding(
    counts: DataFrame, column: str, output_column: str
) -> LookupTable:
    """Map each non-null category of ``column`` to its row count in the frequency table."""
    return LookupTable(get_attribute_counts(counts, column, output_column), [column])


def build_label_encoding(counts: DataFrame) -> DataFrame:
    """Add a ``code`` column that numbers each attribute's values from 0 in sorted order."""
    numbered_df = add_row_numbers(counts, ["value"], "code", groups=["attribute"])
    return numbered_df.withColumn("code", F.col("code") - 1)


def one_hot_names(columns: Sequence[str]) -> Column:
    """Return the names of each row's active one-hot columns, formatted as ``column_value``."""
    return F.array(*(F.concat(F.lit(f"{name}_"), name) for name in columns))


def collect_one_hot_vocabulary(df: DataFrame, column: str) -> list[str]:
    """Collect the sorted distinct names in a ``one_hot_names`` column as a header or feature list."""
    names_df = df.select(F.explode(column).alias("name")).dropna().distinct()
    return sorted(row.name for row in names_df.collect())


def format_one_hot_csv(column: str, vocabulary: Sequence[str]) -> Column:
    """Format a ``one_hot_names`` column as a string of ``,true`` or ``,false`` per vocabulary entry.

    The string is built from the runs of false values between a row's few true values, so the plan
    size is independent of the vocabulary size.
    """
    names = F.from_json(F.lit(json.dumps(list(vocabulary))), "array<string>")
    true_positions = F.sort_array(
        F.transform(column, lambda name: F.array_position(names, name))
    )

    def format_false_run(prev_position: Column, next_position: Column) -> Column:
        return F.repeat(
            F.lit(",false"), (next_position - prev_position - 1).cast("int")
        )

    def format_row(positions: Column) -> Column:
        runs = F.zip_with(
            F.array_prepend(positions, 0),
            F.array_append(positions, len(vocabulary) + 1),
            format_false_run,
        )
        return F.array_join(runs, ",true")

    return bind(true_positions, format_row)
