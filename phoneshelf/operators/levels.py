"""Bucketize numeric values into levels, where a level is the number of thresholds a value meets."""

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phoneshelf.operators.lookup import LookupTable
from phoneshelf.operators.ordering import add_running_totals, sort_into_blocks
from phoneshelf.operators.shaping import filter_not_null

MAX_LISTED = 10_000


class ThresholdBucketizer:
    """Bucketize ``column`` using its values in ``thresholds_df`` as splits. Null maps to level 0.

    Up to ``MAX_LISTED`` thresholds are collected and serialized with the tasks. Above that, they
    are sorted together with the column's values in ``values_df`` to build a level lookup table.
    """

    def __init__(self, column: str, thresholds_df: DataFrame, values_df: DataFrame):
        self.column, self.lookup = column, None
        splits_df = self._distinct_values(thresholds_df)
        self.listed = [
            row[0] for row in splits_df.orderBy("_value").take(MAX_LISTED + 1)
        ]
        self.count = len(self.listed) + 1
        if len(self.listed) > MAX_LISTED:
            self.count = splits_df.count() + 1
            self.lookup = LookupTable(
                _build_level_table(splits_df, self._distinct_values(values_df)),
                ["_value"],
            )

    def of(self, df: DataFrame) -> DataFrame:
        """Replace the column's values with their levels, for rows from either input table."""
        bucketed_df = self._with_value(df)
        if self.lookup:
            bucketed_df = self.lookup.join(bucketed_df)
        elif self.listed:
            splits = [-math.inf, *self.listed, math.inf]
            bucketizer = Bucketizer(
                splits=splits, inputCol="_value", outputCol="_level"
            )
            bucketed_df = bucketizer.transform(bucketed_df)
        else:
            bucketed_df = bucketed_df.withColumn("_level", F.lit(0))
        level = F.coalesce("_level", F.lit(0)).cast("bigint")
        return bucketed_df.withColumn(self.column, level).select(*df.columns)

    def _with_value(self, df: DataFrame) -> DataFrame:
        # Add zero to normalize -0.0 to 0.0; otherwise it would sort below a threshold of 0.
        return df.withColumn("_value", F.col(self.column).cast("double") + 0.0)

    def _distinct_values(self, df: DataFrame) -> DataFrame:
        return (
            self._with_value(filter_not_null(df, self.column))
            .select("_value")
            .distinct()
        )


def _build_level_table(thresholds: DataFrame, values: DataFrame) -> DataFrame:
    """Map each ``_value`` in either table to its ``_level``, the running count of thresholds."""
    flagged_df = thresholds.withColumn("step", F.lit(1)).union(
        values.withColumn("step", F.lit(0))
    )
    distinct_df = flagged_df.groupBy("_value").agg(F.max("step").alias("step"))
    totals_df = add_running_totals(
        sort_into_blocks(distinct_df, [], ["_value"]), [], ["_value"], "step"
    )
    return totals_df.select("_value", F.col("running_total").alias("_level"))
