"""Missing-value imputation for numeric columns, with one rule per column."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phoneshelf.functions.basics import map_lookup
from phoneshelf.operators.frequencies import drop_null_values, pad_missing_attributes
from phoneshelf.operators.ordering import top_n_per_group
from phoneshelf.operators.quantiles import weighted_mean

FillValues = Mapping[str, float | None]


@dataclass(frozen=True)
class FrequencyRankedMean:
    """Impute with the unweighted mean of the ``values`` most frequent (or rarest) distinct values.

    Frequency ties are broken in favour of the smaller value.
    """

    values: int = 1
    rarest: bool = False


@dataclass(frozen=True)
class Mean:
    """Impute with the mean, rounded half to even if ``digits`` is given."""

    digits: int | None = None

    def of(self, value: Column, weight: Column) -> Column:
        """Return the weighted mean, clamped to the value range so constant columns stay constant."""
        mean = F.least(
            F.greatest(weighted_mean(value, weight), F.min(value)), F.max(value)
        )
        return mean if self.digits is None else F.bround(mean, self.digits)


@dataclass(frozen=True)
class Minimum:
    """Impute with the minimum value."""

    def of(self, value: Column, _weight: Column) -> Column:
        """Return the aggregate expression for the minimum."""
        return F.min(value)


ImputationRule = FrequencyRankedMean | Mean | Minimum


def _select_values_by_frequency(
    counts: DataFrame, rules: Mapping[str, FrequencyRankedMean]
) -> DataFrame:
    """Return the values that each rule averages, in the ``picked`` column."""
    sort_direction = {name: 1 if rule.rarest else -1 for name, rule in rules.items()}
    rank_limits = {name: rule.values for name, rule in rules.items()}
    candidates_df = (
        drop_null_values(counts)
        .filter(F.col("attribute").isin(*rules))
        .withColumn(
            "standing", F.col("weight") * map_lookup("attribute", sort_direction)
        )
    )
    order_by = ["standing", "value"]
    return (
        top_n_per_group(
            candidates_df, ["attribute"], order_by, max(rank_limits.values()), "rank"
        )
        .filter(F.col("rank") <= map_lookup("attribute", rank_limits))
        .select("attribute", F.col("value").alias("picked"))
    )


def _statistic(rule: ImputationRule) -> Column:
    if isinstance(rule, FrequencyRankedMean):
        return F.avg("picked")
    return rule.of(F.col("value"), F.col("weight"))


def compute_fill_values(
    counts: DataFrame, rules: Mapping[str, ImputationRule]
) -> DataFrame:
    """Return one row per rule, with ``attribute``, ``fill_value`` and ``missing_count``.

    ``counts`` must be a checkpointed frequency table. Columns with no values get a null fill value.
    """
    padded_counts = pad_missing_attributes(
        counts.filter(F.col("attribute").isin(*rules)), rules
    )
    frequency_rules = {
        name: rule
        for name, rule in rules.items()
        if isinstance(rule, FrequencyRankedMean)
    }
    if frequency_rules:
        selected_df = _select_values_by_frequency(counts, frequency_rules)
        padded_counts = padded_counts.unionByName(selected_df, allowMissingColumns=True)
    statistics = {name: _statistic(rule) for name, rule in rules.items()}
    return padded_counts.groupBy("attribute").agg(
        map_lookup("attribute", statistics).alias("fill_value"),
        F.sum(F.when(F.isnull("value"), F.col("weight"))).alias("missing_count"),
    )


def fit_fills(counts: DataFrame, rules: Mapping[str, ImputationRule]) -> FillValues:
    """Collect ``compute_fill_values`` into a mapping from column name to fill value."""
    return {
        row.attribute: row.fill_value
        for row in compute_fill_values(counts, rules).collect()
    }


def fit_fills_single_pass(
    df: DataFrame, rules: Mapping[str, Mean | Minimum], weight_column: str | None = None
) -> FillValues:
    """Like ``fit_fills``, but in a single pass over ``df``, for rules that need no frequencies."""
    weight = F.col(weight_column) if weight_column else F.lit(1)
    agg_exprs = [
        rule.of(F.col(name), weight).alias(name) for name, rule in rules.items()
    ]
    return df.agg(*agg_exprs).first().asDict()


def fill_nulls(df: DataFrame, fill_values: FillValues) -> DataFrame:
    """Replace nulls in each column that has a fill value."""
    return df.withColumns(
        {name: F.coalesce(name, F.lit(value)) for name, value in fill_values.items()}
    )


def impute_counts(counts: DataFrame, fill_values: FillValues) -> DataFrame:
    """Return the frequency table that the source rows would have after ``fill_nulls``."""
    imputed_value = F.coalesce("value", map_lookup("attribute", fill_values)).alias(
        "value"
    )
    return counts.groupBy("attribute", imputed_value).agg(
        F.sum("weight").alias("weight")
    )
