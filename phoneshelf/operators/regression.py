"""Correlations, least-squares regressions and error metrics, computed from mergeable sums."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from phoneshelf.operators.quantiles import weighted_mean
from phoneshelf.operators.shaping import filter_not_null, create_names_df

BAND_POINTS = 100

_Z_95 = 1.959964


def _explode_pairs(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Unpivot to non-null ``x`` and ``y`` per ``pair``, plus a null row so that every pair appears.

    One narrow aggregate over this result compiles and runs faster than a wide one over the input.
    """
    stack_args = [
        expr
        for index, pair in enumerate(pairs)
        for expr in (F.lit(index), *(F.col(name).cast("double") for name in pair))
    ]
    points = df.select(F.stack(F.lit(len(pairs)), *stack_args).alias("pair", "x", "y"))
    placeholders = create_names_df(df.sparkSession, "pair", range(len(pairs)))
    return filter_not_null(points, "x", "y").unionByName(
        placeholders, allowMissingColumns=True
    )


def fit_linear_regressions(
    df: DataFrame, pairs: Sequence[tuple[str, str]]
) -> DataFrame:
    """Regress y on x for each ``(x, y)`` pair of columns, in a single pass.

    Each pair uses the rows in which both of its columns are non-null. The result has one row per
    pair, with ``x_name``, ``y_name``, ``pair_count``, ``slope``, ``intercept``, Pearson's
    ``correlation`` and the underlying moments. Statistics undefined for a constant column are null.
    """
    moments = (
        _explode_pairs(df, pairs)
        .groupBy("pair")
        .agg(
            F.get(F.lit([x for x, _ in pairs]), "pair").alias("x_name"),
            F.get(F.lit([y for _, y in pairs]), "pair").alias("y_name"),
            F.count("x").alias("pair_count"),
            F.min("x").alias("least_x"),
            F.max("x").alias("greatest_x"),
            F.avg("x").alias("mean_x"),
            F.avg("y").alias("mean_y"),
            # Detect constant columns by their range, as rounding can make their variance non-zero.
            F.when(F.min("x") < F.max("x"), F.regr_sxx("y", "x")).alias("sxx"),
            F.when(F.min("y") < F.max("y"), F.regr_syy("y", "x")).alias("syy"),
            F.regr_sxy("y", "x").alias("sxy"),
        )
    )
    return _with_coefficients(moments.orderBy("pair").limit(len(pairs)).drop("pair"))


def _with_coefficients(moments: DataFrame) -> DataFrame:
    slope = F.try_divide("sxy", "sxx")
    correlation = F.try_divide("sxy", F.sqrt(F.col("sxx") * F.col("syy")))
    return moments.withColumns(
        {
            "slope": slope,
            "intercept": F.col("mean_y") - slope * F.col("mean_x"),
            "correlation": F.when(
                F.abs(correlation) > 1, F.signum(correlation)
            ).otherwise(correlation),
        }
    )


def fit_weighted_regression(counts: DataFrame, x_name: str, y_name: str) -> DataFrame:
    """Fit one line like ``fit_linear_regressions``, from checkpointed pairs and their ``weight``."""
    x = F.col(x_name)
    y = F.col(y_name)
    weight = F.col("weight")
    non_null_df = filter_not_null(counts, x_name, y_name)
    means = non_null_df.agg(weighted_mean(x, weight), weighted_mean(y, weight)).first()
    mean_x, mean_y = (F.lit(mean).cast("double") for mean in means)
    moments = non_null_df.agg(
        F.coalesce(F.sum(weight), F.lit(0)).alias("pair_count"),
        mean_x.alias("mean_x"),
        mean_y.alias("mean_y"),
        F.when(F.min(x) < F.max(x), F.sum(weight * (x - mean_x) ** 2)).alias("sxx"),
        F.when(F.min(y) < F.max(y), F.sum(weight * (y - mean_y) ** 2)).alias("syy"),
        F.sum(weight * (x - mean_x) * (y - mean_y)).alias("sxy"),
    )
    return _with_coefficients(moments)


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``column_a``, ``column_b``, ``pair_count`` and ``correlation`` for every ordered pair."""
    upper_triangle = [
        (a, b) for index, a in enumerate(columns) for b in columns[index:]
    ]
    symmetric_pairs = F.array_distinct(
        F.array(F.array("x_name", "y_name"), F.array("y_name", "x_name"))
    )
    correlation = F.col("correlation")
    on_diagonal = F.col("x_name") == F.col("y_name")
    return (
        fit_linear_regressions(df, upper_triangle)
        .withColumn("names", F.explode(symmetric_pairs))
        .select(
            F.get("names", 0).alias("column_a"),
            F.get("names", 1).alias("column_b"),
            "pair_count",
            F.when(on_diagonal, F.signum(correlation))
            .otherwise(correlation)
            .alias("correlation"),
        )
    )


def _sum_squared_residuals(line: Row) -> Column:
    """Return a struct of a fitted line's statistics and three sums of its squared residuals.

    ``e0``, ``e1`` and ``e2`` are weighted by ``x - mean_x`` to the power 0, 1 and 2 respectively.
    """
    x = F.col(line.x_name).cast("double")
    squared_residual = (F.col(line.y_name) - (line.intercept + line.slope * x)) ** 2
    centred_x = x - line.mean_x
    fit_fields = (
        "x_name",
        "pair_count",
        "least_x",
        "greatest_x",
        "mean_x",
        "sxx",
        "slope",
        "intercept",
    )
    return F.struct(
        *(F.lit(line[name]).alias(name) for name in fit_fields),
        F.sum(squared_residual).alias("e0"),
        F.sum(squared_residual * centred_x).alias("e1"),
        F.sum(squared_residual * centred_x * centred_x).alias("e2"),
    )


def compute_confidence_bands(
    df: DataFrame, pairs: Sequence[tuple[str, str]], num_points: int = BAND_POINTS
) -> DataFrame:
    """Compute the 95% confidence band of the least-squares line for each ``(x, y)`` column pair.

    Uses White's heteroscedasticity-consistent standard error, which the bootstrap converges to but
    which takes two passes in total instead of one per resample. A constant x has no band.

    Returns ``x_name``, ``point_no``, ``x``, ``fitted``, ``band_low`` and ``band_high``.
    """
    lines = fit_linear_regressions(df, pairs).filter(F.isnotnull("slope")).collect()
    if not lines:
        band_ddl = "x double, fitted double, band_low double, band_high double"
        return df.sparkSession.createDataFrame(
            [], f"x_name string, point_no int, {band_ddl}"
        )
    min_x = F.col("least_x")
    max_x = F.col("greatest_x")
    x = min_x + F.col("point_no") * (max_x - min_x) / (num_points - 1)
    inv_n = 1 / F.col("pair_count")
    slope_term = (x - F.col("mean_x")) / F.col("sxx")
    variance = (
        inv_n**2 * F.col("e0")
        + 2 * inv_n * slope_term * F.col("e1")
        + slope_term**2 * F.col("e2")
    )
    margin = _Z_95 * F.sqrt(F.greatest(variance, F.lit(0.0)))
    fitted = F.col("intercept") + F.col("slope") * x
    return (
        df.agg(F.array(*map(_sum_squared_residuals, lines)).alias("lines"))
        .select(F.inline("lines"))
        .withColumn("point_no", F.explode(F.sequence(F.lit(0), F.lit(num_points - 1))))
        .select(
            "x_name",
            "point_no",
            x.alias("x"),
            fitted.alias("fitted"),
            (fitted - margin).alias("band_low"),
            (fitted + margin).alias("band_high"),
        )
    )


def regression_metrics(actual: Column, predicted: Column) -> list[Column]:
    """Return the ``mae``, ``mse`` and ``r2`` aggregates over rows where ``actual`` is non-null."""
    error = predicted - actual
    mse = F.avg(error * error)
    variance = F.when(F.min(actual) < F.max(actual), F.var_pop(actual))
    return [
        F.avg(F.abs(error)).alias("mae"),
        mse.alias("mse"),
        (1 - mse / variance).alias("r2"),
    ]
