"""Report job that combines the market analyses."""

from collections import ChainMap
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phoneshelf.concurrency import side_by_side
from phoneshelf.plans.market import brands, customers, designs, specs
from phoneshelf.sources.tables import read_table, save_tables
from phoneshelf.sources.workspace import resolve_output_dir

# Question -> (label column, metric column) in its result table. A question without a
# label column has a single answer, labelled with the metric name.
ANSWERS = {
    "discount": (None, "correlation"),
    "warranty": (None, "correlation"),
    "brands": ("hang_dien_thoai", "comment_total"),
    "models": ("ten", "so_luong_binh_luan"),
    "specs": ("feature", "correlation"),
    "design": ("term", "term_count"),
    "brand_price": ("hang_dien_thoai", "mean_price"),
}


def _select_answers(question: str, df: DataFrame) -> DataFrame:
    label_column, metric_column = ANSWERS[question]
    max_values = df.groupBy([label_column] if label_column else []).agg(
        F.max(metric_column).cast("double").alias("answer")
    )
    label = F.col(label_column) if label_column else F.lit(metric_column)
    return max_values.select(
        F.lit(question).alias("question"), label.alias("label"), "answer"
    )


def market_questions_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Answer seven questions on discounts, warranty, brands, models, specs, design and prices.

    Writes a full result table named after each question, plus ``discount_histogram`` and
    ``comments_by_discount``. Returns the summary metrics as ``question``, ``label``, ``answer``.
    """
    listings = read_table(spark, data_dir, "phone_listings")
    save = partial(save_tables, spark, resolve_output_dir(spark, out_dir, "market"))

    def save_discount_tables() -> dict[str, DataFrame]:
        pairs = customers.count_discount_pairs(listings)
        return save(
            comments_by_discount=partial(customers.comment_boxes, pairs),
            discount_histogram=partial(customers.discount_bins, pairs),
            discount=partial(customers.discount_trend, pairs),
        )

    def save_comment_rankings() -> dict[str, DataFrame]:
        brand_tables = save(brands=partial(brands.discussed_brands, listings))
        return brand_tables | save(
            models=partial(brands.discussed_models, listings, brand_tables["brands"])
        )

    save_other_tables = partial(
        save,
        specs=partial(specs.spec_correlations, listings),
        brand_price=partial(brands.brand_prices, listings),
        warranty=partial(customers.warranty_ratings, listings),
        design=partial(designs.design_terms, listings),
    )
    tables = ChainMap(
        *side_by_side(
            spark, save_other_tables, save_discount_tables, save_comment_rankings
        )
    )
    return reduce(
        DataFrame.union,
        (_select_answers(question, tables[question]) for question in ANSWERS),
    )
