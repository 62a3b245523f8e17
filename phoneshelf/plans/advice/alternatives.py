"""Item-to-item recommendations based on feature similarity and co-occurrence."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phoneshelf.operators.baskets import count_cooccurrences
from phoneshelf.operators.lookup import LookupTable
from phoneshelf.operators.neighbours import nearest_neighbours, standardise_columns
from phoneshelf.operators.ordering import add_row_numbers, top_n_per_group
from phoneshelf.operators.shaping import filter_not_null
from phoneshelf.sources.tables import read_table
from phoneshelf.sources.workspace import checkpoint

NUM_ALTERNATIVES = 5
MIN_SHARED_SHOPPERS = 2
COMPARED_COLUMNS = (
    "gia_moi",
    "dung_luong_pin",
    "ram",
    "bo_nho_trong",
    "kich_thuoc_man_hinh",
)


def similar_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each phone's five nearest neighbours by price, battery, RAM, storage and screen size.

    Each phone is identified by its product URL and represented by its first complete listing. The
    features are standardised so that they carry equal weight.
    """
    phones = checkpoint(
        filter_not_null(
            read_table(spark, data_dir, "phone_listings"),
            "duong_dan",
            *COMPARED_COLUMNS
        )
        .groupBy("duong_dan")
        .agg(*(F.min_by(name, "row_id").alias(name) for name in COMPARED_COLUMNS))
    )
    scaled = standardise_columns(phones, COMPARED_COLUMNS)
    return nearest_neighbours(
        scaled, "duong_dan", COMPARED_COLUMNS, NUM_ALTERNATIVES
    ).toDF("duong_dan", "similar_rank", "similar_url", "distance")


def _select_eligible_products(choices: DataFrame, listings: DataFrame) -> DataFrame:
    """Return listed products with enough ``shoppers``, assigning an ``item`` index in URL order."""
    products = (
        choices.groupBy("duong_dan")
        .agg(F.count("*").alias("shoppers"))
        .filter(F.col("shoppers") >= MIN_SHARED_SHOPPERS)
        .join(listings.select("duong_dan").distinct(), "duong_dan", "left_semi")
    )
    return add_row_numbers(checkpoint(products), ["duong_dan"], "item")


def also_chosen_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each phone, return the top five others its shoppers also clicked or bought, by affinity.

    A product pair qualifies if at least two shoppers chose both. ``affinity`` is the cosine
    similarity of their shopper sets, which keeps heavily advertised products from dominating.
    Anonymous shoppers are excluded and repeated choices are deduplicated.
    """
    choices = filter_not_null(
        read_table(spark, data_dir, "shopper_choices"), "shopper_id", "duong_dan"
    )
    distinct_choices = checkpoint(
        choices.select(F.col("shopper_id").alias("basket"), "duong_dan").distinct()
    )
    listings = read_table(spark, data_dir, "phone_listings")
    product_lookup = LookupTable(
        _select_eligible_products(distinct_choices, listings), ["duong_dan"]
    )
    basket_items = checkpoint(
        product_lookup.join(distinct_choices, "inner").select("basket", "item")
    )
    pairs = checkpoint(
        count_cooccurrences(basket_items).filter(F.col("shared") >= MIN_SHARED_SHOPPERS)
    )

    shared = F.col("shared")
    symmetric_pairs = pairs.union(pairs.select("other", "item", shared))
    other_lookup = LookupTable(
        product_lookup.table.toDF("other_url", "other_shoppers", "other"), ["other"]
    )
    order = [F.desc(shared * shared / F.col("other_shoppers")), F.desc(shared), "other"]
    top_pairs = top_n_per_group(
        other_lookup.join(symmetric_pairs),
        ["item"],
        order,
        NUM_ALTERNATIVES,
        "other_rank",
    )
    affinity = shared / F.sqrt(F.col("shoppers") * F.col("other_shoppers"))
    return (
        top_pairs.join(product_lookup.hinted, "item")
        .select(
            "duong_dan", "other_rank", "other_url", shared, affinity.alias("affinity")
        )
        .withColumnRenamed("shared", "shared_shoppers")
    )
