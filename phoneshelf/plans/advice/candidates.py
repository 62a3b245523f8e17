"""Candidate generation: shopper-product pairs for training and scoring the ranking model.

Each shopper gets a few dozen candidates: rule-based recommendations, near misses and popular
products. For training, every product the shopper chose is added, even if it is not a candidate.

Pairs far outnumber the rows of any input, so products and segments use numeric IDs, not strings.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phoneshelf.operators.lookup import LookupTable
from phoneshelf.operators.ordering import add_row_numbers, top_n_per_group
from phoneshelf.plans.advice.wishes import CRITERIA, recommend_products
from phoneshelf.sources.tables import materialize_narrow

# Near misses are generated by relaxing each of these groups of criteria in turn.
CONSTRAINT_RELAXATIONS = (
    ("brand", "os_family"),
    ("ram", "storage", "battery"),
    ("thrift", "newness"),
    CRITERIA,
)
# Number of random negative samples per chosen product.
NUM_COMPETITORS = 2

# Reason codes for including a pair. If several apply, the lowest determines the listing used.
PICK, NEAR_MISS, FAVOURITE, LESSON = range(4)

SEGMENT_ATTRIBUTES = ("taste", "budget")
# Shopper segments from broadest to narrowest, mapped to the attributes that define them.
SHOPPER_SEGMENTS = {
    "all": (),
    "budget": ("budget",),
    "brand": ("taste",),
    "brand_and_budget": SEGMENT_ATTRIBUTES,
}
_NO_BUDGET_SENTINEL = -1


def with_segment_attributes(shoppers: DataFrame) -> DataFrame:
    """Add non-null ``SEGMENT_ATTRIBUTES`` derived from each shopper's ``wish``.

    ``taste`` identifies a preferred brand and OS combination by the lowest shopper ID that has it.
    """
    preferences = F.col("wish")
    keyed_shoppers = shoppers.withColumn(
        "wished", F.to_json(F.struct(preferences.brand, preferences.os_family))
    )
    brand_os_lookup = LookupTable(
        keyed_shoppers.groupBy("wished").agg(F.min("shopper_id").alias("taste")),
        ["wished"],
    )
    budget = F.coalesce(
        F.floor(2 * F.log2(-preferences.thrift)), F.lit(_NO_BUDGET_SENTINEL)
    )
    return (
        brand_os_lookup.join(keyed_shoppers, deal_by=["shopper_id"])
        .drop("wished")
        .withColumn("budget", budget)
    )


def _shopper_segments() -> Column:
    """Return a ``SEGMENT_ATTRIBUTES`` struct per ``SHOPPER_SEGMENTS`` entry; null is a wildcard."""

    def build_segment_key(segment_attributes: tuple[str, ...]) -> Column:
        fields = (
            F.when(F.lit(name in segment_attributes), F.col(name)).alias(name)
            for name in SEGMENT_ATTRIBUTES
        )
        return F.struct(*fields)

    return F.array(*map(build_segment_key, SHOPPER_SEGMENTS.values()))


def build_product_index(phones: DataFrame) -> LookupTable:
    """Map each ``family`` to a ``product`` index in URL order and its cheapest ``row_id``."""
    cheapest_row_id = F.min(F.struct("merit.gia_moi", "merit.row_id")).row_id.alias(
        "row_id"
    )
    products = materialize_narrow(phones.groupBy("family").agg(cheapest_row_id))
    return LookupTable(add_row_numbers(products, ["family"], "product"), ["family"])


def _relax_preferences(
    preferences: Column, relaxed_criteria: tuple[str, ...]
) -> Column:
    return F.struct(
        *(
            F.when(F.lit(name not in relaxed_criteria), preferences[name]).alias(name)
            for name in CRITERIA
        )
    )


def get_rule_based_candidates(shoppers: DataFrame, phones: DataFrame) -> DataFrame:
    """Return full matches and near misses as ``shopper_id``, ``family``, ``row_id``, ``reason``."""
    original = F.col("own_wish")
    variants = F.array_distinct(
        F.array(
            original,
            *(
                _relax_preferences(original, criteria)
                for criteria in CONSTRAINT_RELAXATIONS
            )
        )
    )
    reason = (
        F.when(F.col("wish") == original, PICK).otherwise(NEAR_MISS).alias("reason")
    )
    preferences = shoppers.select("shopper_id", F.col("wish").alias("own_wish"))
    queries = preferences.withColumn("wish", F.explode(variants)).select(
        "shopper_id", "wish", reason
    )
    recommendations = recommend_products(queries, phones)
    return recommendations.select(
        "shopper_id", F.col("duong_dan").alias("family"), "row_id", "reason"
    )


def with_negative_samples(choices: DataFrame, products: LookupTable) -> DataFrame:
    """Return each choice with its ``product`` and ``row_id`` (null if unavailable) and ``rivals``.

    ``rivals`` holds random negative samples. Without them, every non-candidate training example
    would have a positive label.
    """
    num_products = F.lit(max(products.table.count(), 1))
    hashes = (
        F.xxhash64("shopper_id", "family", F.lit(i + 1)) for i in range(NUM_COMPETITORS)
    )
    negatives = F.array(
        *((F.pmod(hash_value, num_products) + 1).cast("int") for hash_value in hashes)
    ).alias("rivals")
    return products.join(choices).select("shopper_id", "product", "row_id", negatives)


def compute_segment_popularity(training_choices: DataFrame) -> DataFrame:
    """Count the shoppers (``fans``) per product in each segment, keyed by ``SEGMENT_ATTRIBUTES``."""
    grouped = training_choices.select(F.inline(_shopper_segments()), "product").groupBy(
        *SEGMENT_ATTRIBUTES, "product"
    )
    return grouped.agg(F.count("*").alias("fans"))


def _get_popular_candidates(
    shoppers: DataFrame,
    popularity: DataFrame,
    cheapest_listings: LookupTable,
    top_n: int,
) -> DataFrame:
    """Pair each shopper with the ``top_n`` most popular products in each of their segments."""
    top_products = top_n_per_group(
        popularity, SEGMENT_ATTRIBUTES, [F.desc("fans"), "product"], top_n, "place"
    )
    top_by_segment = (
        cheapest_listings.join(top_products, "inner")
        .groupBy(F.struct(*SEGMENT_ATTRIBUTES).alias("circle"))
        .agg(F.collect_list(F.struct("product", "row_id")).alias("top"))
    )
    memberships = shoppers.select(
        "shopper_id",
        *SEGMENT_ATTRIBUTES,
        F.explode(_shopper_segments()).alias("circle")
    )
    return (
        LookupTable(top_by_segment, ["circle"])
        .join(memberships, "inner")
        .select("*", F.inline("top"))
    )


def build_example_pairs(
    shoppers: LookupTable,
    products: LookupTable,
    rule_candidates: DataFrame,
    choices: DataFrame,
    popularity: DataFrame,
    top_n: int,
) -> DataFrame:
    """Return distinct (``shopper_id``, ``product``) pairs with their ``row_id`` and ``reason``.

    Each pair includes the shopper's ``SEGMENT_ATTRIBUTES`` and ``is_chosen`` (true or null).
    Held-out choices label existing pairs but never create new ones. Products that are not
    rule-based candidates are represented by their cheapest listing.
    """
    cheapest_listings = LookupTable(products.table.drop("family"), ["product"])
    indexed_candidates = products.join(
        rule_candidates.withColumnRenamed("row_id", "picked"), "inner"
    )
    rule_pairs = indexed_candidates.select(
        "shopper_id", "product", F.col("picked").alias("row_id"), "reason"
    )
    is_training = ~F.col("is_held_out")
    negative_product = F.explode("rivals").alias("product")
    negative_pairs = choices.filter(is_training).select(
        "shopper_id", *SEGMENT_ATTRIBUTES, negative_product
    )
    sources = [
        (shoppers.join(rule_pairs, like=rule_candidates), F.col("reason"), None),
        (
            _get_popular_candidates(
                shoppers.table, popularity, cheapest_listings, top_n
            ),
            F.lit(FAVOURITE),
            None,
        ),
        (choices, F.when(is_training, LESSON), True),
        (cheapest_listings.join(negative_pairs, "inner"), F.lit(LESSON), None),
    ]
    pair_keys = ["shopper_id", *SEGMENT_ATTRIBUTES, "product"]
    source_dfs = (
        df.select(
            *pair_keys,
            "row_id",
            reason.alias("reason"),
            F.lit(is_chosen).alias("is_chosen")
        )
        for df, reason, is_chosen in sources
    )
    preferred_source = F.min(
        F.when(F.isnotnull("reason"), F.struct("reason", "row_id"))
    )
    return (
        reduce(DataFrame.union, source_dfs)
        .groupBy(*pair_keys)
        .agg(preferred_source.alias("first"), F.max("is_chosen").alias("is_chosen"))
        .filter(F.isnotnull("first"))
        .select(*pair_keys, "first.*", "is_chosen")
    )
