"""Item co-occurrence counts that handle skew from large baskets and frequent items."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phoneshelf.operators.lookup import LookupTable
from phoneshelf.sources.workspace import checkpoint

BUNDLE_ITEMS = 128


def count_cooccurrences(
    basket_items: DataFrame, bundle_items: int = BUNDLE_ITEMS
) -> DataFrame:
    """Count the baskets ``shared`` by each co-occurring pair, where ``item`` < ``other``.

    ``basket_items`` must be a checkpointed table of distinct ``basket`` and ``item`` pairs. Large
    baskets are split into hash buckets, and bucket pairs are spread across partitions. Item pairs
    are generated and pre-aggregated within each task, so frequent items do not create hot keys.
    """
    bucket_counts = basket_items.groupBy("basket").agg(
        F.ceil(F.count("*") / bundle_items).alias("bundles")
    )
    bucket_id = F.pmod(F.hash("item"), F.coalesce("bundles", F.lit(1))).alias("bundle")
    buckets_df = checkpoint(
        LookupTable(bucket_counts.filter(F.col("bundles") > 1), ["basket"])
        .join(basket_items)
        .groupBy("basket", bucket_id)
        .agg(F.collect_list("item").alias("items"))
    )
    num_partitions = int(
        basket_items.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    left, right = F.col("one"), F.col("two")
    return (
        buckets_df.join(buckets_df.toDF("basket", "later", "later_items"), "basket")
        .filter(F.col("bundle") <= F.col("later"))
        .repartition(num_partitions, "basket", "bundle", "later")
        .withColumn("one", F.explode("items"))
        .withColumn("two", F.explode("later_items"))
        .filter((F.col("bundle") < F.col("later")) | (left < right))
        .groupBy(
            F.least(left, right).alias("item"), F.greatest(left, right).alias("other")
        )
        .agg(F.count("*").alias("shared"))
    )
