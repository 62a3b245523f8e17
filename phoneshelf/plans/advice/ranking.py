"""Personalised ranking model that also covers shoppers whose preferences no phone fully meets.

The model weighs unmet preferences against rating, price and popularity among similar shoppers.
All products that shoppers chose are positive examples. No step collects a shopper's choices into
a single task, so accounts with very many clicks do not cause data skew.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from phoneshelf.operators.lookup import LookupTable
from phoneshelf.operators.ordering import top_n_per_group
from phoneshelf.operators.sampling import uniform_hash
from phoneshelf.operators.shaping import filter_not_null
from phoneshelf.plans.advice import candidates
from phoneshelf.plans.advice.wishes import (
    EXACT_MATCH_CRITERIA,
    MINIMUM_CRITERIA,
    MAX_RECOMMENDATIONS,
    CRITERIA,
    get_available_phones,
    build_shopper_preferences,
)
from phoneshelf.sources.tables import (
    materialize_narrow,
    read_table,
    save_table,
    table_path,
)
from phoneshelf.sources.workspace import (
    checkpoint,
    join_path,
    find_paths,
    resolve_output_dir,
)

HOLDOUT_FRACTION = 0.2
SEED = 42

_PAIR_KEY = ["shopper_id", "family"]


def _read_choices(
    spark: SparkSession, data_dir: str, path: str | None
) -> DataFrame | None:
    """Read shopper-product pairs from ``path``, defaulting to ``shopper_choices`` if it exists."""
    paths = (
        [path] if path else find_paths(spark, table_path(data_dir, "shopper_choices"))
    )
    if not paths:
        return None
    return filter_not_null(
        spark.read.parquet(*paths).select("shopper_id", "duong_dan").toDF(*_PAIR_KEY),
        *_PAIR_KEY,
    )


def _build_shopper_lookup(preferences: DataFrame, choices: DataFrame) -> LookupTable:
    """Build a lookup of shoppers with a profile or a choice. ``wish`` is null without a profile."""
    active_shoppers = choices.select(
        "shopper_id", F.lit(True).alias("has_chosen")
    ).distinct()
    is_held_out = F.isnotnull("wish") & (
        uniform_hash("shopper_id", SEED) < HOLDOUT_FRACTION
    )
    shoppers = candidates.with_segment_attributes(
        checkpoint(preferences.join(active_shoppers, "shopper_id", "full"))
    )
    return LookupTable(shoppers.withColumn("is_held_out", is_held_out), ["shopper_id"])


def _aggregate_popularity(
    popularity: DataFrame, keys: list[str], total_column: str
) -> DataFrame:
    """Return each key's shopper count as ``total_column``, plus a small ``by_budget`` count map."""
    is_total = F.isnull("budget")
    budget_counts = F.collect_list(F.when(~is_total, F.struct("budget", "fans")))
    # Repartition first: raw rows take fewer shuffle bytes than partially aggregated lists.
    repartitioned = popularity.repartition(*keys)
    return repartitioned.groupBy(*keys).agg(
        F.max(F.when(is_total, F.col("fans"))).alias(total_column),
        F.map_from_entries(budget_counts).alias("by_budget"),
    )


def _enrich_pairs(
    pairs: DataFrame,
    phones: DataFrame,
    shopper_lookup: LookupTable,
    popularity: DataFrame,
) -> DataFrame:
    """Join the feature inputs onto the pairs. ``is_liked`` is null for shoppers with no choices.

    The pairs are shuffled at most three times, and only the last shuffle includes phone details.
    """
    keys = ["product", "taste"]
    brand_popularity = LookupTable(
        _aggregate_popularity(filter_not_null(popularity, "taste"), keys, "fans_brand"),
        keys,
    )
    overall_popularity = _aggregate_popularity(
        popularity.filter(F.isnull("taste")), ["product"], "fans_all"
    )
    listing_popularity = (
        pairs.select("row_id", "product")
        .distinct()
        .join(overall_popularity, "product", "left")
    )
    details = phones.select("merit.*", F.struct(*CRITERIA).alias("phone"))
    listing_lookup = LookupTable(
        details.join(listing_popularity.drop("product"), "row_id"), ["row_id"]
    )

    enriched = pairs
    budget_popularity = F.try_element_at("by_budget", F.col("budget"))
    for lookup, name in (
        (brand_popularity, "fans_brand_and_budget"),
        (listing_lookup, "fans_budget"),
    ):
        enriched = lookup.join(enriched, deal_by=["shopper_id"], like=pairs)
        enriched = enriched.withColumn(name, budget_popularity).drop("by_budget", *keys)
    enriched = shopper_lookup.join(
        enriched.drop("budget"), deal_by=["row_id"], like=pairs
    )
    is_liked = F.when(F.col("has_chosen"), F.isnotnull("is_chosen"))
    return enriched.withColumn("is_liked", is_liked).drop(
        *candidates.SEGMENT_ATTRIBUTES
    )


def _build_feature_columns() -> dict[str, Column]:
    """Build features for unmet preferences, popularity, listing attributes and candidate source."""
    preferences = F.col("wish")
    phone = F.col("phone")
    features = {}
    for field in CRITERIA:
        is_met = (
            phone[field] == preferences[field]
            if field in EXACT_MATCH_CRITERIA
            else phone[field] >= preferences[field]
        )
        features[f"misses_{field}"] = preferences[field].isNotNull() & ~F.coalesce(
            is_met, F.lit(False)
        )
    for field in MINIMUM_CRITERIA:
        shortfall = F.try_divide(
            preferences[field] - phone[field], F.abs(preferences[field])
        )
        features[f"lacks_{field}"] = F.log1p(F.greatest(shortfall, F.lit(0.0)))
    # Subtract a training shopper's own choice from the popularity counts to avoid label leakage.
    own_contribution = (F.isnotnull("is_chosen") & ~F.col("is_held_out")).cast("int")
    for segment in candidates.SHOPPER_SEGMENTS:
        features[f"following_{segment}"] = F.log1p(
            F.coalesce(f"fans_{segment}", F.lit(0)) - own_contribution
        )
    return features | {
        "rating": F.greatest(-F.col("danh_gia_order"), F.lit(0.0)),
        "comments": F.log1p(F.greatest(-F.col("so_luong_binh_luan_order"), F.lit(0.0))),
        "price": F.log("gia_moi"),
        "is_pick": F.col("reason") == candidates.PICK,
        "is_candidate": F.col("reason") != candidates.LESSON,
    }


def _train_and_save_model(
    training: DataFrame, features: list[str], path: str
) -> PipelineModel:
    """Fit the model, save it to ``path`` and return the reloaded copy."""
    if training.isEmpty():
        raise ValueError("There are no shoppers with candidate phones to learn from.")
    assembler = VectorAssembler(inputCols=features, outputCol="features")
    pipeline = Pipeline(
        stages=[assembler, LogisticRegression(maxIter=20, regParam=0.001)]
    )
    labelled = training.withColumn("label", F.col("is_liked").cast("int"))
    pipeline.fit(labelled).write().overwrite().save(path)
    # A freshly fitted model references the session, which cannot always be serialised for tasks.
    return PipelineModel.load(path)


def _rank_candidates(
    model: PipelineModel, examples: DataFrame, phones: DataFrame
) -> DataFrame:
    """Return the top-scoring candidates for each shopper with a profile."""
    eligible = examples.filter(F.col("is_candidate") & F.isnotnull("wish"))
    scored = model.transform(eligible).withColumn(
        "score", F.get(vector_to_array("probability"), 1)
    )
    order = [F.desc("score"), "row_id"]
    key_columns = ["shopper_id", "pick_rank", "row_id"]
    value_columns = ["gia_moi", "score", "is_pick", "is_held_out", "is_liked"]
    top_candidates = top_n_per_group(
        scored, ["shopper_id"], order, MAX_RECOMMENDATIONS, "pick_rank"
    )
    rankings = materialize_narrow(top_candidates.select(*key_columns, *value_columns))
    urls = phones.select("merit.row_id", F.col("family").alias("duong_dan"))
    ranked_ids = LookupTable(rankings.select("row_id").distinct(), ["row_id"]).hinted
    with_urls = LookupTable(urls.join(ranked_ids, "row_id", "semi"), ["row_id"]).join(
        rankings, deal_by=key_columns
    )
    return with_urls.select(*key_columns, "duong_dan", *value_columns)


def _evaluate_recall(
    rankings: DataFrame, examples: DataFrame, choices: DataFrame
) -> DataFrame:
    """Compute recall@5 over all held-out choices for the model and the rule-based baseline."""
    is_held_out = F.col("is_held_out")
    is_liked = F.col("is_liked")
    held_out_count = F.lit(choices.filter(is_held_out).count()).cast("bigint")
    model_hits = F.lit(rankings.filter(is_held_out & is_liked).count())
    rule_hits = F.count_if(is_held_out & is_liked & F.col("is_pick"))
    return examples.agg(
        F.try_divide(model_hits, held_out_count).alias("held_out_recall"),
        F.try_divide(rule_hits, held_out_count).alias("rule_recall"),
        held_out_count.alias("held_out_choices"),
        F.count_if(~is_held_out & is_liked).alias("learnt_choices"),
    )


def learn_personal_ranking(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    choices: str | None = None,
    favourites: int = 15,
) -> DataFrame:
    """Train a preference model and use it to rank the top five products for each shopper.

    ``choices`` is the path to a Parquet table of clicks or purchases with ``shopper_id`` and
    ``duong_dan`` columns, by default ``shopper_choices``. If the shop has no such table yet, the
    rule-based recommendations are used instead. ``favourites`` is the number of popular products
    that each shopper segment contributes as candidates.

    20% of shoppers are held out: their choices are excluded from training and popularity counts.
    Writes ``ranking_model``, ``rankings`` (also returned) and ``ranking_quality``, which compares
    the model's recall over all held-out choices with the rule-based baseline.
    """
    out_dir = resolve_output_dir(spark, out_dir, "personal-ranking")
    preferences = build_shopper_preferences(
        read_table(spark, data_dir, "shopper_profiles")
    )
    phones = get_available_phones(read_table(spark, data_dir, "phone_listings"))
    rule_candidates = materialize_narrow(
        candidates.get_rule_based_candidates(preferences, phones)
    )
    raw_choices = _read_choices(spark, data_dir, choices)
    if raw_choices is None:
        raw_choices = rule_candidates.filter(F.col("reason") == candidates.PICK).select(
            *_PAIR_KEY
        )
    distinct_choices = materialize_narrow(raw_choices.distinct())

    shopper_lookup = _build_shopper_lookup(preferences, distinct_choices)
    products = candidates.build_product_index(phones)
    indexed_choices = candidates.with_negative_samples(distinct_choices, products)
    enriched_choices = materialize_narrow(
        shopper_lookup.join(indexed_choices, like=distinct_choices).drop("wish")
    )
    available_choices = filter_not_null(enriched_choices, "product")
    popularity = materialize_narrow(
        candidates.compute_segment_popularity(
            available_choices.filter(~F.col("is_held_out"))
        )
    )
    pairs = candidates.build_example_pairs(
        shopper_lookup,
        products,
        rule_candidates,
        available_choices,
        popularity,
        favourites,
    )
    # Sort similar pairs together to improve compression in both the table and the next shuffle.
    pairs = materialize_narrow(
        pairs.sortWithinPartitions("product", "row_id", *candidates.SEGMENT_ATTRIBUTES)
    )
    features = _build_feature_columns()
    examples = materialize_narrow(
        _enrich_pairs(pairs, phones, shopper_lookup, popularity)
    ).withColumns(features)

    training = filter_not_null(examples, "is_liked").filter(~F.col("is_held_out"))
    model = _train_and_save_model(
        training, list(features), join_path(out_dir, "ranking_model")
    )
    rankings = save_table(
        _rank_candidates(model, examples, phones), join_path(out_dir, "rankings")
    )
    save_table(
        _evaluate_recall(rankings, examples, enriched_choices),
        join_path(out_dir, "ranking_quality"),
    )
    return rankings
