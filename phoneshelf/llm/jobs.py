"""Jobs that run the corpus operators with production settings on a directory of tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from phoneshelf.llm import bpe, stored_models
from phoneshelf.llm.kernels.noisy_or import ToxicityModel
from phoneshelf.llm.kernels.subwords import LanguageModel
from phoneshelf.llm.language import identify_language, train_language_model
from phoneshelf.llm.lengths import compute_length_histogram
from phoneshelf.llm.mixing import assign_cyclic_weights, plan_mixes, word_count
from phoneshelf.llm.near_duplicates import find_near_duplicates
from phoneshelf.llm.search import approximate_neighbours, exact_top_k, to_fixed_point
from phoneshelf.llm.sharding import assign_shards
from phoneshelf.llm.toxicity import score_toxicity, train_toxicity_model
from phoneshelf.operators.shaping import ensure_parallelism
from phoneshelf.sources.tables import table_path
from phoneshelf.sources.workspace import checkpoint, is_complete

SOURCE_WEIGHTS = (5, 2, 1)
MIX_BUDGET = 1.5
MAX_EPOCHS = 2


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``embeddings`` table with all its columns."""
    return spark.read.parquet(table_path(data_dir, name))


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def _assign_fold(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds


def _is_language_test() -> Column:
    return _assign_fold(4).eqNullSafe(2)


def _is_toxicity_test() -> Column:
    return _assign_fold(5).eqNullSafe(0)


def build_language_model(documents: DataFrame) -> LanguageModel:
    """Train a language identification model, holding out 25% of the documents for testing."""
    return train_language_model(documents.filter(~_is_language_test()))


def build_toxicity_model(documents: DataFrame, data_dir: str) -> ToxicityModel:
    """Train a toxicity model, holding out 20% of the ``labels`` table for testing."""
    labels = read_corpus_table(documents.sparkSession, data_dir, "labels")
    return train_toxicity_model(documents, labels.filter(~_is_toxicity_test()))


def document_languages(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Predict each document's language and flag the documents held out from training.

    If ``model_dir`` contains a saved model, it is reused and the ``lang`` column is not required.
    Otherwise a new model is trained, and saved to ``model_dir`` if given.
    """
    if model_dir and is_complete(spark, model_dir):
        model = stored_models.load_language_model(spark, model_dir)
    else:
        model = build_language_model(read_corpus_table(spark, data_dir, "documents"))
        if model_dir:
            stored_models.save_language_model(spark, model, model_dir)
    return identify_language(_read_texts(spark, data_dir), model).select(
        "doc_id",
        _is_language_test().alias("held_out"),
        "lang_pred",
        "score",
        "rejected",
    )


def document_toxicity(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Score each document for toxicity and locate its offending sentences.

    If ``model_dir`` contains a saved model, it is reused and the ``labels`` table is not required.
    Otherwise a new model is trained, and saved to ``model_dir`` if given.
    """
    if model_dir and is_complete(spark, model_dir):
        model = stored_models.load_toxicity_model(spark, model_dir)
    else:
        model = build_toxicity_model(
            read_corpus_table(spark, data_dir, "documents"), data_dir
        )
        if model_dir:
            stored_models.save_toxicity_model(spark, model, model_dir)
    return score_toxicity(_read_texts(spark, data_dir), model).select(
        "doc_id",
        _is_toxicity_test().alias("held_out"),
        "score",
        "predicted",
        "offending",
    )


def document_shards(spark: SparkSession, data_dir: str, shards: int = 24) -> DataFrame:
    """Assign each document a shard and slot, balancing shards by size in bytes.

    ``law`` is the balancing strategy. With this strategy, adding a shard shifts every boundary, so
    ``grown_shard`` is always null.
    """
    documents = read_corpus_table(spark, data_dir, "documents")
    with_checksums = documents.select(
        "doc_id", "text", F.crc32("text").alias("text_crc32")
    )
    return assign_shards(with_checksums, shards).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning checksums of its token ids and decoded text."""
    return bpe.round_trip(
        _read_texts(spark, data_dir), bpe.load_codec(tokenizer)
    ).select(
        "doc_id",
        (F.octet_length("packed_ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("decoded_text", 256).alias("decoded_sha256"),
    )


def token_lengths(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Compute a histogram of document token counts, with quantiles and totals per length limit."""
    return compute_length_histogram(
        _read_texts(spark, data_dir), bpe.load_codec(tokenizer)
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a mix 1.5 times the corpus size."""
    documents = read_corpus_table(spark, data_dir, "documents")
    doc_sizes = checkpoint(
        documents.select("doc_id", "source", word_count("text").alias("size"))
    )
    weights = assign_cyclic_weights(doc_sizes, SOURCE_WEIGHTS)
    return plan_mixes(
        doc_sizes, weights, [MIX_BUDGET], F.col("size"), max_epochs=MAX_EPOCHS
    ).select(
        "doc_id",
        "size",
        "source_size",
        F.get("targets", 0).alias("target"),
        (F.get("copies", 0) * F.col("size")).alias("taken"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose five-word shingle similarity is at least 0.85."""
    return find_near_duplicates(_read_texts(spark, data_dir), 0.85)


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact top 10 neighbours of every 100th vector by fixed-point inner product."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", to_fixed_point("embedding", 1024).alias("embedding")
    )
    return exact_top_k(vectors.filter(F.col("vec_id") % 100 == 0), vectors, 10)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the approximate top 5 cosine neighbours of every 50th vector using an LSH forest."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return approximate_neighbours(vectors.filter(F.col("vec_id") % 50 == 0), vectors, 5)
