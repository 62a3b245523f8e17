"""Pipeline that turns raw documents into a tokenised training mix.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. Its
output is written to Parquet and read back as the next stage's ``docs``, so executor loss never
recomputes earlier stages. All stages but the last preserve their input columns and values,
including extra columns. No stage truncates text, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phoneshelf.llm import bpe, jobs
from phoneshelf.llm.columns import pack_rows, unpack_rows
from phoneshelf.llm.language import identify_language
from phoneshelf.llm.mixing import assign_cyclic_weights, mix_sources, word_count
from phoneshelf.llm.near_duplicates import drop_near_duplicates
from phoneshelf.llm.toxicity import score_toxicity
from phoneshelf.operators.shaping import ensure_parallelism
from phoneshelf.sources.workspace import (
    COMMIT_MARKER_OPTIONS,
    join_path,
    is_complete,
    resolve_output_dir,
)


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the ``labels`` table.

    Null and empty texts are kept, and duplicate rows are all kept or all dropped. Nothing is
    dropped unless the labels contain both classes.
    """
    model = jobs.build_toxicity_model(docs, sf_dir)
    scored = score_toxicity(
        pack_rows(ensure_parallelism(docs), text=F.col("text")), model
    )
    return unpack_rows(scored.filter(F.col("predicted") == 0))


def remove_unidentified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language cannot be identified by a model trained on ``lang``.

    Null texts and texts with no letters are dropped. Documents with a null ``lang`` are classified
    as usual, and duplicate rows are all kept or all dropped.
    """
    model = jobs.build_language_model(docs)
    identified = identify_language(
        pack_rows(ensure_parallelism(docs), text=F.col("text")), model
    )
    return unpack_rows(identified.filter(~F.col("rejected")))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents with shingle similarity >= 0.8, keeping the smallest id per group.

    Rows with a null id or no words are kept, and exact duplicate rows are reduced to one.
    """
    return drop_near_duplicates(ensure_parallelism(docs), 0.8)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to two times so that word counts match the source weights.

    Null is treated as its own source, null texts have zero words, and duplicate rows each count.
    """
    weights = assign_cyclic_weights(docs, jobs.SOURCE_WEIGHTS)
    n_words = word_count("text")
    return mix_sources(
        docs, weights, jobs.MIX_BUDGET, n_words, max_epochs=jobs.MAX_EPOCHS
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and ``n_tokens``; null text yields no tokens."""
    encoded = bpe.encode(ensure_parallelism(docs), bpe.load_codec()).drop("text")
    return encoded.withColumn("n_tokens", F.size("token_ids").cast("bigint"))


STAGES = [
    ("toxicity", remove_toxic),
    ("language", remove_unidentified),
    ("near_duplicates", remove_near_duplicates),
    ("mixing", mix),
    ("encoding", tokenize),
]


def _get_resume_point(
    spark: SparkSession, sf_dir: str, earlier: str | None
) -> tuple[int, DataFrame]:
    """Return the number of stages the ``earlier`` run completed and the next stage's input."""
    for stage_number, (name, _) in reversed(list(enumerate(STAGES, 1))):
        if earlier and is_complete(spark, join_path(earlier, name)):
            return stage_number, spark.read.parquet(join_path(earlier, name))
    return 0, jobs.read_corpus_table(spark, sf_dir, "documents")


def run(
    spark: SparkSession,
    sf_dir: str,
    out_dir: str | None = None,
    resume_from: str | None = None,
) -> DataFrame:
    """Run all stages on the ``documents`` table and return the tokenised mix.

    Each stage writes a new table under its name in ``out_dir``, which defaults to scratch space.
    ``resume_from`` is the ``out_dir`` of an interrupted run. The pipeline resumes after the last
    stage fully written there and does not modify that directory.
    """
    out_dir = resolve_output_dir(spark, out_dir, "corpus")
    n_completed, docs = _get_resume_point(spark, sf_dir, resume_from)
    for name, stage in STAGES[n_completed:]:
        stage(spark, docs, sf_dir).write.options(**COMMIT_MARKER_OPTIONS).parquet(
            join_path(out_dir, name)
        )
        docs = spark.read.parquet(join_path(out_dir, name))
    return docs
