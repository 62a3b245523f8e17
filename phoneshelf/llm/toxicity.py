"""Toxicity detection by multiple-instance learning: sentence scores from document-level labels."""

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phoneshelf.llm.columns import encode_utf8, apply_text_kernel
from phoneshelf.llm.kernels.noisy_or import (
    SentenceBags,
    CueVocabulary,
    StemHashes,
    ToxicityModel,
    fit,
)
from phoneshelf.llm.samples import take_bounded_sample
from phoneshelf.sources.workspace import checkpoint

# A candidate stem must occur in at least this many toxic texts, with this lift over clean texts.
_MIN_TOXIC_TEXTS = 2
_MIN_LIFT = 3


def _count_by_class(df: DataFrame) -> np.ndarray:
    """Return the row counts as ``[clean, toxic]``."""
    return np.array(df.agg(F.count_if(~F.col("label")), F.count_if("label")).first())


def _select_candidate_stems(
    examples: DataFrame, class_counts: np.ndarray, max_cues: int
) -> np.ndarray:
    """Select the stems most strongly associated with toxic texts."""
    stems_df = apply_text_kernel(
        examples, "text", StemHashes().distinct, "stems array<bigint>"
    )
    by_stem = stems_df.select("label", F.explode("stems").alias("stem")).groupBy("stem")
    toxic_count = F.count_if("label")
    clean_count = F.count_if(~F.col("label"))
    lift = toxic_count / (clean_count + 0.5) * float(class_counts[0] / class_counts[1])
    return (
        by_stem.agg(toxic_count.alias("toxic"), lift.alias("lift"))
        .filter((F.col("toxic") >= _MIN_TOXIC_TEXTS) & (F.col("lift") >= _MIN_LIFT))
        .orderBy(F.desc(F.col("toxic") * F.log("lift")), "stem")
        .limit(max_cues)
        .toArrow()["stem"]
        .to_numpy()
    )


def _build_sentence_bags(
    examples: DataFrame, candidates: np.ndarray, class_weights: np.ndarray
) -> SentenceBags:
    """Collect candidate stem occurrences by sentence. The texts stay on the executors."""
    schema = "cues array<bigint>, starts array<bigint>, ends array<bigint>"
    matches = (
        apply_text_kernel(examples, "text", CueVocabulary(candidates).find, schema)
        .select(F.xxhash64("text", "label").alias("order"), "label", "cues", "starts")
        .toArrow()
        .sort_by("order")
    )
    doc_indices = np.repeat(
        np.arange(len(matches)), pc.list_value_length(matches["cues"])
    )
    cues, starts = (
        pc.list_flatten(matches[name]).to_numpy() for name in ("cues", "starts")
    )
    sentence_keys, sentence_ids = np.unique(
        doc_indices << 32 | starts, return_inverse=True
    )
    is_toxic = matches["label"].to_numpy().astype(int)
    return SentenceBags(
        cues, sentence_ids, sentence_keys >> 32, is_toxic, class_weights[is_toxic]
    )


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
    max_rows: int = 16_000,
    max_bytes: int = 64 << 20,
    max_cues: int = 4_096,
    seed: int = 0,
) -> ToxicityModel:
    """Learn which stems make a sentence toxic from document-level ``labels`` (1 means toxic).

    The model is fitted on a sample of at most ``max_rows`` documents and ``max_bytes``, balanced by
    class where possible and reweighted to the original label distribution. It learns weights for at
    most ``max_cues`` stems and is independent of row order and partitioning.

    Null ids, labels and texts are ignored, duplicate texts count once, and a document is toxic if
    any of its labels is toxic. If either class has no examples, the model scores every text 0.
    """
    doc_id = F.col(id_column).alias("id")
    is_toxic = F.col(label_column).cast("int") == 1
    doc_labels = checkpoint(labels.groupBy(doc_id).agg(F.max(is_toxic).alias("label")))
    sampled_labels = take_bounded_sample(doc_labels, "id", max_rows, max_bytes, seed)
    texts_df = documents.select(doc_id, encode_utf8(text_column).alias("text"))
    labelled_df = checkpoint(texts_df.join(F.broadcast(sampled_labels), "id"))
    examples = checkpoint(
        take_bounded_sample(labelled_df, "text", max_rows, max_bytes, seed)
    )

    population_counts = _count_by_class(doc_labels)
    sample_counts = _count_by_class(examples)
    if not sample_counts.all():
        return ToxicityModel(CueVocabulary(np.empty(0, np.int64)), np.empty(0), 0.0)
    candidates = _select_candidate_stems(examples, sample_counts, max_cues)
    class_weights = (population_counts / population_counts.sum()) / (
        sample_counts / sample_counts.sum()
    )
    return fit(_build_sentence_bags(examples, candidates, class_weights), candidates)


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, *, text_column: str = "text"
) -> DataFrame:
    """Add each document's toxicity ``score``, ``predicted`` label and ``offending`` sentences.

    ``predicted`` is 1 when the score is at least 0.5. In that case, ``offending`` lists the
    ``start``, ``end`` and ``score`` of each toxic sentence, which is ``text[start:end]`` in Python.

    Scoring needs no shuffle, and long texts are processed in chunks. Null and empty texts get the
    same score as a text of any length without cues, which is below 0.5. All rows are kept, including
    duplicates. Existing columns with the same names as the output columns are overwritten.
    """
    schema = "score double, predicted int, offending array<struct<start:int,end:int,score:double>>"
    return apply_text_kernel(documents, text_column, model.judge, schema)
