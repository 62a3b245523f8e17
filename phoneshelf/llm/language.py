"""Language identification by averaged embeddings of hashed subwords, with calibrated rejection."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phoneshelf.llm.columns import encode_utf8, apply_text_kernel
from phoneshelf.llm.kernels.characters import decode_texts
from phoneshelf.llm.kernels.subwords import (
    LanguageModel,
    calibrate,
    train_sgd,
    has_letter,
)
from phoneshelf.llm.samples import take_bounded_sample

# Every n-th example of each language is held out from training for calibration.
_CALIBRATION_STRIDE = 4


def train_language_model(
    documents: DataFrame,
    *,
    text_column: str = "text",
    label_column: str = "lang",
    max_rows: int = 20_000,
    max_bytes: int = 12 << 20,
    steps_per_language: int = 5_000,
    reject_rate: float = 0.002,
    seed: int = 0,
) -> LanguageModel:
    """Train a language identification model on labelled texts.

    The model is fitted on a sample of at most ``max_rows`` texts and ``max_bytes``, split evenly
    across languages, and is independent of row order and partitioning. Its threshold is set to
    reject about ``reject_rate`` of in-distribution texts, then clipped to between 0.5 and 0.9.

    Rows with a null label or no letters are ignored, and texts are deduplicated. If no examples
    remain, an empty model is returned.
    """
    label = F.col(label_column).cast("string")
    labelled_df = documents.select(label, encode_utf8(text_column)).toDF(
        "label", "text"
    )
    sample = take_bounded_sample(
        labelled_df, "text", max_rows, max_bytes, seed
    ).toArrow()
    texts_by_lang = {}
    for language, text in sorted(
        zip(sample["label"].to_pylist(), decode_texts(sample["text"]))
    ):
        if has_letter(text):
            texts_by_lang.setdefault(language, []).append(text)
    if not texts_by_lang:
        return LanguageModel((), np.empty((0, 0)), np.empty((0, 0)))

    training, holdout = [], []
    for language_id, texts in enumerate(texts_by_lang.values()):
        for i, text in enumerate(texts, 1):
            (training if i % _CALIBRATION_STRIDE else holdout).append(
                (text, language_id)
            )
    rng = np.random.default_rng(seed)
    model = train_sgd(
        training, list(texts_by_lang), steps_per_language * len(texts_by_lang), rng
    )
    return calibrate(model, holdout or training, reject_rate, rng)


def identify_language(
    documents: DataFrame, model: LanguageModel, *, text_column: str = "text"
) -> DataFrame:
    """Classify each full text, adding ``lang_pred``, its probability ``score`` and ``rejected``.

    No shuffle is needed, and long texts are processed in chunks. Texts that are null or have no
    letters are labelled ``und``, score 0 and are rejected. Ties go to the first language in sorted
    order. An empty model labels every text ``und`` but rejects no additional texts. All rows are
    preserved, including duplicates, and existing columns with the output names are overwritten.
    """
    output_schema = "lang_pred string, score double, rejected boolean"
    return apply_text_kernel(documents, text_column, model.identify, output_schema)
