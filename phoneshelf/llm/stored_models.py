"""Save and load trained classifiers as single-row Parquet tables for reuse across corpora.

The tables contain only strings and numbers, so loading a model executes no code. Each model is
written to a new directory at any location Spark can write to.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from phoneshelf.llm.kernels.noisy_or import CueVocabulary, ToxicityModel
from phoneshelf.llm.kernels.subwords import LanguageModel
from phoneshelf.sources.workspace import COMMIT_MARKER_OPTIONS


def _save_arrays(
    spark: SparkSession, path: str, **arrays: np.ndarray | pa.Array
) -> None:
    row = {
        name: pa.ListArray.from_arrays([0, len(array)], array)
        for name, array in arrays.items()
    }
    spark.createDataFrame(pa.table(row)).write.options(**COMMIT_MARKER_OPTIONS).parquet(
        path
    )


def _load_arrays(spark: SparkSession, path: str, *columns: str) -> list[np.ndarray]:
    table = spark.read.parquet(path).select(*columns).toArrow()
    return [column[0].values.to_numpy(zero_copy_only=False) for column in table.columns]


def save_language_model(spark: SparkSession, model: LanguageModel, path: str) -> None:
    """Save a model and its calibration. Fails if ``path`` already exists."""
    _save_arrays(
        spark,
        path,
        languages=pa.array(model.languages, pa.string()),
        shape=np.array(model.embeddings.shape),
        embeddings=model.embeddings.ravel(),
        output=model.output.ravel(),
        threshold=np.array([model.threshold]),
    )


def load_language_model(spark: SparkSession, path: str) -> LanguageModel:
    """Load a model saved by ``save_language_model``. Its scores match the original's."""
    columns = "languages", "shape", "embeddings", "output", "threshold"
    languages, (num_buckets, dim), embeddings, output, threshold = _load_arrays(
        spark, path, *columns
    )
    layers = embeddings.reshape(num_buckets, dim), output.reshape(dim, len(languages))
    return LanguageModel(tuple(languages), *layers, threshold.item())


def save_toxicity_model(spark: SparkSession, model: ToxicityModel, path: str) -> None:
    """Save a model's cue hashes and weights. Fails if ``path`` already exists."""
    cues = model.cues.hashes.to_numpy()
    _save_arrays(
        spark, path, cues=cues, weights=model.weights, leak=np.array([model.leak])
    )


def load_toxicity_model(spark: SparkSession, path: str) -> ToxicityModel:
    """Load a model saved by ``save_toxicity_model``. Its scores match the original's."""
    cues, weights, leak = _load_arrays(spark, path, "cues", "weights", "leak")
    return ToxicityModel(CueVocabulary(cues), weights, leak.item())
