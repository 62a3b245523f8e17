"""Byte-pair encoding and decoding using the vocabulary from a ``tokenizers`` file.

Token ids match that library's ``encode(text, add_special_tokens=False)`` without truncation or
padding, and decoded text matches its ``decode(ids, skip_special_tokens=False)``.

None of these functions shuffle. They preserve all rows, including duplicates, and overwrite input
columns that share a name with an output column. Null text is treated as empty. Texts of any length
are encoded in full, in near-linear time.
"""

import os
from pathlib import Path

import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phoneshelf.llm.columns import encode_utf8, apply_batch_kernel
from phoneshelf.llm.kernels.fragments import BPECodec

DEFAULT_TOKENIZER = "word_bpe_49k.json"


def load_codec(path: str | None = None) -> BPECodec:
    """Load a tokenizer file, defaulting to ``DEFAULT_TOKENIZER`` in ``$TOKENIZER_DIR``.

    Only the driver needs the file; its lookup tables (a few MB) are shipped with the job.
    """
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    return BPECodec(file.read_text(encoding="utf-8"))


def encode(
    documents: DataFrame, codec: BPECodec, *, text_column: str = "text"
) -> DataFrame:
    """Tokenise each text and add a ``token_ids`` column."""
    return apply_batch_kernel(
        documents,
        encode_utf8(text_column),
        lambda texts: [codec.encode(texts)],
        "token_ids array<int>",
    )


def decode(
    df: DataFrame, codec: BPECodec, *, ids_column: str = "token_ids"
) -> DataFrame:
    """Decode token ids into a ``decoded_text`` column. Nulls and unknown ids produce no text."""
    return apply_batch_kernel(
        df,
        F.col(ids_column).cast("array<int>"),
        lambda ids: [codec.decode(ids)],
        "decoded_text string",
        divide=lambda batch: [batch],
    )


def round_trip(
    documents: DataFrame, codec: BPECodec, *, text_column: str = "text"
) -> DataFrame:
    """Encode and decode in one pass, adding ``packed_ids`` and ``decoded_text``.

    Ids are packed as little-endian uint32, the format that training data loaders expect.
    """
    schema = "packed_ids binary, decoded_text string"
    return apply_batch_kernel(
        documents, encode_utf8(text_column), codec.round_trip, schema
    )


def count_tokens(
    documents: DataFrame, codec: BPECodec, *, text_column: str = "text"
) -> DataFrame:
    """Add an ``n_tokens`` column without transferring token ids out of the Python worker."""
    return apply_batch_kernel(
        documents,
        encode_utf8(text_column),
        lambda texts: [pc.list_value_length(codec.encode(texts))],
        "n_tokens bigint",
    )
