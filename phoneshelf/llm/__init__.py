"""Operators that prepare a text corpus for training a language model.

Nothing else in the library depends on this package.
"""

from phoneshelf.llm.jobs import (
    document_languages,
    document_shards,
    document_toxicity,
    near_duplicate_groups,
    nearest_embeddings,
    source_mix,
    token_digests,
    token_lengths,
    top_inner_products,
)

__all__ = [
    "document_languages",
    "document_shards",
    "document_toxicity",
    "near_duplicate_groups",
    "nearest_embeddings",
    "source_mix",
    "token_digests",
    "token_lengths",
    "top_inner_products",
]
