"""Corpus token statistics, computed from an exact histogram of encoded document lengths."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from phoneshelf.llm.bpe import count_tokens
from phoneshelf.llm.kernels.fragments import BPECodec
from phoneshelf.sources.workspace import checkpoint

# Suffix sums are computed within bands of 4,096 lengths, then across the band subtotals.
_BAND_BITS = 12


def _count_documents_at_most() -> Column:
    return F.col("total_documents") - F.col("documents_at_least") + F.col("documents")


def compute_length_histogram(
    documents: DataFrame, codec: BPECodec, *, text_column: str = "text"
) -> DataFrame:
    """Return one row per distinct encoded length ``n_tokens``, with these columns:

    - ``documents``: the number of documents of exactly that length;
    - ``documents_at_least`` and ``tokens_at_least``: suffix sums, including that length;
    - ``total_documents`` and ``total_tokens``: corpus totals;
    - ``quantile``: the fraction of documents of at most that length;
    - ``truncated_tokens``: the corpus token count if every document is truncated to that length.

    Only one count per task and length is shuffled. Null and empty texts have length 0, long texts
    are counted in full, duplicate rows are all counted, and empty input returns no rows. Other
    columns are not read.
    """
    lengths = count_tokens(
        documents.select(text_column), codec, text_column=text_column
    )
    counts = lengths.groupBy("n_tokens").agg(
        F.count("*").alias("documents"), F.sum("n_tokens").alias("tokens")
    )
    banded = checkpoint(counts.withColumn("band", F.shiftright("n_tokens", _BAND_BITS)))

    metrics = ("documents", "tokens")
    desc_window = Window.orderBy(F.desc("band"))
    full_window = desc_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    subtotals = banded.groupBy("band").agg(*(F.sum(col).alias(col) for col in metrics))
    bands = subtotals.select(
        "band",
        *(
            (F.sum(col).over(desc_window) - F.col(col)).alias(f"{col}_above")
            for col in metrics
        ),
        *(F.sum(col).over(full_window).alias(f"total_{col}") for col in metrics),
    )
    band_window = Window.partitionBy("band").orderBy(F.desc("n_tokens"))
    sums = banded.join(bands, "band").withColumns(
        {
            f"{col}_at_least": F.col(f"{col}_above") + F.sum(col).over(band_window)
            for col in metrics
        }
    )
    dropped_tokens = sums.tokens_at_least - sums.n_tokens * sums.documents_at_least
    return sums.select(
        "n_tokens",
        "documents",
        "documents_at_least",
        "tokens_at_least",
        "total_documents",
        "total_tokens",
        (_count_documents_at_most() / sums.total_documents).alias("quantile"),
        (sums.total_tokens - dropped_tokens).alias("truncated_tokens"),
    )


def compute_length_quantiles(
    histogram: DataFrame, quantiles: Sequence[float]
) -> DataFrame:
    """Return the smallest ``n_tokens`` that covers at least each ``share`` of the documents."""
    decimal_quantiles = F.array(
        *(F.lit(Decimal(str(quantile))) for quantile in quantiles)
    )
    return (
        histogram.withColumn("share", F.explode(decimal_quantiles))
        .filter(_count_documents_at_most() >= F.col("share") * F.col("total_documents"))
        .groupBy(F.col("share").cast("double").alias("share"))
        .agg(F.min("n_tokens").alias("n_tokens"))
    )


def compute_truncated_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Count ``truncated_documents`` and retained ``truncated_tokens`` per ``context_limit``."""
    limit = F.col("context_limit")
    longer_documents, longer_tokens = (
        F.max(F.when(F.col("n_tokens") > limit, F.col(suffix_sum)).otherwise(0))
        for suffix_sum in ("documents_at_least", "tokens_at_least")
    )
    retained = F.max("total_tokens") - longer_tokens + limit * longer_documents
    return (
        histogram.withColumn(
            "context_limit", F.explode(F.lit(list(limits)).cast("array<bigint>"))
        )
        .groupBy(limit)
        .agg(
            longer_documents.alias("truncated_documents"),
            retained.alias("truncated_tokens"),
        )
    )
