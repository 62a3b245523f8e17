"""Mix sources to target weights by hash-based sampling, using built-in expressions and no sort.

Each source is repeated for as many full epochs as fit in its target. The remainder is sampled: each
document gets a sampling key (``lot``), a hash of its id, and documents with a key below the
source's threshold get one extra copy. A histogram of sizes by the key's leading bits locates the
bucket containing the threshold, and only that bucket is refined. All budgets use the same keys, so
a larger mix is a superset of every smaller one.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from phoneshelf.functions.basics import ColumnOrName
from phoneshelf.llm.columns import pack_rows, unpack_rows
from phoneshelf.operators.lookup import LookupTable, SizedTable
from phoneshelf.operators.ordering import add_row_numbers
from phoneshelf.sources.workspace import checkpoint

# Number of sampling key bits resolved by each histogram pass.
_HISTOGRAM_BITS = (10, 16, 16)
_SAMPLING_KEY_BITS = sum(_HISTOGRAM_BITS)


def word_count(text: ColumnOrName) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast(
        "bigint"
    )


def _source_key(source_column: str) -> Column:
    """Build a non-null string join key, so that null sources also match in joins."""
    return F.coalesce(
        F.concat(F.lit("="), F.col(source_column).cast("string")), F.lit("")
    )


def assign_cyclic_weights(
    documents: DataFrame, pattern: Sequence[float], *, source_column: str = "source"
) -> DataFrame:
    """Cycle ``pattern`` to give each ``source`` a ``weight``, in code point order, nulls last."""
    sources = checkpoint(
        documents.select(F.col(source_column).alias("source")).distinct()
    )
    weight = F.get(F.lit(list(pattern)), (F.col("place") - 1) % len(pattern))
    numbered = add_row_numbers(sources, [F.asc_nulls_last("source")], "place")
    return numbered.select("source", weight.alias("weight"))


def _solve_size_per_weight(sources: DataFrame, budget: float) -> float:
    """Find the size per unit weight at which the targets, limited to ``cap``, fill the budget."""
    size_per_weight, prev_num_capped = 0.0, -1
    while True:
        is_capped = F.col("cap") <= F.col("weight") * size_per_weight
        total_size, num_capped, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.count_if(is_capped),
            F.sum(F.when(is_capped, F.col("cap")).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            return size_per_weight
        size_per_weight = (budget * total_size - capped_size) / uncapped_weight
        prev_num_capped = num_capped


def _compute_targets(
    keyed_docs: DataFrame,
    weights: DataFrame,
    budgets: Sequence[float],
    max_epochs: float,
) -> DataFrame:
    """Compute ``target``, full ``epochs`` and the remainder (``missing``) per source and budget."""
    weight = F.max(F.nanvl(F.col("weight").cast("double"), F.lit(0.0))).alias("weight")
    sources = checkpoint(
        keyed_docs.groupBy("source")
        .agg(
            F.sum("size").alias("source_size"),
            (F.sum("size") * float(max_epochs)).alias("cap"),
        )
        .join(
            weights.groupBy(_source_key("source").alias("source")).agg(weight),
            "source",
            "left",
        )
        .withColumn("weight", F.greatest("weight", F.lit(0.0)))
    )
    targets = [
        F.least("cap", F.col("weight") * _solve_size_per_weight(sources, budget))
        for budget in budgets
    ]
    target_size = F.round("target").cast("bigint")
    remainder = F.coalesce(F.try_mod(target_size, "source_size"), F.lit(0))
    epochs = F.coalesce(
        F.try_divide(target_size - remainder, "source_size"), F.lit(0)
    ).cast("int")
    return sources.select(
        "source",
        "source_size",
        F.posexplode(F.array(*targets)).alias("budget", "target"),
    ).withColumns({"epochs": epochs, "missing": remainder})


def _compute_sampling_thresholds(
    keyed_docs: DataFrame, targets: DataFrame
) -> DataFrame:
    """Find the key ``threshold`` that brings each source's sampled size closest to ``missing``."""
    size, remainder = F.col("size"), F.col("missing")
    unmet_targets = targets.filter(remainder > 0)
    boundaries = unmet_targets.select(
        "source", "budget", remainder, F.lit(0).alias("at")
    )
    bucket_window = Window.partitionBy("source", "at", "budget").orderBy("bucket")
    remaining_bits = _SAMPLING_KEY_BITS
    for bits in _HISTOGRAM_BITS:
        remaining_bits -= bits
        bucket = F.shiftright("lot", remaining_bits)
        histogram = keyed_docs.groupBy("source", bucket.alias("bucket")).agg(
            F.sum(size).alias("size")
        )
        boundaries = SizedTable(
            histogram.withColumn("at", F.shiftright("bucket", bits))
            .join(boundaries, ["source", "at"])
            .withColumn("missing", remainder - F.sum(size).over(bucket_window) + size)
            .filter((remainder >= 0) & (remainder < size))
            .select(
                "source",
                "budget",
                remainder,
                F.col("bucket").alias("at"),
                size.alias("held"),
            )
        ).hinted
        keyed_docs = keyed_docs.withColumn("at", bucket).join(
            boundaries, ["source", "at"], "left_semi"
        )
    threshold = F.col("at") + (2 * remainder >= F.col("held")).cast("int")
    return boundaries.select("source", "budget", threshold.alias("threshold"))


def plan_mixes(
    documents: DataFrame,
    weights: DataFrame,
    budgets: Sequence[float],
    size: Column,
    *,
    max_epochs: float = 1,
    id_column: str = "doc_id",
    source_column: str = "source",
    seed: int = 0,
) -> DataFrame:
    """Add ``source_size`` and the arrays ``targets`` and ``copies``, with one entry per budget.

    A budget is a multiple of the documents' total ``size``, allocated to sources according to the
    ``weights`` table (``source``, ``weight``). Each target is capped at ``max_epochs`` times its
    source's size, and the excess is redistributed until no target exceeds its cap. A source's
    sampled size is within half a document of its rounded target. The result is deterministic, and
    the documents are not shuffled unless there are too many sources to broadcast.

    Null is treated as a regular source. A source without a positive weight is not sampled, and one
    with several weights uses the maximum. A null or negative size counts as 0. Duplicate rows are
    counted separately, and rows with the same id, including null, are selected together. Empty
    input returns no rows, and input columns with the same names as the output columns are
    overwritten.
    """
    packed = pack_rows(
        documents,
        source=_source_key(source_column),
        lot=F.shiftrightunsigned(
            F.xxhash64(F.lit(seed), id_column), 64 - _SAMPLING_KEY_BITS
        ),
        size=F.greatest(size.cast("bigint"), F.lit(0)),
    )
    keyed_docs = checkpoint(packed.select("source", "lot", "size"))
    targets = _compute_targets(keyed_docs, weights, budgets, max_epochs)
    rule = F.struct(
        "budget", "target", "epochs", F.coalesce("threshold", F.lit(0)).alias("below")
    )
    rules = (
        targets.join(
            _compute_sampling_thresholds(keyed_docs, targets),
            ["source", "budget"],
            "left",
        )
        .groupBy("source", "source_size")
        .agg(F.sort_array(F.collect_list(rule)).alias("rules"))
    )
    copies = F.transform(
        "rules", lambda r: r.epochs + (F.col("lot") < r.below).cast("int")
    )
    return unpack_rows(
        LookupTable(rules, ["source"]).join(packed.drop("size"), deal_by=["lot"]),
        source_size=F.col("source_size"),
        targets=F.col("rules.target"),
        copies=copies,
    )


def mix_sources(
    documents: DataFrame,
    weights: DataFrame,
    budget: float,
    size: Column,
    *,
    id_column: str = "doc_id",
    source_column: str = "source",
    **options,
) -> DataFrame:
    """Return each row, unchanged, once per copy that ``plan_mixes`` assigns it for this budget."""
    packed = pack_rows(
        documents, doc_id=F.col(id_column), source=F.col(source_column), size=size
    )
    planned = plan_mixes(packed, weights, [budget], F.col("size"), **options)
    exploded_copies = F.explode(F.array_repeat(F.lit(True), F.get("copies", 0)))
    return unpack_rows(planned.withColumn("copy", exploded_copies))
