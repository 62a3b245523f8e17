"""Training data sampling with hard limits on row count and byte size."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phoneshelf.operators.sampling import uniform_hash

# Size ratio between consecutive strata, which limits each label to at most 850 strata.
_STRATUM_RATIO = 2 ** (1 / 16)


def take_bounded_sample(
    examples: DataFrame, column: str, max_rows: int, max_bytes: int, seed: int
) -> DataFrame:
    """Return distinct ``label`` and ``column`` rows, sampled deterministically if over the limits.

    Rows are hashed on ``column`` into strata of geometrically decreasing size. The strata are
    measured without a sort, and whole strata are selected while they fit. Labels get equal quotas,
    and a rare label's unused quota is redistributed to the others. Strata that are oversized due to
    duplicates of one value are skipped, as are rows containing a null.
    """
    stratum = F.floor(-F.log(_STRATUM_RATIO, 1 - uniform_hash(column, seed))).alias(
        "stratum"
    )
    stratified = examples.select("label", column, stratum).dropna(
        subset=["label", column]
    )
    size = F.sum(F.octet_length(F.col(column).cast("string"))).alias("size")
    strata = (
        stratified.groupBy("label", "stratum")
        .agg(F.count("*").alias("rows"), size)
        .toArrow()
    )

    by_label = {}
    for stats in strata.sort_by(
        [("label", "ascending"), ("stratum", "descending")]
    ).to_pylist():
        by_label.setdefault(stats["label"], []).append(stats)
    smallest_first = sorted(
        by_label.values(), key=lambda group: sum(s["size"] for s in group)
    )
    selected = []
    for label_index, label_strata in enumerate(smallest_first):
        reserved_fraction = 1 - 1 / (len(by_label) - label_index)
        reserved_rows = max_rows * reserved_fraction
        reserved_bytes = max_bytes * reserved_fraction
        for stats in label_strata:
            if (
                max_rows - stats["rows"] >= reserved_rows
                and max_bytes - stats["size"] >= reserved_bytes
            ):
                max_rows = max_rows - stats["rows"]
                max_bytes = max_bytes - stats["size"]
                selected.append(stats)

    selected_df = examples.sparkSession.createDataFrame(
        pa.Table.from_pylist(selected, strata.schema)
    )
    sample = stratified.join(
        F.broadcast(selected_df), ["label", "stratum"], "left_semi"
    )
    return sample.drop("stratum").distinct()
