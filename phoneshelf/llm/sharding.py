"""Size-balanced sharding using range partitioning with sampled splitters.

A record's sort key is a hash of its text followed by a hash of its id, so sources mix evenly and
duplicate texts are adjacent. A size-weighted sample of the keys splits them into ranges much
smaller than a shard; oversized ranges are resampled and split again. Consecutive ranges are then
assigned to shards based on their exact sizes.
"""

from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from phoneshelf.llm.columns import pack_rows, unpack_rows, encode_utf8
from phoneshelf.operators.sampling import uniform_hash
from phoneshelf.sources.workspace import checkpoint

# Per-record overhead for the id, added to the text size.
RECORD_BYTES = 8

_ID_BITS = 24
# Target range size as a fraction of the size limit, and the number of keys sampled per range.
_RANGE_FILL = 1 / 3
_KEYS_PER_RANGE = 8


@dataclass(frozen=True)
class _KeyRanges:
    """Sorted, non-empty key ranges with their ``first`` and ``last`` keys and size statistics."""

    first: np.ndarray
    last: np.ndarray
    rows: np.ndarray
    size: np.ndarray
    largest_record: np.ndarray

    @property
    def splitters(self) -> np.ndarray:
        return self.first[1:]

    @property
    def is_one_group(self) -> np.ndarray:
        return self.first >> _ID_BITS == self.last >> _ID_BITS


def _lookup_by_range(splitters: np.ndarray, **fields: np.ndarray) -> Column:
    """Return a struct of the ``fields`` values for the range containing each record's ``key``."""

    @F.arrow_udf(", ".join(f"{name} bigint" for name in fields))
    def lookup_range(keys: pa.Array) -> pa.Array:
        range_ids = splitters.searchsorted(keys.to_numpy(), side="right")
        arrays = [column[range_ids].astype(np.int64) for column in fields.values()]
        return pa.StructArray.from_arrays(arrays, list(fields))

    return lookup_range("key")


def _compute_range_stats(records: DataFrame, splitters: np.ndarray) -> _KeyRanges:
    range_id = _lookup_by_range(splitters, number=np.arange(len(splitters) + 1)).number
    stats = (
        records.withColumn("number", range_id if len(splitters) else F.lit(0))
        .groupBy("number")
        .agg(F.min("key"), F.max("key"), F.count("*"), F.sum("size"), F.max("size"))
        .toArrow()
        .sort_by("number")
    )
    return _KeyRanges(*(column.to_numpy() for column in stats.columns[1:]))


def _split_oversized_ranges(
    records: DataFrame,
    ranges: _KeyRanges,
    is_oversized: np.ndarray,
    target_bytes: float,
    seed: int,
) -> np.ndarray:
    """Return the current splitters plus new ones about every ``target_bytes`` in oversized ranges.

    A split isolates a whole group of duplicate texts, unless the range contains only that group.
    """
    bytes_per_sample = target_bytes / _KEYS_PER_RANGE
    sample = (
        records.filter(uniform_hash("key", seed) * bytes_per_sample < F.col("size"))
        .filter(_lookup_by_range(ranges.splitters, overfull=is_oversized).overfull == 1)
        .distinct()
        .toArrow()
        .sort_by("key")
    )
    bucket_ids = (
        np.cumsum(np.maximum(sample["size"].to_numpy(), bytes_per_sample))
        // target_bytes
    )
    quantiles = sample["key"].to_numpy()[np.diff(bucket_ids, prepend=0) > 0]
    # Also split each oversized range at its last key to guarantee progress for any sample.
    split_keys = np.append(quantiles, ranges.last[is_oversized])
    is_within_group = ranges.is_one_group[
        ranges.splitters.searchsorted(split_keys, side="right")
    ]
    groups = split_keys[~is_within_group] >> _ID_BITS
    group_bounds = np.append(groups, groups + 1) << _ID_BITS
    return np.unique(
        np.concatenate([ranges.splitters, split_keys[is_within_group], group_bounds])
    )


def _build_balanced_ranges(
    records: DataFrame, max_fraction: float, max_range_bytes: int, seed: int
) -> _KeyRanges:
    """Build ranges of at most ``max_fraction`` of all bytes, unless they cannot or need not split."""
    ranges = _compute_range_stats(records, np.empty(0, np.int64))
    limit = float(min(max_fraction * ranges.size.sum(), max_range_bytes))
    group_limit = max(limit, ranges.largest_record.max(initial=0))
    for sample_seed in count(seed + 1):
        is_oversized = ranges.size > np.where(ranges.is_one_group, group_limit, limit)
        is_oversized &= ranges.first < ranges.last
        if not is_oversized.any():
            return ranges
        splitters = _split_oversized_ranges(
            records, ranges, is_oversized, _RANGE_FILL * limit, sample_seed
        )
        ranges = _compute_range_stats(records, splitters)


def assign_shards(
    documents: DataFrame,
    num_shards: int,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    tolerance: float = 0.02,
    max_range_bytes: int = 4 << 30,
    seed: int = 0,
) -> DataFrame:
    """Add each row's ``size`` in bytes, ``shard`` and ``slot`` (gapless 0-based index in the shard).

    Shard sizes deviate from the mean by at most ``tolerance`` times the mean or the largest record
    size, whichever is greater. Duplicate texts share a shard unless their total size exceeds that
    margin. Rows are shuffled once, by range, across all partitions regardless of the shard count.
    The plan holds only a few keys per range, and each range has at most ``max_range_bytes``. The
    result is deterministic.

    A null or empty text has size 8, and a very long text may leave adjacent shards empty. Null ids
    are treated like any other id. Rows with the same id and text are weighted as a single record
    and get consecutive slots. Empty input returns no rows. Existing columns with the same names as
    the output columns are overwritten.
    """
    if num_shards < 1 or tolerance <= 0:
        raise ValueError("The number of shards and the tolerance must be positive.")
    text = encode_utf8(text_column)
    doc_id = F.col(id_column)
    digest = F.xxhash64(F.lit(seed), text)
    key_prefix = F.shiftleft(F.shiftrightunsigned(digest, _ID_BITS + 2), _ID_BITS)
    key = key_prefix + F.pmod(F.xxhash64(doc_id), F.lit(1 << _ID_BITS))
    size = F.coalesce(F.octet_length(text), F.lit(0)).cast("bigint") + RECORD_BYTES
    records = pack_rows(documents, key=key, size=size, id=doc_id, digest=digest)
    keys_df = checkpoint(records.select("key", "size"))
    ranges = _build_balanced_ranges(
        keys_df, tolerance / num_shards, max_range_bytes, seed
    )

    num_partitions = int(
        documents.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    midpoints = (np.cumsum(ranges.size) - ranges.size / 2) / max(ranges.size.sum(), 1)
    shard_ids = np.floor(midpoints * num_shards)
    row_offsets = np.cumsum(ranges.rows) - ranges.rows
    assignment = _lookup_by_range(
        ranges.splitters,
        task=np.floor(midpoints * num_partitions),
        shard=shard_ids,
        first_slot=row_offsets - row_offsets[shard_ids.searchsorted(shard_ids)],
    )
    partitioned_df = (
        records.select("*", F.inline(F.array(assignment)))
        .withColumn("task", F.col("task").cast("int"))
        .repartitionById(num_partitions, F.col("task"))
    )
    range_window = Window.partitionBy("task", "shard", "first_slot").orderBy(
        "key", "id", "digest"
    )
    slot = F.col("first_slot") + F.row_number().over(range_window) - 1
    return unpack_rows(
        partitioned_df, size=F.col("size"), shard=F.col("shard").cast("int"), slot=slot
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of ``assign_shards`` to a new directory without another shuffle.

    Each ``shard=<n>`` partition holds Parquet files that are in slot order when sorted by name.
    """
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
