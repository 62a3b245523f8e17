"""A skew-resistant many-to-one join for cases where one key dominates the large side."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from phoneshelf.operators.shaping import all_not_null, filter_not_null
from phoneshelf.sources.workspace import checkpoint

BROADCAST_THRESHOLD_KEY = "spark.phoneshelf.lookup.broadcastBytes"
_DEFAULT_BROADCAST_BYTES = 32 << 20
_SLICES_PER_TASK = 16


class SizedTable:
    """Checkpoints a ``table`` and measures its size in the same pass.

    ``is_small`` is true if the size is within the broadcast threshold.
    """

    def __init__(self, table: DataFrame):
        observation = Observation()
        size = F.sum(F.octet_length(F.to_json(F.struct("*")))).alias("size")
        self.table = checkpoint(table.observe(observation, size))
        threshold = int(
            table.sparkSession.conf.get(
                BROADCAST_THRESHOLD_KEY, str(_DEFAULT_BROADCAST_BYTES)
            )
        )
        self.is_empty = not observation.get["size"]
        self.is_small = (observation.get["size"] or 0) <= threshold

    @property
    def hinted(self) -> DataFrame:
        """The table, with a broadcast hint if it is small enough."""
        return F.broadcast(self.table) if self.is_small else self.table


def _find_hot_keys(
    df: DataFrame, keys: list[str], counted_in: str | None, num_slices: int
) -> DataFrame:
    """Return the keys with more rows than one join slice; there are fewer than ``num_slices``."""
    rows_per_slice = max(
        (df.agg(F.sum(counted_in or F.lit(1))).first()[0] or 0) / num_slices, 1
    )
    key_counts = (
        df if counted_in else df.groupBy(*keys).agg(F.count("*").alias("_rows"))
    )
    num_salts = F.ceil(F.col(counted_in or "_rows") / rows_per_slice).alias("_salts")
    return checkpoint(key_counts.select(*keys, num_salts).filter(F.col("_salts") > 1))


def salted_join(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    deal_by: Sequence[str] = (),
    counted_in: str | None = None,
    like: DataFrame | None = None,
) -> DataFrame:
    """Shuffle-join ``df`` to ``table``, salting each hot key in proportion to its row count.

    The salt is a hash of the ``deal_by`` columns (all columns by default), which should include an
    id. Detecting hot keys takes two extra scans of ``df``, unless ``counted_in`` names a row count
    column in ``table`` or ``like`` provides a DataFrame with the same keys that is cheaper to scan.
    """
    keys = list(keys)
    num_slices = _SLICES_PER_TASK * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    keys_df = df if like is None else like
    hot_keys = F.broadcast(
        _find_hot_keys(table if counted_in else keys_df, keys, counted_in, num_slices)
    )
    # Null keys never match, but must be salted too or they would all land in one partition.
    num_salts = F.when(all_not_null(*keys), F.coalesce("_salts", F.lit(1))).otherwise(
        num_slices
    )
    salted_df = df.join(hot_keys, keys, "left").select(
        *df.columns,
        F.pmod(F.xxhash64(*(deal_by or df.columns)), num_salts).alias("_salt")
    )
    replicated_df = table.join(hot_keys, keys, "left").select(
        *table.columns, F.explode(F.sequence(F.lit(0), num_salts - 1)).alias("_salt")
    )
    return salted_df.join(replicated_df.hint("merge"), [*keys, "_salt"], how).drop(
        "_salt"
    )


class LookupTable(SizedTable):
    """A checkpointed lookup table with one row per join key.

    It is broadcast if its measured size allows, and joined with ``salted_join`` otherwise.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str]):
        super().__init__(filter_not_null(table, *keys))
        self.keys = list(keys)

    def join(
        self,
        df: DataFrame,
        how: str = "left",
        deal_by: Sequence[str] = (),
        like: DataFrame | None = None,
    ) -> DataFrame:
        """Add the table's non-key columns to ``df``; ``how`` is ``left`` or ``inner``.

        When chaining joins, pass the chain's checkpointed input as ``like`` to avoid having to
        checkpoint each intermediate result.
        """
        if self.is_small:
            return df.join(self.hinted, self.keys, how)
        return salted_join(df, self.table, self.keys, how, deal_by, like=like)
