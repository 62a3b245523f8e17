"""Deterministic sampling based on a hash of each row's id.

Unlike ``sample`` and ``randomSplit``, the results do not depend on row order or partitioning, so
they are also stable across task retries.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MANTISSA_BITS = 53


def uniform_hash(id_column: str, seed: int) -> Column:
    """Hash each id to a pseudo-random number in [0, 1)."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), id_column), 64 - _MANTISSA_BITS)
    return bits / float(1 << _MANTISSA_BITS)


def sample_rows(df: DataFrame, id_column: str, size: int, seed: int) -> DataFrame:
    """Sample ``size`` rows uniformly without replacement, or return all rows if there are fewer."""
    return df.orderBy(uniform_hash(id_column, seed), id_column).limit(size)
