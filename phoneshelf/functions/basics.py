"""Shared column expression helpers."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

_SECONDS_PER_DAY = 86_400


def bind(value: ColumnOrName, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if ``func`` reuses it."""
    return F.get(F.transform(F.array(value), func), 0)


def map_lookup(key: ColumnOrName, mapping: Mapping) -> Column:
    """Look up ``key`` in a small static ``mapping``, returning null if it is missing."""
    entries = [F.lit(item) for entry in mapping.items() for item in entry]
    return F.try_element_at(F.create_map(*entries), key)


def percent(part: Column, total: ColumnOrName) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is zero."""
    return F.try_divide(100.0 * part, total)


def row_hash(columns: Sequence[ColumnOrName], seed: int = 0) -> Column:
    """Compute a 64-bit hash of the columns, adding a null mask because Spark's hash skips nulls."""
    return F.xxhash64(F.lit(seed), F.array(*map(F.isnull, columns)), *columns)


def to_utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )
