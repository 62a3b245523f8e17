"""Helpers for adding computed columns to any DataFrame without column name collisions."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from phoneshelf.llm.kernels.characters import decode_texts, portions
from phoneshelf.operators.shaping import with_column_once

ROW_STRUCT = "row"


def encode_utf8(name: str) -> Column:
    """Cast a text column to binary so that even invalid UTF-8 can be passed to Python."""
    return F.col(name).cast("string").cast("binary")


def _alias_columns(columns: dict[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def pack_rows(df: DataFrame, **temp_columns: Column) -> DataFrame:
    """Nest all input columns in ``ROW_STRUCT`` and add ``temp_columns`` without name collisions."""
    return df.select(F.struct("*").alias(ROW_STRUCT), *_alias_columns(temp_columns))


def unpack_rows(df: DataFrame, **results: Column) -> DataFrame:
    """Flatten ``ROW_STRUCT`` and append ``results``, replacing any columns with the same name."""
    names = [
        name
        for name in df.schema[ROW_STRUCT].dataType.names
        if name.lower() not in results
    ]
    return df.select(
        *_alias_columns({name: F.col(ROW_STRUCT)[name] for name in names} | results)
    )


def apply_batch_kernel(
    df: DataFrame,
    source: Column,
    kernel: Callable[[pa.Array], Sequence],
    schema: str,
    divide: Callable[[pa.Array], Iterable[pa.Array]] = portions,
) -> DataFrame:
    """Apply ``kernel`` to sub-batches of ``source`` and add the output columns in ``schema``.

    Only ``source`` is sent to the Python worker, and results are returned one sub-batch at a time.
    """
    result_type = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(result_type))

    @F.arrow_udf(result_type)
    def run_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for sub_batch in divide(batch):
                columns = zip(kernel(sub_batch), fields, strict=True)
                arrays = [pa.array(values, field.type) for values, field in columns]
                yield pa.StructArray.from_arrays(arrays, fields=fields)
            # Workers are reused across tasks, so free memory that the next stage may need.
            pa.default_memory_pool().release_unused()

    result_df = with_column_once(
        pack_rows(df, source=source), "result", run_kernel("source")
    )
    return unpack_rows(
        result_df, **{name: F.col("result")[name] for name in result_type.names}
    )


def apply_text_kernel(
    df: DataFrame, text_column: str, kernel: Callable[[str], tuple], schema: str
) -> DataFrame:
    """Apply ``kernel`` to each text (null is treated as empty), adding the ``schema`` columns."""

    def process_batch(texts: pa.Array) -> list[tuple]:
        return list(zip(*map(kernel, decode_texts(texts)), strict=True))

    return apply_batch_kernel(df, encode_utf8(text_column), process_batch, schema)
