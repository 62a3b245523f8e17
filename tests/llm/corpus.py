"""Helpers for building small test corpora. All text is synthetic."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phoneshelf import statements

DOCUMENTS = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": "ka ki ku ta ti tu na ni nu".split(),
    "bb": "sch ver ung keit ber lich ö ß".split(),
    "cc": "eau oir é ment que aux ç ier".split(),
}
# Made-up words that stand in for toxic terms.
TOXIC_WORDS = ["zorblax", "gruffwit", "plonkhead"]

# Names of the operators' output and temporary columns, plus some that need escaping.
COLLIDING_COLUMNS = (
    "row result Score size key id lot doc kept label copies copy shard slot task weight "
    "n_tokens token_ids rejected predicted component_id license folder header _salt a.b x`y"
).split()


def make_sentence(rng: random.Random, language: str = "aa", words: int = 8) -> str:
    syllables = SYLLABLES[language]
    random_words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(words)
    )
    return " ".join(random_words).capitalize() + "."


def make_text(seed: int, language: str = "aa", sentences: int = 6) -> str:
    rng = random.Random(seed)
    return " ".join(make_sentence(rng, language) for _ in range(sentences))


def to_arrow_table(rows: list[tuple], schema: pa.Schema = DOCUMENTS) -> pa.Table:
    """Build an Arrow table from tuples, filling omitted trailing columns with nulls."""
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def documents(spark, rows: list[tuple], num_partitions: int = 3) -> DataFrame:
    return spark.createDataFrame(to_arrow_table(rows)).repartition(num_partitions)


def write_table(data_dir: Path, name: str, table: pa.Table) -> str:
    pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def with_colliding_columns(df: DataFrame) -> DataFrame:
    extra_columns = [F.lit("mine").alias(name) for name in COLLIDING_COLUMNS]
    return df.select(
        "*", *extra_columns, F.create_map(F.lit("k"), F.lit(1)).alias("tags")
    )


def assert_extra_columns_preserved(
    df: DataFrame, overwritten: set[str] = frozenset()
) -> None:
    """Assert that column names are unique and only the ``overwritten`` extra columns changed."""
    assert len({name.lower() for name in df.columns}) == len(df.columns)
    rows = df.toArrow().to_pylist()
    assert rows
    for row in rows:
        assert {
            name.lower() for name in COLLIDING_COLUMNS if row.get(name) != "mine"
        } == overwritten
        assert row["tags"] == [("k", 1)]


def get_final_plan(df: DataFrame) -> str:
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def run_reference_sql(data_dir: str, table_name: str, query_name: str) -> list[tuple]:
    """Run the SQL file ``query_name`` against one table in DuckDB and return its rows."""
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
            table_name
        )
        return connection.sql(statements.build_sql(query_name)).fetchall()
