"""Test deduplication of tables that are too large for a single task."""

import math

import pytest
from pyspark.sql import functions as F

from phoneshelf.operators import dedupe
from tests.support import collect_rows


def test_deduplicates_large_table_with_bounded_partition_sizes(spark, configure):
    configure({"spark.sql.shuffle.partitions": "1"})
    value = F.when(F.col("id") < 700_000, F.col("id") % 600_000)
    deduped_df = dedupe.deduplicate_keep_first(
        spark.range(0, 1_000_000, 1, 1).withColumn("value", value), "id"
    )
    partition_sizes_df = deduped_df.groupBy(F.spark_partition_id()).count()
    assert partition_sizes_df.agg(F.max("count")).first()[0] <= 250_000
    summary_df = (
        deduped_df.groupBy("copies")
        .agg(F.count("*"), F.min("id"), F.max("id"))
        .orderBy("copies")
    )
    assert collect_rows(summary_df) == [
        (1, 500_000, 100_000, 599_999),
        (2, 100_000, 0, 99_999),
        (300_000, 1, 700_000, 700_000),
    ]


def test_repartitioning_colocates_equal_rows(spark, monkeypatch):
    values = [
        0.0,
        -0.0,
        math.nan,
        -math.nan,
        None,
        None,
        *[1.0] * 200,
        *map(float, range(2, 99)),
    ]
    df = spark.createDataFrame(list(enumerate(values)), "id int, value double")
    monkeypatch.setattr(dedupe, "_TASK_ROWS", 100)
    copies_by_id = dict(
        collect_rows(dedupe.deduplicate_keep_first(df, "id").select("id", "copies"))
    )
    assert copies_by_id == {0: 2, 2: 2, 4: 2, 6: 200} | dict.fromkeys(
        range(206, 303), 1
    )


def test_large_table_without_hot_keys_is_scanned_only_twice(spark, monkeypatch):
    def count_read(row):
        rows_read.add(1)
        return row

    rows_read = spark.sparkContext.accumulator(0)
    source_rdd = spark.sparkContext.parallelize(
        [(n, n // 2, f"t{n // 2}") for n in range(300)], 2
    )
    df = spark.createDataFrame(
        source_rdd.map(count_read), "id int, number int, text string"
    )
    monkeypatch.setattr(dedupe, "_TASK_ROWS", 100)
    copies_by_id = dict(
        collect_rows(dedupe.deduplicate_keep_first(df, "id").select("id", "copies"))
    )
    assert copies_by_id == dict.fromkeys(range(0, 300, 2), 2) and rows_read.value == 600


@pytest.mark.parametrize("numbers", [[], [None]], ids=["no numbers", "equal numbers"])
def test_rows_differing_only_in_text_do_not_skew_partitions(
    spark, monkeypatch, configure, numbers
):
    configure({"spark.sql.shuffle.partitions": "1"})
    text = F.when(F.col("id") < 400, F.col("id").cast("string")).alias("text")
    constants = [F.lit(number).cast("int").alias("number") for number in numbers]
    monkeypatch.setattr(dedupe, "_TASK_ROWS", 100)
    deduped_df = dedupe.deduplicate_keep_first(
        spark.range(600).select("id", text, *constants), "id"
    )
    assert dict(collect_rows(deduped_df.select("id", "copies"))) == dict.fromkeys(
        range(400), 1
    ) | {400: 200}
    assert (
        max(
            size
            for _, size in collect_rows(
                deduped_df.groupBy(F.spark_partition_id()).count()
            )
        )
        <= 100
    )
