import itertools
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from phoneshelf import llm
from phoneshelf.llm.mixing import (
    assign_cyclic_weights,
    mix_sources,
    plan_mixes,
    word_count,
)
from tests.llm import corpus
from tests.support import collect_rows, read_table_rows


def make_weights_df(spark, rows):
    return spark.createDataFrame(rows, "source string, weight double")


def compute_expected_targets(
    sizes: dict, weights: dict, budget: float, max_epochs: float
) -> dict:
    """Compute per-source targets by repeatedly capping sources and redistributing the excess."""
    capped = {}
    while uncapped := [name for name in sizes if name not in capped]:
        scale = (budget * sum(sizes.values()) - sum(capped.values())) / sum(
            map(weights.get, uncapped)
        )
        newly_capped = {
            n: max_epochs * sizes[n]
            for n in uncapped
            if scale * weights[n] > max_epochs * sizes[n]
        }
        if not newly_capped:
            return capped | {name: scale * weights[name] for name in uncapped}
        capped |= newly_capped
    return capped


def test_source_mix_meets_targets_on_sample_data_with_edge_cases(
    spark, data_dir, tmp_path
):
    rows = [tuple(row.values()) for row in read_table_rows(data_dir, "documents")]
    rows += [
        (-1, None, None, "Zero"),
        (-2, "", None, "é"),
        (-3, "a b\x0bc\x1cd", None, ""),
    ]
    rows += [(-4 - n, "word " * n, None, None) for n in range(200)]
    rows += [(-999, "long " * 100_000, None, "😀"), (-998, "x y", None, "￿")]
    input_dir = corpus.write_table(tmp_path, "documents", corpus.to_arrow_table(rows))
    actual = {row.doc_id: row for row in llm.source_mix(spark, input_dir).collect()}

    word_counts = {
        row[0]: len(re.findall(r"[^\x20\x09-\x0D]+", row[1] or "")) for row in rows
    }
    sources = [*sorted({row[3] for row in rows} - {None}), None]
    rows_by_source = {
        name: [actual[row[0]] for row in rows if row[3] == name] for name in sources
    }
    sizes = {
        name: sum(word_counts[row.doc_id] for row in group)
        for name, group in rows_by_source.items()
    }
    targets = compute_expected_targets(
        sizes, dict(zip(sources, itertools.cycle([5, 2, 1]))), 1.5, 2
    )
    assert {doc_id: row["size"] for doc_id, row in actual.items()} == word_counts
    assert all(
        row.taken in (0, row["size"], 2 * row["size"]) for row in actual.values()
    )
    for name, group in rows_by_source.items():
        assert [*{(r.source_size, r.target) for r in group}] == [
            (sizes[name], pytest.approx(targets[name]))
        ]
        deviation = abs(sum(row.taken for row in group) - targets[name])
        assert deviation <= max(row["size"] for row in group) / 2 + 0.5


@pytest.mark.usefixtures("as_on_a_cluster")
def test_budgets_are_nested_and_exact_with_large_buckets(spark):
    source = F.when(F.col("id") % 3 == 0, "hot").otherwise(
        (F.col("id") % 2).cast("string")
    )
    docs_df = spark.range(60_000).select(
        F.col("id").alias("doc_id"), source.alias("source")
    )
    weights_df = make_weights_df(spark, [("hot", 1.0), ("0", 2.0), ("1", 7.0)])
    planned_df = plan_mixes(
        docs_df, weights_df, [0.1, 0.7, 2.0, 9.0], F.lit(1), max_epochs=2.5
    )
    assert not re.search("Python|Arrow|Pandas", corpus.get_final_plan(planned_df))

    counts = planned_df.groupBy("source", "copies").count().collect()
    assert all(
        row.copies == sorted(row.copies) and max(row.copies) <= 3 for row in counts
    )
    sampled_sizes = {
        name: [
            sum(r["count"] * r.copies[n] for r in counts if r.source == name)
            for n in range(4)
        ]
        for name in ("hot", "0", "1")
    }
    assert sampled_sizes == {
        "hot": [600, 4_200, 23_333, 50_000],
        "0": [1_200, 8_400, 46_667, 50_000],
        "1": [4_200, 29_400, 50_000, 50_000],
    }


def test_mix_repeats_whole_rows_regardless_of_partitioning(spark):
    rows = [(n, "one two", None, "ab"[n % 2]) for n in range(100)]
    rows += [
        (100 + n, "x", None, name)
        for n, name in enumerate(["unweighted", "negative", "nan"])
    ]
    weights = [
        ("a", 3.0),
        ("b", 1.0),
        ("b", None),
        ("negative", -1.0),
        ("nan", float("nan")),
    ]

    def run_mix(num_partitions):
        docs_df = corpus.with_colliding_columns(
            corpus.documents(spark, rows, num_partitions)
        )
        size_col = word_count("text")
        return mix_sources(
            docs_df, make_weights_df(spark, weights), 200 / 203, size_col, max_epochs=2
        )

    mixed_df = run_mix(2)
    corpus.assert_extra_columns_preserved(mixed_df)
    sampled_rows = sorted(collect_rows(mixed_df.select("doc_id", "source")))
    assert Counter(source for _, source in sampled_rows) == {"a": 75, "b": 25}
    assert len({doc_id for doc_id, _ in sampled_rows}) == 50 + 25
    assert sampled_rows == sorted(collect_rows(run_mix(5).select("doc_id", "source")))


def test_rows_with_same_id_are_sampled_together(spark):
    docs_df = corpus.documents(spark, [(None, "x")] * 3 + [(1, "x")] * 3)
    mixed_df = mix_sources(
        docs_df, make_weights_df(spark, [(None, 1.0)]), 0.5, word_count("text")
    )
    assert collect_rows(mixed_df.select("doc_id")) in ([(None,)] * 3, [(1,)] * 3)


def test_empty_input_returns_no_rows(spark):
    empty_df = corpus.documents(spark, [])
    assert (
        collect_rows(
            mix_sources(
                empty_df, assign_cyclic_weights(empty_df, [1]), 1, word_count("text")
            )
        )
        == []
    )
