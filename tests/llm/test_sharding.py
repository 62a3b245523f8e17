import random
import zlib

import pyarrow.parquet as pq
import pytest

from phoneshelf import llm
from phoneshelf.llm.sharding import assign_shards, write_shards
from tests.llm import corpus
from tests.support import collect_rows, read_table_rows


def assert_balanced(pdf, num_shards, tolerance=0.02):
    """Assert shard sizes are within the margin, slots are contiguous and small groups aren't split."""
    sizes = pdf.groupby("shard")["size"].sum().reindex(range(num_shards), fill_value=0)
    margin = max(tolerance * sizes.mean(), pdf["size"].max())
    assert sizes.sum() == pdf["size"].sum()
    assert (sizes - sizes.mean()).abs().max() <= margin
    for _, slots in pdf.groupby("shard")["slot"]:
        assert sorted(slots) == list(range(len(slots)))
    groups = pdf.groupby("text").agg({"size": "sum", "shard": "nunique"})
    assert (groups["shard"][groups["size"] <= margin] == 1).all()


def test_shards_are_complete_and_balanced_on_sample_data(spark, data_dir):
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in read_table_rows(data_dir, "documents")
    }
    result_pdf = llm.document_shards(spark, data_dir).toArrow().to_pandas()
    result_pdf["text"] = result_pdf.doc_id.map(texts)
    assert sorted(result_pdf.doc_id) == sorted(texts)
    assert list(result_pdf["size"]) == [len(text) + 8 for text in result_pdf.text]
    assert list(result_pdf.text_crc32) == [zlib.crc32(text) for text in result_pdf.text]
    assert set(result_pdf.law) == {"bytes"} and result_pdf.grown_shard.isna().all()
    assert_balanced(result_pdf, 24)


def test_hot_key_is_split_across_shards(spark):
    rng = random.Random(0)
    rows = [
        (n, f"{n}é" * rng.randint(1, 40) if n % 3 else "hot " * 30)
        for n in range(30_000)
    ]
    baseline, repartitioned = (
        assign_shards(corpus.documents(spark, rows, num_partitions), 8)
        .toArrow()
        .sort_by("doc_id")
        for num_partitions in (2, 7)
    )
    assert baseline == repartitioned
    result_pdf = baseline.to_pandas()
    assert_balanced(result_pdf, 8)
    assert result_pdf[result_pdf.text == rows[0][1]].shard.nunique() >= 3


@pytest.mark.parametrize("shards", [1, 3, 50])
def test_handles_edge_case_rows(spark, shards):
    rows = [
        (1, None),
        (2, ""),
        (None, None),
        (None, "x"),
        (3, "é" * 500_000),
        *[(4, "same")] * 3,
    ]
    sharded_df = assign_shards(
        corpus.with_colliding_columns(corpus.documents(spark, rows)), shards
    )
    corpus.assert_extra_columns_preserved(sharded_df, {"size", "shard", "slot"})
    result_pdf = (
        sharded_df.select("text", "size", "shard", "slot").toArrow().to_pandas()
    )
    assert sorted(result_pdf["size"]) == [8, 8, 8, 9, 12, 12, 12, 1_000_008]
    assert_balanced(result_pdf, shards)


def test_accepts_empty_input_and_rejects_invalid_shard_count(spark):
    assert collect_rows(assign_shards(corpus.documents(spark, []), 4)) == []
    with pytest.raises(ValueError, match="positive"):
        assign_shards(corpus.documents(spark, []), 0)


def test_shard_files_are_in_slot_order_after_one_shuffle(spark, small_dir, tmp_path):
    sharded_df = assign_shards(spark.read.parquet(f"{small_dir}/documents.parquet"), 3)
    assert corpus.get_final_plan(sharded_df).count("Exchange") == 1
    write_shards(sharded_df, str(tmp_path / "shards"))
    written_texts = {}
    for shard in range(3):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        rows = [row for file in files for row in pq.read_table(file).to_pylist()]
        assert len(files) > 1 and [row["slot"] for row in rows] == list(
            range(len(rows))
        )
        written_texts |= {row["doc_id"]: row["text"] for row in rows}
    assert written_texts == {
        row["doc_id"]: row["text"] for row in read_table_rows(small_dir, "documents")
    }
