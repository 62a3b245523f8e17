"""Tests for physical plan properties that determine job performance at scale."""

import re
from datetime import date

import pytest
from pyspark.sql import DataFrameWriter
from phoneshelf.operators.shaping import cached
from phoneshelf.plans import exploration, market
from phoneshelf.plans.messages.cleaning import messages_to_listings
from phoneshelf.sources.tables import read_table
from phoneshelf.streaming.staging import deduplicate_messages

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


def get_scanned_columns(plan: str) -> set[str]:
    schemas = " ".join(re.findall(r"ReadSchema: struct<(.*)>", plan))
    return set(re.findall(r"(\w+):", schemas))


def get_shuffled_columns(plan: str) -> set[str]:
    inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)\nArguments: hashpartitioning", plan
    )
    return set(re.findall(r"(\w+)#", " ".join(inputs)))


def test_cleaning_avoids_shuffles_and_python_udfs(spark, small_dir, plan_of):
    plan = plan_of(messages_to_listings(read_table(spark, small_dir, "phone_messages")))
    assert "Exchange" not in plan and "Python" not in plan
    assert get_scanned_columns(plan) == {"msg_offset", "payload"}
    # One call each for the record, its fallback parse, the spec sheet and a negative review count.
    assert plan.count("from_json(") == 4


def test_brand_ranking_prunes_columns_and_avoids_global_sort(spark, small_dir, plan_of):
    plan = plan_of(market.top_brands_by_comments(spark, small_dir))
    assert get_scanned_columns(plan) == {"hang_dien_thoai", "so_luong_binh_luan"}
    assert "IsNotNull(hang_dien_thoai)" in plan
    assert "TakeOrderedAndProject" in plan and "SinglePartition" not in plan


def test_top_models_applies_window_group_limit_before_shuffle(
    spark, small_dir, plan_of
):
    plan = plan_of(market.top_models_of_top_brands(spark, small_dir))
    assert re.search(r"row_number\(\), 3, Partial", plan)


def test_distinct_listing_count_shuffles_only_required_columns(
    spark, small_dir, plan_of
):
    shuffled_columns = get_shuffled_columns(
        plan_of(exploration.price_segments_by_brand(spark, small_dir))
    )
    assert "gia_moi" in shuffled_columns and not shuffled_columns & {
        "ten",
        "duong_dan",
        "cpu",
        "thiet_ke",
    }


def test_size_check_and_missing_value_profile_avoid_parquet_scans(
    spark, small_dir, plan_of, monkeypatch
):
    written_dfs = {}

    def record_write(writer, path, original_write=DataFrameWriter.parquet):
        written_dfs[path.rpartition("/")[2]] = writer._df
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    exploration.prepare_exploration_table(spark, small_dir)
    for table in ("size_check", "missing_value_profile"):
        assert "Scan parquet" not in plan_of(written_dfs[table])


def test_cpu_scoring_avoids_shuffle(spark, small_dir, plan_of):
    assert "Exchange" not in plan_of(market.cpu_scores(spark, small_dir))


def test_anti_join_on_seen_digests_does_not_shuffle_payloads(spark, small_dir, plan_of):
    seen_df = spark.createDataFrame(
        [(date(2025, 6, 1), b"")], "crawl_day date, digest binary"
    )
    with cached(
        deduplicate_messages(read_table(spark, small_dir, "phone_messages"))
    ) as deduplicated_df:
        deduplicated_df.count()
        plan = plan_of(deduplicated_df.join(seen_df, seen_df.columns, "anti"))
    assert "SortMergeJoin" in plan and "payload" not in get_shuffled_columns(plan)
