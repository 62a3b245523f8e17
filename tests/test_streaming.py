"""Tests for stream shutdown, restart and micro-batch replay. Malformed payloads are synthetic."""

import time
from concurrent.futures import ThreadPoolExecutor
from functools import partial

import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter
from pyspark.sql.streaming import DataStreamReader

from phoneshelf import streaming
from phoneshelf.sources.topic import (
    FolderTopic,
    KafkaTopic,
    kafka_records_to_messages,
    resolve_topic,
)
from phoneshelf.streaming import dashboards
from tests.odd_rows import make_edge_case_messages
from tests.support import (
    append_rows,
    assert_same_rows,
    timestamp_at,
    make_message,
    make_payload,
    run_duckdb_query,
    collect_rows,
    run_reference_sql,
)


def test_staging_replaces_invalid_utf8_and_isolates_consumers(spark, tmp_path):
    input_dir = append_rows(
        tmp_path, "phone_messages", [make_message(1, b'"a\xff"', key=b"\xc3")]
    )
    expected = [(1, timestamp_at(0), "\ufffd", '"a\ufffd"', True)]
    for name in ("first", "second", "first"):
        staged_df = streaming.stage_raw_messages(
            spark, input_dir, tmp_path / "out", consumer_name=name
        )
        assert collect_rows(staged_df) == expected


def test_timed_run_consumes_messages_arriving_after_start(spark, tmp_path):
    def wait_for_messages(count):
        while not future.done():
            batches = [
                batch
                for query in spark.streams.active
                for batch in query.recentProgress
            ]
            if sum(batch.numInputRows for batch in batches) >= count:
                return
            time.sleep(0.1)

    input_dir = append_rows(tmp_path, "phone_messages", [make_message(1, b"early")])
    job = partial(streaming.stage_raw_messages, spark, input_dir, tmp_path / "out")
    with ThreadPoolExecutor() as pool:
        future = pool.submit(job, run_seconds=300)
        wait_for_messages(1)
        append_rows(tmp_path, "phone_messages", [make_message(2, b"late")])
        wait_for_messages(2)
        for query in spark.streams.active:
            query.stop()
    for staged_df in (future.result(), job(run_seconds=2)):
        assert sorted(collect_rows(staged_df.select("payload_text"))) == [
            ("early",),
            ("late",),
        ]
    assert not spark.streams.active


def test_deduplicates_payloads_per_day_across_batches(spark, tmp_path):
    for batch_index in range(3):
        input_dir = append_rows(
            tmp_path, "phone_messages", make_edge_case_messages()[batch_index::3]
        )
        streaming.stream_drop_repeats(spark, input_dir, tmp_path / "out")
    stored_df = spark.read.parquet(str(tmp_path / "out" / "unique_messages"))
    distinct_sql = "SELECT DISTINCT sent_at::DATE, payload FROM phone_messages WHERE payload NOTNULL"
    expected = [
        tuple(row.values())
        for row in run_duckdb_query(input_dir, distinct_sql).to_pylist()
    ]
    assert_same_rows(collect_rows(stored_df.select("crawl_day", "payload")), expected)
    assert (
        max(
            row["copies"] for row in run_reference_sql(input_dir, "stream_drop_repeats")
        )
        > 1
    )


def test_deduplication_reads_only_state_partitions_for_batch_days(spark, tmp_path):
    initial_messages = [make_message(day, b"same", hours=24 * day) for day in range(3)]
    input_dir = append_rows(tmp_path, "phone_messages", initial_messages)
    streaming.stream_drop_repeats(spark, input_dir, tmp_path / "out")
    # Deliberately corrupt the partition between the two days in the next batch so reading it would fail.
    (pruned_file,) = (tmp_path / "out").glob(
        "message_tallies/crawl_day=2025-06-02/*/*.parquet"
    )
    pruned_file.write_bytes(b"half a file")

    append_rows(
        tmp_path,
        "phone_messages",
        [make_message(3, b"same"), make_message(4, b"other", hours=48)],
    )
    streaming.stream_drop_repeats(spark, input_dir, tmp_path / "out")
    stored_df = spark.read.parquet(str(tmp_path / "out" / "unique_messages"))
    assert sorted(collect_rows(stored_df.select("msg_offset"))) == [
        (0,),
        (1,),
        (2,),
        (4,),
    ]


def test_kafka_records_convert_to_messages_with_unique_offsets(spark):
    assert resolve_topic("kafka://a:9092,b:9092/phones") == KafkaTopic(
        "a:9092,b:9092", "phones"
    )
    assert resolve_topic("s3a://bucket/log") == FolderTopic("s3a://bucket/log")
    records_df = spark.createDataFrame(
        [(None, b"x", partition, 5, timestamp_at(1)) for partition in (0, 1)],
        "key binary, value binary, partition int, offset bigint, timestamp timestamp",
    )
    expected = [(offset, timestamp_at(1), None, b"x") for offset in (5, 2**48 + 5)]
    assert collect_rows(kafka_records_to_messages(records_df)) == expected


def test_kafka_topic_reads_from_earliest_offset_and_writes_with_acks_all(
    spark, monkeypatch
):
    calls = []
    records_df = spark.createDataFrame(
        [(None, b"x", 1, 5, timestamp_at(1))],
        "key binary, value binary, partition int, offset bigint, timestamp timestamp",
    )

    def make_recording_stub(method_name):
        def record_call(self, *args, **kwargs):
            calls.append({method_name: args} if args else kwargs)
            return records_df if method_name == "load" else self

        return record_call

    for cls in (DataFrameReader, DataStreamReader, DataFrameWriter):
        for method_name in (
            "format",
            "option",
            "options",
            "save" if cls is DataFrameWriter else "load",
        ):
            monkeypatch.setattr(cls, method_name, make_recording_stub(method_name))

    topic = KafkaTopic("a:9092", "phones", 7)
    format_call = {"format": ("kafka",)}
    server_options = {"kafka.bootstrap.servers": "a:9092"}
    read_options = server_options | {
        "subscribe": "phones",
        "startingOffsets": "earliest",
    }
    read_options["minPartitions"] = spark.sparkContext.defaultParallelism
    topic.publish(topic.stream(spark))
    write_options = server_options | {"kafka.acks": "all", "topic": "phones"}
    max_offsets_call = {"option": ("maxOffsetsPerTrigger", 7)}
    assert calls == [
        max_offsets_call,
        format_call,
        read_options,
        {},
        format_call,
        write_options,
        {},
    ]

    offsets_df = spark.createDataFrame(
        zip([0, 2**48 + 5, 2**48 + 6]), "msg_offset bigint"
    )
    assert collect_rows(offsets_df.filter(topic.is_later(spark))) == [
        (0,),
        (2**48 + 6,),
    ]


def test_streaming_ranking_ignores_duplicate_and_incomplete_messages(spark, tmp_path):
    duplicates = [
        make_message(1, make_payload()),
        make_message(2, make_payload(duong_dan="", ten="")),
    ] * 2
    payloads = [
        None,
        b"",
        make_payload(duong_dan=None),
        make_payload(so_luong_binh_luan=None),
    ]
    incomplete_messages = [
        make_message(3 + n, payload, hours=1) for n, payload in enumerate(payloads)
    ]
    for batch in (
        incomplete_messages,
        duplicates,
        [],
        duplicates + incomplete_messages,
    ):
        input_dir = append_rows(tmp_path, "phone_messages", batch)
        ranking_df = streaming.stream_top_brands(spark, input_dir, tmp_path / "out")
    assert sorted(collect_rows(ranking_df)) == [(1, "", 1, 7), (2, "Acme", 1, 7)]


@pytest.mark.parametrize("products", [2, 20], ids=["rewritten", "patched"])
def test_batch_replay_is_idempotent_after_ranking_write_failure(
    spark, tmp_path, monkeypatch, products
):
    def raise_storage_error(*_):
        raise OSError("The store is away.")

    initial_messages = [
        make_message(n, make_payload(duong_dan=f"u{n}")) for n in range(products)
    ]
    input_dir = append_rows(tmp_path, "phone_messages", initial_messages)
    streaming.stream_top_brands(spark, input_dir, tmp_path / "out")

    updated_payload = make_payload(
        duong_dan="u0", ten="Bolt x", so_luong_binh_luan="500"
    )
    append_rows(tmp_path, "phone_messages", [make_message(99, updated_payload)])
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="The store is away"
    ):
        patch.setattr(dashboards, "_store_ranking", raise_storage_error)
        streaming.stream_top_brands(spark, input_dir, tmp_path / "out")
    ranking_df = streaming.stream_top_brands(spark, input_dir, tmp_path / "out")
    num_unchanged = products - 1
    assert sorted(collect_rows(ranking_df)) == [
        (1, "Bolt", 1, 500),
        (2, "Acme", num_unchanged, 7 * num_unchanged),
    ]
