from collections import Counter

import pyarrow as pa
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

import corpus_pipeline
from phoneshelf.llm import bpe
from tests.llm import corpus
from tests.support import collect_rows

LANGUAGES = list(corpus.SYLLABLES)
CLEAN_DOCS = [
    (n, corpus.make_text(n, LANGUAGES[n % 3], 20), LANGUAGES[n % 3], f"site{n % 4}")
    for n in range(240)
]
# The toxic content is synthetic.
TOXIC_DOCS = [
    (
        300 + n,
        f"{corpus.make_text(300 + n)} You {corpus.TOXIC_WORDS[n % 3]}!",
        "aa",
        "site0",
    )
    for n in range(60)
]
UNREADABLE_DOCS = [(400, None), (401, ""), (402, "1234 !"), (403, "Совсем другой язык")]
DUPLICATE_DOCS = [
    (500, *CLEAN_DOCS[0][1:]),
    (501, CLEAN_DOCS[1][1] + " Ber.", *CLEAN_DOCS[1][2:]),
    CLEAN_DOCS[2],
]
VALID_EDGE_CASE_DOCS = [
    (None, corpus.make_text(600)),
    (601, corpus.make_text(601, "bb", 5_000), None, "site0"),
]


def ids(rows) -> Counter:
    return Counter(row[0] for row in rows)


def write_inputs(spark, input_dir, rows, labelled_rows):
    docs_df = corpus.with_colliding_columns(corpus.documents(spark, rows))
    docs_df.write.parquet(str(input_dir / "documents.parquet"))
    labels = [(row[0], int(row in TOXIC_DOCS)) for row in labelled_rows]
    schema = pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()})
    return corpus.write_table(
        input_dir, "labels", corpus.to_arrow_table(labels, schema)
    )


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("corpus")
    rows = [
        *CLEAN_DOCS,
        *TOXIC_DOCS,
        *UNREADABLE_DOCS,
        *DUPLICATE_DOCS,
        *VALID_EDGE_CASE_DOCS,
    ]
    data_dir = write_inputs(spark, base_dir, rows, CLEAN_DOCS[:200] + TOXIC_DOCS[:45])
    corpus_pipeline.run(spark, data_dir, str(base_dir / "out"))
    return {
        name: spark.read.parquet(f"{base_dir}/out/{name}")
        for name, _ in corpus_pipeline.STAGES
    }


def test_each_filter_removes_only_targeted_documents(stages):
    valid_docs = CLEAN_DOCS + VALID_EDGE_CASE_DOCS
    assert ids(collect_rows(stages["toxicity"])) == ids(
        valid_docs + DUPLICATE_DOCS + UNREADABLE_DOCS
    )
    assert ids(collect_rows(stages["language"])) == ids(valid_docs + DUPLICATE_DOCS)
    assert ids(collect_rows(stages["near_duplicates"])) == ids(valid_docs)


def test_stages_preserve_columns_and_values(stages):
    input_rows = {
        (*row, None, None)[:4]
        for row in CLEAN_DOCS + UNREADABLE_DOCS + DUPLICATE_DOCS + VALID_EDGE_CASE_DOCS
    }
    for name in ["toxicity", "language", "near_duplicates", "mixing"]:
        assert stages[name].columns == [
            *corpus.DOCUMENTS.names,
            *corpus.COLLIDING_COLUMNS,
            "tags",
        ]
        corpus.assert_extra_columns_preserved(stages[name])
        assert {row[:4] for row in collect_rows(stages[name])} <= input_rows


def test_mix_follows_weights_and_is_fully_encoded(stages):
    mixed = collect_rows(stages["mixing"].select("doc_id", "text", "source"))
    source_counts = Counter(source for *_, source in mixed)
    assert source_counts["site3"] == 2 * 60 > source_counts["site2"]
    assert max(ids(mixed).values()) == 2

    expected = (
        bpe.load_codec().encode(pa.array([text for _, text, _ in mixed])).to_pylist()
    )
    encoded = collect_rows(stages["encoding"].select("token_ids", "n_tokens"))
    assert sorted(encoded) == sorted((tokens, len(tokens)) for tokens in expected)


def test_interrupted_run_resumes_after_last_completed_stage(
    spark, tmp_path, monkeypatch
):
    started_stages, failing_stages = [], {"second"}

    def make_filter_stage(name, doc_id):
        def stage(spark, docs, sf_dir):
            started_stages.append(name)
            is_kept = F.col("doc_id") != doc_id
            return docs.filter(
                F.isnull(F.assert_true(is_kept)) if name in failing_stages else is_kept
            )

        return name, stage

    stub_stages = [
        make_filter_stage("first", 0),
        make_filter_stage("second", 1),
        make_filter_stage("third", 2),
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stub_stages)
    data_dir = corpus.write_table(
        tmp_path, "documents", corpus.to_arrow_table(CLEAN_DOCS[:4])
    )
    with pytest.raises(PySparkException):
        corpus_pipeline.run(spark, data_dir, f"{tmp_path}/1")
    failing_stages.clear()
    for attempt in (2, 3):
        run_dirs = f"{tmp_path}/{attempt}", f"{tmp_path}/{attempt - 1}"
        assert collect_rows(corpus_pipeline.run(spark, data_dir, *run_dirs)) == [
            CLEAN_DOCS[3]
        ]
    assert started_stages == ["first", "second", "second", "third"]


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_empty_input_and_all_null_rows(spark, tmp_path, name, stage):
    data_dir = write_inputs(spark, tmp_path, [], [])
    empty_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    assert collect_rows(stage(spark, empty_df, data_dir)) == []
    result_df = stage(spark, corpus.documents(spark, [(None,), (None,)]), data_dir)
    assert result_df.count() == (0 if name in ("language", "mixing") else 2)
