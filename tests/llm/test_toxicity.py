import math
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from phoneshelf import llm
from phoneshelf.llm.jobs import build_toxicity_model
from phoneshelf.llm.toxicity import score_toxicity, train_toxicity_model
from tests.llm import corpus
from tests.support import read_table_rows


def make_toxic_sentence(seed: int) -> str:
    """Generate a synthetic toxic sentence."""
    rng = random.Random(seed)
    return f"{corpus.make_sentence(rng, words=3)[:-1]} {rng.choice(corpus.TOXIC_WORDS)} tu!"


def make_document_text(doc_id: int) -> str:
    middle = (
        make_toxic_sentence(doc_id)
        if doc_id % 4 == 0
        else corpus.make_text(-doc_id, sentences=1)
    )
    return f"{corpus.make_text(doc_id)} {middle}\n{corpus.make_text(doc_id + 10_000)}"


TRAINING_ROWS = [(n, make_document_text(n)) for n in range(400)]
LABELS = [(n, int(n % 4 == 0)) for n in range(400)]


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        *TRAINING_ROWS,
        TRAINING_ROWS[0],
        (None, make_toxic_sentence(1)),
        (500, None),
        (501, ""),
    ]
    labels = [*LABELS, (0, 0), (None, 1), (1, None), (500, 1), (501, 0), (777, 1)]
    docs_df = corpus.with_colliding_columns(corpus.documents(spark, rows))
    return train_toxicity_model(
        docs_df, corpus.with_colliding_columns(make_labels_df(spark, labels))
    )


def test_classifies_held_out_sample_documents(spark, data_root):
    input_dir = str(data_root / "sf0.1")
    true_labels = {
        row["doc_id"]: row["toxic"] for row in read_table_rows(input_dir, "labels")
    }
    rows = llm.document_toxicity(spark, input_dir).collect()
    assert len(rows) == len(read_table_rows(input_dir, "documents"))
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert all(
        row.predicted == (row.score >= 0.5) == bool(row.offending) for row in rows
    )
    false_positive_rate, recall = (
        np.mean(
            [
                row.predicted
                for row in rows
                if row.held_out and true_labels.get(row.doc_id) == label
            ]
        )
        for label in (0, 1)
    )
    assert recall > 0.85 and false_positive_rate < 0.01


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    def train_model(flip_labels):
        is_test = [zlib.crc32(str(n).encode()) % 5 == 0 for n, _ in LABELS]
        toxic = [
            label ^ (flip_labels and held_out)
            for (_, label), held_out in zip(LABELS, is_test)
        ]
        table = pa.table({"doc_id": range(len(LABELS)), "toxic": toxic})
        input_dir = corpus.write_table(tmp_path, "labels", table)
        return build_toxicity_model(
            corpus.documents(spark, TRAINING_ROWS, 2 + flip_labels), input_dir
        )

    assert np.array_equal(train_model(False).weights, train_model(True).weights)


def test_locates_toxic_sentence_using_only_document_labels(spark, model):
    unseen_df = corpus.documents(
        spark, [(n, make_document_text(n)) for n in range(1_000, 1_200)]
    )
    for row in score_toxicity(unseen_df, model).collect():
        flagged_sentences = [row.text[span.start : span.end] for span in row.offending]
        assert flagged_sentences == (
            [make_toxic_sentence(row.doc_id)] if row.doc_id % 4 == 0 else []
        )
        assert row.predicted == len(flagged_sentences)


def test_sentence_scores_combine_by_noisy_or(model):
    score, _, spans = model.judge("😀 Zorblax! Nothing here.\nGruffwit")
    assert [span[:2] for span in spans] == [(0, 10), (25, 33)]
    non_toxic_prob = math.exp(-model.leak) * math.prod(1 - prob for *_, prob in spans)
    assert score == pytest.approx(1 - non_toxic_prob)


def test_document_length_does_not_affect_prediction(model):
    padding = "Plain words again. " * 60_000
    assert model.judge(padding) == model.judge("")
    _, predicted, spans = model.judge(padding + "You zorblax.")
    assert predicted == 1 and [span[:2] for span in spans] == [
        (len(padding), len(padding) + 12)
    ]
    assert model.judge("z" * 200_000)[1] == 0


def test_handles_edge_case_rows(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (3, "!?"),
        (None, "zorblax"),
        (5, "zorblax"),
        (5, "zorblax"),
    ]
    scored_df = score_toxicity(
        corpus.with_colliding_columns(corpus.documents(spark, rows)), model
    )
    corpus.assert_extra_columns_preserved(scored_df, {"score", "predicted"})
    actual = scored_df.orderBy("doc_id").collect()
    assert [row.predicted for row in actual] == [1, 0, 0, 0, 1, 1]
    assert 0 < actual[1].score == actual[2].score < 0.1
    assert score_toxicity(corpus.documents(spark, []), model).count() == 0


@pytest.mark.parametrize("marks", [[], [(0, 1), (4, 1)], [(1, 0)]])
def test_predicts_non_toxic_when_a_label_class_is_missing(spark, marks):
    trained_model = train_toxicity_model(
        corpus.documents(spark, TRAINING_ROWS[:8]), make_labels_df(spark, marks)
    )
    assert trained_model.judge(TRAINING_ROWS[0][1]) == (0.0, 0, [])


def test_predicts_non_toxic_when_no_word_is_predictive(spark):
    docs_df = corpus.documents(spark, [(0, "one"), (1, "two"), (2, "")])
    trained_model = train_toxicity_model(
        docs_df, make_labels_df(spark, [(0, 1), (1, 0), (2, 1)])
    )
    assert trained_model.judge("one")[1:] == (0, [])
