import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from phoneshelf import llm
from phoneshelf.llm.jobs import build_language_model
from phoneshelf.llm.kernels.characters import CHUNK_CHARS, iter_chunks
from phoneshelf.llm.kernels.subwords import hash_subwords
from phoneshelf.llm.language import identify_language, train_language_model
from phoneshelf.llm.samples import take_bounded_sample
from tests.llm import corpus
from tests.support import collect_rows, read_table_rows

LANGUAGES = list(corpus.SYLLABLES)
TRAINING_ROWS = [
    (n, corpus.make_text(n, LANGUAGES[n % 3]), LANGUAGES[n % 3]) for n in range(240)
]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [
        (None, None, "dd"),
        (901, "12 34", "ee"),
        (902, "unlabelled words", None),
    ]
    training_df = corpus.documents(spark, [*TRAINING_ROWS, *invalid_rows])
    return train_language_model(training_df, steps_per_language=1_500)


def test_accuracy_on_held_out_sample_documents(spark, data_dir):
    labels = {
        row["doc_id"]: row["lang"] for row in read_table_rows(data_dir, "documents")
    }
    rows = llm.document_languages(spark, data_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        > 0.98
    )
    assert np.mean([row.rejected for row in rows]) < 0.01
    assert all(0 <= row.score <= 1 for row in rows)


def test_held_out_labels_do_not_leak_into_training(spark):
    def mislabel_held_out(doc_id, text, lang):
        return (
            doc_id,
            text,
            "wrong" if zlib.crc32(str(doc_id).encode()) % 4 == 2 else lang,
        )

    baseline = build_language_model(corpus.documents(spark, TRAINING_ROWS))
    retrained = build_language_model(
        corpus.documents(
            spark, [mislabel_held_out(*row) for row in TRAINING_ROWS[::-1]], 5
        )
    )
    assert retrained.languages == tuple(LANGUAGES)
    assert np.array_equal(baseline.embeddings, retrained.embeddings)


def test_subwords_respect_word_boundaries_and_ignore_case():
    assert len(hash_subwords("abc")) == 4 + 3 + 2
    assert sorted(hash_subwords("Abc, 12 DÉ!")) == sorted(
        [*hash_subwords("abc"), *hash_subwords("dé")]
    )
    assert len(hash_subwords("")) == 0


def test_handles_edge_case_texts(spark, model):
    texts = [
        None,
        "",
        " \n",
        "12 + 34 ²",
        "́",
        "Совсем другой язык",
        corpus.make_text(999, "bb"),
    ]
    rows = [(None, texts[-1]), *enumerate(texts), (6, texts[-1])]
    predictions = (
        identify_language(corpus.documents(spark, rows), model)
        .orderBy("doc_id")
        .collect()
    )
    assert model.languages == tuple(LANGUAGES)
    assert [row[-3:] for row in predictions[1:6]] == [("und", 0.0, True)] * 5
    assert predictions[6].lang_pred in LANGUAGES and predictions[6].rejected
    assert predictions[0][-3:] == predictions[7][-3:] == predictions[8][-3:]
    assert predictions[0][-3:] == ("bb", pytest.approx(1, abs=0.02), False)


def test_invalid_utf8_bytes_are_not_treated_as_letters(spark, model):
    # Deliberately corrupted text.
    corrupted_df = spark.range(1).select(
        F.unhex(F.lit("FFFE")).cast("string").alias("text")
    )
    assert (
        identify_language(corrupted_df, model).select("lang_pred").first()[0] == "und"
    )


def test_long_text_is_scored_across_all_chunks(model):
    text = corpus.make_text(1, "aa", 2_000) + " " + corpus.make_text(2, "cc", 6_000)
    assert model.identify(text[:CHUNK_CHARS])[0] == "aa"
    assert model.identify(text)[0] == "cc"
    for long_text in (text, "x" * (3 * CHUNK_CHARS + 1)):
        assert "".join(chunk for _, chunk in iter_chunks(long_text)) == long_text
        assert max(len(chunk) for _, chunk in iter_chunks(long_text)) <= CHUNK_CHARS


def test_scores_and_rejections_are_calibrated(spark):
    rng = random.Random(0)

    def make_mixed_text(language):
        """Generate mixed-language text biased towards ``language``."""
        word_languages = rng.choices([language, "aa", "bb"], [2, 1, 1], k=16)
        return " ".join(corpus.make_sentence(rng, lang, 1) for lang in word_languages)

    rows = [
        (n, make_mixed_text(LANGUAGES[n % 2]), LANGUAGES[n % 2]) for n in range(5_000)
    ]
    mixed_model = train_language_model(
        corpus.documents(spark, rows[:3_000]), reject_rate=0.1
    )
    languages, scores, rejected = map(
        np.array, zip(*(mixed_model.identify(r[1]) for r in rows[3_000:]))
    )
    is_correct = languages == [row[2] for row in rows[3_000:]]
    assert rejected.mean() == pytest.approx(0.1, abs=0.04)
    assert scores.mean() == pytest.approx(is_correct.mean(), abs=0.08)
    assert is_correct[~rejected].mean() > is_correct[rejected].mean() + 0.1


def test_untrained_model_rejects_only_texts_without_letters(spark):
    empty_df = corpus.documents(spark, [])
    empty_model = train_language_model(empty_df)
    assert identify_language(empty_df, empty_model).count() == 0
    assert [empty_model.identify(text) for text in ("a", "1")] == [
        ("und", 0, False),
        ("und", 0, True),
    ]


def test_single_training_example_and_tie_breaking(spark):
    one_class_model = train_language_model(
        corpus.documents(spark, TRAINING_ROWS[:1]), steps_per_language=50
    )
    assert one_class_model.identify("anything") == ("aa", 1.0, False)
    two_class_model = train_language_model(
        corpus.documents(spark, TRAINING_ROWS[:2]), steps_per_language=50
    )
    assert two_class_model.identify("я")[:2] == ("aa", 0.5)


def test_preserves_extra_columns_without_a_shuffle(spark, model):
    df = corpus.with_colliding_columns(
        spark.createDataFrame(corpus.to_arrow_table(TRAINING_ROWS[:3]))
    )
    result = identify_language(df, model)
    corpus.assert_extra_columns_preserved(result, {"score", "rejected"})
    assert "Exchange" not in corpus.get_final_plan(result)


@pytest.mark.parametrize(("max_rows", "max_bytes"), [(300, 10**9), (10**9, 3_000)])
def test_sample_is_bounded_and_keeps_rare_labels(spark, max_rows, max_bytes):
    rows = [("common", f"text {n:05}") for n in range(4_000)] + [
        ("common", "hot")
    ] * 2_000
    rows += [("rare", f"rare {n:05}") for n in range(20)] + [
        (None, "x"),
        ("rare", None),
    ]
    examples = spark.createDataFrame(rows, "label string, text string")
    sample = sorted(
        collect_rows(take_bounded_sample(examples, "text", max_rows, max_bytes, 0))
    )
    assert 250 < len(sample) <= 300 and len(set(sample)) == len(sample)
    assert sum(label == "rare" for label, _ in sample) == 20
    repartitioned_sample = take_bounded_sample(
        examples.repartition(3), "text", max_rows, max_bytes, 0
    )
    assert sorted(collect_rows(repartitioned_sample)) == sample
