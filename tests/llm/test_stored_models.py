import pyarrow as pa
import pytest
from pyspark.errors import AnalysisException

from phoneshelf import llm
from phoneshelf.llm import stored_models
from phoneshelf.llm.language import train_language_model
from tests.llm import corpus

LANGUAGES = list(corpus.SYLLABLES)
# Every fourth text ends with a synthetic toxic word.
ROWS = [
    (
        n,
        corpus.make_text(n, LANGUAGES[n % 3]) + " Zorblax!" * (n % 4 == 0),
        LANGUAGES[n % 3],
    )
    for n in range(120)
]


@pytest.mark.parametrize(
    ("job", "verdict", "kinds"),
    [(llm.document_languages, "lang_pred", 3), (llm.document_toxicity, "predicted", 2)],
)
@pytest.mark.parametrize("rows", [ROWS, [(1, "neither language nor insult")]])
def test_saved_model_reproduces_predictions_on_unlabelled_documents(
    spark, tmp_path, job, verdict, kinds, rows
):
    table = corpus.to_arrow_table(rows)
    ids = [row[0] for row in rows]
    corpus.write_table(tmp_path, "documents", table)
    labels = pa.table({"doc_id": ids, "toxic": [int(n % 4 == 0) for n in ids]})
    labelled_dir = corpus.write_table(tmp_path, "labels", labels)
    (tmp_path / "bare").mkdir()
    unlabelled_dir = corpus.write_table(
        tmp_path / "bare", "documents", table.select(["doc_id", "text"])
    )

    expected = sorted(job(spark, labelled_dir, f"{tmp_path}/model").collect())
    assert len({row[verdict] for row in expected}) == min(kinds, len(rows))
    assert sorted(job(spark, unlabelled_dir, f"{tmp_path}/model").collect()) == expected


def test_saving_model_does_not_overwrite_existing_path(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    model = train_language_model(corpus.documents(spark, []))
    with pytest.raises(AnalysisException, match="already exists"):
        stored_models.save_language_model(spark, model, str(tmp_path))
    assert (tmp_path / "notes.txt").read_text() == "mine"
