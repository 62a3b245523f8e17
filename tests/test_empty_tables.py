"""Test how jobs handle empty input tables."""

import pytest

from phoneshelf.cli import get_jobs
from phoneshelf.schema import TABLES
from tests.support import append_rows, collect_rows

JOBS_REQUIRING_TRAINING_DATA = [
    "price_model_boosted",
    "price_model_tree",
    "price_model_forest",
    "compare_price_models",
    "price_feature_importance",
    "boosting_error_curve",
    "predict_missing_prices",
    "stream_predict_prices",
    "learn_personal_ranking",
]
SEPARATELY_TESTED_JOBS = [*JOBS_REQUIRING_TRAINING_DATA, "analyse_listing_files"]
FIXED_ROW_COUNTS = {
    "dataset_size_gate": 1,
    "price_status_counts": 1,
    "discount_comment_trend": 1,
    "price_trend_lines": 2,
    "market_questions_report": 16,
    "distinct_counts_approx": 5,
    "imputation_values": 6,
    "numeric_profile": 13,
    "numeric_profile_approx": 13,
    "spec_price_correlations": 14,
    "explore_price_relations": 25,
    "missing_value_profile": 26,
    "column_overview": 26,
}


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("empty")
    for table in TABLES:
        append_rows(input_dir, table, [])
    return str(input_dir)


@pytest.mark.parametrize(
    "name", [name for name in get_jobs() if name not in SEPARATELY_TESTED_JOBS]
)
def test_empty_input_returns_only_fixed_summary_rows(spark, empty_dir, name):
    rows = collect_rows(get_jobs()[name](spark, empty_dir))
    assert len(rows) == FIXED_ROW_COUNTS.get(name, 0)
    assert not any(isinstance(value, float) for row in rows for value in row)


@pytest.mark.parametrize("name", JOBS_REQUIRING_TRAINING_DATA)
def test_training_on_empty_input_raises_clear_error(spark, empty_dir, name):
    with pytest.raises(ValueError, match="to learn"):
        get_jobs()[name](spark, empty_dir)


def test_counts_are_zero_rather_than_null(spark, empty_dir):
    assert collect_rows(get_jobs()["dataset_size_gate"](spark, empty_dir)) == [
        (0, 26, 0, 0, False)
    ]
    assert collect_rows(get_jobs()["price_status_counts"](spark, empty_dir)) == [
        (0, 0, 0, 0)
    ]
    assert collect_rows(get_jobs()["discount_comment_trend"](spark, empty_dir)) == [
        (0, None, 0, None, None)
    ]
    imputation_rows = collect_rows(get_jobs()["imputation_values"](spark, empty_dir))
    assert {row[1:] for row in imputation_rows} == {(None, 0)}


def test_empty_listing_analysis_returns_zero_sizes_and_null_metrics(spark, empty_dir):
    rows = collect_rows(get_jobs()["analyse_listing_files"](spark, empty_dir))
    assert len(rows) == 16 + 3 + 26 + 13 + 5
    assert all(
        answer == (0 if question == "size" else None) for question, _, answer in rows
    )
