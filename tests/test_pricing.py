"""Evaluate the price models on held-out data."""

import csv
import math
import random

import numpy as np
import pandas as pd
import pytest
from phoneshelf.plans import pricing
from phoneshelf.sources.tables import read_table
from phoneshelf.streaming import stream_predict_prices
from tests.support import (
    collect_rows,
    run_reference_sql,
)

MIN_R2 = {"boosted": 0.88, "tree": 0.8, "forest": 0.85}


def test_feature_importance_ranks_ram_and_storage_above_minor_features(spark, data_dir):
    rows = collect_rows(
        pricing.price_feature_importance(spark, data_dir).orderBy("importance_rank")
    )
    importances = {feature: importance for feature, importance, _ in rows}
    assert [row[2] for row in rows] == list(range(1, 19))
    assert list(importances.values()) == sorted(importances.values(), reverse=True)
    assert sum(importances.values()) == pytest.approx(1)
    max_minor_importance = max(
        importances[name] for name in ("danh_gia", "so_the_sim", "thoi_gian_bao_hanh")
    )
    assert min(importances["ram"], importances["bo_nho_trong"]) > max_minor_importance


def test_predicted_prices_correlate_with_old_prices(spark, data_dir):
    predictions = pricing.predict_missing_prices(spark, data_dir).toPandas()
    assert predictions.predicted_price.corr(predictions.gia_cu) > 0.7
