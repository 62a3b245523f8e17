"""Verify that approximate and sampled results stay within their stated error bounds."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from phoneshelf.operators import sketches
from phoneshelf.plans import exploration, market
from phoneshelf.plans.exploration.estimates import (
    FREE_TEXT_COLUMNS,
    IDENTIFYING_COLUMNS,
)
from phoneshelf.schema import NUMERIC_COLUMNS
from tests.odd_rows import write_edge_case_tables
from tests.support import (
    append_rows,
    assert_same_rows,
    collect_rows,
    run_reference_sql,
    read_table_rows,
)


@pytest.fixture(scope="module", params=["shop", "odd"])
def folder(request, data_dir, tmp_path_factory):
    return (
        data_dir
        if request.param == "shop"
        else write_edge_case_tables(tmp_path_factory.mktemp("odd"))
    )


@pytest.fixture(scope="module")
def listings(folder):
    return read_table_rows(folder, "phone_listings")


def get_non_null_values(rows, column):
    return [row[column] for row in rows if row[column] is not None]


def test_approx_quartiles_within_rank_error(spark, folder, listings):
    rows = collect_rows(exploration.numeric_profile_approx(spark, folder))
    assert [row[0] for row in rows] == NUMERIC_COLUMNS
    for column, count, *stats in rows:
        values = np.array(get_non_null_values(listings, column))
        assert count == len(values)
        if not count:
            assert stats == [None] * 5
            continue
        assert [stats[0], stats[-1]] == [values.min(), values.max()]
        for quantile, estimate in zip([0.25, 0.5, 0.75], stats[1:4], strict=True):
            assert (values < estimate).sum() <= (quantile + 0.001) * count + 1
            assert (values <= estimate).sum() >= (quantile - 0.001) * count - 1


def test_approx_distinct_counts_within_relative_error(spark, folder, listings):
    listings_by_brand = defaultdict(list, {None: listings})
    for row in listings:
        if row["hang_dien_thoai"] is not None:
            listings_by_brand[row["hang_dien_thoai"]].append(row)
    rows = collect_rows(exploration.distinct_counts_approx(spark, folder))
    assert len(rows) == len(listings_by_brand) * len(IDENTIFYING_COLUMNS)
    for column, brand, count, estimate in rows:
        values = get_non_null_values(listings_by_brand[brand], column)
        assert count == len(values)
        assert estimate == pytest.approx(len(set(values)), rel=0.04)


def test_approx_frequent_values_within_error_bounds(spark, folder, listings):
    rows = collect_rows(exploration.frequent_values_approx(spark, folder))
    for column in FREE_TEXT_COLUMNS:
        counts = Counter(get_non_null_values(listings, column))
        total = counts.total()
        estimates = {
            row[1]: row[2] for row in rows if row[0] == column and row[3] == total
        }
        assert {value for value, n in counts.items() if n >= 0.002 * total} <= set(
            estimates
        )
        for value, estimate in estimates.items():
            assert counts[value] >= 0.001 * total
            assert abs(estimate - counts[value]) <= 0.001 * total


def test_sketch_error_bounds_hold_at_high_cardinality(spark):
    id_col = F.col("id")
    value_col = F.when(id_col % 4 == 0, F.floor(F.sqrt(id_col % 90_001))).otherwise(
        -id_col
    )
    df = spark.range(0, 600_000, 1, 12).select(value_col.cast("string").alias("text"))
    counts = Counter(df.toArrow()["text"].to_pylist())
    frequent_df = sketches.approximate_frequent_values(df, ["text"], 0.001, 0.0005)
    estimates = dict(frequent_df.select("category", "count_estimate").collect())
    assert set() < {text for text, n in counts.items() if n >= 600} <= set(estimates)
    assert all(
        counts[text] >= 300 and abs(n - counts[text]) <= 300
        for text, n in estimates.items()
    )

    with_size_df = df.withColumn("size", F.length("text"))
    distinct_df = sketches.approximate_distinct_counts(
        with_size_df, ["text"], "size"
    ).where("size IS NULL")
    assert distinct_df.first().distinct_estimate == pytest.approx(len(counts), rel=0.03)


def charted_values(folder):
    values = defaultdict(list)
    for row in run_reference_sql(folder, "filled_numbers"):
        values[row["attribute"]].append(row["number"])
    histogram_attributes = {
        row["attribute"] for row in run_reference_sql(folder, "attribute_histograms")
    }
    return {name: values[name] for name in histogram_attributes}


def score_values(folder):
    scores = run_reference_sql(folder, "encode_spec_scores")
    return {
        name: get_non_null_values(scores, name)
        for name in scores[0]
        if name != "row_id"
    }


def discount_values(folder):
    return {
        "discount": get_non_null_values(
            run_reference_sql(folder, "listing_discounts"), "discount"
        )
    }


def discount_curve(spark, folder):
    return market.discount_density(spark, folder).withColumn(
        "attribute", F.lit("discount")
    )


@pytest.mark.parametrize(
    ("job", "values_of"),
    [
        (exploration.attribute_densities, charted_values),
        (market.spec_score_densities, score_values),
        (discount_curve, discount_values),
    ],
)
def test_densities_match_exact_gaussian_kde(spark, folder, job, values_of):
    values = values_of(folder)
    curves = job(spark, folder).toPandas().sort_values("point_no")
    assert set(curves.attribute) == {
        name for name in values if len(set(values[name])) > 1
    }
    for attribute, curve in curves.groupby("attribute"):
        sample = np.array(values[attribute])
        grid = np.linspace(sample.min(), sample.max(), 200)
        bandwidth = sample.std(ddof=1) * len(sample) ** -0.2
        kernels = np.exp(-0.5 * (np.subtract.outer(grid, sample) / bandwidth) ** 2)
        exact_density = kernels.mean(axis=1) / (bandwidth * math.sqrt(2 * math.pi))
        assert curve.x.to_numpy() == pytest.approx(grid)
        assert curve.bandwidth.to_numpy() == pytest.approx(bandwidth)
        assert curve.density.to_numpy() == pytest.approx(
            exact_density, abs=0.001 * exact_density.max()
        )


@pytest.mark.parametrize(
    ("job", "outcomes"),
    [
        (market.price_trend_bands, {"ram": "gia_moi", "bo_nho_trong": "gia_moi"}),
        (
            market.customer_trend_bands,
            {"reduction": "so_luong_binh_luan", "thoi_gian_bao_hanh": "danh_gia"},
        ),
    ],
)
def test_trend_bands_match_bootstrap_intervals(spark, data_dir, job, outcomes):
    bands = job(spark, data_dir).withColumnRenamed("fitted_price", "fitted").toPandas()
    assert set(bands.attribute) == set(outcomes)
    pdf = pd.DataFrame(read_table_rows(data_dir, "phone_listings"))
    rng = np.random.default_rng(1)
    pdf["reduction"] = (pdf.gia_cu - pdf.gia_moi).where(pdf.gia_cu > pdf.gia_moi)
    for attribute, band in bands.sort_values("point_no").groupby("attribute"):
        pairs = pdf[[attribute, outcomes[attribute]]].to_numpy(dtype=float)
        pairs = pairs[~np.isnan(pairs).any(axis=1)]
        grid = np.linspace(pairs[:, 0].min(), pairs[:, 0].max(), 100)
        samples = [pairs, *(rng.choice(pairs, len(pairs)) for _ in range(1_000))]
        fitted, *bootstrap_fits = (
            np.polyval(np.polyfit(*sample.T, 1), grid) for sample in samples
        )
        low, high = np.percentile(bootstrap_fits, [2.5, 97.5], axis=0)
        assert band.x.to_numpy() == pytest.approx(grid)
        assert band.fitted.to_numpy() == pytest.approx(fitted)
        assert fitted - band.band_low.to_numpy() == pytest.approx(fitted - low, rel=0.2)
        assert band.band_high.to_numpy() - fitted == pytest.approx(
            high - fitted, rel=0.2
        )


def test_sample_is_uniform_and_deterministic(spark, folder, listings, tmp_path):
    scores = {
        row["row_id"]: tuple(row.values())
        for row in run_reference_sql(folder, "encode_spec_scores")
    }
    sample = collect_rows(market.pair_plot_sample(spark, folder))
    assert len({row[0] for row in sample}) == min(1_000, len(scores))
    assert_same_rows(sample, [scores[row[0]] for row in sample])

    population = np.array(list(scores.values()), dtype=float)
    sampled = np.array([scores[row[0]] for row in sample], dtype=float)
    medians = np.median(population, 0)
    assert (sampled <= medians).mean(0) == pytest.approx(
        (population <= medians).mean(0), abs=0.08
    )

    shuffled = random.Random(1).sample(listings, len(listings))
    for part in range(3):
        append_rows(tmp_path, "phone_listings", shuffled[part::3])
    assert_same_rows(
        collect_rows(market.pair_plot_sample(spark, str(tmp_path))), sample
    )
