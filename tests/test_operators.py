"""Compare distributed operators with brute-force results, using skewed groups that span many blocks."""

import random
import tracemalloc
from collections import Counter
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from phoneshelf.operators import bitmaps, cells, levels, neighbours
from phoneshelf.operators.baskets import count_cooccurrences
from phoneshelf.operators.dedupe import deduplicate_by_fingerprint
from phoneshelf.operators.encode import collect_one_hot_vocabulary, format_one_hot_csv
from phoneshelf.operators.frequencies import value_counts
from phoneshelf.operators.impute import (
    FrequencyRankedMean,
    Mean,
    Minimum,
    fit_fills_single_pass,
    fit_fills,
)
from phoneshelf.operators.lookup import BROADCAST_THRESHOLD_KEY, LookupTable
from phoneshelf.operators.matching import PANEL_POINTS, find_best_matches
from phoneshelf.operators.ordering import (
    BLOCK_COLUMN,
    add_row_numbers,
    sort_into_blocks,
)
from phoneshelf.operators.profile import describe_columns
from phoneshelf.operators.quantiles import summarise
from phoneshelf.operators.readings import Readings
from phoneshelf.operators.regression import regression_metrics, fit_linear_regressions
from phoneshelf.operators.runs import find_value_runs
from tests.support import assert_same_rows, collect_rows

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")

GROUPS = ["hot"] * 6 + ["a", "b", None]


def max_partition_fraction(df):
    sizes = [row[1] for row in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_row_numbers_are_consecutive_across_blocks(spark):
    rng = random.Random(1)
    rows = [(rng.choice(GROUPS), rng.randrange(9), n) for n in range(3_000)]
    df = spark.createDataFrame(rows, "g string, score int, id int")
    order_by = [F.desc("score"), "id"]
    group_counts, expected = Counter(), []
    for row in sorted(rows, key=lambda row: (-row[1], row[2])):
        group_counts[row[0]] += 1
        expected.append((*row, group_counts[row[0]]))
    assert_same_rows(
        collect_rows(add_row_numbers(df, order_by, "rank", ["g"])), expected
    )
    block_sizes = Counter(
        row[BLOCK_COLUMN] for row in sort_into_blocks(df, ["g"], order_by).collect()
    )
    assert max(block_sizes.values()) < len(rows) / 5


def test_quantiles_are_exact(spark):
    rng = random.Random(2)
    weights = [1, 1, 70]
    rows = [
        (rng.choice(GROUPS), rng.gauss(0, 9), rng.choice(weights)) for _ in range(999)
    ]
    rows += [("single", 5.0, 1), ("pair", 1.0, 1), ("pair", 2.0, 1)]
    quantiles = {"p0": 0.0, "p10": 0.1, "p50": 0.5, "p99": 0.99, "p100": 1.0}
    counts_df = spark.createDataFrame(rows, "g string, value double, weight bigint")
    expected = []
    for group in {row[0] for row in rows}:
        values = [
            value
            for name, value, weight in rows
            if name == group
            for _ in range(weight)
        ]
        expected.append(
            (group, *np.quantile(values, list(quantiles.values())).tolist())
        )
    assert_same_rows(
        collect_rows(summarise(counts_df, ["g"], quantiles).select("g", *quantiles)),
        expected,
    )


@pytest.mark.parametrize("change_chance", [0, 0.002, 0.1, 1])
def test_value_runs_are_merged_across_blocks(spark, change_chance):
    rng, value, rows = random.Random(3), None, []
    for time in range(2_000):
        value = rng.choice([None, 1, 2]) if rng.random() < change_chance else value
        rows.append((rng.choice(GROUPS), time, value))
    expected = []
    for key in set(GROUPS):
        history = [row for row in rows if row[0] == key]
        runs = [list(run) for _, run in groupby(history, key=lambda row: row[2])]
        previous_values = [None, *(run[0][2] for run in runs)]
        end_times = [*(run[0][1] for run in runs[1:]), None]
        expected += [
            (*run[0], len(run), *rest)
            for run, *rest in zip(runs, previous_values, end_times)
        ]
    df = spark.createDataFrame(rows, "key string, time int, value int")
    assert_same_rows(
        collect_rows(find_value_runs(df, ["key"], ["time"], "value")), expected
    )


def test_large_lookup_join_spreads_skewed_key_across_partitions(spark):
    join_key = F.when(F.col("id") < 10_000, 7).when(
        F.col("id") > 20_000, F.col("id") % 900
    )
    df = spark.range(30_000).withColumn("key", join_key)
    lookup = LookupTable(
        spark.range(800).selectExpr("id AS key", "id * 2 AS twice"), ["key"]
    )
    joined_df = lookup.join(df)
    assert not lookup.is_small
    expected = [
        (k, n, None if k is None or k >= 800 else 2 * k) for n, k in collect_rows(df)
    ]
    assert_same_rows(collect_rows(joined_df), expected)
    assert max_partition_fraction(joined_df) < 0.25


@pytest.mark.parametrize("broadcast_bytes", [0, 10_000])
def test_readings_match_per_row_evaluation(spark, configure, broadcast_bytes):
    configure({BROADCAST_THRESHOLD_KEY: str(broadcast_bytes)})
    choice = random.Random(7).choice
    rows = [
        (choice(["ab", "AB", "", None]), choice(["ab", "c", None])) for _ in range(99)
    ]
    df = spark.createDataFrame(rows, "a string, b string")
    parsers = {"a": {"size": F.length, "absent": F.isnull}, "b": {"loud": F.upper}}
    readings = Readings.from_rows(df, parsers)
    expected_df = df.select("*", F.length("a"), F.isnull("a"), F.upper("b"))
    assert readings.is_small == bool(broadcast_bytes)
    assert_same_rows(collect_rows(readings.add_to(df)), collect_rows(expected_df))


def test_column_mode_breaks_ties_by_smallest_value(spark):
    rows = [
        (10, "b", None),
        (9, "a", None),
        (10, "b", None),
        (9, "", None),
        (None, "a", None),
    ]
    df = spark.createDataFrame(rows, "number int, text string, empty double")
    expected = [
        ("number", "int", 4, 2, "9", 2),
        ("text", "string", 5, 3, "a", 2),
        ("empty", "double", 0, 0, None, 0),
    ]
    assert_same_rows(collect_rows(describe_columns(df)), expected)


def test_deduplication_distinguishes_null_positions(spark):
    rows = [(1, "x", None), (1, None, "x"), (1, "x", ""), (1, "", "x"), (1, "x", None)]
    df = spark.createDataFrame(rows, "kept int, a string, b string")
    assert sorted(collect_rows(deduplicate_by_fingerprint(df, ["kept"]))) == [
        (1, 1)
    ] * 3 + [(1, 2)]


def test_imputation_strategies_compute_expected_fill_values(spark):
    values = [1.0, 2.0, 2.0, 3.0, 3.0, 4.0, None]
    strategies = {
        "mode": FrequencyRankedMean(),
        "rarest": FrequencyRankedMean(rarest=True),
        "top_three": FrequencyRankedMean(values=3),
        "mean": Mean(),
        "rounded": Mean(digits=0),
        "least": Minimum(),
    }
    df = spark.createDataFrame(
        [(value,) * len(strategies) for value in values], list(strategies)
    )
    fill_values = fit_fills(value_counts(df, list(strategies)), strategies)
    assert [fill_values[name] for name in strategies] == [2.0, 1.0, 2.0, 2.5, 2.0, 1.0]


def test_constant_column_has_null_correlation_despite_rounding(spark):
    df = spark.range(0, 9_973, 1, 7).withColumn("same", F.lit(6.67))
    assert fit_fills_single_pass(df, {"same": Mean()}) == {"same": 6.67}
    fits = fit_linear_regressions(df, [("same", "id"), ("id", "same")]).collect()
    assert [fit.correlation for fit in fits] == [None, None]
    assert [fit.slope for fit in fits] == [None, pytest.approx(0)]


def test_regression_metrics(spark):
    df = spark.createDataFrame(
        [(1, 2.0), (5, 2.0), (None, 9.0)], "actual int, guess double"
    )
    assert collect_rows(df.agg(*regression_metrics(df.actual, df.guess))) == [
        (2.0, 5.0, -0.25)
    ]


def test_one_hot_csv_encoding(spark):
    label_lists = [["a.b"], ["z", "A.b"], ["z", "a.b", "A.b"], []]
    df = spark.createDataFrame(zip(label_lists), "names array<string>")
    vocabulary = collect_one_hot_vocabulary(df, "names")
    assert vocabulary == ["A.b", "a.b", "z"]
    assert [
        encoded
        for (encoded,) in df.select(format_one_hot_csv("names", vocabulary)).collect()
    ] == [
        "".join(",true" if label in labels else ",false" for label in vocabulary)
        for labels in label_lists
    ]


@pytest.mark.usefixtures("as_on_a_cluster")
def test_cooccurrences_are_counted_once_when_large_basket_is_chunked(spark):
    baskets = [range(40), range(0, 40, 3), [3, 6], [7]]
    rows = [
        (basket_id, item) for basket_id, items in enumerate(baskets) for item in items
    ]
    pairs = [(a, b) for items in baskets for a in items for b in items if a < b]
    result_df = count_cooccurrences(
        spark.createDataFrame(rows, "basket int, item int"), bundle_items=4
    )
    assert sorted(collect_rows(result_df)) == sorted(
        (*pair, pairs.count(pair)) for pair in set(pairs)
    )


def brute_force_neighbours(points, k):
    for point_id, point in enumerate(points):
        distances = np.sqrt(
            sum((points[:, axis] - point[axis]) ** 2 for axis in range(3))
        )
        neighbour_ids = [
            i for i in np.argsort(distances, kind="stable")[: k + 1] if i != point_id
        ]
        for rank, neighbour_id in enumerate(neighbour_ids[:k], start=1):
            yield point_id, rank, int(neighbour_id), float(distances[neighbour_id])


@pytest.mark.parametrize("size", [1, 4, 9_000])
def test_nearest_neighbours_are_exact_with_duplicates_ties_and_outliers(spark, size):
    rng = np.random.default_rng(4)
    distributions = [
        np.zeros((size, 3)),
        rng.integers(0, 12, (size, 3)).astype(float),
        rng.standard_cauchy((size, 3)),
    ]
    points = np.choose(rng.integers(0, 3, (size, 1)), distributions)
    rows = [(point_id, *point) for point_id, point in enumerate(points.tolist())]
    points_df = spark.createDataFrame(rows, "id int, x double, y double, z double")
    result_df = neighbours.nearest_neighbours(points_df, "id", ["x", "y", "z"], 5)
    assert_same_rows(collect_rows(result_df), list(brute_force_neighbours(points, 5)))


def test_kd_tree_search_visits_near_minimal_number_of_cells():
    points = np.random.default_rng(5).normal(size=(50_000, 5))
    tree = cells.KDTree(points, 2_000)
    radii = cells.compute_radius_bounds(points, 6)
    exact_radii = cells.find_k_nearest(points, radii, points, 6)[2][5::6]
    assert np.bincount(tree.home(points)).max() <= 2_000
    assert len(tree.within(points, radii)[0]) < 1.5 * len(
        tree.within(points, exact_radii)[0]
    )


def test_find_k_nearest_bounds_peak_memory_with_many_queries():
    rng = np.random.default_rng(8)
    points = rng.normal(size=(1_000, 5))
    queries = rng.normal(size=(50_000, 5))
    tracemalloc.start()
    query_ids, _, distances = cells.find_k_nearest(
        queries, np.full(len(queries), 9.0), points, 6
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 60 << 20
    for query_id in range(0, len(queries), 997):
        expected = np.sort(np.linalg.norm(points - queries[query_id], axis=1))[:6]
        assert distances[query_ids == query_id] == pytest.approx(expected)


def test_outlier_search_does_not_scan_all_cells():
    points = np.random.default_rng(6).integers(0, 9, (60_000, 5)).astype(float)
    points[0, 0] = -500
    tree = cells.KDTree(points[1:], 1_000)
    cell_ids = tree.home(points)
    duplicates = np.tile(points[1:][cell_ids[1:] == cell_ids[0]][0], (200, 1))
    cell_points = np.concatenate([points[:1], duplicates])
    assert np.isinf(cells.compute_radius_bounds(cell_points, 6)[0])
    radius = cells.compute_search_radii(cell_points, tree, 6)[:1]
    assert radius == pytest.approx(np.linalg.norm(cell_points[0] - cell_points[1]))
    assert len(tree.within(points[:1], radius)[0]) < len(set(cell_ids))


@pytest.mark.parametrize("max_listed", [3, levels.MAX_LISTED])
@pytest.mark.parametrize(
    "steps", [[], [0.0], [0.0, 2.5, 2.5, -7.0, *map(float, range(9, 90, 3))]]
)
def test_bucket_index_equals_number_of_thresholds_met(
    spark, monkeypatch, max_listed, steps
):
    monkeypatch.setattr(levels, "MAX_LISTED", max_listed)
    values = [None, -0.0, *(n / 2 for n in range(-30, 200)), *[2.5] * 200]
    thresholds_df = spark.createDataFrame(
        [(threshold,) for threshold in [None, *steps]], "x double"
    )
    values_df = spark.createDataFrame(list(enumerate(values)), "id int, x double")
    bucketizer = levels.ThresholdBucketizer("x", thresholds_df, values_df)
    expected = [
        sum(value is not None and value >= threshold for threshold in set(steps))
        for value in values
    ]
    assert bucketizer.count == len(set(steps)) + 1
    assert_same_rows(collect_rows(bucketizer.of(values_df)), list(enumerate(expected)))


@pytest.mark.parametrize("size", [0, 1, 64, 65, 2_500])
def test_first_matches_deduplicates_families_across_windows(size):
    rng = random.Random(7)
    values = list(range(size))
    families = [rng.randrange(2 + row // 700) for row in range(size)]
    items = pa.table(
        {"x": pa.array(values, pa.int64()), "family": pa.array(families, pa.int64())}
    )
    minimums, expected = list(range(-1, size + 2)), []
    for minimum in minimums:
        first_row_by_family = {}
        for row in values[max(minimum, 0) :]:
            first_row_by_family.setdefault(families[row], row)
        expected.append(list(first_row_by_family.values())[:4])
    matches = bitmaps.first_matches(
        pa.table({"x": minimums}), items, ["x"], "family", 4
    )
    assert pa.ListArray.from_arrays(*matches).to_pylist() == expected


@pytest.mark.parametrize(
    ("thresholds", "panel_points"),
    [(1, 256), (15, 256), (16, 256), (400, 64), (400, PANEL_POINTS)],
)
def test_best_matches_for_any_number_of_thresholds(
    spark, monkeypatch, thresholds, panel_points
):
    rng = random.Random(6)
    original_first_matches = bitmaps.first_matches

    def check_bounds_and_match(points, items, columns, family, count):
        group_sizes = (
            items.group_by(columns)
            .aggregate([([], "count_all")])["count_all"]
            .to_pylist()
        )
        assert len(points) <= panel_points and max(group_sizes, default=0) <= count
        return original_first_matches(points, items, columns, family, count)

    monkeypatch.setattr(bitmaps, "first_matches", check_bounds_and_match)

    def make_random_attributes(upper_bound):
        numbers = [float(rng.randrange(upper_bound)) for _ in range(2)]
        return [
            rng.choice([value] * 3 + [None]) for value in (rng.choice("ab*"), *numbers)
        ]

    queries = [
        (query_id, *make_random_attributes(thresholds)) for query_id in range(600)
    ]
    items = [
        (merit, rng.randrange(200), *make_random_attributes(thresholds + 1))
        for merit in range(1_500)
    ]
    expected = []
    for query_id, query_kind, *minimums in queries:
        best_by_family = {}
        for merit, family, item_kind, *values in items:
            meets_minimums = (
                m is None or (v is not None and v >= m)
                for v, m in zip(values, minimums)
            )
            if query_kind in (None, item_kind) and all(meets_minimums):
                best_by_family.setdefault(family, merit)
        expected += [
            (query_id, rank, *match)
            for rank, match in enumerate(best_by_family.items(), start=1)
        ][:3]
    result_df = find_best_matches(
        spark.createDataFrame(queries, "query_id int, kind string, x double, y double"),
        spark.createDataFrame(
            items, "merit int, family int, kind string, x double, y double"
        ),
        equal=["kind"],
        at_least=["x", "y"],
        count=3,
        panel_points=panel_points,
    )
    assert_same_rows(
        collect_rows(result_df.select("query_id", "rank", "family", "merit")), expected
    )
