"""Test near-duplicate grouping against a brute-force all-pairs comparison."""

import itertools
import random
import re
from collections import Counter

import numpy as np
import pytest

from phoneshelf import llm
from phoneshelf.llm import near_duplicates
from phoneshelf.llm.components import connected_components
from phoneshelf.llm.kernels.minhash import COORDINATES, MinHasher
from phoneshelf.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from tests.llm import corpus
from tests.support import collect_rows


def words(prefix: str, count: int, start: int = 0) -> list[str]:
    return [f"{prefix}{i}" for i in range(start, start + count)]


def replace_random_words(
    base: list[str], num_edits: int, rng: random.Random
) -> list[str]:
    positions = rng.sample(range(len(base)), num_edits)
    return [
        f"e{rng.random()}" if i in positions else word for i, word in enumerate(base)
    ]


def assign_doc_ids(texts: list[list[str]]) -> list[tuple]:
    ids = random.Random(0).sample(range(-50, 10 * len(texts)), len(texts))
    return [(doc_id, " ".join(text)) for doc_id, text in zip(ids, texts)]


def brute_force_deduplicate(rows: list[tuple], threshold_pct: int) -> list[tuple]:
    shingles = {}
    for doc_id, text in rows:
        tokens = re.findall(
            r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text)
        )
        shingles[doc_id] = {
            tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1))
        }
    groups = {doc_id: {doc_id} for doc_id in shingles}
    for a, b in itertools.combinations(shingles, 2):
        if 100 * len(shingles[a] & shingles[b]) >= threshold_pct * len(
            shingles[a] | shingles[b]
        ):
            merged = groups[a] | groups[b]
            groups |= dict.fromkeys(merged, merged)
    return sorted(
        (n, len(shingles[n]), min(groups[n]), n == min(groups[n])) for n in shingles
    )


def test_matches_reference_sql_on_sample_data(spark, data_dir):
    expected = sorted(
        corpus.run_reference_sql(data_dir, "documents", "near_duplicate_groups")
    )
    assert not all(is_kept for *_, is_kept in expected)
    assert sorted(collect_rows(llm.near_duplicate_groups(spark, data_dir))) == expected


@pytest.mark.parametrize("regroupings", [0, 3])
@pytest.mark.usefixtures("as_on_a_cluster")
def test_clusters_spanning_many_tiles_match_brute_force(
    spark, monkeypatch, regroupings
):
    monkeypatch.setattr(near_duplicates, "_REGROUPINGS", regroupings)
    rng, base = random.Random(1), words("a", 120)
    cluster = [
        replace_random_words(base, rng.choice([0, 1, 2, 3, 3]), rng) for _ in range(150)
    ]
    variants = [replace_random_words(text, 1, rng) for text in cluster[:60]]
    variants += [
        text[rng.randrange(25) : -1 - rng.randrange(25)] for text in cluster[60:100]
    ]
    variants += [text + words("tail", rng.randrange(40)) for text in cluster[100:120]]
    chain = [words("c", 100, 6 * step) for step in range(12)]
    boilerplate = [words("p", 60) + words(f"own{n}_", 6 + n % 9) for n in range(40)]
    rows = assign_doc_ids(
        [*cluster, *variants, *chain, *boilerplate, *[words("x", 30)] * 100]
    )
    result_df = find_near_duplicates(
        corpus.documents(spark, rows), 0.85, block_shingles=8_000
    )
    expected = brute_force_deduplicate(rows, 85)
    assert 2 in Counter(component for _, _, component, _ in expected).values()
    assert sorted(collect_rows(result_df)) == expected


@pytest.fixture
def tiles(monkeypatch):
    """Record the number of documents in each compared tile."""
    sizes = []

    def spy_compare(assignments_df, *args, compare=near_duplicates._compare):
        sizes.extend(
            row["count"]
            for row in assignments_df.groupBy("leader", "tile").count().collect()
        )
        return compare(assignments_df, *args)

    monkeypatch.setattr(near_duplicates, "_compare", spy_compare)
    return sizes


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark, tiles):
    rng, base = random.Random(2), words("a", 300)
    rows = assign_doc_ids(
        [base, *(replace_random_words(base, 1, rng) for _ in range(1_000))]
    )
    result_df = find_near_duplicates(
        corpus.documents(spark, rows), block_shingles=20_000
    )
    assert result_df.filter("kept").count() == 1
    assert max(tiles) < 80 and sum(tiles) < 2 * len(rows)


def test_near_misses_and_similar_clusters_avoid_all_pairs_comparison(spark, tiles):
    rng, base = random.Random(4), words("a", 300)
    variant = base[:255] + words("b", 45)
    texts = [
        base,
        variant,
        *(replace_random_words(text, 1, rng) for text in [base, variant] * 400),
    ]
    near_misses = [base[:262] + words(f"own{n}_", 38) for n in range(400)]
    rows = assign_doc_ids(texts + near_misses)
    result_df = find_near_duplicates(
        corpus.documents(spark, rows), block_shingles=20_000
    )
    assert result_df.filter("kept").count() == 2 + len(near_misses)
    assert max(tiles) < 80 and sum(tiles) < 3 * len(rows)


def test_similarity_threshold_is_inclusive(spark):
    # Jaccard similarity alternates between 17/20 (exactly the threshold) and 17/21 (below it).
    pairs = [(words(f"a{n}_", 21), words(f"a{n}_", 24 + n % 2)) for n in range(60)]
    rows = assign_doc_ids([text for pair in pairs for text in pair])
    actual = sorted(
        collect_rows(find_near_duplicates(corpus.documents(spark, rows), 0.85))
    )
    assert (
        actual == brute_force_deduplicate(rows, 85)
        and sum(is_kept for *_, is_kept in actual) == 90
    )


def test_minhash_collision_counts_are_binomial():
    hasher = MinHasher(0.85, 1, 0)

    def count_collisions(prefix):
        texts = (" ".join(words(prefix, count)).encode() for count in (85, 100))
        return np.equal(
            *(hasher.signature(hasher.shingles(text)) for text in texts)
        ).sum()

    counts = np.array([count_collisions(f"w{n}_") for n in range(4_000)])
    assert counts.mean() == pytest.approx(0.85 * COORDINATES, abs=0.3)
    assert counts.var() == pytest.approx(0.85 * 0.15 * COORDINATES, rel=0.1)
    assert counts.min() >= hasher.least_collisions


def test_handles_edge_case_rows(spark):
    long_doc = words("l", 150_000)
    texts = [None, None, "", " \n", "A  b", "a\x0bb ", "b a", "É", "é", "a b", "x " * 9]
    rows = [
        *enumerate(texts),
        (20, " ".join(long_doc)),
        (21, " ".join(long_doc[1_000:])),
    ]
    rows += [
        (22, " ".join(long_doc[:100_000])),
        (None, "a b"),
        (30, "twice"),
        (30, "twice"),
    ]
    docs_df = corpus.with_colliding_columns(corpus.documents(spark, rows))
    assert collect_rows(find_near_duplicates(docs_df).orderBy("doc_id")) == [
        (None, 1, None, True),
        *((n, 0, n, True) for n in range(4)),
        (4, 1, 4, True),
        (5, 1, 4, False),
        *((n, 1, n, True) for n in range(6, 11)),
        (20, 149_996, 20, True),
        (21, 148_996, 20, False),
        (22, 99_996, 22, True),
        *[(30, 1, 30, True)] * 2,
    ]
    deduped_df = drop_near_duplicates(docs_df)
    corpus.assert_extra_columns_preserved(deduped_df)
    assert Counter(row.doc_id for row in deduped_df.collect()) == Counter(
        {n for n, _ in rows} - {5, 21}
    )


def test_accepts_empty_input_and_rejects_invalid_threshold(spark):
    assert collect_rows(drop_near_duplicates(corpus.documents(spark, []))) == []
    with pytest.raises(ValueError, match="threshold"):
        find_near_duplicates(corpus.documents(spark, []), 0.05)


def test_connected_components_of_path_and_star_graphs(spark):
    path = random.Random(3).sample(range(100), 100)
    edges = [
        *itertools.pairwise(path),
        *((999, n) for n in range(200, 400)),
        (500, 500),
    ]
    result_df = connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint"), "a", "b"
    )
    expected = [(n, 0) for n in range(1, 100)] + [
        (n, 200) for n in [*range(201, 400), 999]
    ]
    assert sorted(collect_rows(result_df)) == expected
