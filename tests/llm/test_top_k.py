import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_tables_equal, rows, run_sql
from tests.llm import corpus
from wardlens.llm import jobs, jobs_sql
from wardlens.llm import top_k as search
from wardlens.llm.m_tree import MTree, Page
from wardlens.llm.top_k import quantize, top_k
from wardlens.session import create_small_df

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(
    vectors: np.ndarray, query: np.ndarray, k: int, exclude_row: int
) -> list[tuple]:
    scored = [
        (row, int(score))
        for row, score in enumerate(vectors @ query)
        if row != exclude_row
    ]
    return sorted(scored, key=lambda hit: (-hit[1], hit[0]))[:k]


def make_clustered_vectors(n_rows: int) -> np.ndarray:
    rng = np.random.default_rng(1)
    centroids = rng.integers(-1000, 1000, (30, 8))
    return centroids[rng.integers(0, 30, n_rows)] + rng.integers(-20, 20, (n_rows, 8))


@settings(max_examples=300, deadline=None)
@given(
    st.integers(0),
    st.integers(1, 150),
    st.integers(1, 4),
    st.sampled_from([0, 1, 9, 10**9]),
)
def test_tree_search_matches_brute_force_with_ties_and_duplicates(
    seed, n_rows, n_dims, max_abs
):
    vectors = np.random.default_rng(seed).integers(
        -max_abs, max_abs + 1, (n_rows, n_dims)
    )
    tree = MTree(np.arange(n_rows), vectors, page_size=4)
    for query in (vectors[0], -vectors[-1], vectors[0] * 0):
        assert list(zip(*tree.search(query, 5, 0))) == brute_force_top_k(
            vectors, query, 5, 0
        )


def test_pages_respect_size_limit_and_radii_cover_subtrees():
    vectors = np.vstack([make_clustered_vectors(1_000), np.ones((500, 8), int)])
    tree = MTree(np.arange(1_500), vectors, page_size=8)

    def validate_and_collect_rows(page: Page, parent: int) -> np.ndarray:
        parent_distances = np.linalg.norm(
            tree.points[page.rows] - tree.points[parent], axis=1
        )
        assert len(page.rows) <= 8 and np.allclose(
            page.parent_distances, parent_distances
        )
        subtrees = [
            validate_and_collect_rows(child, row)
            for child, row in zip(page.children, page.rows)
        ]
        for i, subtree_rows in enumerate(subtrees):
            distances = np.linalg.norm(
                tree.points[subtree_rows] - tree.points[page.rows[i]], axis=1
            )
            assert distances.max() == pytest.approx(page.radii[i])
        return np.concatenate(subtrees) if subtrees else page.rows

    assert sorted(validate_and_collect_rows(tree.root, 0)) == list(range(1_500))


def test_pruning_skips_most_comparisons_on_clustered_vectors():
    vectors = make_clustered_vectors(6_000)
    tree = MTree(np.arange(6_000), vectors, page_size=32)
    for row in range(20):
        actual = list(zip(*tree.search(vectors[row], 10, row)))
        assert actual == brute_force_top_k(vectors, vectors[row], 10, row)
    assert tree.computed < 0.2 * 20 * 6_000


def test_sharded_search_matches_brute_force(spark):
    vectors = np.random.default_rng(2).integers(-2, 3, (400, 3))
    vectors_df = create_small_df(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA)
    vectors_df = corpus.with_conflicting_columns(vectors_df)
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    result_df = top_k(queries_df, vectors_df, 7, shard_rows=90, page_size=8)
    assert sorted(rows(result_df)) == [
        (row, rank, *hit)
        for row in range(0, 400, 20)
        for rank, hit in enumerate(brute_force_top_k(vectors, vectors[row], 7, row), 1)
    ]


def test_handles_duplicate_ragged_and_invalid_vectors(spark):
    valid_rows = [(0, [1.0, -0.26])] * 2 + [(1, [0.5, 0.5])] * 2 + [(2, [2.0]), (3, [])]
    invalid_vectors = [None, [None, 1.0], [np.nan, 1.0], [-np.inf, 1.0], [1.0, np.inf]]
    input_rows = [*valid_rows, *enumerate(invalid_vectors, 4), (None, [9.0, 9.0])]
    vectors_df = create_small_df(
        spark, input_rows, "vec_id long, embedding array<float>"
    )
    vectors_df = vectors_df.withColumn("vector", quantize("embedding", 4))
    # The query is quantized to (4, -2) because -1.04 is rounded down.
    result_df = top_k(vectors_df.filter("vec_id = 0 OR vec_id > 3"), vectors_df)
    assert rows(result_df) == [(0, 1, 2, 32), (0, 2, 1, 4), (0, 3, 1, 4), (0, 4, 3, 0)]


def test_each_tree_is_built_once_and_receives_only_nearby_queries(spark, monkeypatch):
    indexed_rows, search_calls = (spark.sparkContext.accumulator(0) for _ in range(2))

    class CountingTree(MTree):
        def __init__(self, ids, *args):
            indexed_rows.add(len(ids))
            MTree.__init__(self, ids, *args)

        def search(self, *args):
            search_calls.add(1)
            return MTree.search(self, *args)

    monkeypatch.setattr(search, "MTree", CountingTree)
    vectors = make_clustered_vectors(6_000)
    vectors_df = create_small_df(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA)
    result_df = top_k(
        vectors_df.filter("vec_id % 10 = 0"), vectors_df, 3, shard_rows=100
    )
    assert sorted(rows(result_df)) == [
        (row, rank, *hit)
        for row in range(0, 6_000, 10)
        for rank, hit in enumerate(brute_force_top_k(vectors, vectors[row], 3, row), 1)
    ]
    assert indexed_rows.value == 6_000 and search_calls.value < 600 * 15


def test_large_magnitude_vectors_raise_only_when_returned_scores_overflow(spark):
    def get_top_hits(candidates, k):
        input_rows = enumerate([[1.0, 0.0, 2**-10], *candidates])
        vectors_df = create_small_df(
            spark, input_rows, "vec_id long, embedding array<float>"
        )
        vectors_df = vectors_df.withColumn("vector", quantize("embedding", 1_024))
        return [
            row[2:]
            for row in rows(top_k(vectors_df.filter("vec_id = 0"), vectors_df, k))
        ]

    large_vectors = [[3e6, 0.0], [2.0, 1e30], [-1e30, 0.0], [2.0**42, 0.0, 2**-10]]
    assert get_top_hits(large_vectors, 3) == [
        (4, 2**62 + 1),
        (1, 3_145_728_000_000),
        (2, 2**21),
    ]
    for candidates, k in ((large_vectors, 4), ([[1e30]], 1)):
        with pytest.raises(Exception, match="query 0 does not fit into 64 bits"):
            get_top_hits(candidates, k)


def test_empty_queries_or_candidates_return_no_hits(spark):
    non_empty_df = create_small_df(spark, [(1, [1])], VECTORS_SCHEMA)
    empty_df = create_small_df(spark, [], VECTORS_SCHEMA)
    assert (
        top_k(non_empty_df, empty_df).collect()
        == top_k(empty_df, non_empty_df).collect()
        == []
    )


def test_job_matches_reference_sql(spark, medium):
    expected = run_sql(medium, jobs_sql.NEAREST_EMBEDDINGS)
    assert_tables_equal(jobs.nearest_embeddings(spark, str(medium)), expected)
