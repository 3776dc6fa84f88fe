import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh3_64_intdigest

from tests.compare import assert_tables_equal, rows, run_sql
from tests.llm import corpus
from tests.sessions import NO_COALESCE_CONF
from wardlens.llm import jaccard, jobs, jobs_sql
from wardlens.llm.components import connected_components
from wardlens.llm.corpus_counts import map_with_counts
from wardlens.llm.jaccard import SimilarityConfig
from wardlens.session import settings, create_small_df


def build_shingle_sets(texts: list[str | None], n: int) -> list[set]:
    shingle_sets = []
    for words in ((text or "").encode().lower().split() for text in texts):
        starts = range(max(len(words) - n + 1, 1) if words else 0)
        shingle_sets.append({tuple(words[i : i + n]) for i in starts})
    return shingle_sets


def brute_force_groups(
    texts: list[str | None], config: SimilarityConfig
) -> list[tuple]:
    shingle_sets, labels = build_shingle_sets(texts, config.words), list(
        range(len(texts))
    )
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        if a and 100 * len(a & b) >= config.percent * len(a | b):
            min_label, max_label = sorted((labels[i], labels[j]))
            labels = [min_label if label == max_label else label for label in labels]
    return [(i, len(shingle_sets[i]), labels[i]) for i in range(len(texts))]


def collect_duplicate_groups(docs, *args) -> list[tuple]:
    groups = jaccard.find_near_duplicates(docs, *args)
    return sorted(rows(groups.select("doc_id", "n_shingles", "component_id")))


def test_map_with_counts_provides_corpus_wide_word_counts(spark):
    texts = [
        corpus.generate_random_text(n, 30, "ab") + " everywhere" for n in range(60)
    ]

    def hash_words(batch_texts: list[bytes]) -> np.ndarray:
        return np.array(
            [xxh3_64_intdigest(word) for word in b" ".join(batch_texts).split()],
            np.uint64,
        )

    def emit_word_counts(batch, lookup_counts):
        batch_texts = batch["text"].to_pylist()
        return pa.table(
            {
                "word": b" ".join(batch_texts).split(),
                "n": lookup_counts(hash_words(batch_texts)),
            }
        )

    actual = map_with_counts(
        corpus.documents(spark, texts),
        hash_words,
        emit_word_counts,
        "word string, n long",
    )
    assert set(rows(actual)) == set(Counter(" ".join(texts).split()).items())


def test_connected_components_handles_shuffled_chain_star_and_self_loops(spark):
    chain = random.Random(1).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((999, n) for n in range(500, 520)),
        (7, 7),
        (2000, 2000),
    ]
    actual = connected_components(
        create_small_df(spark, edges * 2, "one long, two long")
    )
    expected = dict.fromkeys(range(1, 100), 0) | dict.fromkeys(
        [*range(501, 520), 999], 500
    )
    assert sorted(rows(actual)) == sorted(expected.items())


def make_edit_chains() -> list[str]:
    rng = random.Random(5)
    passage = corpus.generate_random_text(99, 25)
    texts = [
        f"{corpus.generate_random_text(n, rng.randint(1, 70))} {passage * (n % 2)}"
        for n in range(12)
    ]
    # Successive edits create chains whose endpoints are only transitively connected.
    while len(texts) < 260:
        words = rng.choice(texts).split()
        position = rng.randint(0, len(words))
        inserted = corpus.generate_random_text(rng.randint(0, 9), rng.randint(0, 4))
        words[position : position + rng.randint(0, 6)] = inserted.split()
        texts.append(" ".join(words))
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(), SimilarityConfig(words=1, percent=70)]
)
def test_duplicate_groups_match_brute_force(spark, similarity):
    texts = make_edit_chains()
    expected = brute_force_groups(texts, similarity)
    assert 8 < len({row[2] for row in expected}) < 200
    with settings(spark, NO_COALESCE_CONF):
        assert (
            collect_duplicate_groups(corpus.documents(spark, texts), similarity, 3)
            == expected
        )


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(), SimilarityConfig(words=1, percent=70)]
)
def test_similarity_join_matches_brute_force(spark, similarity):
    long_text = corpus.generate_random_text(200, 20_000)
    texts = [
        *make_edit_chains(),
        long_text,
        long_text + " more",
        *corpus.EDGE_CASE_TEXTS * 2,
    ]
    shingle_sets = build_shingle_sets(texts, similarity.words)
    canonical_ids = [
        shingle_sets.index(shingles) if shingles else i
        for i, shingles in enumerate(shingle_sets)
    ]
    edges = [
        (i, j, len(a & b), len(a | b))
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if a and 100 * len(a & b) >= similarity.percent * len(a | b)
    ]
    canonical_edges = [
        edge for edge in edges if all(canonical_ids[node] == node for node in edge[:2])
    ]
    degrees = Counter(node for edge in edges for node in edge[:2])
    assert 50 < len(canonical_edges) < len(edges)

    docs = corpus.with_conflicting_columns(corpus.documents(spark, texts))
    result = jaccard.similarity_join(docs, similarity, 3)
    pairs = result.pairs.selectExpr(
        "one.doc_id AS one", "two.doc_id AS two", "n_common", "n_either"
    )
    members = result.members.selectExpr(
        "doc_id", "n_shingles", "first.doc_id AS first", "n_links"
    )
    assert sorted(rows(pairs)) == canonical_edges
    assert sorted(rows(members)) == [
        (i, len(shingles), canonical_ids[i], degrees[i])
        for i, shingles in enumerate(shingle_sets)
    ]


def test_similar_pairs_links_copies_to_canonical_doc_with_duplicate_and_null_ids(
    spark, tmp_path
):
    words = corpus.generate_random_text(1, 104).split()
    full_text, at_threshold, below_threshold = (
        " ".join(span) for span in (words, words[:84], words[21:])
    )
    texts = [
        full_text,
        full_text,
        full_text,
        full_text,
        at_threshold,
        below_threshold,
        None,
        None,
    ]
    docs = corpus.documents(spark, texts, [5, 5, 7, None, 2, 3, 8, 9])
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    actual = rows(jobs.similar_pairs(spark, str(tmp_path)))
    assert Counter(actual) == Counter([(2, 5, 0.8), (5, 7, 1.0), (5, None, 1.0)])


def test_duplicate_groups_handle_threshold_and_edge_case_texts(spark):
    words = corpus.generate_random_text(1, 104).split()
    long_text = corpus.generate_random_text(2, 60_000)
    texts = [" ".join(span) for span in (words, words[:84], words[21:])]
    texts += ["A b\tC", "a  B c\n", "a b", "É", "é", "la " * 50, "la " * 5, "la " * 4]
    texts += [
        long_text,
        long_text + " more",
        *corpus.EDGE_CASE_TEXTS,
        *corpus.EDGE_CASE_TEXTS,
    ]
    expected = brute_force_groups(texts, SimilarityConfig())
    assert [row[2] for row in expected[:13]] == [
        0,
        0,
        2,
        3,
        3,
        5,
        6,
        7,
        8,
        8,
        10,
        11,
        11,
    ]
    assert collect_duplicate_groups(corpus.documents(spark, texts)) == expected


def test_large_near_duplicate_group_avoids_all_pairs_comparison(spark, monkeypatch):
    words = corpus.generate_random_text(1, 150).split()
    pair_counts = []
    texts = [
        " ".join([*words[: n % 150], f"new{n}", *words[n % 150 + 1 :]])
        for n in range(1_500)
    ]
    original_links = jaccard._links

    def spy_links(pairs, *args):
        pair_counts.append(pairs.count())
        return original_links(pairs, *args)

    monkeypatch.setattr(jaccard, "_links", spy_links)
    assert {
        row[2]
        for row in collect_duplicate_groups(
            corpus.documents(spark, texts + texts[:1] * 700)
        )
    } == {0}
    assert sum(pair_counts) < 10 * len(texts)


def test_deduplication_keeps_one_row_per_group_with_duplicate_and_null_ids(spark):
    text_a, text_b, text_c = (
        corpus.generate_random_text(seed, 80) for seed in range(3)
    )
    expected = [(4, text_a), (4, text_b), (None, text_c), (7, None), (8, None), (9, "")]
    ids, texts = zip(
        *expected,
        (4, text_a),
        (None, text_a),
        (5, text_a + " x"),
        (6, text_b),
        (7, None),
    )
    docs = corpus.with_conflicting_columns(corpus.documents(spark, texts, ids))
    result = jaccard.drop_near_duplicates(docs)
    assert sorted(rows(result.select("doc_id", "text")), key=str) == sorted(
        expected, key=str
    )
    assert result.columns == docs.columns
    corpus.assert_conflicting_columns_preserved(result)


def test_empty_input_returns_no_rows(spark):
    assert collect_duplicate_groups(corpus.documents(spark, [])) == []
    result = jaccard.similarity_join(corpus.documents(spark, []))
    assert result.pairs.isEmpty() and result.members.isEmpty()


def test_job_matches_reference_sql(spark, medium):
    expected = run_sql(medium, jobs_sql.NEAR_DUPLICATE_GROUPS)
    assert_tables_equal(jobs.near_duplicate_groups(spark, str(medium)), expected)
