import math
import random
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_tables_equal, rows, run_sql
from tests.llm import corpus
from wardlens.llm import importance, jobs, jobs_sql, quickselect
from wardlens.llm.importance import ResamplingConfig
from wardlens.session import create_small_df

COLUMNS = ["doc_id", "n_features", "weight", "score", "rank"]


def reference_importance_ranks(
    docs: list[tuple], target_texts: list, config: ResamplingConfig
) -> list[tuple]:
    def tokenize(text: str | None) -> list[str]:
        lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)

    def hash_ngrams(text: str | None) -> list[int]:
        words = tokenize(text)
        lengths = range(1, config.max_words + 1)
        ngrams = [words[i : i + n] for n in lengths for i in range(len(words) - n + 1)]
        return [crc32(" ".join(ngram).encode()) % config.buckets for ngram in ngrams]

    corpus_counts = Counter(bucket for _, text in docs for bucket in hash_ngrams(text))
    target_counts = Counter(
        bucket for text in target_texts for bucket in hash_ngrams(text)
    )
    corpus_total = corpus_counts.total() + config.buckets
    target_total = target_counts.total() + config.buckets
    scored = []
    for doc_id, text in docs:
        ratios = [
            (target_counts[bucket] + 1)
            * corpus_total
            / ((corpus_counts[bucket] + 1) * target_total)
            for bucket in hash_ngrams(text)
        ]
        weight = sum(math.floor(1000 * math.log(ratio)) for ratio in ratios) // (
            len(ratios) or 1
        )
        hash_key = f"{config.seed}:{'' if doc_id is None else doc_id}"
        uniform = (int(sha256(hash_key.encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        score = weight + math.floor(-1000 * math.log(-math.log(uniform)))
        sort_key = (
            len(tokenize(text)) < config.min_words,
            -score,
            doc_id is None,
            doc_id or 0,
        )
        scored.append((sort_key, (doc_id, len(ratios), weight, score)))
    sample_size = config.percent * sum(not sort_key[0] for sort_key, _ in scored) // 100
    ranked = enumerate(sorted(scored, key=lambda item: item[0]), start=1)
    return [(*row, rank if rank <= sample_size else None) for rank, (_, row) in ranked]


@pytest.mark.parametrize(
    "n_pivots, places", [(1, [23]), (6, [1, 77, 150]), (500, [2, 149])]
)
def test_quickselect_matches_sort_with_duplicate_keys(spark, n_pivots, places):
    rng = random.Random(n_pivots)
    keys = [
        [rng.choice([-(2**63), 0, 2**63 - 1]), rng.randrange(20)] for _ in range(150)
    ]
    df = create_small_df(spark, zip(keys), "place array<long>").repartition(3)
    for k in places:
        assert quickselect.kth_smallest(df, "place", k, n_pivots) == sorted(keys)[k - 1]
    with pytest.raises(ValueError, match="too few"):
        quickselect.kth_smallest(df, "place", 151, n_pivots)


def test_rank_smallest_sorts_only_top_k_rows(spark, monkeypatch):
    sorted_row_counts = []
    assign_index = quickselect.assign_index

    def spy_assign_index(df, *args):
        sorted_row_counts.append(df.count())
        return assign_index(df, *args)

    monkeypatch.setattr(quickselect, "assign_index", spy_assign_index)
    input_df = spark.range(30_000).withColumn(
        "key", F.array(F.col("id") % 3, -F.col("id"))
    )
    ranked = quickselect.rank_smallest(input_df, "key", 40)
    expected = {29_997 - 3 * i: i + 1 for i in range(40)}
    assert dict(rows(ranked.dropna().select("id", "rank"))) == expected
    assert sorted_row_counts == [40] and ranked.count() == 30_000


@pytest.mark.parametrize(
    "settings",
    [
        ResamplingConfig(),
        ResamplingConfig(3, buckets=7, min_words=0, percent=100, seed=5),
    ],
)
def test_edge_case_rows_match_reference(spark, settings):
    input_rows = [
        *enumerate(corpus.EDGE_CASE_TEXTS),
        *((n, corpus.generate_random_text(n, n)) for n in range(15, 60)),
    ]
    input_rows += [
        (70, corpus.generate_random_text(1, 60_000)),
        (None, corpus.generate_random_text(2, 30)),
        (-3, "Ab_c[É]z{9:" * 9),
    ]
    input_rows += [(71, corpus.generate_random_text(3, 40))] * 9
    target_texts = [corpus.generate_random_text(3, 40)] * 30 + [None, ""]
    ids, texts = zip(*input_rows)
    docs = corpus.with_conflicting_columns(corpus.documents(spark, texts, ids))
    docs = docs.withColumns(dict.fromkeys(["score", "order", "rank"], F.lit("mine")))
    ranked = importance.sample_documents(
        docs, corpus.documents(spark, target_texts), settings
    )
    expected = reference_importance_ranks(input_rows, target_texts, settings)
    assert Counter(rows(ranked.select(COLUMNS))) == Counter(expected)

    sample = importance.resample(docs, corpus.documents(spark, target_texts), settings)
    expected_ranks = {(row[0], row[-1]) for row in expected if row[-1]}
    assert Counter(rows(sample.select("doc_id", "rank"))) == Counter(expected_ranks)
    assert sample.columns == docs.columns
    corpus.assert_conflicting_columns_preserved(sample)


def test_score_ties_are_broken_by_smaller_id(spark):
    input_rows = [(n, "same") for n in range(3_000)]
    config = ResamplingConfig(min_words=1, percent=50)
    docs = corpus.documents(spark, [text for _, text in input_rows])
    ranked = importance.sample_documents(docs, corpus.documents(spark, []), config)
    expected = reference_importance_ranks(input_rows, [], config)
    assert len({row[3] for row in expected[:1_500]}) < 1_400
    assert sorted(rows(ranked.select(COLUMNS))) == sorted(expected)


def test_sample_favors_target_distribution(spark):
    def make_text(topic: int, seed: int) -> str:
        return " ".join(
            random.Random(seed).choices(
                corpus.generate_random_text(topic, 50).split(), k=40
            )
        )

    docs = corpus.documents(spark, [make_text(n % 5, n) for n in range(12_000)])
    sample = importance.resample(
        docs, corpus.documents(spark, [make_text(0, -n) for n in range(200)])
    )
    actual = rows(sample.select("doc_id", "rank"))
    assert sorted(rank for _, rank in actual) == list(range(1, 1_201))
    assert sum(doc_id % 5 == 0 for doc_id, _ in actual) > 0.9 * 1_200


@pytest.mark.parametrize(
    "texts", [[], [corpus.generate_random_text(1, 30)] * 9], ids=["no rows", "too few"]
)
def test_sample_is_empty_when_corpus_is_too_small(spark, texts):
    docs = corpus.documents(spark, texts)
    assert rows(importance.sample_documents(docs, docs).select("rank")) == [
        (None,)
    ] * len(texts)
    assert importance.resample(docs, docs).collect() == []


def test_kl_divergence_is_zero_for_identical_counts_and_finite_for_zero_counts():
    target_counts = np.array([2, 0])
    assert importance.kl_divergence(target_counts, target_counts) == 0
    expected = 0.75 * math.log(1.5) + 0.25 * math.log(0.5)
    assert importance.kl_divergence(target_counts, np.zeros(2)) == pytest.approx(
        expected
    )


def test_report_shows_lower_divergence_for_sample(spark, tmp_path):
    texts = [corpus.generate_random_text(n % 5, 100) for n in range(3_000)]
    corpus.documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    corpus.documents(spark, texts[::10]).write.parquet(f"{tmp_path}/benchmark.parquet")
    corpus_row, random_row, sample_row = rows(
        jobs.resampling_report(spark, str(tmp_path))
    )
    assert (corpus_row[:2], sample_row[:2]) == (("corpus", 300_000), ("sample", 30_000))
    assert random_row[1] == pytest.approx(30_000, rel=0.2)
    assert sample_row[2] < min(corpus_row[2], random_row[2]) / 10


def test_job_matches_reference_sql(spark, small):
    assert_tables_equal(
        jobs.importance_ranks(spark, str(small)),
        run_sql(small, jobs_sql.IMPORTANCE_RANKS),
    )
