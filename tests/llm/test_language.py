"""Language identification tests on synthetic languages: random words over per-language alphabets."""

import math
import random
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm import corpus
from wardlens.llm import jobs, language
from wardlens.session import create_small_df

SCHEMA = "text string, lang string"
LANGUAGE_ALPHABETS = [
    ("aa", "abcdef"),
    ("bb", "efghijk"),
    ("two-scripts", "mnopq"),
    ("two-scripts", "абвгд"),
]
TRAINING_CONFIG = language.TrainingConfig(sample_size=50)


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (corpus.generate_random_text(n, 40, alphabet), lang)
        for lang, alphabet in LANGUAGE_ALPHABETS
        for n in range(60)
    ]
    rows += [
        (corpus.generate_random_text(0, 40, "xyz"), None),
        (None, "aa"),
        ("123", "digits"),
        *rows[:1] * 200,
    ]
    return create_small_df(spark, rows, SCHEMA)


@pytest.fixture(scope="module")
def model(labelled):
    return language.fit_language_model(
        corpus.with_conflicting_columns(labelled), TRAINING_CONFIG
    )


def test_ngrams_ignore_case_and_collapse_non_letters_to_one_separator():
    features, counts = language.count_ngrams("Ab, 12  AB!")
    expected_features, expected_counts = language.count_ngrams("ab ab")
    assert np.array_equal(features, expected_features) and np.array_equal(
        counts, expected_counts
    )
    assert counts.sum() == 4 + 6 + 5


def test_each_language_has_multiple_unit_norm_centroids(model):
    assert set(model.languages) == {"aa", "bb", "two-scripts"}
    assert min(map(model.languages.count, model.languages)) > 1
    assert np.linalg.norm(model.centroids, axis=0) == pytest.approx(1, abs=1e-4)


def test_model_is_independent_of_partitioning(labelled, model):
    refitted = language.fit_language_model(labelled.repartition(5), TRAINING_CONFIG)
    assert np.array_equal(refitted.centroids, model.centroids) and np.array_equal(
        refitted.idf, model.idf
    )


def test_accepts_short_and_long_texts_and_rejects_unseen_alphabets(model):
    for lang, alphabet in LANGUAGE_ALPHABETS:
        for n_words in (3, 50, 5_000):
            predicted, _, rejected = language.classify(
                corpus.generate_random_text(777, n_words, alphabet), model, 0.3
            )
            assert (predicted, rejected) == (lang, False)
    for alphabet in ("αβγδε", "uvwxyz"):
        predicted, score, rejected = language.classify(
            corpus.generate_random_text(1, 50, alphabet), model, 0.3
        )
        assert predicted in model.languages and score < 0.1 and rejected


@pytest.mark.parametrize("n_texts", [40, 95, 110, 200])
def test_rejects_unseen_language_with_same_alphabet(spark, n_texts):
    def make_text(vocab_seed: int, seed: int) -> str:
        words = corpus.generate_random_text(
            vocab_seed, 300, "abcdefghijklmnopqrstuvwxyz"
        ).split()
        return " ".join(random.Random(seed).choices(words, k=150))

    rows = [
        (make_text(n, seed), lang)
        for n, lang in enumerate(["aa", "bb"])
        for seed in range(n_texts)
    ]
    rows += [(make_text(0, seed), "bb") for seed in range(200, 204)] + rows[:1] * 500
    fitted = language.fit_language_model(
        create_small_df(spark, rows, SCHEMA), TRAINING_CONFIG
    )
    texts = [
        make_text(vocab_seed, seed)
        for vocab_seed in range(3)
        for seed in range(300, 330)
    ]
    predictions = language.identify_languages(
        corpus.documents(spark, texts), fitted
    ).orderBy("doc_id")
    assert [row.rejected for row in predictions.collect()] == [False] * 60 + [True] * 30
    assert not any(language.classify(text, fitted, 0.3)[2] for text in texts)


def test_scores_and_tie_breaks_match_reference_tf_idf_cosine(spark):
    def count_ngrams(text: str) -> Counter:
        padded = f" {text} "
        ngrams = (
            padded[i : i + n] for n in (1, 2, 3) for i in range(len(padded) - n + 1)
        )
        return Counter(ngram for ngram in ngrams if ngram != " ")

    def normalize(vector: dict) -> Counter:
        norm = math.hypot(*vector.values())
        return Counter({ngram: weight / norm for ngram, weight in vector.items()})

    # Two languages share the same training texts, so their scores always tie.
    alphabets = {"aa": "abc", "twin": "bcd", "bb": "bcd"}
    train_texts = {
        lang: [corpus.generate_random_text(n, 6, alphabets[lang]) for n in range(12)]
        for lang in alphabets
    }
    doc_freq = Counter(
        ngram
        for lang in train_texts
        for text in train_texts[lang]
        for ngram in count_ngrams(text)
    )

    def vectorize(text: str) -> Counter:
        idf = {
            ngram: math.log(37 / (1 + doc_freq[ngram])) + 1
            for ngram in count_ngrams(text)
        }
        return normalize(
            {ngram: count * idf[ngram] for ngram, count in count_ngrams(text).items()}
        )

    centroids = {
        lang: normalize(sum(map(vectorize, train_texts[lang]), Counter()))
        for lang in sorted(train_texts)
    }
    train_df = create_small_df(
        spark,
        [(text, lang) for lang in train_texts for text in train_texts[lang]],
        SCHEMA,
    )
    fitted = language.fit_language_model(train_df, language.TrainingConfig(clusters=1))
    texts = [
        corpus.generate_random_text(n, 8, alphabet)
        for n in range(50, 60)
        for alphabet in ("abc", "bcd", "abcd")
    ]
    predictions = language.identify_languages(
        corpus.documents(spark, texts), fitted
    ).collect()
    for row in predictions:
        doc_vector = vectorize(row.text)
        cosines = {
            lang: sum(
                doc_vector[ngram] * centroids[lang][ngram] for ngram in doc_vector
            )
            for lang in centroids
        }
        assert row.lang_pred == max(cosines, key=cosines.get)
        assert row.score == pytest.approx(max(cosines.values()), abs=1e-5)
    assert {row.lang_pred for row in predictions} == {"aa", "bb"}


def test_predictions_are_robust_to_mislabelled_cluster(spark):
    rows = [
        (corpus.generate_random_text(n, 60, alphabet), lang)
        for lang, alphabet in LANGUAGE_ALPHABETS[:2]
        for n in range(40)
    ]
    rows += [
        (corpus.generate_random_text(n, 2_000, "abcdef"), "bb") for n in range(100, 103)
    ]
    for seed in range(3):
        config = language.TrainingConfig(clusters=8, seed=seed)
        fitted = language.fit_language_model(
            create_small_df(spark, rows, SCHEMA), config
        )
        texts = [corpus.generate_random_text(n, 300, "abcdef") for n in range(200, 220)]
        assert {language.classify(text, fitted, 0.3)[0] for text in texts} == {"aa"}


def test_handles_edge_case_rows_and_classifies_on_full_text(spark, model):
    mostly_bb = (
        corpus.generate_random_text(1, 2_000, "abcdef")
        + " "
        + corpus.generate_random_text(2, 60_000, "efghijk")
    )
    texts = [*corpus.EDGE_CASE_TEXTS, mostly_bb, mostly_bb]
    docs = corpus.with_conflicting_columns(
        corpus.documents(spark, texts, [None] * len(texts))
    )
    result = language.identify_languages(
        docs.withColumn("score", F.lit("replaced")), model
    )
    predictions = result.collect()
    assert len(predictions) == len(texts)
    for row in predictions:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in model.languages and 0 <= row.score <= 1
            assert row.text != mostly_bb or row.lang_pred == "bb"
        else:
            assert (row.lang_pred, row.score, row.rejected) == ("und", 0, True)
    corpus.assert_conflicting_columns_preserved(result)


def test_empty_training_set_predicts_undetermined(spark):
    empty_df = create_small_df(spark, [], SCHEMA)
    untrained = language.fit_language_model(empty_df)
    assert language.classify("words", untrained, 0.3) == ("und", 0, True)
    assert language.identify_languages(empty_df, untrained).collect() == []


def test_job_is_accurate_on_held_out_documents(spark, medium):
    true_labels = {
        doc["doc_id"]: doc["lang"]
        for doc in corpus.read_parquet_rows(medium, "documents")
    }
    predictions = jobs.document_languages(spark, str(medium)).toPandas()
    assert sorted(predictions.doc_id) == sorted(true_labels)
    assert list(predictions.held_out) == [
        crc32(str(doc_id).encode()) % 4 == 2 for doc_id in predictions.doc_id
    ]
    held_out = predictions[predictions.held_out]
    assert (held_out.lang_pred == held_out.doc_id.map(true_labels)).mean() > 0.97
    assert predictions.rejected.mean() < 0.01
