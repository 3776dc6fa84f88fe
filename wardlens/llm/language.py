"""Nearest-centroid language identification with several TF-IDF centroids per language.

Each text is an L2-normalized vector of hashed character n-grams. Document frequencies are computed
over all labelled texts. Each language's centroids are fitted by spherical k-means on a bounded
sample, one task per language, and its rejection threshold is fitted on all its labelled texts.
Prediction is a row-wise map with a model of bounded size.
"""

from collections.abc import Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardlens.functions.draws import random_uniform
from wardlens.llm.texts import arrow_schema, map_texts, utf8_bytes
from wardlens.operators.columns import with_fields
from wardlens.session import create_small_df

UNDETERMINED = "und"
MAX_NGRAM_SIZE = 3
FEATURE_BITS = 16
N_FEATURES = 2**FEATURE_BITS

# A centroid takes 256 kB, so this keeps the collected and broadcast model within 256 MB.
MAX_CENTROIDS = 1_024

# Set thresholds below a low quantile; the quantile itself would reject that fraction of any corpus.
THRESHOLD_QUANTILE = 0.01
THRESHOLD_MARGIN = 0.8

# Lower bound for thresholds. Each threshold is shrunk towards it with a prior weight of PRIOR_TEXTS
# texts, because centroids fitted to only a few texts overfit and inflate their similarity.
MIN_SIMILARITY = 0.3
PRIOR_TEXTS = 10

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_CLUSTERS_SCHEMA = (
    "lang string, cluster int, share double, noise double, centroid array<float>"
)


@dataclass(frozen=True)
class TrainingConfig:
    """Training parameters for the language classifier.

    Up to ``clusters`` centroids per language are fitted to at most ``sample_size`` distinct texts
    of that language. Texts are sampled using ``seed`` and are not truncated.
    """

    sample_size: int = 1_000
    clusters: int = 4
    iterations: int = 8
    seed: int = 42


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model, with one ``centroids`` column, language and ``noise`` value per centroid.

    Short texts lie further from their centroid than long ones. The expected cosine of a text with
    ``n`` n-grams is ``1 / sqrt(1 + noise / n)``. Its normalized similarity is its cosine divided by
    that value, and ``thresholds`` holds the minimum normalized similarity for each language.
    """

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    noise: np.ndarray
    thresholds: dict[str, float] = field(default_factory=dict)


def count_ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return hashed n-gram features and their counts. A run of non-letters is one word boundary."""
    chars = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), "<U1")
    is_letter = np.strings.isalpha(chars)
    keep_mask = np.append(True, is_letter[1:] | is_letter[:-1])
    codes = (chars.view(np.uint32) * is_letter)[keep_mask]
    hashes = (codes + 1) * _HASH_MULTIPLIER
    ngrams = [hashes[codes > 0]]
    for length in range(2, MAX_NGRAM_SIZE + 1):
        hashes = hashes[:-1]
        hashes = ((hashes ^ hashes >> 15) + codes[length - 1 :]) * _HASH_MULTIPLIER
        ngrams.append(hashes)
    return np.unique(np.concatenate(ngrams) >> 32 - FEATURE_BITS, return_counts=True)


def _vectorize(text: str, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Return a text's feature indices, L2-normalized TF-IDF weights and n-gram count."""
    features, counts = count_ngrams(text)
    weights = counts.astype(np.float32) * idf[features]
    return features, weights / (np.linalg.norm(weights) or 1), int(counts.sum())


def _decode_texts(batch: pa.RecordBatch | pa.Table) -> Iterator[str]:
    return (raw.as_py().decode(errors="replace") for raw in batch["text"])


def _compute_idf(labelled: DataFrame, n_texts: int) -> np.ndarray:
    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(N_FEATURES, np.int64)
        for batch in batches:
            for text in _decode_texts(batch):
                doc_freqs[count_ngrams(text)[0]] += 1
        seen = np.flatnonzero(doc_freqs)
        yield pa.record_batch({"feature": seen, "texts": doc_freqs[seen]})

    partial_counts = labelled.select("text").mapInArrow(
        count_doc_freqs, "feature long, texts long"
    )
    totals = (
        partial_counts.groupBy("feature").agg(F.sum("texts").alias("texts")).toArrow()
    )
    frequencies = np.zeros(N_FEATURES)
    frequencies[totals["feature"].to_numpy()] = totals["texts"].to_numpy()
    return (np.log((1 + n_texts) / (1 + frequencies)) + 1).astype(np.float32)


def _fit_spherical_kmeans(
    sample: pa.Table, idf: np.ndarray, config: TrainingConfig
) -> list[dict]:
    """Fit spherical k-means to one language's sample, initialized from the first sampled texts."""
    vectors = [_vectorize(text, idf) for text in _decode_texts(sample.sort_by("place"))]
    vectors = [vector for vector in vectors if vector[2]]
    if not vectors:
        return []

    assignments = np.arange(min(config.clusters, len(vectors)))
    for _ in range(config.iterations + 1):
        centroids = np.zeros((config.clusters, N_FEATURES), np.float32)
        for (features, weights, _), cluster in zip(vectors, assignments):
            centroids[cluster, features] += weights
        centroids /= np.linalg.norm(centroids, axis=1, keepdims=True).clip(min=1e-12)
        by_feature = np.ascontiguousarray(centroids.T)
        cosines = np.array(
            [weights @ by_feature.take(idx, 0) for idx, weights, _ in vectors]
        )
        assignments = cosines.argmax(axis=1)

    lengths = np.array([length for _, _, length in vectors])
    noise = float(np.median(lengths * (cosines.max(axis=1).clip(1e-6, 1) ** -2 - 1)))
    shares = np.bincount(assignments) / len(assignments)
    common = {"lang": sample["lang"][0].as_py(), "noise": noise}
    return [
        common
        | {"cluster": cluster, "share": shares[cluster], "centroid": centroids[cluster]}
        for cluster in np.flatnonzero(shares)
    ]


def _valid_cluster_mask(
    languages: np.ndarray, shares: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    """Return a boolean mask of the clusters to keep.

    A few mislabelled texts tend to form their own cluster, which would misclassify texts of their
    true language. Such a cluster is detected by being small and nearest to another language's mean.
    """
    unique_langs, lang_idx = np.unique(languages, return_inverse=True)
    weights = np.equal.outer(np.arange(len(unique_langs)), lang_idx) * shares
    means = weights.astype(np.float32) @ centroids
    nearest = (centroids @ means.T / np.linalg.norm(means, axis=1)).argmax(axis=1)
    return (nearest == lang_idx) | (shares >= weights.max(axis=1)[lang_idx] / 2)


def _find_nearest_centroid(text: str, model: LanguageModel) -> tuple[str, float, float]:
    """Return the nearest centroid's language, cosine similarity and normalized similarity."""
    features, weights, length = _vectorize(text, model.idf)
    if not length or not model.languages:
        return UNDETERMINED, 0.0, -np.inf
    cosines = weights @ model.centroids.take(features, 0)
    best = int(cosines.argmax())
    cosine = min(float(cosines[best]), 1.0)
    expected = (1 + model.noise[best] / length) ** -0.5
    return model.languages[best], cosine, float(cosine / expected)


def _fit_thresholds(labelled: DataFrame, model: LanguageModel) -> dict[str, float]:
    """Fit each language's threshold from a normalized similarity histogram of its distinct texts.

    Texts nearest to another language are probably mislabelled and are excluded.
    """
    broadcast_model = labelled.sparkSession.sparkContext.broadcast(vars(model))
    nearest = map_texts(
        "text",
        lambda text: _find_nearest_centroid(
            text, LanguageModel(**broadcast_model.value)
        ),
        "struct<nearest: string, score: double, likeness: double>",
    )
    percent = F.floor(100 * F.least("likeness", F.lit(1.0))).alias("percent")
    histogram = (
        with_fields(labelled.withColumn("digest", F.xxhash64("text")), nearest)
        .groupBy("lang", percent)
        .agg(
            F.count_distinct(F.when(F.expr("nearest = lang"), F.col("digest"))).alias(
                "texts"
            )
        )
    )
    quantile = F.percentile("percent", THRESHOLD_QUANTILE, F.col("texts")) / 100
    weight = F.sum("texts") / (F.sum("texts") + PRIOR_TEXTS)
    threshold = MIN_SIMILARITY + weight * F.greatest(
        THRESHOLD_MARGIN * quantile - MIN_SIMILARITY, F.lit(0.0)
    )
    return dict(histogram.groupBy("lang").agg(threshold).collect())


def fit_language_model(
    docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Fit a model on the ``text`` and ``lang`` columns, ignoring rows where either is null.

    The sample is deduplicated, so a heavily duplicated text cannot dominate it.
    """
    labelled = docs.dropna(subset=["text", "lang"]).select(
        utf8_bytes().alias("text"), "lang"
    )
    max_languages = MAX_CENTROIDS // config.clusters
    counts = labelled.groupBy("lang").agg(
        F.count("*"), F.count_distinct(F.xxhash64("text"))
    )
    counts = counts.orderBy("lang").take(max_languages + 1)
    if len(counts) > max_languages:
        raise ValueError(
            f"There are more than {max_languages} languages. Use fewer clusters."
        )
    idf = _compute_idf(labelled, sum(n_texts for _, n_texts, _ in counts))

    # Downsample at the scan so that only about one sample's worth of texts is shuffled.
    fractions = [
        (lang, 1.2 * config.sample_size / n_distinct) for lang, _, n_distinct in counts
    ]
    fractions = create_small_df(
        docs.sparkSession, fractions, "lang string, chance double"
    )
    random_value = random_uniform("language sample", config.seed, "text")
    sample = (
        labelled.join(F.broadcast(fractions), "lang")
        .filter(random_value < F.col("chance"))
        .select("lang", "text")
        .distinct()
        .withColumn(
            "place",
            F.row_number().over(Window.partitionBy("lang").orderBy(random_value)),
        )
        .filter(F.col("place") <= config.sample_size)
    )
    schema = arrow_schema(_CLUSTERS_SCHEMA)
    fitted = sample.groupBy("lang").applyInArrow(
        lambda texts: pa.Table.from_pylist(
            _fit_spherical_kmeans(texts, idf, config), schema
        ),
        _CLUSTERS_SCHEMA,
    )
    fitted = fitted.toArrow().sort_by([("lang", "ascending"), ("cluster", "ascending")])

    languages, shares, noise = (
        fitted[name].to_numpy() for name in ("lang", "share", "noise")
    )
    centroids = (
        fitted["centroid"].combine_chunks().flatten().to_numpy().reshape(-1, N_FEATURES)
    )
    valid = (
        _valid_cluster_mask(languages, shares, centroids)
        if len(languages)
        else slice(None)
    )
    by_feature = np.ascontiguousarray(centroids[valid].T)
    model = LanguageModel(idf, by_feature, languages[valid].tolist(), noise[valid])
    return replace(model, thresholds=_fit_thresholds(labelled, model))


def classify(
    text: str, model: LanguageModel, min_similarity: float | None = None
) -> tuple[str, float, bool]:
    """Return the nearest centroid's language, its cosine, and whether the text is rejected."""
    lang, cosine, similarity = _find_nearest_centroid(text, model)
    if min_similarity is None:
        min_similarity = model.thresholds.get(lang, MIN_SIMILARITY)
    return lang, cosine, similarity < min_similarity


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    min_similarity: float | None = None,
    text_col: str = "text",
) -> DataFrame:
    """Add ``lang_pred``, its cosine ``score`` from 0 to 1, and ``rejected``, using only the text.

    A text is rejected if its normalized similarity is below the language's threshold, or below
    ``min_similarity`` if given, but it is still assigned the nearest language. Ties go to the
    language that sorts first. A text that is null or has no letters gets ``und`` with score 0 and
    is rejected, as is every text if the model has no languages. Identical texts get equal results.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(vars(model))
    prediction = map_texts(
        text_col,
        lambda text: classify(
            text, LanguageModel(**broadcast_model.value), min_similarity
        ),
        "struct<lang_pred: string, score: double, rejected: boolean>",
    )
    return with_fields(docs, prediction)
