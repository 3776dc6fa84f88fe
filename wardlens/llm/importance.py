"""Select the documents most similar to a target corpus by importance resampling (Xie et al., 2023).

The corpus and the target are each modeled as a distribution over hashed word n-grams. An array holds
each bucket's log-likelihood ratio (target over corpus), and a document's weight is the mean log
ratio of its features. Adding Gumbel noise and taking the top scores then samples without
replacement, with probability proportional to the exponential of the weight.

Texts are scanned twice and never shuffled. Only the two histograms are collected to the driver.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.llm.quickselect import rank_smallest
from wardlens.llm.texts import document_key, hash_doc_id, map_values, utf8_bytes
from wardlens.operators.columns import unused_name
from wardlens.operators.joins import prefilter_by_keys
from wardlens.session import materialize

# Log ratios, weights and scores are fixed-point integers (thousandths), so their sums are exact.
SCALE = 1_000

# Histograms are collected and log ratios are sent to every task, at 8 bytes per bucket.
MAX_BUCKETS = 2**22

# Lowercases ASCII letters and maps non-alphanumeric ASCII characters to spaces.
_NORMALIZATION_TABLE = bytes(
    code if code > 127 or chr(code).isalnum() else 32 for code in range(256)
).lower()


@dataclass(frozen=True)
class ResamplingConfig:
    """Feature hashing and sampling settings.

    Features are all n-grams of 1 to ``max_words`` words, hashed into ``buckets``. The sample size
    is ``percent`` percent of the documents with at least ``min_words`` words, rounded down.
    """

    max_words: int = 1
    buckets: int = 10_000
    min_words: int = 20
    percent: int = 10
    seed: int = 2024

    def __post_init__(self):
        in_range = 1 <= self.buckets <= MAX_BUCKETS and 0 <= self.percent <= 100
        if self.max_words < 1 or not in_range:
            raise ValueError(f"These settings are out of range: {self}.")


def hash_features(text: bytes, config: ResamplingConfig) -> tuple[int, np.ndarray]:
    """Return a text's word count and the bucket of each feature, including duplicates."""
    words = text.translate(_NORMALIZATION_TABLE).split()
    ngrams = (
        map(b" ".join, zip(*[words[offset:] for offset in range(length)]))
        for length in range(2, config.max_words + 1)
    )
    return (
        len(words),
        np.fromiter(map(crc32, chain(words, *ngrams)), np.int64) % config.buckets,
    )


def count_features(texts: DataFrame, config: ResamplingConfig) -> np.ndarray:
    """Count the features per bucket across all ``text`` values, pre-aggregating in each task."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(config.buckets, np.int64)
        for text in chain.from_iterable(batch["text"] for batch in batches):
            np.add.at(counts, hash_features(text.as_py(), config)[1], 1)
        bucket_ids = np.flatnonzero(counts)
        yield pa.record_batch({"bucket": bucket_ids, "n": counts[bucket_ids]})

    partial_counts = texts.select(utf8_bytes().alias("text")).mapInArrow(
        count_partition, "bucket long, n long"
    )
    bucket_ids, totals = partial_counts.groupBy("bucket").sum("n").toArrow().columns
    counts = np.zeros(config.buckets, np.int64)
    counts[bucket_ids.to_numpy()] = totals.to_numpy()
    return counts


def fit_log_ratios(
    docs: DataFrame, target: DataFrame, config: ResamplingConfig
) -> np.ndarray:
    """Compute each bucket's log-likelihood ratio, with add-one smoothing of both histograms."""
    corpus_counts, target_counts = (
        count_features(texts, config) + 1.0 for texts in (docs, target)
    )
    ratios = target_counts * corpus_counts.sum() / (corpus_counts * target_counts.sum())
    return np.array([math.floor(SCALE * math.log(ratio)) for ratio in ratios.tolist()])


def _gumbel_noise(seed: int) -> Column:
    (id_hash,) = hash_doc_id(seed, 1)
    return F.floor(-SCALE * F.log(-F.log((id_hash + 0.5) / float(2**32))))


def score_documents(
    docs: DataFrame, log_ratios: np.ndarray, config: ResamplingConfig
) -> DataFrame:
    """Return ``document``, ``doc_id``, ``n_words``, ``n_features``, ``weight`` and ``score`` per row."""

    def compute_weight(text: bytes) -> tuple[int, int, int]:
        n_words, buckets = hash_features(text, config)
        return (
            n_words,
            len(buckets),
            int(log_ratios.take(buckets).sum()) // max(len(buckets), 1),
        )

    stats = map_values(
        utf8_bytes(),
        compute_weight,
        "struct<n_words: long, n_features: long, weight: long>",
    )
    weighted = docs.select(document_key().alias("document"), stats.alias("found"))
    weighted = weighted.select("document", "document.doc_id", "found.*")
    return weighted.withColumn("score", F.col("weight") + _gumbel_noise(config.seed))


def sample_documents(
    docs: DataFrame, target: DataFrame, config: ResamplingConfig = ResamplingConfig()
) -> DataFrame:
    """Return one row per input row, with the columns of :func:`score_documents` plus ``rank``.

    ``rank`` numbers the sampled documents from 1 by descending score and is null for the rest.
    Only ``doc_id`` and ``text`` are read, and only ``text`` from the target. A word is a run of
    ASCII letters, digits and non-ASCII characters, with A to Z lowercased.

    Texts are never truncated. Null texts and texts without words have weight 0. Ties go to the
    smaller id; a null id sorts last and gets the same noise as an empty one. Duplicate rows count
    separately and get consecutive ranks, up to the sample size. An empty target is treated as a
    uniform distribution, and an empty corpus returns no rows.
    """
    scored = score_documents(docs, fit_log_ratios(docs, target, config), config)
    sort_key = F.array(
        -F.col("score"),
        F.col("document.unnamed").cast("long"),
        F.coalesce("doc_id", F.lit(0)),
        F.col("document.text_hash"),
        F.monotonically_increasing_id(),
    )
    is_eligible = F.col("n_words") >= config.min_words
    keyed = materialize(scored.withColumn("order", F.when(is_eligible, sort_key)))
    sample_size = config.percent * keyed.filter(is_eligible).count() // 100
    return rank_smallest(keyed, "order", sample_size).drop("order")


def resample(
    docs: DataFrame, target: DataFrame, config: ResamplingConfig = ResamplingConfig()
) -> DataFrame:
    """Return the rows selected by :func:`sample_documents`, with all their columns plus ``rank``.

    Rows with the same id and text are interchangeable. Most unsampled texts are filtered out at
    the scan, so the shuffle scales with the sample size.
    """
    key_col, hash_col, rank_col = (
        unused_name(docs, name) for name in ("_document", "_hash", "_rank")
    )
    sampled = sample_documents(docs, target, config).filter("rank IS NOT NULL")
    sampled = sampled.select("document", F.xxhash64("document"), "rank").toDF(
        key_col, hash_col, rank_col
    )
    keyed = docs.withColumn(key_col, document_key()).withColumn(
        hash_col, F.xxhash64(key_col)
    )
    candidates = prefilter_by_keys(keyed, sampled, hash_col).dropDuplicates([key_col])
    return (
        candidates.join(sampled, [key_col, hash_col])
        .withColumn("rank", F.col(rank_col))
        .drop(key_col, hash_col, rank_col)
    )


def kl_divergence(target_counts: np.ndarray, counts: np.ndarray) -> float:
    """Compute KL(target || sample) in nats from two :func:`count_features` histograms.

    Add-one smoothing keeps the Kullback-Leibler divergence finite even for empty tables. The result
    depends on table size, so only compare samples of similar size.
    """
    target_probs, sample_probs = (
        (hist + 1.0) / (hist + 1.0).sum() for hist in (target_counts, counts)
    )
    return float(target_probs @ np.log(target_probs / sample_probs))
