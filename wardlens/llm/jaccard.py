"""Exact Jaccard similarity self-join on word shingles, using vertical partitioning.

Shingles are given a global order, rarest first, and that order is split into fragments. Each
document's set is stored as one segment per fragment. The overlap of two documents is computed per
fragment and summed per pair (FS-Join; Rong et al., 2017).

Candidate pairs are pruned by filters that produce no false negatives:

- A document with too many corpus-unique shingles cannot match any other.
- Identical sets are deduplicated.
- Prefix and positional filters: similar sets share a prefix shingle with enough of both remaining.

:func:`similarity_join` verifies every candidate and returns all links (similar pairs). Clustering
needs fewer, so :func:`find_near_duplicates` first compares each set only with the most central set
containing each of its prefix shingles. This connects a cluster of near-duplicates in linear work.
Of the remaining candidates, it verifies only those that are not yet connected.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from wardlens.llm.components import connected_components
from wardlens.llm.corpus_counts import CountLookup, map_with_counts
from wardlens.llm.texts import DOCUMENT_KEY_TYPE, arrow_schema, document_key
from wardlens.operators.columns import unused_name
from wardlens.operators.joins import lookup_join
from wardlens.session import (
    ScratchScope,
    materialize,
    materialize_and_free_shuffles,
    create_small_df,
)

# A shingle's rank in the global order is its log frequency followed by HASH_BITS bits of its hash.
# Ranks that are equal above the low FRAGMENT_BITS bits belong to the same fragment.
HASH_BITS = 57
FRAGMENT_BITS = 56

# Each prefix shingle's posting list is salted into buckets of about this many rows.
ROWS_PER_PART = 1_000

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PROFILE_SCHEMA = """
    n_shingles long, set_key binary, n_shared long,
    prefix array<long>, segments array<array<long>>"""


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle length (``words``) and the minimum Jaccard similarity for a link (``percent``)."""

    words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.words < 1 or not 1 <= self.percent <= 100:
            raise ValueError(
                f"Shingles need a word, and the percentage must be 1 to 100: {self}."
            )


@dataclass(frozen=True)
class SimilarityJoinResult:
    """All links in a corpus. Identical sets form an equivalence class, represented by its first document.

    ``pairs`` has one row per pair of linked classes: ``one`` and ``two``, the keys of their
    representatives in ascending order, and ``n_common`` and ``n_either``, the intersection and union
    sizes. ``members`` has one row per input row: ``document``, ``doc_id``, ``n_shingles``, ``first``
    (the key of its representative) and ``n_links`` (the number of other rows it links to).
    """

    pairs: DataFrame
    members: DataFrame


def hash_shingles(text: bytes, n_words: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of a text's shingles, with A to Z lowercased."""
    words = text.lower().split()
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    n_shingles = max(len(words) - n_words + 1, min(len(words), 1))
    shingles = hashes[:n_shingles]
    for offset in range(1, min(n_words, len(words))):
        shingles = shingles * _HASH_MULTIPLIER + hashes[offset : offset + n_shingles]
    shingles.sort()
    return shingles[np.append(True, shingles[1:] != shingles[:-1])[:n_shingles]]


def _build_profile(shingles: np.ndarray, counts: np.ndarray, percent: int) -> dict:
    """Return a set's size and, if it can match at all, its prefix and segments in the global order.

    Shingles that occur only once sort first and can never match, so they are omitted.
    """
    is_shared = counts > 1
    min_overlap = max(-(-len(shingles) * percent // 100), 1)
    if np.count_nonzero(is_shared) < min_overlap:
        return {"n_shingles": len(shingles)}
    log_frequency = np.frexp(counts[is_shared] - 1)[1].astype(np.int64)
    ranks = np.sort(
        log_frequency << HASH_BITS
        | (shingles[is_shared] >> 64 - HASH_BITS).view(np.int64)
    )
    return {
        "n_shingles": len(shingles),
        "set_key": xxh3_128_digest(shingles.tobytes()),
        "n_shared": len(ranks),
        "prefix": ranks[: len(ranks) - min_overlap + 1],
        "segments": np.split(
            ranks, np.flatnonzero(np.diff(ranks >> FRAGMENT_BITS)) + 1
        ),
    }


def _profile_documents(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    profile_schema = arrow_schema(_PROFILE_SCHEMA)

    def extract_shingles(texts: list[bytes]) -> np.ndarray:
        return np.concatenate([hash_shingles(text, config.words) for text in texts])

    def profile_batch(batch: pa.Table, lookup_counts: CountLookup) -> pa.Table:
        sets = (hash_shingles(text, config.words) for text in batch["text"].to_pylist())
        rows = [
            _build_profile(shingles, lookup_counts(shingles), config.percent)
            for shingles in sets
        ]
        return pa.Table.from_pylist(rows, profile_schema).append_column(
            "document", batch["document"]
        )

    output_schema = f"{_PROFILE_SCHEMA}, document {DOCUMENT_KEY_TYPE}"
    return map_with_counts(docs, extract_shingles, profile_batch, output_schema)


def _deduplicate_sets(linkable: DataFrame) -> DataFrame:
    """Return one row per distinct set, with a ``node`` id, ``first`` document and ``copies`` count."""
    return materialize_and_free_shuffles(
        linkable.groupBy("set_key", F.col("n_shingles").alias("size"), "n_shared")
        .agg(
            F.min("document").alias("first"),
            F.count("*").alias("copies"),
            *[F.any_value(name).alias(name) for name in ("prefix", "segments")],
        )
        .withColumn("node", F.monotonically_increasing_id())
    )


def _build_prefix_index(sets: DataFrame, percent: int) -> DataFrame:
    """Build an inverted index with one row per set and prefix shingle.

    If that shingle is the first one shared with another set, their overlap is bounded by the number
    of shingles from that position on. ``reach`` is the largest set size that can then still match.
    """
    entries = sets.select(
        "node", "size", "n_shared", F.posexplode("prefix").alias("position", "shingle")
    )
    max_match_size = F.expr(
        f"(n_shared - position) * {100 + percent} div {percent} - size"
    )
    return entries.select("shingle", "node", "size", max_match_size.alias("reach"))


def _select_center(*fields: str) -> Column:
    """Select fields of the entry with the largest fraction of its set remaining from the shingle on."""
    return F.max(
        F.struct((F.col("reach") / F.col("size")).alias("centrality"), "node", *fields)
    )


def _apply_positional_filter(joined: DataFrame) -> DataFrame:
    """Return the distinct entry/``other`` pairs where each size is within the other's ``reach``."""
    candidates = joined.filter(
        "node != other.node AND other.size <= reach AND size <= other.reach"
    )
    endpoints = F.least("node", "other.node").alias("one"), F.greatest(
        "node", "other.node"
    ).alias("two")
    return candidates.select(*endpoints).distinct()


def _pair_with_centers(entries: DataFrame) -> DataFrame:
    centers = entries.groupBy("shingle").agg(
        _select_center("size", "reach").alias("other"), F.count("*").alias("holders")
    )
    centers = centers.filter("holders > 1 AND other.centrality >= 1")
    return _apply_positional_filter(lookup_join(entries, centers, ["shingle"]))


def _find_cross_component_pairs(
    entries: DataFrame, roots: DataFrame, rows_per_salt: int
) -> DataFrame:
    """Return all candidate pairs whose sets are in different connected components.

    At least one set of each pair is outside the component of the shingle's center, so only those
    entries are joined against the shingle's posting list.
    """
    entries = lookup_join(entries, roots, ["node"], "left")
    entries = entries.withColumn("root", F.coalesce("root", "node"))
    cross_component_shingles = (
        entries.groupBy("shingle")
        .agg(
            _select_center("root").alias("centre"),
            (F.min("root") != F.max("root")).alias("contested"),
            F.min("size").alias("smallest"),
            F.max("reach").alias("furthest"),
            F.ceil(F.count("*") / rows_per_salt).alias("parts"),
        )
        .filter("contested AND centre.centrality >= 1")
    )
    postings = lookup_join(entries, cross_component_shingles, ["shingle"])
    postings = materialize_and_free_shuffles(
        postings.filter("smallest <= reach AND size <= furthest")
    )
    non_center_postings = postings.filter("root != centre.root").select(
        "shingle",
        F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"),
        F.struct("node", "size", "reach", "root").alias("other"),
    )
    salted = postings.withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")))
    joined = lookup_join(salted, non_center_postings, ["shingle", "part"])
    return _apply_positional_filter(
        joined.filter("root = centre.root OR root < other.root")
    )


def _verify_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Sum each pair's per-fragment overlaps and keep the pairs that meet the similarity threshold."""
    segments = sets.select("node", "size", F.explode("segments").alias("segment"))
    segments = segments.withColumn(
        "fragment", F.shiftright(F.col("segment")[0], FRAGMENT_BITS)
    )
    left_segments = segments.toDF("one", "one_size", "one_segment", "fragment")
    right_segments = segments.toDF("two", "two_size", "two_segment", "fragment")
    segment_pairs = lookup_join(
        lookup_join(pairs, left_segments, ["one"]), right_segments, ["two", "fragment"]
    )
    return (
        segment_pairs.groupBy(
            "one", "two", (F.col("one_size") + F.col("two_size")).alias("sizes")
        )
        .agg(
            F.sum(F.size(F.array_intersect("one_segment", "two_segment"))).alias(
                "overlap"
            )
        )
        .filter(f"100 * overlap >= {percent} * (sizes - overlap)")
    )


def _links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    return _verify_pairs(pairs, sets, percent).select("one", "two")


def _map_pairs_to_documents(overlaps: DataFrame, sets: DataFrame) -> DataFrame:
    """Replace each pair's node ids with the keys of their representative documents."""
    for side in ("one", "two"):
        representatives = sets.select("node", "first").toDF(side, f"{side}_first")
        overlaps = lookup_join(overlaps, representatives, [side])
    return overlaps.select(
        F.least("one_first", "two_first").alias("one"),
        F.greatest("one_first", "two_first").alias("two"),
        F.col("overlap").alias("n_common"),
        (F.col("sizes") - F.col("overlap")).alias("n_either"),
    )


def _count_links(overlaps: DataFrame, sets: DataFrame) -> DataFrame:
    """Count the links per row of each set: its own duplicates plus all rows of neighboring sets."""
    symmetric_edges = overlaps.select("one", "two").union(overlaps.select("two", "one"))
    copy_counts = sets.select(F.col("node").alias("two"), "copies")
    neighbors = lookup_join(symmetric_edges, copy_counts, ["two"]).groupBy(
        F.col("one").alias("node")
    )
    with_counts = sets.join(
        neighbors.agg(F.sum("copies").alias("partners")), "node", "left"
    )
    n_links = F.col("copies") - 1 + F.coalesce("partners", F.lit(0))
    return with_counts.select("set_key", "first", n_links.alias("n_links"))


def similarity_join(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    rows_per_salt: int = ROWS_PER_PART,
) -> SimilarityJoinResult:
    """Find all similar pairs and their exact overlap, without expanding identical sets into pairs.

    Tokenization and edge cases follow :func:`find_near_duplicates`: a text that is null or has no
    words is a singleton class with no links, and duplicate rows with words link to each other. An
    empty input returns two empty tables. ``n`` distinct, mutually similar texts produce
    ``n * (n - 1) / 2`` links, so prefer :func:`find_near_duplicates` when clusters are enough.
    """
    with ScratchScope() as scratch:
        profiles = _profile_documents(docs, config)
        linkable = profiles.filter("set_key IS NOT NULL")
        sets = _deduplicate_sets(linkable)
        entries = _build_prefix_index(sets, config.percent)
        empty_roots = create_small_df(docs.sparkSession, [], "node long, root long")
        candidates = materialize_and_free_shuffles(
            _find_cross_component_pairs(entries, empty_roots, rows_per_salt)
        )
        overlaps = materialize_and_free_shuffles(
            _verify_pairs(candidates, sets, config.percent)
        )

        linked = lookup_join(linkable, _count_links(overlaps, sets), ["set_key"])
        singletons = profiles.filter("set_key IS NULL").withColumns(
            {"first": F.col("document"), "n_links": F.lit(0)}
        )
        columns = ["document", "document.doc_id", "n_shingles", "first", "n_links"]
        return SimilarityJoinResult(
            pairs=scratch.keep(_map_pairs_to_documents(overlaps, sets)),
            members=scratch.keep(
                linked.select(columns).union(singletons.select(columns))
            ),
        )


def find_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    rows_per_salt: int = ROWS_PER_PART,
) -> DataFrame:
    """Cluster similar documents into connected components, returning one row per input row.

    The result has ``document``, ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the
    component), ``component_size`` (in rows) and ``is_first`` (true for its first document).

    Words are split on ASCII whitespace. A text shorter than the shingle length forms a single
    shingle. A text that is null or has no words matches nothing. Each row is compared by its own
    text, even if its id is duplicated; a null id sorts last. Only ``doc_id`` and ``text`` are
    read. Shingles are compared by 57 bits of their hashes.
    """
    with ScratchScope() as scratch:
        profiles = _profile_documents(docs, config)
        linkable = profiles.filter("set_key IS NOT NULL")
        sets = _deduplicate_sets(linkable)
        entries = _build_prefix_index(sets, config.percent)

        center_pairs = materialize_and_free_shuffles(_pair_with_centers(entries))
        roots = connected_components(
            materialize_and_free_shuffles(_links(center_pairs, sets, config.percent))
        )
        remaining_pairs = _find_cross_component_pairs(entries, roots, rows_per_salt)
        remaining_pairs = materialize_and_free_shuffles(
            remaining_pairs.join(center_pairs, ["one", "two"], "left_anti")
        )
        if not remaining_pairs.isEmpty():
            roots = connected_components(
                roots.union(_links(remaining_pairs, sets, config.percent))
            )

        members = sets.select("set_key", "node", "first", "copies").join(
            roots, "node", "left"
        )
        members = members.withColumn("root", F.coalesce("root", "node"))
        components = members.groupBy("root").agg(
            F.min("first").alias("first"), F.sum("copies").alias("component_size")
        )
        set_components = lookup_join(
            members.select("set_key", "root"), components, ["root"]
        )
        clustered = lookup_join(linkable, set_components, ["set_key"])
        singletons = profiles.filter("set_key IS NULL").withColumns(
            {"first": F.col("document"), "component_size": F.lit(1)}
        )
        columns = [
            *("document", "document.doc_id", "n_shingles"),
            F.col("first.doc_id").alias("component_id"),
            "component_size",
            (F.col("document") == F.col("first")).alias("is_first"),
        ]
        return scratch.keep(clustered.select(columns).union(singletons.select(columns)))


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per cluster, that of its first document, with all columns unchanged.

    Texts without words are never clustered and are kept, though duplicate rows are kept only once.
    The input is joined only against the keys of dropped or duplicated rows. When there are few of
    those, Spark broadcasts them and no other text is shuffled.
    """
    key_col = unused_name(docs, "_document")
    by_document = find_near_duplicates(docs, config).groupBy(
        F.col("document").alias(key_col)
    )
    by_document = by_document.agg(
        F.bool_or("is_first").alias("stays"), F.count("*").alias("copies")
    )
    duplicate_keys = materialize(by_document.filter("NOT stays OR copies > 1"))
    keyed = docs.withColumn(key_col, document_key())
    retained_keys = duplicate_keys.filter("stays")
    deduplicated = keyed.join(duplicate_keys, key_col, "left_anti")
    if not retained_keys.isEmpty():
        deduplicated = deduplicated.union(
            keyed.join(retained_keys, key_col, "left_semi").dropDuplicates([key_col])
        )
    return deduplicated.drop(key_col)
