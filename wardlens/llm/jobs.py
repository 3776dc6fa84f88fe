"""Jobs that run one operator on a corpus directory and return a row per document, page or match.

The directory contains ``documents.parquet`` (doc_id, text, lang, source), ``pages.parquet`` (page_id,
url, html), ``embeddings.parquet`` (vec_id, embedding) and ``benchmark.parquet`` (text). Each job
reads only the tables it needs.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.llm import (
    bpe,
    importance,
    infill,
    jaccard,
    language,
    line_dedup,
    mixing,
    packing,
    pii,
    sequences,
    top_k,
    url_filter,
    warc,
)
from wardlens.llm.segment_index import EditTolerance
from wardlens.llm.url_filter import ALLOW, BLOCK, SiteRule
from wardlens.llm.winnowing import GRAM_WORDS, WINDOW, fingerprint_documents
from wardlens.session import materialize, new_scratch_path, create_small_df
from wardlens.sources.filesystem import read_bytes
from wardlens.sources.schemas import columns_ddl

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
EOS_TOKEN_ID = 2
SOURCE_WEIGHTS = (5, 2, 1)
COUNTED_PII_KINDS = ("email", "ip", "card", "phone")
SITE_RULES = (
    SiteRule(ALLOW, "org", "/"),
    SiteRule(BLOCK, "example.org", "/es/"),
    SiteRule(BLOCK, "example.org", "/en/1"),
    SiteRule(ALLOW, "com", "/fr/"),
    SiteRule(BLOCK, "com", "/de/"),
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a Parquet table from a corpus directory."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer_file_uri(name: str) -> str:
    return f"file:{os.path.abspath(os.environ['TOKENIZER_DIR'])}/{name}"


def load_vocabulary(spark: SparkSession, path: str | None = None) -> bpe.Vocabulary:
    """Load a BPE rank file, defaulting to the multilingual one in the local ``TOKENIZER_DIR``."""
    return bpe.Vocabulary.load(spark, path or _tokenizer_file_uri(VOCABULARY_FILE))


def _hash_array(items: Column) -> Column:
    return F.sha2(F.array_join(items.cast("array<string>"), ","), 256)


def token_digests(
    spark: SparkSession, data_dir: str, ranks_file: str | None = None
) -> DataFrame:
    """Encode and decode each document; return its token count and digests of both outputs."""
    vocabulary = load_vocabulary(spark, ranks_file)
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return bpe.round_trip(docs, vocabulary).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        _hash_array(F.col("token_ids")).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def mix_sources(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = 42
) -> DataFrame:
    """Plan a data mix 1.5 times the corpus size; return the word count taken from each document.

    If ``output_dir`` is set, the mixed texts are written there as training shards.
    """
    docs = read_table(spark, data_dir, "documents")
    mix = mixing.plan_mix(
        docs, mixing.cycle_weights(SOURCE_WEIGHTS), mixing.MixConfig(seed=seed)
    )
    if output_dir is not None:
        mixing.write_shards(docs, mix, output_dir)
    return mix.documents.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def archive_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, read them back and return each page's record metadata."""
    folder = output_dir or new_scratch_path(spark, "archives")
    warc.write_archives(read_table(spark, data_dir, "pages"), folder)
    records = warc.read_archives(spark, folder).select(
        *("record_id", "record_type", "refers_to", "page_id", "problem"),
        F.length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"),
    )
    payload_columns = ["payload_bytes", "payload_digest"]
    return warc.resolve_revisits(
        materialize(records), ["page_id", *payload_columns]
    ).select(
        "page_id",
        *[F.coalesce(name, f"original.{name}").alias(name) for name in payload_columns],
        "record_type",
        F.col("original.page_id").alias("refers_to"),
        "problem",
    )


def deduplicate_lines(
    spark: SparkSession,
    data_dir: str,
    max_edits: int = EditTolerance.max_edits,
    min_chars: int = EditTolerance.min_chars,
    chars_per_edit: int = EditTolerance.chars_per_edit,
) -> DataFrame:
    """Remove duplicate lines; return each cleaned text and the earlier documents its lines matched."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    edits = F.col("removed_lines.edits")
    tolerance = EditTolerance(max_edits, min_chars, chars_per_edit)
    return line_dedup.remove_duplicate_lines(docs, tolerance).select(
        "doc_id",
        F.size(F.filter(edits, lambda n: n == 0)).cast("long").alias("n_exact_removed"),
        F.size(F.filter(edits, lambda n: n > 0)).cast("long").alias("n_near_removed"),
        F.sort_array(F.array_distinct("removed_lines.earlier_doc_id")).alias(
            "earlier_doc_ids"
        ),
        "text",
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect PII in each document; count the four most common kinds and list all spans."""

    def format_spans(spans: Column) -> Column:
        return F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return pii.detect_pii(docs).select(
        "doc_id",
        *[
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in COUNTED_PII_KINDS
        ],
        _hash_array(format_spans(filter_spans(*COUNTED_PII_KINDS))).alias(
            "base_sha256"
        ),
        F.array_join(format_spans(F.col("spans")), ",").alias("spans"),
        F.array_max("spans.score").alias("top_score"),
    )


def judge_page_urls(
    spark: SparkSession, data_dir: str, labels: DataFrame | None = None
) -> DataFrame:
    """Allow or block each page using the site rules, falling back to mined rules if none matches.

    ``labels`` has ``url`` and ``verdict`` columns. If omitted, the pages matched by the site rules
    serve as labels, so the mined rules generalize those verdicts to other sites.
    """
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    if labels is None:
        labels = pages.withColumn(
            "verdict", url_filter.match_site_rule("url", SITE_RULES)["verdict"]
        )
    return url_filter.classify_urls(
        pages, url_filter.mine_rules(labels), SITE_RULES
    ).drop("url")


def near_duplicate_groups(
    spark: SparkSession, data_dir: str, percent: int = 80
) -> DataFrame:
    """Cluster documents by the Jaccard similarity of their five-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    clusters = jaccard.find_near_duplicates(
        docs, jaccard.SimilarityConfig(percent=percent)
    )
    return clusters.select("doc_id", "n_shingles", "component_id", "component_size")


def similar_pairs(spark: SparkSession, data_dir: str, percent: int = 80) -> DataFrame:
    """Return pairs of similar documents with their Jaccard similarity.

    Documents with identical shingle sets are represented by the first; the rest pair only with it.
    """
    docs = read_table(spark, data_dir, "documents")
    result = jaccard.similarity_join(docs, jaccard.SimilarityConfig(percent=percent))
    near_pairs = result.pairs.select(
        "one.doc_id", "two.doc_id", F.col("n_common") / F.col("n_either")
    )
    exact_pairs = result.members.filter("document != first").select(
        "first.doc_id", "doc_id", F.lit(1.0)
    )
    columns = ("doc_id", "later_doc_id", "similarity")
    return near_pairs.toDF(*columns).union(exact_pairs.toDF(*columns))


def nearest_embeddings(
    spark: SparkSession,
    data_dir: str,
    k: int = 10,
    query_every: int = 100,
    scale: int = 1_024,
) -> DataFrame:
    """Find the top ``k`` neighbors of each embedding whose id is a multiple of ``query_every``."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", top_k.quantize("embedding", scale).alias("vector")
    )
    return top_k.top_k(vectors.filter(F.col("vec_id") % query_every == 0), vectors, k)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language classifier on 75% of the documents and predict the language of all of them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    docs = docs.withColumn(
        "held_out", (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    )
    model = language.fit_language_model(docs.filter("NOT held_out"))
    return language.identify_languages(docs.drop("lang"), model).drop("text")


def document_fingerprints(
    spark: SparkSession, data_dir: str, k: int = GRAM_WORDS, window: int = WINDOW
) -> DataFrame:
    """Return each document's winnowing fingerprints with their starting word positions."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return fingerprint_documents(docs, k=k, window=window).drop("text")


def importance_ranks(
    spark: SparkSession, data_dir: str, percent: int = 10, max_words: int = 1
) -> DataFrame:
    """Compute each document's importance weight against ``benchmark`` and rank the sampled ones."""
    docs, target = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    config = importance.ResamplingConfig(max_words=max_words, percent=percent)
    ranked = importance.sample_documents(docs, target, config)
    return ranked.select("doc_id", "n_features", "weight", "score", "rank")


def resampled_documents(
    spark: SparkSession, data_dir: str, percent: int = 10, max_words: int = 1
) -> DataFrame:
    """Return the full documents selected by resampling toward ``benchmark``, with their ranks."""
    docs, target = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    config = importance.ResamplingConfig(max_words=max_words, percent=percent)
    return importance.resample(docs, target, config)


def resampling_report(
    spark: SparkSession, data_dir: str, percent: int = 10, max_words: int = 1
) -> DataFrame:
    """Compare the corpus, a random sample and the importance sample to ``benchmark`` by KL divergence.

    Both samples use the same percentage, so their difference measures the benefit of resampling.
    """
    docs, target = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    config = importance.ResamplingConfig(max_words=max_words, percent=percent)
    target_counts = importance.count_features(target, config)
    rows = []
    datasets = {
        "corpus": docs,
        "random": docs.filter(F.pmod(F.xxhash64("doc_id"), 100) < percent),
        "sample": importance.resample(docs, target, config),
    }
    for name, texts in datasets.items():
        counts = importance.count_features(texts, config)
        rows.append(
            (name, int(counts.sum()), importance.kl_divergence(target_counts, counts))
        )
    return create_small_df(
        spark, rows, "texts string, n_features long, divergence double"
    )


def infill_documents(
    spark: SparkSession, data_dir: str, unit: str = "code points"
) -> DataFrame:
    """Move a random middle span to the end of most documents, for fill-in-the-middle training."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return infill.fill_in_middle(docs, infill.InfillConfig(unit=unit))


def infill_digests(
    spark: SparkSession, data_dir: str, unit: str = "code points"
) -> DataFrame:
    """Transform and restore each document; return its split lengths and digests of both outputs."""
    return infill_documents(spark, data_dir, unit).select(
        "doc_id",
        F.col("n_units").alias("n"),
        *("form", "prefix_chars", "middle_chars"),
        F.sha2("text", 256).alias("output_sha256"),
        F.sha2(infill.restore_text(F.col("text"), F.col("form")), 256).alias(
            "restored_sha256"
        ),
    )


def _load_document_pieces(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None, capacity: int
) -> DataFrame:
    tokenizer = read_bytes(spark, tokenizer_file or _tokenizer_file_uri(TOKENIZER_FILE))
    return packing.tokenize_and_split(
        read_table(spark, data_dir, "documents"), tokenizer, EOS_TOKEN_ID, capacity
    )


def packed_pieces(
    spark: SparkSession,
    data_dir: str,
    tokenizer_file: str | None = None,
    capacity: int = packing.MAX_SEQUENCE_LENGTH,
) -> DataFrame:
    """Tokenize and pack all documents; return each piece's position and a checksum of its token ids."""
    pieces = _load_document_pieces(spark, data_dir, tokenizer_file, capacity)
    checksummed = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.pack_pieces(checksummed, capacity).drop("document")


def training_sequences(
    spark: SparkSession,
    data_dir: str,
    tokenizer_file: str | None = None,
    capacity: int = packing.MAX_SEQUENCE_LENGTH,
) -> DataFrame:
    """Tokenize and pack all documents; return each sequence's token ids and the pieces it contains."""
    pieces = _load_document_pieces(spark, data_dir, tokenizer_file, capacity)
    return packing.assemble_sequences(packing.pack_pieces(pieces, capacity))


def padded_sequences(
    spark: SparkSession,
    data_dir: str,
    tokenizer_file: str | None = None,
    capacity: int = packing.MAX_SEQUENCE_LENGTH,
    pad_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Return the training sequences as fixed-length arrays of token ids, segments and positions."""
    assembled = training_sequences(spark, data_dir, tokenizer_file, capacity)
    return sequences.build_model_inputs(assembled, pad_id, capacity)


def packing_report(
    spark: SparkSession,
    data_dir: str,
    tokenizer_file: str | None = None,
    capacity: int = packing.MAX_SEQUENCE_LENGTH,
) -> DataFrame:
    """Pack all documents; report sequence and padding counts alongside the theoretical minimum."""
    packed = packed_pieces(spark, data_dir, tokenizer_file, capacity)
    quality = sequences.compute_packing_quality(packed, capacity)
    return create_small_df(spark, [quality], columns_ddl(quality._fields, "long"))
