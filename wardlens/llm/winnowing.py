"""Document fingerprinting by winnowing (Schleimer, Wilkerson and Aiken, 2003).

Fingerprints are native column expressions, so they need no shuffle or Python UDF.
"""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlens.functions.arrays import let
from wardlens.llm.texts import text_or_empty
from wardlens.operators.ordering import assign_index
from wardlens.session import eager_shuffle_cleanup

GRAM_WORDS = 5
WINDOW = 8

# Thai, kana and Han are written without spaces, so each of their characters counts as a word.
_UNSPACED_SCRIPTS = r"\x{0E00}-\x{0E7F}\x{3040}-\x{30FF}\x{3400}-\x{9FFF}"
_WORD_PATTERN = rf"[^\s{_UNSPACED_SCRIPTS}]+|[{_UNSPACED_SCRIPTS}]"

_FINGERPRINT_TYPE = "array<struct<position: int, hash: bigint>>"
_CHUNK_ROWS = 64


def ngram_hashes(text: Column | str, k: int = GRAM_WORDS) -> Column:
    """Hash each n-gram of ``k`` words, ignoring case. A shorter text forms a single n-gram.

    The rolling hash is a carry-less polynomial of the words' 64-bit hashes, with the recurrence
    ``(hash ^ oldest << k - 1) << 1 ^ newest``. Spark has no running scan over an array, so the
    recurrence is unrolled into its ``k`` terms. Each word is still read and hashed only once.
    """

    def update_hash(acc: Column, word_hash: Column) -> Column:
        return F.shiftleft(acc, 1).bitwiseXOR(word_hash)

    def hash_ngrams(hashes: Column) -> Column:
        def hash_ngram_at(first_hash: Column, start: Column) -> Column:
            return reduce(
                update_hash,
                [hashes[start + offset] for offset in range(1, k)],
                first_hash,
            )

        n_grams = F.size(hashes) - (k - 1)
        return (
            F.when(n_grams > 0, F.transform(F.slice(hashes, 1, n_grams), hash_ngram_at))
            .when(
                F.size(hashes) > 0,
                F.array(F.aggregate(hashes, F.lit(0).cast("long"), update_hash)),
            )
            .otherwise(hashes)
        )

    words = F.regexp_extract_all(F.lower(text_or_empty(text)), F.lit(_WORD_PATTERN), 0)
    return let(F.transform(words, lambda word: F.xxhash64(word)), hash_ngrams)


def select_minima(hashes: Column, window: int = WINDOW) -> Column:
    """Return the position and value of each sliding window's minimum hash, in position order.

    Ties go to the rightmost hash, and a hash selected by several windows appears once. Fewer than
    ``window`` hashes form a single window. The minima of two overlapping spans give the minimum of
    their union, so the span doubles with each pass and each hash costs O(log window) comparisons.
    """

    def find_minima(values: Column) -> Column:
        size = F.size(values)

        def argmin(left: Column, right: Column) -> Column:
            return F.call_function("if", values[right] <= values[left], right, left)

        def extend_span(step: int, min_positions: Column) -> Column:
            return F.zip_with(
                min_positions, F.slice(min_positions, step + 1, size), argmin
            )

        def to_entry(position: Column) -> Column:
            return F.struct(position.alias("position"), values[position].alias("hash"))

        min_positions, span = F.sequence(F.lit(0), size - 1), 1
        while span < window:
            step = min(span, window - span)
            min_positions, span = (
                let(min_positions, partial(extend_span, step)),
                span + step,
            )
        full_window_positions = F.slice(
            min_positions, 1, F.greatest(size - (window - 1), F.lit(1))
        )
        entries = F.transform(F.array_distinct(full_window_positions), to_entry)
        return F.when(size > 0, entries).otherwise(F.array().cast(_FINGERPRINT_TYPE))

    return let(hashes, find_minima)


def winnow(text: Column | str, k: int = GRAM_WORDS, window: int = WINDOW) -> Column:
    """Return a text's fingerprint: the selected hashes, each with its 0-based word position.

    Texts that share a passage of ``window + k - 1`` words have a common hash at the same offset
    within that passage. Shared passages shorter than ``k`` words produce no match, unless they make
    up the whole of both texts. A null, empty or blank text has an empty fingerprint.
    """
    if not 1 <= k <= 32 or window < 1:
        raise ValueError("Winnowing needs k from 1 to 32 and a window of at least 1.")
    return select_minima(ngram_hashes(text, k), window)


def fingerprint_documents(
    docs: DataFrame,
    text_col: str = "text",
    output_col: str = "fingerprint",
    k: int = GRAM_WORDS,
    window: int = WINDOW,
) -> DataFrame:
    """Add the fingerprint of each full text. Identical texts get identical fingerprints."""
    return docs.withColumn(output_col, winnow(text_col, k, window))


def likeness(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' hash sets, or 1 if both are empty."""
    intersection_size = F.size(F.array_intersect(left["hash"], right["hash"]))
    union_size = F.size(F.array_union(left["hash"], right["hash"]))
    return F.coalesce(F.try_divide(intersection_size, union_size), F.lit(1.0))


def format_fingerprint(fingerprint: Column) -> Column:
    """Format a fingerprint as comma-separated ``position:hash`` pairs, with hashes in hex."""
    entries = F.transform(
        fingerprint,
        lambda entry: F.concat(
            entry["position"].cast("string"), F.lit(":"), F.hex(entry["hash"])
        ),
    )
    return F.array_join(entries, ",")


def _seat(anchor_index: Column, index: Column, is_primary: bool) -> Column:
    chunk_id = F.floor(anchor_index / _CHUNK_ROWS)
    return F.struct(
        chunk_id.alias("run"), index.alias("place"), F.lit(is_primary).alias("own")
    )


def _build_overlapping_chunks(docs: DataFrame) -> DataFrame:
    """Chunk documents by descending id, ending each chunk with a copy of the next's first row."""
    with eager_shuffle_cleanup(docs.sparkSession):
        indexed = assign_index(
            docs, [F.bitwise_not("doc_id"), F.xxhash64("text")], "place"
        )
    index, total = F.col("place"), indexed.count()
    primary = _seat(index, index, True)
    overlap_index = F.when(index == 0, total).otherwise(index)
    overlap = _seat(overlap_index - 1, overlap_index, False)
    assignments = F.when(index % _CHUNK_ROWS == 0, F.array(primary, overlap)).otherwise(
        F.array(primary)
    )
    return indexed.select("doc_id", "text", F.inline(assignments)).repartition("run")


def compare_with_next(docs: DataFrame) -> DataFrame:
    """Compare each document with the next by descending id, and the last with the first.

    This detects overlap between consecutive records of a crawl or version history. Each input row
    yields ``doc_id``, ``text``, ``fingerprint``, ``next_text``, ``next_fingerprint`` and their
    Jaccard similarity ``near_next``; other columns are not read. Null text is treated as empty.
    Null ids sort last, ties on id are broken by text hash, and duplicate rows are adjacent. A
    single document is compared with itself, and empty input gives an empty result.
    """
    chunk_window = Window.partitionBy("run").orderBy("place")
    lead_cols = {
        f"next_{name}": F.lead(name).over(chunk_window)
        for name in ("text", "fingerprint")
    }
    chunks = _build_overlapping_chunks(
        docs.select("doc_id", text_or_empty().alias("text"))
    )
    paired = fingerprint_documents(chunks).withColumns(lead_cols).filter("own")
    similarity = likeness(F.col("fingerprint"), F.col("next_fingerprint"))
    return paired.withColumn("near_next", similarity).drop("run", "place", "own")
