"""Exact and near-duplicate line removal across a corpus.

Exact duplicates are collapsed first, then the distinct lines go through the edit-distance join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.functions.arrays import let
from wardlens.llm.edit_join import find_earliest_matches, find_candidates, store_strings
from wardlens.llm.segment_index import EditTolerance
from wardlens.llm.texts import document_key
from wardlens.operators.columns import unused_name
from wardlens.operators.joins import lookup_join
from wardlens.session import ScratchScope, materialize_and_free_shuffles


def _explode_lines(docs: DataFrame) -> DataFrame:
    """Return one row per non-blank line, with leading and trailing whitespace trimmed."""
    keyed = docs.select(document_key().alias("document"), "text")
    lines = keyed.select(
        "document", F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    )

    # Trimming scans the whole line and few lines need it, so check the first and last byte first.
    line = F.col("line")
    may_be_padded = (
        F.least(*(F.substring(line.cast("binary"), pos, 1) for pos in (1, -1))) <= b" "
    )
    trimmed = F.btrim(line, F.lit(" \t\r\x0b\x0c"))
    normalized = F.when(may_be_padded, trimmed).otherwise(line).alias("string")
    return lines.select(
        F.struct("document", "line_no").alias("place"), normalized
    ).filter("string != ''")


def find_duplicate_lines(
    docs: DataFrame, tolerance: EditTolerance = EditTolerance()
) -> DataFrame:
    """Return one row per duplicate line, with its ``place``, the ``earlier`` match and ``edits``.

    Both locations hold a ``document`` key and a zero-based ``line_no``. An exact duplicate points
    to the first occurrence, which points to the earliest different line within tolerance, if any.
    """
    lines = _explode_lines(docs)
    digest = F.unhex(F.md5("string")).alias("digest")
    aggregates = F.min("place").alias("place"), F.count("*").alias("copies")
    with ScratchScope() as scratch:
        with ScratchScope() as index_scope:
            distinct_lines = store_strings(lines.groupBy("string").agg(*aggregates))
            duplicated = distinct_lines.filter("copies > 1").select(
                digest, F.col("place").alias("earlier")
            )
            duplicated, candidates = index_scope.keep(duplicated), find_candidates(
                distinct_lines, index_scope, tolerance
            )
        near_dups = materialize_and_free_shuffles(
            find_earliest_matches(*candidates, tolerance)
        )
        exact_dups = lookup_join(lines.select(digest, "place"), duplicated, ["digest"])
        exact_dups = exact_dups.filter("place != earlier").select(
            "place", "earlier", F.lit(0).alias("edits")
        )
        return scratch.keep(exact_dups.distinct().unionByName(near_dups))


def _drop_lines(text: Column, line_numbers: Column) -> Column:
    def join_remaining(lines: Column) -> Column:
        remaining = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_numbers
        )
        return F.array_join(
            F.transform(remaining, lambda line_no: lines[line_no]), "\n"
        )

    return let(F.split(text, "\n"), join_remaining)


def remove_duplicate_lines(
    docs: DataFrame, tolerance: EditTolerance = EditTolerance()
) -> DataFrame:
    """Remove duplicate lines from ``text`` and record each removal in ``removed_lines``.

    Text is split on line feeds and lines are trimmed for comparison. A line is removed if an
    earlier one, ordered by ``doc_id`` and position, is equal to it or within ``tolerance``, even if
    that line is itself removed. Blank lines are always kept. Lines are compared in full regardless
    of length, and a near-duplicate takes time proportional to its length times its edit distance.

    Every row is returned, and null and empty texts are unchanged. Duplicate rows count as one
    document and get the same result. Different texts with the same id are ordered by hash, and
    null ids sort last.
    """
    key_col = unused_name(docs, "_document")
    removed_col = unused_name(docs, "_removed")
    removal = F.struct(
        "place.line_no",
        F.col("earlier.document.doc_id").alias("earlier_doc_id"),
        F.col("earlier.line_no").alias("earlier_line_no"),
        "edits",
    )
    removals = (
        find_duplicate_lines(docs, tolerance)
        .groupBy(F.col("place.document").alias(key_col))
        .agg(F.sort_array(F.collect_list(removal)).alias(removed_col))
    )
    cleaned = _drop_lines(F.col("text"), F.col(removed_col)["line_no"])
    updates = {
        "text": F.when(F.col(removed_col).isNull(), F.col("text")).otherwise(cleaned),
        "removed_lines": F.coalesce(removed_col, F.array()),
    }
    joined = lookup_join(
        docs.withColumn(key_col, document_key()), removals, [key_col], "left"
    )
    return joined.withColumns(updates).drop(key_col, removed_col)
