"""Key-based joins and lookups. Rows are never matched by position."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.operators.columns import fill_missing, unused_name
from wardlens.operators.groups import distinct_keys
from wardlens.session import materialize

_MAX_IDS_IN_ERROR = 20

_MAX_IN_LIST_KEYS = 1_000

# Maximum number of 64-bit words in the Bloom filter, stored one per row (about 100 MB).
_BLOOM_FILTER_WORDS = 2**22


class MissingMembersError(ValueError):
    """Raised when a table has no rows for some cohort members."""


def lookup_join(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a fact table with potentially skewed keys to a lookup table.

    Spark broadcasts ``lookup`` if it is small enough. Otherwise adaptive query execution (AQE)
    splits a hot key across tasks, unless the join shares its partitioning with an adjacent
    aggregate or join. Adding the hash of the keys as an extra join key gives this join its own
    partitioning, so the skew join optimisation always applies.
    """
    hash_col = unused_name(facts, "_route")
    key_hash = F.hash(*keys)
    joined = facts.withColumn(hash_col, key_hash).join(
        lookup.withColumn(hash_col, key_hash), [*keys, hash_col], how
    )
    return joined.drop(hash_col)


def hint_hash_join(lookup: DataFrame) -> DataFrame:
    """Hint a shuffle hash join if ``lookup`` is too large to broadcast.

    Intended for tables with one narrow row per key. Each task holds only its partition of that
    table and streams the other side, which the default sort-merge join would have to sort first.
    """
    execution = lookup._jdf.queryExecution()
    threshold = (
        execution.sparkSession().sessionState().conf().autoBroadcastJoinThreshold()
    )
    can_broadcast = (
        int(str(execution.optimizedPlan().stats().sizeInBytes())) <= threshold
    )
    return lookup if can_broadcast else lookup.hint("shuffle_hash")


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Prefilter to the keys in ``keys_df`` without shuffling ``df``; false positives may remain.

    A small key set becomes an IN predicate that is pushed down to the scan. A larger one becomes a
    single-hash Bloom filter, which has a bounded size and can therefore always be broadcast.
    """
    key_rows = keys_df.select(key).take(_MAX_IN_LIST_KEYS + 1)
    if len(key_rows) <= _MAX_IN_LIST_KEYS:
        return df.filter(F.col(key).isin([value for (value,) in key_rows]))
    word_index = F.pmod(F.shiftright(F.xxhash64(key), 6), _BLOOM_FILTER_WORDS)
    bit_index = F.pmod(F.xxhash64(key), 64).cast("int")
    bit_mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
    word_col = unused_name(df, "_word")
    bits_col = unused_name(df, "_bits")
    bloom_filter = keys_df.groupBy(word_index.alias(word_col)).agg(
        F.bit_or(bit_mask).alias(bits_col)
    )
    is_bit_set = (word_index == F.col(word_col)) & (
        F.col(bits_col).bitwiseAND(bit_mask) != 0
    )
    return df.join(F.broadcast(bloom_filter), is_bit_set, "left_semi")


def restrict_to_cohort(df: DataFrame, members: DataFrame | None) -> DataFrame:
    """Filter to the subjects in ``members``, or return all rows if it is None."""
    if members is None:
        return df
    return lookup_join(df, distinct_keys(members), ["subject_id"], "left_semi")


def count_unmatched(
    source: DataFrame, target: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return one row counting all source records, those with incomplete keys and unmatched ones.

    Both sides are reduced to one row per key first, so key skew and multiple matches are harmless.
    """
    key_parts = [F.coalesce(F.col(key).cast("string"), F.lit("")) for key in keys]
    has_key = ~F.array_contains(F.array(*key_parts), "")
    n_rows = F.col("count")
    is_unmatched = has_key & F.isnull("_found")
    target_keys = distinct_keys(target, keys).withColumn("_found", F.lit(True))
    totals = (
        source.groupBy(*keys)
        .count()
        .join(target_keys, list(keys), "left")
        .agg(
            F.sum(n_rows).alias("n_rows"),
            F.sum(F.when(~has_key, n_rows)).alias("n_no_key"),
            F.sum(F.when(is_unmatched, n_rows)).alias("n_unmatched"),
            F.count_if(is_unmatched).alias("n_unmatched_keys"),
        )
    )
    return totals.fillna(0)


def raise_if_missing_members(missing: DataFrame, record_type: str) -> None:
    """Raise :class:`MissingMembersError`, listing the lowest ids, if ``missing`` is not empty."""
    sample_rows = distinct_keys(missing).orderBy("subject_id").take(_MAX_IDS_IN_ERROR)
    if sample_rows:
        ids = ", ".join(str(row.subject_id) for row in sample_rows)
        count = distinct_keys(missing).count()
        raise MissingMembersError(
            f"{count} cohort members have no {record_type}, among them {ids}."
        )


def align_to_spine(
    df: DataFrame, spine: DataFrame, record_type: str = "row"
) -> DataFrame:
    """Join a patient-level table onto ``spine``, dropping patients that are not in the spine.

    A member without a matching row raises an error when the result is evaluated.
    """
    error = F.raise_error(
        F.format_string(f"Cohort member %s has no {record_type}.", "subject_id")
    )
    joined = spine.join(df.withColumn("_found", F.lit(True)), "subject_id", "left")
    return joined.filter(F.coalesce("_found", error)).drop("_found")


def lookup_or_default(
    spine: DataFrame, df: DataFrame, column: str, default
) -> DataFrame:
    """Left join a patient-level table onto ``spine``, using ``default`` where ``column`` is missing."""
    return fill_missing(spine.join(df, "subject_id", "left"), [column], default)


def lookup_entities(
    requests: DataFrame | None, tables: Sequence[DataFrame]
) -> DataFrame:
    """Inner join patient-level tables for the requested patients (default: all).

    A small set of ids is pushed down to each table's scan, enabling bucket and page pruning.
    """
    if requests is not None:
        keys_df = materialize(distinct_keys(requests))
        tables = [
            keys_df,
            *[prefilter_by_keys(table, keys_df, "subject_id") for table in tables],
        ]
    return reduce(lambda left, right: left.join(right, "subject_id"), tables)


def lookup_in_store(requests: DataFrame | int, store: DataFrame) -> DataFrame:
    """Return one row per requested patient, with a ``found`` flag and their record in ``store``.

    A single-id lookup runs as one task with no shuffle, and reads one bucket of a bucketed store.
    """
    record = F.struct(*store.drop("subject_id").columns)
    if isinstance(requests, DataFrame):
        keys_df = materialize(distinct_keys(requests))
        records = prefilter_by_keys(store, keys_df, "subject_id").select(
            "subject_id", record
        )
        results = keys_df.join(records, "subject_id", "left")
    else:
        subject_id = F.lit(requests).cast("bigint")
        results = (
            store.filter(F.col("subject_id") == subject_id)
            .coalesce(1)
            .agg(subject_id, F.first(record))
        )
    found = F.col("record").isNotNull().alias("found")
    return results.toDF("subject_id", "record").select("subject_id", found, "record.*")


def filter_existing_files(df: DataFrame, manifest: DataFrame) -> DataFrame:
    """Keep the records whose ``image_path`` is listed in the file manifest."""
    return df.join(manifest.select("image_path"), "image_path", "left_semi")
