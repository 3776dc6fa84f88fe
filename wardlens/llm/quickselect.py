"""Distributed quickselect: find the k-th smallest key of a DataFrame without a global sort.

Each iteration samples random pivots from the remaining candidates and computes exact key counts
below, at and above each pivot. The target key either equals a pivot or falls in the bucket between
two adjacent pivots, and only that bucket is kept for the next iteration. Only counts are shuffled.
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.functions.arrays import array_literal
from wardlens.functions.draws import random_sort_key
from wardlens.operators.ordering import assign_index
from wardlens.session import ScratchScope, materialize

# With this many pivots, each iteration keeps about 1/64 of the candidates.
PIVOTS = 128


def _pivot_bucket(key: Column, pivots: list[list[int]]) -> Column:
    """Return the key's bucket id, using binary search over the sorted pivots.

    The id is ``2 * i`` between pivots ``i - 1`` and ``i``, and ``2 * i + 1`` at pivot ``i``.
    """
    pivot_array = array_literal(pivots, "array<array<long>>")
    steps = F.lit([2**power for power in reversed(range(len(pivots).bit_length()))])

    def advance(n_below: Column, step: Column) -> Column:
        return F.when(
            F.get(pivot_array, n_below + step - 1) < key, n_below + step
        ).otherwise(n_below)

    def to_bucket_id(n_below: Column) -> Column:
        return 2 * n_below + F.get(pivot_array, n_below).eqNullSafe(key).cast("int")

    return F.aggregate(steps, F.lit(0), advance, to_bucket_id)


def kth_smallest(df: DataFrame, key: str, k: int, n_pivots: int = PIVOTS) -> list[int]:
    """Return the ``k``-th smallest key (1-based), counting duplicate keys separately.

    Keys are integer arrays without nulls and are compared lexicographically.
    """
    if k < 1:
        raise ValueError("Places are counted from 1.")
    candidates = df.select(F.col(key).cast("array<long>").alias("key"))
    key_col = F.col("key")
    with ScratchScope():
        for iteration in count():
            sampled_rows = candidates.orderBy(
                random_sort_key("pivot", iteration, key_col)
            ).take(n_pivots)
            pivots = [
                list(pivot)
                for pivot in sorted({tuple(row.key) for row in sampled_rows})
            ]
            for bucket, size in sorted(
                candidates.groupBy(_pivot_bucket(key_col, pivots)).count().collect()
            ):
                if k <= size:
                    break
                k -= size
            else:
                raise ValueError("The table has too few keys.")
            pivot_idx, is_pivot = divmod(bucket, 2)
            if is_pivot:
                return pivots[pivot_idx]
            if pivot_idx > 0:
                candidates = candidates.filter(
                    key_col > array_literal(pivots[pivot_idx - 1], "array<long>")
                )
            if pivot_idx < len(pivots):
                candidates = candidates.filter(
                    key_col < array_literal(pivots[pivot_idx], "array<long>")
                )
            candidates = materialize(candidates)


def rank_smallest(df: DataFrame, key: str, k: int, n_pivots: int = PIVOTS) -> DataFrame:
    """Add a ``rank`` column: 1 to ``k`` for the rows with the smallest keys, null otherwise.

    Keys must be unique, and rows with a null key are never ranked. Only the top ``k`` rows are
    sorted. The input is scanned several times, so it should be materialized.
    """
    null_rank = F.lit(None).cast("long")
    has_key = F.col(key).isNotNull()
    if k == 0:
        return df.withColumn("rank", null_rank)
    kth_key = array_literal(
        kth_smallest(df.filter(has_key), key, k, n_pivots), "array<long>"
    )
    is_top_k = has_key & (F.col(key) <= kth_key)
    top_k_df = assign_index(df.filter(is_top_k), [key], "rank").withColumn(
        "rank", F.col("rank") + 1
    )
    return top_k_df.unionByName(df.filter(~is_top_k).withColumn("rank", null_rank))
