"""Exact row indices and running totals without shuffling a table or large group to one partition.

Rows are range-partitioned into similarly sized partitions ("chunks"). Each is numbered
independently and then offset by the total of the preceding partitions. Range boundaries are
sampled, so the partitions are materialised to keep them stable across reads and task retries.
"""

from collections import Counter
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlens.functions.encoding import map_category
from wardlens.session import checkpoint, materialize

MAX_STRATA = 1_000

# monotonically_increasing_id() puts the row number in the low 33 bits and the partition ID above.
ROW_BITS = 33


def sort_rows(df: DataFrame, columns: Sequence[Column | str]) -> DataFrame:
    """Sort a DataFrame in ascending order, with nulls last."""
    return df.orderBy(*map(F.asc_nulls_last, columns))


def rank_in_strata(
    df: DataFrame, stratum: Column, order: Sequence[Column | str], name: str
) -> tuple[DataFrame, dict]:
    """Add a zero-based rank within each stratum; also return the size of each stratum.

    ``stratum`` must have low cardinality and ``order`` must have no ties. Only one count per
    partition and stratum is collected to the driver.
    """
    sorted_df = sort_rows(df.withColumn("_stratum", stratum), ["_stratum", *order])
    rows = materialize(sorted_df.withColumn("_id", F.monotonically_increasing_id()))
    partition_id = F.shiftright("_id", ROW_BITS).cast("int")

    max_segments = len(rows.inputFiles()) + MAX_STRATA
    segments = (
        rows.groupBy(partition_id.alias("chunk"), "_stratum")
        .agg(F.count("*").alias("size"), F.min("_id").alias("first"))
        .orderBy("first")
        .take(max_segments + 1)
    )
    partition_sizes = Counter()
    stratum_sizes = Counter()
    for segment in segments:
        partition_sizes[segment["chunk"]] += segment["size"]
        stratum_sizes[segment["_stratum"]] += segment["size"]
    if len(stratum_sizes) > MAX_STRATA:
        raise ValueError(f"There are more than {MAX_STRATA} strata.")

    ordered_sizes = (partition_sizes[i] for i in range(max(partition_sizes, default=0)))
    partition_offset = F.lit(list(accumulate(ordered_sizes, initial=0)))[partition_id]
    stratum_offsets = dict(
        zip(stratum_sizes, accumulate(stratum_sizes.values(), initial=0))
    )
    global_index = partition_offset + F.col("_id") % 2**ROW_BITS
    rank = global_index - map_category(F.col("_stratum"), stratum_offsets)
    return rows.withColumn(name, rank).drop("_stratum", "_id"), dict(stratum_sizes)


def assign_index(
    df: DataFrame,
    order: Sequence[Column | str],
    name: str = "row_idx",
    within: Sequence[str] = (),
) -> DataFrame:
    """Add a consecutive zero-based row index, globally or per group of the ``within`` columns.

    The number of groups is not limited. ``order`` must have no ties.
    """
    if within:
        numbered = running_totals(df, within, order, {name: F.lit(1)})
        return numbered.withColumn(name, F.col(name) - 1)
    return rank_in_strata(df, F.lit(True), order, name)[0]


def running_totals(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[Column | str],
    totals: Mapping[str, Column],
) -> DataFrame:
    """Add a per-group cumulative sum, including the current row, for each entry in ``totals``."""
    partitioned = df.repartitionByRange(*groups, *order)
    rows = checkpoint(partitioned.withColumn("_chunk", F.spark_partition_id()))

    preceding_window = Window.partitionBy(*groups).orderBy("_chunk")
    preceding_window = preceding_window.rowsBetween(Window.unboundedPreceding, -1)
    offset = F.struct(
        *[F.sum(name).over(preceding_window).alias(name) for name in totals]
    )
    offsets = (
        rows.groupBy("_chunk", *groups)
        .agg(*[F.sum(value).alias(name) for name, value in totals.items()])
        .withColumns(
            {"_carry": offset, "_continues": F.count("*").over(preceding_window) > 0}
        )
        .filter("_continues")
        .select("_chunk", F.struct(*groups).alias("_group"), "_carry")
    )

    window = Window.partitionBy("_chunk", *groups).orderBy(*order)
    window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = rows.withColumns(
        {name: F.sum(value).over(window) for name, value in totals.items()}
    )
    row_offset = F.when(F.col("_group") == F.struct(*groups), F.col("_carry"))
    sums = [
        (F.col(name) + F.coalesce(row_offset[name], F.lit(0))).alias(name)
        for name in totals
    ]
    # Only a partition's first group can span earlier partitions, so it has at most one offset row.
    return local.join(F.broadcast(offsets), "_chunk", "left").select(*df.columns, *sums)
